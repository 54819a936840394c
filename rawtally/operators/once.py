"""Evaluate an expensive per-row expression once.

Catalyst pushes filters below projections by substituting each alias with
its expression, so a split line referenced by several conditions would be
split again for every reference.  Producing the value through a one-element
generator keeps it computed once: filters that use it cannot move below the
generator, and everything downstream reads the stored value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """`df` with column `name` holding `value`, evaluated once per row."""
    return df.select("*", F.inline(F.array(F.struct(value.alias(name)))))
