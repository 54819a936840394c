"""Ranking within groups and overall."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_item_per_group(
    counts: DataFrame,
    keys: Sequence[str],
    item: str,
    n: str,
    last_resort: str | None = None,
) -> DataFrame:
    """The item with the largest count in each group.

    Ties go to the item that sorts first in code-point order.  The
    `last_resort` item wins only when it is alone in its group, and is then
    reported with a count of 0.  This is one hash aggregation over a struct
    minimum, so each task keeps one candidate per group and no group is
    ever sorted or gathered.
    """
    keys = list(keys)
    is_last = (F.col(item) == last_resort) if last_resort is not None else F.lit(False)
    best = F.min(F.struct(is_last.alias("last"), (-F.col(n)).alias("neg_n"), F.col(item).alias("item")))
    out = counts.groupBy(*keys).agg(best.alias("_best"))
    return out.select(
        *keys,
        F.col("_best.item").alias(item),
        F.when(F.col("_best.last"), F.lit(0).cast("bigint")).otherwise(-F.col("_best.neg_n")).alias(n),
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank"
) -> DataFrame:
    """Rows of ranks 1..k within each group, numbered in `rank`.

    Meant for pre-aggregated rows; Spark limits each window group before
    and after the shuffle (WindowGroupLimit), so a group never holds more
    than k rows per task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first k rows in `order`, numbered from 1.

    Each task keeps its own top k before the final merge, so only k rows
    per task cross the network.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def with_group_total(df: DataFrame, keys: Sequence[str], n: str, out: str) -> DataFrame:
    """Add the sum of `n` over each group of already aggregated rows."""
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    return df.withColumn(out, F.sum(n).over(w))
