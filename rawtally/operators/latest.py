"""Keep the newest version of each key (upsert semantics) in one aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def newest_first_order(ts: str = "ingested_at", path: str = "path", offset: str = "offset") -> Column:
    """A struct that sorts versions by arrival: NULL timestamps count as
    oldest, then later timestamps, then the larger path and offset win."""
    return F.struct(
        F.col(ts).isNotNull().alias("has_ts"),
        F.col(ts).alias("ts"),
        F.col(path).alias("path"),
        F.col(offset).alias("offset"),
    )


def latest_per_key(
    df: DataFrame,
    key: str,
    order: Column,
    fields: Sequence[str],
    count_as: str | None = None,
    keep_order_fields: bool = True,
) -> DataFrame:
    """One row per `key`: the `fields` of the version with the largest `order`.

    `max_by` runs as a partial aggregation, so each task keeps one candidate
    per key before the shuffle; even a key holding a third of all rows
    costs one small row per task.  With `count_as` the number of versions
    is added too.
    """
    payload = F.struct(*[F.col(c) for c in fields], order.alias("_order"))
    aggs = [F.max_by(payload, order).alias("_v")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(key).agg(*aggs)
    cols = [key] + [F.col(f"_v.{c}").alias(c) for c in fields]
    if keep_order_fields:
        cols += [F.col("_v._order.path").alias("path"), F.col("_v._order.offset").alias("offset")]
    if count_as:
        cols.append(count_as)
    return out.select(*cols)
