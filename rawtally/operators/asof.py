"""Carry the last marker value forward along a position, at any file size.

A file's lines must each learn the nearest earlier marker (for example the
FASTA header that opens their record).  A window over a whole file would put
the file in one task, so positions are cut into fixed-width blocks instead:

1. inside each (key, block) a window carries markers forward, which bounds
   a window group by the block width;
2. a small table holds each block's last marker, and a window over the
   blocks of a key carries it into the following blocks;
3. rows that saw no marker in their own block take the carried one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 8 << 20


def carry_forward(
    df: DataFrame,
    key: str,
    position: str,
    marker: str,
    out: str,
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add `out`: the `marker` of the row with the largest `position` at or
    before this row within the same `key` whose marker is not NULL."""
    blocked = df.withColumn("_block", F.floor(F.col(position) / F.lit(block)))
    in_block = Window.partitionBy(key, "_block").orderBy(position).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    blocked = blocked.withColumn("_local", F.last(marker, ignorenulls=True).over(in_block))

    per_block = blocked.groupBy(key, "_block").agg(
        F.max_by(F.col(marker), F.when(F.col(marker).isNotNull(), F.col(position))).alias("_block_last")
    )
    earlier = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_block.select(
        key, "_block", F.last("_block_last", ignorenulls=True).over(earlier).alias("_carried")
    )
    return (
        blocked.join(carried, [key, "_block"], "left")
        .withColumn(out, F.coalesce(F.col("_local"), F.col("_carried")))
        .drop("_block", "_local", "_carried")
    )
