"""Landing sources: every row is one line of a delimited or text file.

Two layouts give the same columns, `path`, `offset`, `line` and
`ingested_at`:

* a landing table (Parquet) that already holds one row per line, and
* a folder of raw text files, read with Spark's text source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LANDING_COLUMNS = ("path", "offset", "line", "ingested_at")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from a folder of tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_landing_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A landing table with `path, offset, line` and, when present, `ingested_at`."""
    df = read_table(spark, tables_dir, name)
    if "ingested_at" not in df.columns:
        df = df.withColumn("ingested_at", F.lit(None).cast("timestamp_ntz"))
    return df.select(*LANDING_COLUMNS)


def read_text_lines(spark: SparkSession, folder: str, with_offsets: bool = True) -> DataFrame:
    """Read a file or folder of text files as landing rows.

    `path` is the file's path, `ingested_at` its modification time and
    `offset` the byte position of each line, counting one byte per line
    break.  A carriage return before the break is counted but not part of
    `line`, so Windows files read like others.  Offsets are computed without gathering a file in one task: each
    input split numbers its own lines, and only the small table of split
    sizes is summed across the splits of a file.
    """
    raw = spark.read.option("lineSep", "\n").text(folder).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("ingested_at"),
        F.col("value").alias("line"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    line = F.when(F.endswith("line", F.lit("\r")), F.expr("left(line, length(line) - 1)")).otherwise(F.col("line")).alias("line")
    if not with_offsets:
        return raw.select("path", F.lit(None).cast("bigint").alias("offset"), line, "ingested_at")

    raw = raw.withColumn("_bytes", F.octet_length("line") + 1)
    in_split = Window.partitionBy("path", "block_start").orderBy("_seq")
    raw = raw.withColumn(
        "_before", F.sum("_bytes").over(in_split.rowsBetween(Window.unboundedPreceding, -1))
    )
    splits = raw.groupBy("path", "block_start").agg(F.sum("_bytes").alias("_split_bytes"))
    earlier = Window.partitionBy("path").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = splits.withColumn("_split_offset", F.coalesce(F.sum("_split_bytes").over(earlier), F.lit(0)))
    return (
        raw.join(splits.select("path", "block_start", "_split_offset"), ["path", "block_start"])
        .select(
            "path",
            (F.col("_split_offset") + F.coalesce(F.col("_before"), F.lit(0))).cast("bigint").alias("offset"),
            line,
            "ingested_at",
        )
    )
