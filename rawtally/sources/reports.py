"""Tab-separated text reports and saved intermediate counts."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from rawtally.functions import to_int64

WRITE_MODES = ("error", "overwrite")


def report_line(*cols: Column | str) -> Column:
    """Columns joined by tabs without quoting.

    A NULL value is written as an empty field so that later fields keep
    their positions.
    """
    return F.concat_ws("\t", *[F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in cols])


def plain_number(value: Column) -> Column:
    """A double as text without an exponent, as long as 18 digits before and 20 after the point hold it."""
    text = value.cast("string")
    digits = F.regexp_replace(value.try_cast("decimal(38,20)").cast("string"), r"\.?0+\z", "")
    return F.when(text.contains("E") & (F.abs(value) >= 1e-15), F.coalesce(digits, text)).otherwise(text)


def new_run(folder: str) -> str:
    """A new part `run=<key>` of a folder that collects what several runs write; the folder reads as one table."""
    # The letter keeps Spark from reading the key as a number.
    return f"{folder.rstrip('/')}/run=r{uuid.uuid4().hex}"


def has_content(spark: SparkSession, path: str) -> bool:
    """Whether a folder holds anything but what a stopped write leaves behind."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(folder) and any(f.getPath().getName() != "_temporary" for f in files.listStatus(folder))


def write_report(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    values: Sequence[str] = (),
    num_files: int = 1,
    mode: str = "error",
) -> None:
    """Write `key<TAB>...<TAB>value` lines as `num_files` text files.

    All lines of one key go to the same file, chosen by hashing the key, and
    each file is sorted by the keys in code-point order; with one file the
    order is global.  mode='error' refuses a folder with content and
    'overwrite' replaces it.  Spark publishes files only when every task has
    finished; the empty folder that a stopped write leaves is used again, so
    a re-run after a failure writes the same output.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {WRITE_MODES}, not {mode!r}")
    if num_files < 1:
        raise ValueError("num_files must be at least 1")
    if mode == "error" and not has_content(df.sparkSession, path):
        mode = "append"
    keys = list(keys)
    placed = df.repartition(num_files, *keys) if keys else df.repartition(num_files)
    (
        placed.sortWithinPartitions(*keys)
        .select(report_line(*keys, *[plain_number(F.col(c)) if df.schema[c].dataType == DoubleType() else c for c in values]).alias("value"))
        .write.mode(mode)
        .option("lineSep", "\n")
        .text(path)
    )


def read_report_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a written report with the name of the file holding each."""
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_name").alias("file"), F.col("value").alias("line")
    )


def read_weapon_counts(spark: SparkSession, path: str) -> DataFrame:
    """Saved `state<TAB>weapon_type<TAB>n` lines.

    Lines without exactly three fields, or whose count is not an integer,
    are skipped.
    """
    parts = F.split(F.col("value"), "\t", -1)
    return (
        spark.read.option("lineSep", "\n")
        .text(path)
        .select(parts.alias("p"))
        .where((F.size("p") == 3) & to_int64(F.get(F.col("p"), 2)).isNotNull())
        .select(
            F.get(F.col("p"), 0).alias("state"),
            F.get(F.col("p"), 1).alias("weapon_type"),
            to_int64(F.get(F.col("p"), 2)).alias("n"),
        )
    )


def read_symbol_counts(spark: SparkSession, path: str) -> DataFrame:
    """Saved `symbol<TAB>n` lines, split at the last tab.

    The symbol may be empty or itself a tab; lines whose count is not an
    integer are skipped.
    """
    m = F.regexp_extract
    return (
        spark.read.option("lineSep", "\n")
        .text(path)
        .where(F.col("value").rlike(r"\A(?s).*\t[+-]?[0-9]+\z"))
        .select(
            m("value", r"\A((?s).*)\t([^\t]*)\z", 1).alias("symbol"),
            to_int64(m("value", r"\A((?s).*)\t([^\t]*)\z", 2)).alias("n"),
        )
    )
