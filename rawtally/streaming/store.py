"""Tables that a stream keeps current as a log of changes.

    <store>/changes/<n>/   the rows that micro-batch n added or changed
    <store>/whole/<n>/     the whole table after micro-batch n

A micro-batch writes only what it changed.  Every so many batches the log is
folded into a whole table, and readers start from the newest one, so they
read a bounded number of folders.  Older folders are never read again and may
be removed.  A folder counts once its write has finished, and rows that a
restarted batch writes twice are read once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _finished(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the micro-batches whose folder in `folder` is complete."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(path(folder)):
        return []
    names = [status.getPath().getName() for status in files.listStatus(path(folder))]
    return sorted(int(name) for name in names if name.isdigit() and files.exists(path(f"{folder}/{name}/_SUCCESS")))


def _log(spark: SparkSession, store: str, keys: Sequence[str], keep: str) -> DataFrame:
    """One row for each key, with the number of its micro-batch in `_batch`."""
    start = max(_finished(spark, f"{store}/whole"), default=-1)
    folders = [f"{store}/changes/{n}" for n in _finished(spark, f"{store}/changes") if n > start]
    if start >= 0:
        folders.append(f"{store}/whole/{start}")
    if not folders:
        raise FileNotFoundError(f"no micro-batch has been written to {store} yet")
    rows = spark.read.parquet(*folders)
    values = [c for c in rows.columns if c not in keys]
    pick = {"last": F.max_by, "first": F.min_by}[keep]
    chosen = rows.groupBy(*keys).agg(pick(F.struct(*values), F.col("_batch")).alias("_chosen"))
    return chosen.select(*[f"_chosen.{c}" if c in values else c for c in rows.columns])


def keep_table(store: str, keys: Sequence[str], keep: str = "last", fold_every: int = 20) -> Callable[[DataFrame, int], None]:
    """A `foreachBatch` function that adds changed rows to the table in `store`.

    Of several rows with the same `keys`, that of the last micro-batch counts, or
    that of the first with keep='first'.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id not in _finished(spark, f"{store}/changes"):
            batch.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(f"{store}/changes/{batch_id}")
        if (batch_id + 1) % fold_every == 0 and batch_id not in _finished(spark, f"{store}/whole"):
            _log(spark, store, keys, keep).write.mode("append").parquet(f"{store}/whole/{batch_id}")

    return write


def read_table(spark: SparkSession, store: str, keys: Sequence[str], keep: str = "last") -> DataFrame:
    """The table in `store` as of the last finished micro-batch; `keys` and `keep` as it was written with."""
    return _log(spark, store, keys, keep).drop("_batch")
