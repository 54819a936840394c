"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rawtally.session import work_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """`df` written once to the shared checkpoint folder and read back.

    Later steps read the files, so a lost executor never sends the job back
    to the start, and an expensive step runs only once.
    """
    path = work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
