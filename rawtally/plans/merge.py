"""Maintain the current incident table by merging landed files.

Every run merges all files that no earlier run has merged, whenever they
arrived, in one pass.  The store gets one part per run:

    <store>/versions/part=<key>/   newest version per incident id in the run's files
    <store>/commits/part=<key>/    one row per merged file, with its line count

The commit record is written last.  A part without one is ignored, and its
files are still pending, so a run that stops midway loses and repeats
nothing.  The current table is the newest version per id over the committed
parts, with `n_versions` summed; files without an arrival time count as
oldest.  It equals the one-shot latest-version table once all files are in.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rawtally.operators.latest import newest_first_order
from rawtally.plans.history import VERSION_FIELDS, incident_records, latest_versions
from rawtally.storage import stored


def committed_files(spark: SparkSession, store: str) -> DataFrame | None:
    """`path, n_lines, merged_at, part` of every merged file; None before the first commit."""
    try:
        return spark.read.parquet(f"{store}/commits")
    except Exception as exc:  # the folder does not exist before the first commit
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def pending_files(spark: SparkSession, lines: DataFrame, store: str) -> DataFrame:
    """`path, n_lines` of the landed files that are not merged yet."""
    files = lines.groupBy("path").agg(F.count(F.lit(1)).alias("n_lines"))
    done = committed_files(spark, store)
    return files if done is None else files.join(done.select("path"), "path", "left_anti")


def write_part(lines: DataFrame, files: DataFrame, store: str, part: str) -> None:
    """Write the newest versions found in `files`; they count only after `commit_part`."""
    versions = latest_versions(incident_records(lines.join(files.select("path"), "path", "left_semi")))
    versions.write.parquet(f"{store}/versions/part={part}")


def commit_part(files: DataFrame, store: str, part: str) -> None:
    files.withColumn("merged_at", F.current_timestamp()).write.parquet(f"{store}/commits/part={part}")


def current_table(spark: SparkSession, store: str) -> DataFrame:
    """The merged table over committed parts: newest version per id."""
    done = committed_files(spark, store)
    if done is None:
        return latest_versions(incident_records(spark.createDataFrame([], "path string, offset bigint, line string, ingested_at timestamp_ntz")))
    versions = spark.read.parquet(f"{store}/versions").join(done.select("part").distinct(), "part", "left_semi")
    order = newest_first_order()
    payload = F.struct(*[F.col(c) for c in (*VERSION_FIELDS, "path", "offset", "ingested_at")])
    merged = versions.groupBy("incident_id").agg(
        F.max_by(payload, order).alias("_v"), F.sum("n_versions").alias("n_versions")
    )
    return merged.select(
        "incident_id",
        *[F.col(f"_v.{c}").alias(c) for c in (*VERSION_FIELDS, "path", "offset", "ingested_at")],
        "n_versions",
    )


def incident_incremental_merge(spark: SparkSession, lines: DataFrame, store: str) -> DataFrame:
    """Merge every pending file into the store and return the current table.

    Safe to call again at any time: merged files are skipped, and those of
    an interrupted run are merged again.
    """
    files = stored(pending_files(spark, lines, store), "pending-files")
    if not files.isEmpty():
        # The letter keeps Spark from reading the key as a number.
        part = f"p{uuid.uuid4().hex}"
        write_part(lines, files, store, part)
        commit_part(files, store, part)
    return current_table(spark, store)
