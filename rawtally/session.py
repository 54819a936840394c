"""Session defaults and shared work folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that every job relies on.  Adaptive execution re-plans joins and
# coalesces or splits shuffle partitions from runtime sizes; UTC keeps
# TIMESTAMP_NTZ arithmetic independent of the cluster's time zone.
DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "rawtally", master: str | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the library's defaults.

    Entries of `conf` override the defaults; pass keys that contain dots
    as `**{"spark.sql.shuffle.partitions": "64"}`.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads `spark.checkpoint.dir` from the session, then the context's own
    checkpoint directory.  Raises when neither is set, because a job must
    not fall back to a folder that only one machine can see.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder all executors share"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure DataFrame.checkpoint() writes to the shared checkpoint folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/rawtally-{label}-{uuid.uuid4().hex}"
