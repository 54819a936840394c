"""Sketch-based estimates and reproducible sampling of incident lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rawtally.functions import uniform_hash
from rawtally.plans.incidents import age_lines, counted_incidents


def approx_distinct_incidents_by_state(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct incident ids per state (HyperLogLog++).

    Re-sent lines repeat ids and so cannot inflate the sketch.  Every state
    of the exact count appears, because the sketch is grouped by the same
    key.
    """
    return counted_incidents(lines).groupBy("state").agg(
        F.approx_count_distinct("id", rsd).cast("bigint").alias("n_estimate")
    )


def approx_age_quantiles_by_state(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of valid ages per state."""
    q = F.percentile_approx("age", [0.5, 0.9], accuracy)
    return (
        age_lines(lines)
        .select("state", F.explode("ages").alias("age"))
        .groupBy("state")
        .agg(q.alias("q"))
        .select("state", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"))
    )


def stratified_incident_sample(lines: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Each accepted incident line kept independently with probability
    `fraction`, drawn per state.

    The draw hashes the seed with the line's (path, offset), so it depends
    only on the data and the seed: re-runs, retries and different
    partitionings keep exactly the same rows.
    """
    return (
        counted_incidents(lines)
        .where(uniform_hash("path", "offset", seed=seed) < F.lit(fraction))
        .select("path", "offset", "state")
    )
