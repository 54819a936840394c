"""Incident versions across re-delivered and corrected files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rawtally.functions import casefold, jtrim, to_int64
from rawtally.operators.components import connected_components
from rawtally.operators.latest import latest_per_key, newest_first_order
from rawtally.sources.incidents import INCIDENT_POSITIONS, with_csv_fields
from rawtally.storage import stored

VERSION_FIELDS = ("date", "state", "city_or_county", "n_killed")
HISTORY_FIELDS = (*VERSION_FIELDS, "n_injured")


def incident_records(lines: DataFrame, fields: Sequence[str] = VERSION_FIELDS, positions: dict[str, int] | None = None) -> DataFrame:
    """csv rows whose trimmed id is an integer within 64 bits.

    Returns `incident_id, path, offset, ingested_at` and the trimmed
    `fields` (NULL when absent); `positions` says where files have them.
    """
    P = positions or INCIDENT_POSITIONS
    f = F.col("f")
    return (
        with_csv_fields(lines)
        .withColumn("incident_id", to_int64(jtrim(F.get(f, P["incident_id"]))))
        .where(F.col("incident_id").isNotNull())
        .select(
            "incident_id",
            "path",
            "offset",
            "ingested_at",
            *[jtrim(F.get(f, P[name])).alias(name) for name in fields],
        )
    )


def latest_versions(records: DataFrame) -> DataFrame:
    """The newest record of each incident id and its number of versions."""
    latest = latest_per_key(
        records,
        "incident_id",
        newest_first_order(),
        list(VERSION_FIELDS) + ["ingested_at"],
        count_as="n_versions",
    )
    return latest.select(
        "incident_id", *VERSION_FIELDS, "path", "offset", "ingested_at", "n_versions"
    )


def incidents_latest_version(lines: DataFrame) -> DataFrame:
    """Current incident table: one row per id, the latest delivered version."""
    return latest_versions(incident_records(lines))


def _run_starts(records: DataFrame, keys: Sequence[Column | str], tracked: Sequence[str]) -> DataFrame:
    """The records whose tracked values differ from those of the record before, and the first of each group."""
    order = Window.partitionBy(*keys).orderBy(newest_first_order())
    before = F.lag(F.struct(*tracked)).over(order)
    return records.withColumn("_before", before).where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(F.struct(*tracked))).drop("_before")


def incident_history(lines: DataFrame, tracked: Sequence[str] = HISTORY_FIELDS) -> DataFrame:
    """What was on record for each incident, from when to when.

    One row per incident and unbroken run of records with equal tracked
    values, in order of arrival; `valid_to` is NULL for the current one.

    Repeats are taken out within each month of arrival first.  So even an id
    with very many records brings only its changes to a single task.
    """
    records = incident_records(lines, tracked)
    changes = _run_starts(records, ["incident_id", F.date_trunc("month", "ingested_at")], tracked)
    order = Window.partitionBy("incident_id").orderBy(newest_first_order())
    later = F.lead(F.struct("ingested_at")).over(order)
    return (
        _run_starts(changes, ["incident_id"], tracked)
        .select("*", F.row_number().over(order).alias("version_no"), later.alias("_next"))
        .select("incident_id", "version_no", *tracked, F.col("ingested_at").alias("valid_from"), F.col("_next.ingested_at").alias("valid_to"), F.col("_next").isNull().alias("is_current"))
    )


def incident_duplicate_clusters(lines: DataFrame) -> DataFrame:
    """Connected components of csv rows (27+ fields) that share an id text, or
    the same date, case-folded state, city and non-empty address."""
    f = F.col("f")

    def t(name: str):
        return jtrim(F.get(f, INCIDENT_POSITIONS[name]))

    nodes = with_csv_fields(lines).where(F.size(f) >= 27).select(
        "path",
        "offset",
        F.when(t("incident_id") != "", t("incident_id")).alias("_id_key"),
        F.when(
            t("address") != "",
            F.to_json(
                F.array(t("date"), casefold(t("state")), t("city_or_county"), t("address"))
            ),
        ).alias("_place_key"),
    )
    # The nodes feed both the graph and the output, so they are parsed once
    # and kept in the checkpoint folder.
    nodes = stored(nodes, "incident-nodes")
    node = F.struct(F.col("path"), F.col("offset"))
    labels = connected_components(nodes, node, [F.col("_id_key"), F.col("_place_key")])
    labelled = nodes.select(node.alias("node")).join(labels, "node", "left").select(
        "node", F.coalesce("label", "node").alias("label")
    )
    sizes = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labelled.join(sizes, "label").select(
        F.col("node.path").alias("path"),
        F.col("node.offset").alias("offset"),
        F.col("label.path").alias("cluster_path"),
        F.col("label.offset").alias("cluster_offset"),
        "cluster_size",
    )
