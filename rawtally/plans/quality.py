"""Data-quality views of the landed lines: quarantines, per-file summaries,
field-count profiles, dialect disagreements and spelling variants."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rawtally.functions import (
    csv_field_count,
    csv_fields,
    has_even_quotes,
    is_int32,
    jtrim,
    raw_fields,
    to_int32,
)
from rawtally.operators.once import compute_once
from rawtally.plans.incidents import reject_reason, valid_date
from rawtally.sources.incidents import INCIDENT_POSITIONS as P
from rawtally.sources.incidents import is_incident_header, with_raw_fields
from rawtally.sources.listings import listing_status
from rawtally.sources.weather import weather_status


def incident_rejects(lines: DataFrame) -> DataFrame:
    """Non-header lines the fatality count skips, with the first broken rule."""
    return (
        with_raw_fields(lines)
        .withColumn("reason", reject_reason())
        .where(F.col("reason").isNotNull())
        .select("path", "offset", "line", "reason")
    )


def weather_rejects(lines: DataFrame, positions: dict[str, int] | None = None) -> DataFrame:
    """Weather lines that would stop the month-maxima job, with the reason."""
    return (
        weather_status(lines, positions)
        .where(F.col("status") != "ok")
        .select("path", "offset", "line", F.col("status").alias("reason"))
    )


def listing_rejects(lines: DataFrame, positions: dict[str, int] | None = None) -> DataFrame:
    """Listing lines the price job skips ('short') or fails on ('bad_price')."""
    return (
        listing_status(lines, positions)
        .where(F.col("status") != "ok")
        .select("path", "offset", "line", F.col("status").alias("reason"))
    )


def incident_reject_summary_by_file(lines: DataFrame) -> DataFrame:
    """Per file: header, accepted and rejected lines by reason, in one pass."""
    header = is_incident_header("line")
    reason = F.when(header, F.lit("header")).otherwise(
        F.coalesce(reject_reason(), F.lit("accepted"))
    )
    tagged = compute_once(lines, "f", raw_fields("line")).select("path", reason.alias("r"))

    def n(label: str):
        return F.count_if(F.col("r") == label).alias(f"n_{label}")

    return tagged.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        n("header"),
        n("accepted"),
        n("short"),
        n("bad_id"),
        n("empty_killed"),
        n("bad_killed"),
    )


def field_count_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Lines per (table, comma-split field count), quotes not honoured.

    Each table is aggregated on its own before the small results are
    combined.
    """
    parts = [
        df.groupBy(F.size(raw_fields("line")).cast("int").alias("n_fields"))
        .agg(F.count(F.lit(1)).alias("n_lines"))
        .select(F.lit(name).alias("table_name"), "n_fields", "n_lines")
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def field_shift_lines(lines: DataFrame) -> DataFrame:
    """Lines whose quoted commas make the raw split and csv parse disagree."""
    raw = F.col("f")
    return (
        compute_once(lines.where(~is_incident_header("line") & has_even_quotes("line")), "f", raw_fields("line"))
        .withColumn("raw_fields", F.size(raw).cast("int"))
        .withColumn("csv_fields", csv_field_count("line"))
        .where(F.col("raw_fields") != F.col("csv_fields"))
        .select(
            "path",
            "offset",
            "raw_fields",
            "csv_fields",
            jtrim(F.get(raw, P["state"])).alias("state_raw"),
            jtrim(F.get(csv_fields("line"), P["state"])).alias("state_csv"),
        )
    )


@F.pandas_udf(T.StringType())
def _spelling_key(s: pd.Series) -> pd.Series:
    """Quotes removed, trimmed, NFC-normalised and case-folded."""
    return s.map(
        lambda v: None
        if v is None
        else unicodedata.normalize("NFC", v.replace('"', "").strip("".join(map(chr, range(33))))).casefold()
    )


def state_name_variants(lines: DataFrame) -> DataFrame:
    """Raw state spellings that differ only by case, padding, quotes or
    Unicode form, each with its group's most used spelling.

    Lines are first counted per exact spelling, so the Python key function
    runs once per distinct spelling, never per line.
    """
    spellings = (
        with_raw_fields(lines)
        .where(F.size("f") >= 3)
        .select(jtrim(F.get(F.col("f"), P["state"])).alias("state_raw"))
        .where(F.col("state_raw") != "")
        .groupBy("state_raw")
        .agg(F.count(F.lit(1)).alias("n_lines"))
        .withColumn("_key", _spelling_key("state_raw"))
    )
    group = Window.partitionBy("_key")
    return (
        spellings.withColumn("_variants", F.count(F.lit(1)).over(group))
        .withColumn(
            "canonical",
            F.min(F.struct((-F.col("n_lines")).alias("neg"), F.col("state_raw").alias("s"))).over(group)["s"],
        )
        .where(F.col("_variants") >= 2)
        .select("state_raw", "canonical", "n_lines")
    )


def city_spelling_clusters(lines: DataFrame) -> DataFrame:
    """City spellings within a state grouped by a loose key.

    The key folds case and Unicode form, strips accents, quotes and
    punctuation, and collapses spaces, so 'St. Louis', 'ST LOUIS' and
    'st  louis' share a cluster.  Each spelling gets its cluster's most
    used spelling as `canonical`, and `n_variants` counts the spellings.
    """
    spellings = (
        with_raw_fields(lines)
        .where(F.size("f") >= 4)
        .select(
            jtrim(F.get(F.col("f"), P["state"])).alias("state"),
            jtrim(F.get(F.col("f"), P["city_or_county"])).alias("city_raw"),
        )
        .where(F.col("city_raw") != "")
        .groupBy("state", "city_raw")
        .agg(F.count(F.lit(1)).alias("n_lines"))
        .withColumn("cluster_key", _loose_key("city_raw"))
    )
    group = Window.partitionBy("state", "cluster_key")
    return spellings.select(
        "state",
        "city_raw",
        "cluster_key",
        F.min(F.struct((-F.col("n_lines")).alias("neg"), F.col("city_raw").alias("s"))).over(group)["s"].alias(
            "canonical"
        ),
        F.count(F.lit(1)).over(group).alias("n_variants"),
        "n_lines",
    )


@F.pandas_udf(T.StringType())
def _loose_key(s: pd.Series) -> pd.Series:
    def key(v):
        if v is None:
            return None
        decomposed = unicodedata.normalize("NFKD", v.casefold())
        letters = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
        cleaned = "".join(ch if ch.isalnum() else " " for ch in letters)
        return " ".join(cleaned.split())

    return s.map(key)


def incident_lines_distinct(lines: DataFrame) -> DataFrame:
    """Distinct non-header line texts with copy counts and first arrival."""
    return (
        lines.where(~is_incident_header("line"))
        .groupBy("line")
        .agg(F.count(F.lit(1)).alias("n_copies"), F.min("ingested_at").alias("first_ingested_at"))
    )


__all__ = [
    "city_spelling_clusters",
    "field_count_profile",
    "field_shift_lines",
    "incident_deliveries_by_day",
    "incident_lines_distinct",
    "incident_reject_summary_by_file",
    "incident_rejects",
    "listing_rejects",
    "state_name_variants",
    "weather_rejects",
]


def incident_deliveries_by_day(lines: DataFrame, max_lateness_days: int = 30) -> DataFrame:
    """Delivery volume per arrival day, to watch re-sends and late records.

    Per calendar day of `ingested_at` (NULL for unstamped files): files,
    non-header lines, lines the incident count accepts, distinct accepted
    ids, and accepted lines whose valid incident date lies more than
    `max_lateness_days` before arrival.  One pass, one aggregation; the
    distinct ids are counted per (day, id) first so that a hot day never
    gathers its ids in one place.
    """
    f = F.col("f")
    day = F.to_date("ingested_at")
    accepted = (F.size(f) >= 3) & is_int32(jtrim(F.get(f, P["incident_id"])))
    late = accepted & (F.datediff(day, valid_date(jtrim(F.get(f, P["date"])))) > max_lateness_days)
    rows = with_raw_fields(lines).select(
        day.alias("arrival_day"),
        "path",
        accepted.alias("accepted"),
        F.coalesce(late, F.lit(False)).alias("late"),
        F.when(accepted, to_int32(jtrim(F.get(f, P["incident_id"])))).alias("id"),
    )
    per_id = rows.groupBy("arrival_day", "id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if("accepted").alias("n_accepted"),
        F.count_if("late").alias("n_late"),
    )
    files = rows.groupBy(F.col("arrival_day").alias("_day")).agg(F.count_distinct("path").alias("n_files"))
    days = per_id.groupBy("arrival_day").agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum("n_accepted").alias("n_accepted"),
        F.count("id").alias("n_distinct_ids"),
        F.sum("n_late").alias("n_late_lines"),
    )
    # Unstamped files share a NULL day, so the days are matched null-safely.
    return days.join(files, days["arrival_day"].eqNullSafe(files["_day"]), "left").select(
        "arrival_day", "n_files", "n_lines", "n_accepted", "n_distinct_ids", "n_late_lines"
    )
