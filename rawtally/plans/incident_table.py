"""A typed incident table with gun and participant lists, and what follows from it.

`load_incident_table` keeps the table in a store:

    <store>/incidents/load=<key>/        one row per incident
    <store>/rejected_lines/load=<key>/   every line that does not fit, with the reason
    <store>/loads/                       one row per finished load

The record of a load is written last, so readers see both tables of a finished
load or neither.  A load that stops midway leaves only folders that no record
names; running it again gives the same tables.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rawtally.functions import GENDERS, csv_fields, first_label, has_even_quotes, is_digits_int32, jtrim, packed_entries, to_int32, to_int64
from rawtally.operators.latest import latest_per_key, newest_first_order
from rawtally.operators.once import compute_once
from rawtally.plans.incidents import valid_date
from rawtally.sources.incidents import INCIDENT_POSITIONS, incident_lines

#: Fields of a whole incident line.
WIDTH = 27
#: What happened to a person, the gravest first.
OUTCOMES = ("Killed", "Injured", "Arrested", "Unharmed")

_GUN_FIELDS = {"weapon_type": "gun_type", "stolen": "gun_stolen"}
_PERSON_FIELDS = {"age": "participant_age", "gender": "participant_gender", "status": "participant_status", "role": "participant_type"}
_TEXTS = ("state", "city_or_county", "n_killed", "n_injured", *_GUN_FIELDS.values(), *_PERSON_FIELDS.values())


def judged_lines(lines: DataFrame, positions: dict[str, int] | None = None, width: int = WIDTH) -> DataFrame:
    """Non-header lines with their csv fields `f`, typed `incident_id` and `date`, and a `reason` if they do not fit."""
    pos = positions or INCIDENT_POSITIONS
    f = F.col("f")
    parsed = compute_once(incident_lines(lines), "f", F.when(has_even_quotes("line"), csv_fields("line")))
    parsed = parsed.withColumns({"incident_id": to_int64(jtrim(F.get(f, pos["incident_id"]))), "date": valid_date(jtrim(F.get(f, pos["date"])))})
    reason = (
        F.when(f.isNull(), "odd_quotes")
        .when(F.size(f) != width, "field_count")
        .when(F.col("incident_id").isNull(), "bad_id")
        .when(F.col("date").isNull(), "bad_date")
    )
    return parsed.withColumn("reason", reason)


def joined_entries(fields: dict[str, Column]) -> Column:
    """Packed lists joined by entry index: an array of `idx` and one text for each field.

    There is one element for each index that any field has, in ascending
    order.  A field without the index gives NULL; of equal indices within a
    field, the first entry counts.
    """
    indices = F.array_sort(F.array_distinct(F.flatten(F.array(*[F.transform(entries, lambda e: e["idx"]) for entries in fields.values()]))))

    def value(entries: Column, idx: Column) -> Column:
        return F.get(F.filter(entries, lambda e: e["idx"] == idx), F.lit(0))["value"]

    return F.transform(indices, lambda idx: F.struct(idx.alias("idx"), *[value(entries, idx).alias(name) for name, entries in fields.items()]))


def typed_incidents(lines: DataFrame, positions: dict[str, int] | None = None, width: int = WIDTH) -> DataFrame:
    """One row per incident id: its latest line that fits, with typed fields and lists of guns and participants.

    Lists are parsed only after the latest lines are chosen.
    """
    pos = positions or INCIDENT_POSITIONS
    fitting = judged_lines(lines, pos, width).where(F.col("reason").isNull())
    texts = fitting.select("incident_id", "date", "path", "offset", "ingested_at", *[jtrim(F.get(F.col("f"), pos[name])).alias(name) for name in _TEXTS])
    latest = latest_per_key(texts, "incident_id", newest_first_order(), ["date", *_TEXTS], keep_order_fields=False)
    packed = [*_GUN_FIELDS.values(), *_PERSON_FIELDS.values()]
    latest = compute_once(latest, "_lists", F.struct(*[packed_entries(name).alias(name) for name in packed]))
    people = joined_entries({name: F.col(f"_lists.{field}") for name, field in _PERSON_FIELDS.items()})
    return latest.select(
        "incident_id",
        "date",
        "state",
        "city_or_county",
        to_int32("n_killed").alias("n_killed"),
        to_int32("n_injured").alias("n_injured"),
        joined_entries({name: F.col(f"_lists.{field}") for name, field in _GUN_FIELDS.items()}).alias("guns"),
        F.transform(people, lambda p: p.withField("age", F.when(is_digits_int32(p["age"]), p["age"].try_cast("int")))).alias("participants"),
    )


def load_incident_table(lines: DataFrame, store: str, positions: dict[str, int] | None = None, width: int = WIDTH) -> str:
    """Write the typed table and the rejected lines to the store; returns the key of the load."""
    # The letter keeps Spark from reading the key as a number.
    load = f"l{uuid.uuid4().hex}"
    typed_incidents(lines, positions, width).write.parquet(f"{store}/incidents/load={load}")
    rejected = judged_lines(lines, positions, width).where(F.col("reason").isNotNull())
    rejected.select("path", "offset", "line", "reason").write.parquet(f"{store}/rejected_lines/load={load}")
    finished = lines.sparkSession.range(1).select(F.lit(load).alias("load"), F.current_timestamp().alias("finished_at"))
    finished.write.mode("append").parquet(f"{store}/loads")
    return load


def loaded_tables(spark: SparkSession, store: str) -> tuple[DataFrame, DataFrame]:
    """Incidents and rejected lines of the last finished load."""
    load = spark.read.parquet(f"{store}/loads").agg(F.max_by("load", "finished_at")).first()[0]
    return spark.read.parquet(f"{store}/incidents/load={load}"), spark.read.parquet(f"{store}/rejected_lines/load={load}")


def participant_outcomes_by_state(incidents: DataFrame, outcomes: Sequence[str] = OUTCOMES, genders: Sequence[str] = GENDERS) -> DataFrame:
    """Persons per state, role, gender and outcome, with their mean age.

    A person's outcome is the first of `outcomes` that the status names, so
    their order decides for 'Unharmed, Arrested'.  Persons without a role,
    gender or outcome are left out.
    """
    people = incidents.select("state", F.explode("participants").alias("p")).select(
        "state", F.col("p.role").alias("role"), first_label("p.gender", genders).alias("gender"), first_label("p.status", outcomes).alias("outcome"), F.col("p.age").alias("age")
    )
    known = people.where((F.col("role") != "") & F.col("gender").isNotNull() & F.col("outcome").isNotNull())
    return known.groupBy("state", "role", "gender", "outcome").agg(F.count(F.lit(1)).alias("n_participants"), F.avg("age").alias("avg_age"))


def incident_surges_by_state(incidents: DataFrame, days_before: int = 28) -> DataFrame:
    """Incidents per state and day beside the state's daily mean over the days before.

    Days without incidents count as 0.  Dates too early for a full comparison,
    judged by the first date of all incidents, have no expected number.  The
    window runs over one row per state and day, never over incidents.
    """
    daily = incidents.groupBy("state", "date").agg(F.count(F.lit(1)).alias("n_incidents"))
    first = incidents.agg(F.min("date").alias("_first"))
    before = Window.partitionBy("state").orderBy(F.unix_date("date")).rangeBetween(-days_before, -1)
    mean = F.coalesce(F.sum("n_incidents").over(before), F.lit(0)) / days_before
    expected = F.when(F.date_diff("date", "_first") >= days_before, F.col("_mean"))
    days = daily.withColumn("_mean", mean).crossJoin(F.broadcast(first)).withColumn("expected", expected)
    return days.select("state", "date", "n_incidents", "expected", (F.col("n_incidents") - F.col("expected")).alias("excess"))
