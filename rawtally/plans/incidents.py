"""Incident analyses over landed incident lines.

Every function takes landing rows (`path, offset, line, ingested_at`) and
returns a DataFrame.  Each analysis applies its own acceptance rule (minimum
field count, id check, kill-count check, junk filter), so one shared
"clean" step would change their answers.  Unless a function says otherwise it uses the
raw dialect (split on every comma) with header lines skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rawtally.functions import (
    gender_labels,
    is_digits_int32,
    is_int32,
    jtrim,
    packed_values,
    to_int32,
    trimmed_fields,
    unquote,
)
from rawtally.operators.once import compute_once
from rawtally.operators.ranking import top_item_per_group, top_k_per_group, with_group_total
from rawtally.sources.incidents import INCIDENT_POSITIONS as P
from rawtally.sources.incidents import incident_lines, with_csv_fields, with_raw_fields

def field(i: int) -> Column:
    """Field i of the split line held in column `f` (NULL past the end)."""
    return F.get(F.col("f"), i)


def _fields(lines: DataFrame, dialect: str) -> DataFrame:
    if dialect == "raw":
        return with_raw_fields(lines)
    if dialect == "csv":
        return with_csv_fields(lines)
    raise ValueError(f"unknown dialect {dialect!r}; use 'raw' or 'csv'")


# --- acceptance rules ------------------------------------------------------


def counted_incidents(lines: DataFrame, dialect: str = "raw") -> DataFrame:
    """Lines the incident count accepts: 3+ fields and a 32-bit integer id.

    Adds `state` = trim(field 2) and `id` (the integer id).
    """
    return (
        _fields(lines, dialect)
        .where((F.size("f") >= 3) & is_int32(jtrim(field(P["incident_id"]))))
        .withColumn("state", jtrim(field(P["state"])))
        .withColumn("id", to_int32(jtrim(field(P["incident_id"]))))
    )


def killed_incidents(lines: DataFrame) -> DataFrame:
    """Lines the fatality count accepts: 6+ fields, integer id and kill count.

    Adds `state` and `killed` (32-bit integer).
    """
    return (
        with_raw_fields(lines)
        .where(
            (F.size("f") >= 6)
            & is_int32(jtrim(field(P["incident_id"])))
            & is_int32(jtrim(field(P["n_killed"])))
        )
        .withColumn("state", jtrim(field(P["state"])))
        .withColumn("killed", to_int32(jtrim(field(P["n_killed"]))))
    )


def reject_reason() -> Column:
    """First rule of the fatality count that a comma-split line breaks."""
    killed = jtrim(field(P["n_killed"]))
    return (
        F.when(F.size("f") < 6, F.lit("short"))
        .when(~is_int32(jtrim(field(P["incident_id"]))), F.lit("bad_id"))
        .when(killed == "", F.lit("empty_killed"))
        .when(~is_int32(killed), F.lit("bad_killed"))
    )


def weapon_lines(lines: DataFrame, dialect: str = "raw") -> DataFrame:
    """Lines the weapon count keeps, with `state` and trimmed `weapons` array.

    13+ fields; state = unquote(field 2) must be non-empty; the unquoted gun
    list must hold a word character and neither 'Unharmed' nor
    'Subject-Suspect' (such values come from shifted columns).
    """
    guns = unquote(field(P["gun_type"]))
    return (
        _fields(lines, dialect)
        .where(F.size("f") >= 13)
        .withColumn("state", unquote(field(P["state"])))
        .withColumn("_guns", guns)
        .where(
            (F.col("state") != "")
            & F.col("_guns").rlike(r"[A-Za-z0-9_]")
            & ~F.col("_guns").contains("Unharmed")
            & ~F.col("_guns").contains("Subject-Suspect")
        )
        .withColumn("weapons", F.transform(packed_values("_guns"), jtrim))
    )


def age_lines(lines: DataFrame) -> DataFrame:
    """Lines for the age analyses: 20+ fields, every field unquoted.

    Adds `state`, `ages` (valid ages as ints: digits only, at most
    2147483647; a bad age is skipped alone) and `guns` (packed values of the
    unquoted gun list, not trimmed further).
    """
    ages = F.filter(packed_values(unquote(field(P["participant_age"]))), is_digits_int32)
    wide = with_raw_fields(lines).where(F.size("f") >= 20)
    return compute_once(wide, "ages", F.transform(ages, lambda a: a.cast("int"))).select(
        "path",
        "offset",
        unquote(field(P["state"])).alias("state"),
        "ages",
        packed_values(unquote(field(P["gun_type"]))).alias("guns"),
    )


def gender_lines(lines: DataFrame) -> DataFrame:
    """Lines with a recognised gender: 23+ fields and a non-empty label set.

    Adds `state` = trim(field 2) and `genders`, the distinct labels.
    """
    with_set = compute_once(
        with_raw_fields(lines).where(F.size("f") >= 23),
        "genders",
        F.array_distinct(gender_labels(jtrim(field(P["participant_gender"])))),
    )
    return (
        with_set.where(F.size("genders") > 0)
        .withColumn("state", jtrim(field(P["state"])))
    )


def participant_lines(lines: DataFrame) -> DataFrame:
    """Lines for the participant counts, split with trailing empty fields dropped.

    23+ fields, raw fields 3 and 22 non-empty before trimming.  Adds
    `state`, `city_or_county` and `labels` (one label per participant).
    """
    t = F.col("t")
    return (
        compute_once(incident_lines(lines), "t", trimmed_fields("line"))
        .where((F.size(t) >= 23) & (F.get(t, 3) != "") & (F.get(t, 22) != ""))
        .select(
            jtrim(F.get(t, P["state"])).alias("state"),
            jtrim(F.get(t, P["city_or_county"])).alias("city_or_county"),
            gender_labels(jtrim(F.get(t, P["participant_gender"]))).alias("labels"),
        )
    )


# --- per-state and per-weapon analyses ----------------------------------------


def incident_count_by_state(lines: DataFrame, dialect: str = "raw") -> DataFrame:
    """Accepted lines per state; repeated lines and ids count again."""
    return (
        counted_incidents(lines, dialect)
        .groupBy("state")
        .agg(F.count(F.lit(1)).alias("n_incidents"))
    )


def fatalities_by_state(lines: DataFrame) -> DataFrame:
    """Sum of killed persons per state as a 64-bit integer; zero sums stay."""
    return killed_incidents(lines).groupBy("state").agg(F.sum(F.col("killed").cast("bigint")).alias("n_killed"))


def avg_fatalities(lines: DataFrame) -> DataFrame:
    """One global mean of killed persons per accepted line; no row if none."""
    return (
        killed_incidents(lines)
        .agg(F.sum(F.col("killed").cast("bigint")).alias("s"), F.count(F.lit(1)).alias("c"))
        .where(F.col("c") > 0)
        .select((F.col("s") / F.col("c")).alias("avg_killed"))
    )


def stolen_lines(lines: DataFrame) -> DataFrame:
    """Lines with 12+ fields whose trimmed stolen-gun list mentions 'Stolen'."""
    return with_raw_fields(lines).where(
        (F.size("f") >= 12) & jtrim(field(P["gun_stolen"])).contains("Stolen")
    )


def stolen_gun_incidents(lines: DataFrame) -> DataFrame:
    """Number of lines (not guns) that mention a stolen gun; no row if zero."""
    return (
        stolen_lines(lines)
        .agg(F.count(F.lit(1)).alias("n_incidents"))
        .where(F.col("n_incidents") > 0)
    )


def avg_fatalities_by_weapon(lines: DataFrame) -> DataFrame:
    """Mean killed persons per weapon-type mention; no junk filter."""
    return (
        with_raw_fields(lines)
        .where((F.size("f") >= 13) & is_int32(jtrim(field(P["n_killed"]))))
        .select(
            to_int32(jtrim(field(P["n_killed"]))).alias("killed"),
            F.explode(packed_values(jtrim(field(P["gun_type"])))).alias("weapon_type"),
        )
        .groupBy(jtrim("weapon_type").alias("weapon_type"))
        .agg(F.avg("killed").alias("avg_killed"))
    )


def participants_by_city_gender(lines: DataFrame) -> DataFrame:
    """Participants (not incidents) per city name and gender; states merge."""
    return (
        participant_lines(lines)
        .select("city_or_county", F.explode("labels").alias("gender"))
        .groupBy("city_or_county", "gender")
        .agg(F.count(F.lit(1)).alias("n_participants"))
    )


def participants_by_state_city_gender(lines: DataFrame) -> DataFrame:
    """Participants per state, city and gender, so same-named cities stay apart."""
    return (
        participant_lines(lines)
        .select("state", "city_or_county", F.explode("labels").alias("gender"))
        .groupBy("state", "city_or_county", "gender")
        .agg(F.count(F.lit(1)).alias("n_participants"))
    )


def avg_age_by_weapon_state(lines: DataFrame) -> DataFrame:
    """Mean age over every (age, gun) pair of a line, per weapon and state.

    Each line contributes its age sum and count once per gun, which equals
    the mean over the ages x guns cross product without building it.
    """
    return (
        age_lines(lines)
        .where(F.size("ages") > 0)
        .select(
            "state",
            F.aggregate("ages", F.lit(0).cast("bigint"), lambda acc, a: acc + a).alias("age_sum"),
            F.size("ages").cast("bigint").alias("age_n"),
            F.explode("guns").alias("weapon_type"),
        )
        .groupBy("weapon_type", "state")
        .agg((F.sum("age_sum") / F.sum("age_n")).alias("avg_age"))
    )


def weapon_count_by_state(lines: DataFrame, dialect: str = "raw") -> DataFrame:
    """Weapon-type mentions per state after junk lines are removed."""
    return (
        weapon_lines(lines, dialect)
        .select("state", F.explode("weapons").alias("weapon_type"))
        .groupBy("state", "weapon_type")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def top_weapon_from_counts(counts: DataFrame) -> DataFrame:
    """Most-mentioned type other than 'Unknown' per state, ties by name.

    A state whose only type is 'Unknown' gives ('Unknown', 0).
    """
    return top_item_per_group(counts, ["state"], "weapon_type", "n", last_resort="Unknown")


def top_weapon_by_state(lines: DataFrame) -> DataFrame:
    return top_weapon_from_counts(weapon_count_by_state(lines))


def incident_pct_by_gender(lines: DataFrame) -> DataFrame:
    """Of the lines with a recognised gender, the percentage involving each.

    Mixed lines count for both genders, so percentages may sum past 100.
    One aggregation counts each gender and, under a NULL gender, the
    qualifying lines; the few result rows then get the total by a window.
    """
    counts = (
        gender_lines(lines)
        .select(F.explode(F.concat("genders", F.array(F.lit(None).cast("string")))).alias("gender"))
        .groupBy("gender")
        .agg(F.count(F.lit(1)).alias("n_incidents"))
    )
    # The window spans the handful of aggregated rows, never the input.
    total = F.max(F.when(F.col("gender").isNull(), F.col("n_incidents"))).over(Window.partitionBy())
    return (
        counts.withColumn("_total", total)
        .where(F.col("gender").isNotNull())
        .select("gender", "n_incidents", (100.0 * F.col("n_incidents") / F.col("_total")).alias("pct"))
    )


# --- further incident analyses ------------------------------------------------


def gender_share_by_state(lines: DataFrame) -> DataFrame:
    """The gender percentages computed within each state."""
    counts = (
        gender_lines(lines)
        .select("state", F.explode(F.concat("genders", F.array(F.lit(None).cast("string")))).alias("gender"))
        .groupBy("state", "gender")
        .agg(F.count(F.lit(1)).alias("n_incidents"))
    )
    total = F.max(F.when(F.col("gender").isNull(), F.col("n_incidents"))).over(Window.partitionBy("state"))
    return (
        counts.withColumn("_total", total)
        .where(F.col("gender").isNotNull())
        .select("state", "gender", "n_incidents", (100.0 * F.col("n_incidents") / F.col("_total")).alias("pct"))
    )


def incident_count_by_state_dedup(lines: DataFrame) -> DataFrame:
    """Distinct integer ids per state ('+5', '05' and '5' are one id).

    Ids are first made unique per state by a grouped aggregation (partial
    aggregation removes re-sent copies before the shuffle), then counted.
    """
    return (
        counted_incidents(lines)
        .groupBy("state", "id")
        .agg(F.lit(1).alias("_one"))
        .groupBy("state")
        .agg(F.count(F.lit(1)).alias("n_incidents"))
    )


def weapon_share_by_state(lines: DataFrame) -> DataFrame:
    """Each weapon type's share of its state's weapon mentions."""
    counts = weapon_count_by_state(lines)
    return with_group_total(counts, ["state"], "n", "_total").select(
        "state", "weapon_type", "n", (F.col("n") / F.col("_total")).alias("share")
    )


def age_histogram_by_state(lines: DataFrame) -> DataFrame:
    """Valid participant ages per state in ten-year bands (100+ in band 100)."""
    band = F.least(F.floor(F.col("age") / 10) * 10, F.lit(100)).cast("int")
    return (
        age_lines(lines)
        .select("state", F.explode("ages").alias("age"))
        .groupBy("state", band.alias("band"))
        .agg(F.count(F.lit(1)).alias("n_ages"))
    )


def age_weapon_pairs(lines: DataFrame) -> DataFrame:
    """Every (age, gun) pair of every line: `state, weapon_type, age`."""
    return (
        age_lines(lines)
        .select("state", "ages", F.explode("guns").alias("weapon_type"))
        .select("state", "weapon_type", F.explode("ages").alias("age"))
    )


def age_stats_by_weapon(lines: DataFrame) -> DataFrame:
    """Count, range, mean and sample standard deviation of age per weapon."""
    return age_weapon_pairs(lines).groupBy("weapon_type").agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.min("age").cast("bigint").alias("min_age"),
        F.max("age").cast("bigint").alias("max_age"),
        F.avg("age").alias("avg_age"),
        F.stddev_samp("age").alias("stddev_age"),
    )


def killed_histogram(lines: DataFrame) -> DataFrame:
    """Accepted lines per reported number of killed persons."""
    return killed_incidents(lines).groupBy(F.col("killed").alias("n_killed")).agg(
        F.count(F.lit(1)).alias("n_lines")
    )


def weapon_pair_counts(lines: DataFrame) -> DataFrame:
    """Lines mentioning each unordered pair of different weapon types.

    Pairs are formed within one line's small set of distinct types, which is
    sorted so that each pair appears once with weapon_a < weapon_b.
    """
    pairs = F.expr(
        "flatten(transform(_set, (a, i) -> "
        "transform(slice(_set, i + 2, greatest(size(_set) - i - 1, 0)), "
        "b -> named_struct('weapon_a', a, 'weapon_b', b))))"
    )
    return (
        compute_once(weapon_lines(lines).select("weapons"), "_set", F.array_sort(F.array_distinct("weapons")))
        .where(F.size("_set") >= 2)
        .select(F.explode(pairs).alias("p"))
        .groupBy(F.col("p.weapon_a").alias("weapon_a"), F.col("p.weapon_b").alias("weapon_b"))
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )


def top_cities_by_state(lines: DataFrame, k: int = 5) -> DataFrame:
    """The k cities with the most accepted lines in each state."""
    counts = (
        with_raw_fields(lines)
        .where((F.size("f") >= 4) & is_int32(jtrim(field(P["incident_id"]))))
        .select(
            jtrim(field(P["state"])).alias("state"),
            jtrim(field(P["city_or_county"])).alias("city_or_county"),
        )
        .where((F.col("state") != "") & (F.col("city_or_county") != ""))
        .groupBy("state", "city_or_county")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    ranked = top_k_per_group(counts, ["state"], [F.col("n").desc(), F.col("city_or_county")], k)
    return ranked.select("state", F.col("rank").cast("int").alias("rank"), "city_or_county", "n")


def valid_date(text: Column) -> Column:
    """The date of a YYYY-MM-DD text, or NULL when it is not a calendar date."""
    return F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(text, "yyyy-MM-dd"))


def monthly_incidents_by_state(lines: DataFrame) -> DataFrame:
    """Accepted lines per state and month (YYYY-MM) of the incident date."""
    date_text = jtrim(field(P["date"]))
    return (
        counted_incidents(lines)
        .where(valid_date(date_text).isNotNull())
        .groupBy("state", F.substring(date_text, 1, 7).alias("month"))
        .agg(F.count(F.lit(1)).alias("n_incidents"))
    )


def stolen_guns_by_weapon(lines: DataFrame) -> DataFrame:
    """Guns by weapon type and stolen status, pairing list entries by index.

    Entries with exactly two '::' parts and a non-empty trimmed value are
    paired within their line by equal trimmed index text; this is a join
    inside each row, so nothing is shuffled until the final count.
    """

    def entries(c: Column) -> Column:
        parts = F.transform(F.split(c, r"\|\|", -1), lambda e: F.split(e, "::", -1))
        kept = F.filter(parts, lambda p: (F.size(p) == 2) & (jtrim(F.get(p, 1)) != ""))
        return F.transform(kept, lambda p: F.struct(jtrim(F.get(p, 0)).alias("i"), jtrim(F.get(p, 1)).alias("v")))

    guns = (
        with_raw_fields(lines)
        .where(F.size("f") >= 13)
        .select(
            entries(unquote(field(P["gun_stolen"]))).alias("st"),
            entries(unquote(field(P["gun_type"]))).alias("ty"),
        )
    )
    paired = F.flatten(
        F.transform(
            "ty",
            lambda t: F.transform(
                F.filter("st", lambda s: s["i"] == t["i"]),
                lambda s: F.struct(t["v"].alias("weapon_type"), s["v"].alias("status")),
            ),
        )
    )
    return (
        guns.select(F.explode(paired).alias("g"))
        .groupBy(F.col("g.weapon_type").alias("weapon_type"), F.col("g.status").alias("status"))
        .agg(F.count(F.lit(1)).alias("n_guns"))
    )


def state_incident_summary(lines: DataFrame) -> DataFrame:
    """Per state: incident count, fatalities, stolen-gun lines and top weapon.

    The first three parts share one scan and one aggregation keyed by
    trim(field 2); a state absent from a part gets NULL there.  The top
    weapon, keyed by the unquoted state, is joined on its small result.
    """
    ff = with_raw_fields(lines)
    state = jtrim(field(P["state"]))
    id_ok = is_int32(jtrim(field(P["incident_id"])))
    killed_ok = (F.size("f") >= 6) & id_ok & is_int32(jtrim(field(P["n_killed"])))
    counted = (F.size("f") >= 3) & id_ok
    stolen = (F.size("f") >= 12) & jtrim(field(P["gun_stolen"])).contains("Stolen")
    parts = (
        ff.where(counted | stolen)
        .groupBy(state.alias("state"))
        .agg(
            F.count_if(counted).alias("_n_inc"),
            F.count_if(killed_ok).alias("_n_kill_lines"),
            F.sum(F.when(killed_ok, to_int32(jtrim(field(P["n_killed"])))).cast("bigint")).alias("_killed"),
            F.count_if(stolen).alias("_n_stolen"),
        )
        .select(
            "state",
            F.when(F.col("_n_inc") > 0, F.col("_n_inc")).alias("n_incidents"),
            F.when(F.col("_n_kill_lines") > 0, F.col("_killed")).alias("n_killed"),
            F.when(F.col("_n_stolen") > 0, F.col("_n_stolen")).alias("n_stolen"),
        )
    )
    top = top_weapon_by_state(lines).select(
        "state", F.col("weapon_type").alias("top_weapon"), F.col("n").alias("top_weapon_n")
    )
    return parts.join(top, "state", "full_outer").select(
        "state", "n_incidents", "n_killed", "n_stolen", "top_weapon", "top_weapon_n"
    )
