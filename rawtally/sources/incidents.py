"""Incident records: header detection and the two parsing dialects.

The raw dialect splits on every comma, quotes or not, so a quoted comma
shifts every later field; the report jobs read incidents this way.  The csv dialect honours quotes and
drops lines with an odd number of quotes (fragments of a record that a line
break cut apart).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rawtally.functions import csv_fields, has_even_quotes, raw_fields
from rawtally.operators.once import compute_once

# Zero-based positions of the incident fields the analyses read.
INCIDENT_POSITIONS = {
    "incident_id": 0,
    "date": 1,
    "state": 2,
    "city_or_county": 3,
    "address": 4,
    "n_killed": 5,
    "n_injured": 6,
    "gun_stolen": 11,
    "gun_type": 12,
    "participant_age": 19,
    "participant_status": 21,
    "participant_gender": 22,
    "participant_type": 23,
}

# The fields `read_incidents_raw` and `read_incidents_csv` expose.
PARSED_FIELDS = (
    "incident_id",
    "date",
    "state",
    "city_or_county",
    "n_killed",
    "gun_stolen",
    "gun_type",
    "participant_age",
    "participant_gender",
)


def is_incident_header(line: Column | str = "line") -> Column:
    """A header line starts with 'incident_id', optionally after a byte-order mark."""
    line = F.col(line) if isinstance(line, str) else line
    return line.startswith("incident_id") | line.startswith("\ufeffincident_id")


def incident_lines(lines: DataFrame) -> DataFrame:
    """Landing rows without header lines."""
    return lines.where(~is_incident_header("line"))


def in_standard_order(lines: DataFrame, positions: dict[str, int], dialect: str = "raw") -> DataFrame:
    """Lines of files that have their fields elsewhere, rewritten so that every analysis can read them.

    `positions` maps names of INCIDENT_POSITIONS to the files' own places;
    other names keep theirs.  A line ends before the first field that it does not have.
    """
    own = INCIDENT_POSITIONS | positions
    by_place = {place: own[name] for name, place in INCIDENT_POSITIONS.items()}
    quoted = F.lit(dialect == "csv")
    f = F.col("_f")

    def text(place: int) -> Column:
        value = F.get(f, by_place[place])
        wrap = quoted & (value.contains(",") | value.contains('"'))
        return F.when(wrap, F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(value)

    width = max(by_place) + 1
    missing = [F.when(F.get(f, own_place).isNull(), place) for place, own_place in by_place.items()]
    texts = F.array(*[text(i) if i in by_place else F.lit("") for i in range(width)])
    line = F.array_join(F.slice(texts, 1, F.coalesce(F.least(*missing), F.lit(width))), ",")
    fields = F.when(~quoted, raw_fields("line")).when(has_even_quotes("line"), csv_fields("line"))
    return compute_once(lines, "_f", fields).withColumn("line", F.when(f.isNull(), F.col("line")).otherwise(line)).drop("_f")


def with_raw_fields(lines: DataFrame, name: str = "f") -> DataFrame:
    """Non-header lines with the comma-split field array added as `name`."""
    return compute_once(incident_lines(lines), name, raw_fields("line"))


def with_csv_fields(lines: DataFrame, name: str = "f") -> DataFrame:
    """Non-header lines with an even number of quotes and their csv fields."""
    return compute_once(incident_lines(lines).where(has_even_quotes("line")), name, csv_fields("line"))


def _project(df: DataFrame, positions: dict[str, int], fields: tuple[str, ...]) -> DataFrame:
    return df.select(
        "path",
        "offset",
        F.size("f").cast("int").alias("n_fields"),
        *[F.get(F.col("f"), positions[name]).alias(name) for name in fields],
    )


def read_incidents_raw(lines: DataFrame, positions: dict[str, int] | None = None) -> DataFrame:
    """One row per non-header line with the untrimmed fields the analyses read.

    A field is NULL when the line has too few fields to hold it.
    """
    return _project(with_raw_fields(lines), positions or INCIDENT_POSITIONS, PARSED_FIELDS)


def read_incidents_csv(lines: DataFrame, positions: dict[str, int] | None = None) -> DataFrame:
    """As `read_incidents_raw`, with quote-aware csv fields."""
    return _project(with_csv_fields(lines), positions or INCIDENT_POSITIONS, PARSED_FIELDS)


def read_incidents(lines: DataFrame, dialect: str = "raw") -> DataFrame:
    """Parse incident lines with the named dialect, 'raw' or 'csv'."""
    if dialect == "raw":
        return read_incidents_raw(lines)
    if dialect == "csv":
        return read_incidents_csv(lines)
    raise ValueError(f"unknown dialect {dialect!r}; use 'raw' or 'csv'")
