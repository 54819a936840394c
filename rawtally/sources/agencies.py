"""Local agencies' reports on incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rawtally.functions import csv_fields, has_even_quotes, jtrim, to_int64
from rawtally.operators.once import compute_once

AGENCY_POSITIONS = {"report_no": 0, "reported_at": 2, "incident_id": 3, "n_killed": 7}


def agency_reports(lines: DataFrame, positions: dict[str, int] | None = None) -> DataFrame:
    """Reports with an integer incident id: `incident_id, path, offset, ingested_at,
    reported_at, n_killed`.

    Lines follow csv rules.  Headers start with 'report_no', optionally after a
    byte-order mark.  Texts are trimmed, and NULL when absent.
    """
    pos, f, line = positions or AGENCY_POSITIONS, F.col("f"), F.col("line")
    header = line.startswith("report_no") | line.startswith("\ufeffreport_no")
    texts = {name: jtrim(F.get(f, pos[name])) for name in ("incident_id", "reported_at", "n_killed")}
    reports = compute_once(lines.where(~header & has_even_quotes(line)), "f", csv_fields(line))
    reports = reports.select(to_int64(texts["incident_id"]).alias("incident_id"), "path", "offset", "ingested_at", *[texts[name].alias(name) for name in ("reported_at", "n_killed")])
    return reports.where(F.col("incident_id").isNotNull())
