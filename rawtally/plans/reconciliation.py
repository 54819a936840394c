"""Incident records against the reports of local agencies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rawtally.functions import to_int32
from rawtally.operators.latest import latest_per_key, newest_first_order
from rawtally.plans.history import incident_records
from rawtally.sources.agencies import agency_reports


def fatality_reconciliation(
    incident_lines: DataFrame,
    agency_lines: DataFrame,
    incident_positions: dict[str, int] | None = None,
    agency_positions: dict[str, int] | None = None,
) -> DataFrame:
    """Killed counts of the current incident records beside those of the agencies' latest reports.

    One row per incident found on either side, with a status: 'no_report',
    'no_incident', 'unreadable' (a count is no 32-bit integer), 'equal' or
    'different'.  The latest report counts even if an older one is readable.
    """
    ours = latest_per_key(incident_records(incident_lines, ["n_killed"], incident_positions), "incident_id", newest_first_order(), ["n_killed"])
    theirs = latest_per_key(agency_reports(agency_lines, agency_positions), "incident_id", newest_first_order("reported_at"), ["n_killed"])
    sides = [
        side.select("incident_id", to_int32("n_killed").alias(f"{name}_killed"), F.lit(True).alias(f"_{name}"))
        for name, side in (("incident", ours), ("agency", theirs))
    ]
    incident, agency = F.col("incident_killed"), F.col("agency_killed")
    status = (
        F.when(F.col("_agency").isNull(), "no_report")
        .when(F.col("_incident").isNull(), "no_incident")
        .when(incident.isNull() | agency.isNull(), "unreadable")
        .when(incident == agency, "equal")
        .otherwise("different")
    )
    return sides[0].join(sides[1], "incident_id", "full").select("incident_id", "incident_killed", "agency_killed", status.alias("status"))
