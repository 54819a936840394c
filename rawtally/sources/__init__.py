"""Readers for landing tables and text folders, per-dataset parsers, and
the tab-separated report sink."""

from rawtally.sources.incidents import (
    INCIDENT_POSITIONS,
    incident_lines,
    is_incident_header,
    read_incidents,
    read_incidents_csv,
    read_incidents_raw,
    with_csv_fields,
    with_raw_fields,
)
from rawtally.sources.landing import read_landing_table, read_table, read_text_lines
from rawtally.sources.listings import listing_records, listing_status, read_listings
from rawtally.sources.reports import (
    read_report_files,
    read_symbol_counts,
    read_weapon_counts,
    report_line,
    write_report,
)
from rawtally.sources.sequences import fasta_records, read_sequences, sequence_lines
from rawtally.sources.weather import read_weather, weather_status, weather_temperatures

__all__ = [
    "INCIDENT_POSITIONS",
    "fasta_records",
    "incident_lines",
    "is_incident_header",
    "listing_records",
    "listing_status",
    "read_incidents",
    "read_incidents_csv",
    "read_incidents_raw",
    "read_landing_table",
    "read_listings",
    "read_report_files",
    "read_sequences",
    "read_symbol_counts",
    "read_table",
    "read_text_lines",
    "read_weapon_counts",
    "read_weather",
    "report_line",
    "sequence_lines",
    "weather_status",
    "weather_temperatures",
    "with_csv_fields",
    "with_raw_fields",
    "write_report",
]
