"""Apartment listing snapshots.

`read_listings` reads price and state the way the price job does (raw comma
split).  `listing_records` parses lines with csv rules and identifies each
listing by its integer id, for the snapshot history analyses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rawtally.functions import (
    csv_fields,
    has_even_quotes,
    jtrim,
    parses_decimal,
    to_decimal,
    to_int64,
    trimmed_fields,
)
from rawtally.operators.once import compute_once
from rawtally.sources.errors import apply_on_error

LISTING_POSITIONS = {
    "listing_id": 0,
    "price": 2,
    "bedrooms": 4,
    "bathrooms": 5,
    "area_sqft": 6,
    "state": 9,
}


def listing_status(lines: DataFrame, positions: dict[str, int] | None = None) -> DataFrame:
    """Every listing line with `listing_id`, `state`, `price` and `status`.

    Trailing commas are removed, then the line is split on every comma.
    The status is 'short' when a field is missing, 'bad_price' when the price
    is not a decimal number, otherwise 'ok'.
    """
    pos = positions or LISTING_POSITIONS
    f = F.col("f")
    width = max(pos[name] for name in ("listing_id", "price", "state")) + 1
    price_raw = F.get(f, pos["price"])
    status = (
        F.when(F.size(f) < width, F.lit("short"))
        .when(~parses_decimal(price_raw, allow_nan=False), F.lit("bad_price"))
        .otherwise(F.lit("ok"))
    )
    return (
        compute_once(lines, "f", trimmed_fields("line"))
        .withColumn("status", status)
        .select(
            "path",
            "offset",
            "line",
            F.get(f, pos["listing_id"]).alias("listing_id"),
            F.when(F.col("status") != "short", F.get(f, pos["state"])).alias("state"),
            F.when(F.col("status") == "ok", to_decimal(price_raw)).alias("price"),
            "status",
        )
    )


def read_listings(lines: DataFrame, on_error: str = "fail", positions: dict[str, int] | None = None) -> DataFrame:
    """Parse listing lines into `path, offset, listing_id, state, price, status`.

    Short lines are skipped silently under 'fail'; a bad price stops the job.
    'skip' keeps 'ok' lines and 'mark' keeps every line with its status.
    `positions` says where files have their fields.
    """
    parsed = listing_status(lines, positions)
    return apply_on_error(parsed, on_error, "listing price", skip_silently=("short",)).select(
        "path", "offset", "listing_id", "state", "price", "status"
    )


def clean_price(text):
    """A price text with '$' and ',' removed and white space trimmed, as a double."""
    return to_decimal(jtrim(F.replace(F.replace(text, F.lit("$"), F.lit("")), F.lit(","), F.lit(""))))


def listing_records(lines: DataFrame, positions: dict[str, int] | None = None) -> DataFrame:
    """Listing lines parsed with csv rules, one row per line with an integer id.

    Fields are trimmed; a field past the end of the line is NULL.
    """
    pos = positions or LISTING_POSITIONS
    f = F.col("f")

    def field(name: str):
        return jtrim(F.get(f, pos[name]))

    return (
        compute_once(lines.where(has_even_quotes("line")), "f", csv_fields("line"))
        .withColumn("listing_id", to_int64(field("listing_id")))
        .where(F.col("listing_id").isNotNull())
        .select(
            "listing_id",
            "path",
            "offset",
            "ingested_at",
            field("price").alias("price_text"),
            field("state").alias("state"),
            field("bedrooms").alias("bedrooms"),
            field("bathrooms").alias("bathrooms"),
            field("area_sqft").alias("area_sqft"),
        )
    )
