"""Listing price summaries and snapshot history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rawtally.functions import casefold, to_decimal
from rawtally.operators.latest import latest_per_key, newest_first_order
from rawtally.sources.listings import clean_price, listing_records, read_listings


def avg_price_by_state(lines: DataFrame, on_error: str = "fail", positions: dict[str, int] | None = None) -> DataFrame:
    """True mean price per state field as written.

    Spark's mean keeps sum and count separately in every partial result,
    so the answer does not depend on how the work is split.
    """
    return read_listings(lines, on_error, positions).where(F.col("status") == "ok").groupBy("state").agg(
        F.avg("price").alias("avg_price")
    )


def price_median_by_state(lines: DataFrame, on_error: str = "skip") -> DataFrame:
    """Exact median price per state (mean of the two middle prices when even).

    Lines are first counted per (state, price), so each state's exact
    percentile works on distinct prices with weights rather than raw lines.
    """
    weighted = (
        read_listings(lines, on_error=on_error)
        .where(F.col("status") == "ok")
        .groupBy("state", "price")
        .agg(F.count(F.lit(1)).alias("w"))
    )
    return weighted.groupBy("state").agg(
        F.sum("w").alias("n"), F.expr("percentile(price, 0.5, w)").alias("median_price")
    )


def approx_price_quantiles_by_state(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    return (
        read_listings(lines, on_error="skip")
        .groupBy("state")
        .agg(q.alias("q"))
        .select("state", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"))
    )


def listings_current(lines: DataFrame, with_details: bool = False) -> DataFrame:
    """The latest snapshot line of each listing and its number of snapshots.

    The latest line has the latest ingested_at (NULL counts as oldest), then
    the larger path, then the larger offset.
    """
    fields = ["price_text", "state", "bedrooms"] + (["bathrooms", "area_sqft"] if with_details else [])
    latest = latest_per_key(
        listing_records(lines), "listing_id", newest_first_order(), fields + ["ingested_at"], count_as="n_snapshots"
    )
    return latest.select(
        "listing_id", *fields, F.col("ingested_at").alias("last_seen"), "n_snapshots"
    )


def listing_price_changes(lines: DataFrame) -> DataFrame:
    """Each change of a listing's price between consecutive snapshots.

    A listing's snapshot history is short, so a window per listing holds a
    handful of rows.
    """
    records = (
        listing_records(lines)
        .where(F.col("ingested_at").isNotNull())
        .withColumn("price", clean_price(F.col("price_text")))
        .where(F.col("price").isNotNull())
    )
    w = Window.partitionBy("listing_id").orderBy("ingested_at", "path", "offset")
    return (
        records.withColumn("old_price", F.lag("price").over(w))
        .where(F.col("old_price").isNotNull() & (F.col("old_price") != F.col("price")))
        .select("listing_id", F.col("ingested_at").alias("changed_at"), "old_price", F.col("price").alias("new_price"))
    )


def price_stats_by_state_bedrooms(lines: DataFrame) -> DataFrame:
    """Current price statistics per state and bedroom count, one per listing."""
    current = listings_current(lines).withColumn("price", clean_price(F.col("price_text")))
    return (
        current.where(F.col("price").isNotNull())
        .groupBy("state", "bedrooms")
        .agg(
            F.count(F.lit(1)).alias("n_listings"),
            F.avg("price").alias("avg_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
    )


def comparable_listing_prices(lines: DataFrame, most_apart: int = 50) -> DataFrame:
    """Each listing's current price beside the mean price of similar apartments.

    Two listings are comparable if they have the same state and bedrooms and
    areas at most `most_apart` square feet apart.

    Listings are first counted per exact area.  Areas are cut into cells as
    wide as the limit, and each area is judged within its own cell and the two
    beside it: those up to the limit above it, plus those up to the limit
    below it, minus all of them, are the ones within reach on both sides.  So
    no two listings are ever paired, and no task gets a whole state.
    """
    price = clean_price(F.col("price_text"))
    current = listings_current(lines, with_details=True).select(
        "listing_id", price.alias("price"), casefold("state").alias("_state"), "bedrooms", to_decimal("area_sqft").alias("_area")
    )
    current = current.where(F.col("price").isNotNull() & F.col("_area").isNotNull() & (F.col("_state") != "") & (F.col("bedrooms") != ""))
    kind = ["_state", "bedrooms", "_area"]
    areas = current.groupBy(*kind).agg(F.count(F.lit(1)).alias("_n"), F.sum("price").alias("_total"))
    cell = F.floor(F.col("_area") / most_apart)
    near = areas.select("*", cell.alias("_own"), F.explode(F.array(cell - 1, cell, cell + 1)).alias("_cell"))
    around = Window.partitionBy("_state", "bedrooms", "_cell")

    def within_reach(value: str) -> Column:
        up, down = (around.orderBy(order).rangeBetween(Window.unboundedPreceding, most_apart) for order in (F.col("_area").asc(), F.col("_area").desc()))
        return F.sum(value).over(up) + F.sum(value).over(down) - F.sum(value).over(around)

    reach = near.select(*kind, "_own", "_cell", within_reach("_n").alias("_n"), within_reach("_total").alias("_total")).where(F.col("_own") == F.col("_cell"))
    others = F.col("_n") - 1
    return current.join(reach, kind).select(
        "listing_id", "price", others.alias("n_comparables"), F.when(others > 0, (F.col("_total") - F.col("price")) / others).alias("comparable_price")
    )
