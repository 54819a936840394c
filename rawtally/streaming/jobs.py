"""Streaming versions of the analyses, kept current as landing files arrive.

A landing folder receives Parquet files that hold the lines of delivered source
files, one or several, with the landing columns (`path, offset, line, ingested_at`).
Spark's file stream source picks up new files in arrival (modification
time) order.  A micro-batch takes up to `BATCH_SIZE` bytes of them, or `max_files` files
where a caller sets that, so many small files cost no more micro-batches than a few
large ones.  Each job reuses the batch analysis on the streaming DataFrame, so both
paths apply the same rules.

Progress and aggregation state live in the checkpoint folder, so a stopped
job restarted with the same folder continues where it stopped: every file
is counted once.  `trigger="available"` processes what has landed and
stops; `trigger="interval"` keeps running, starting a micro-batch every interval.

Running tables are written as changes; `read_running_table` gives the table itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rawtally.operators.latest import newest_first_order
from rawtally.plans import incidents, text
from rawtally.plans.history import incident_records
from rawtally.plans.incidents import killed_incidents, valid_date
from rawtally.sources.agencies import agency_reports
from rawtally.sources.incidents import INCIDENT_POSITIONS as P
from rawtally.sources.listings import listing_records
from rawtally.sources.weather import weather_status
from rawtally.streaming.store import keep_table, read_table
from rawtally.functions import jtrim

LANDING_SCHEMA = "path string, offset bigint, line string, ingested_at timestamp_ntz"

#: Bytes that a micro-batch reads at most, unless a single file is larger.
BATCH_SIZE = 128 * 1024**2

#: The key columns of each running table, by the job that keeps it.
TABLE_KEYS = {
    "stream_incident_count_by_state": ["state"],
    "stream_weapon_count_by_state": ["state", "weapon_type"],
    "stream_word_count": ["word"],
    "stream_daily_fatalities_with_lateness": ["state", "date"],
    "stream_weather_month_maxima": ["month"],
    "stream_incident_dedup": ["incident_id"],
    "stream_listing_latest_price": ["listing_id"],
    "stream_overdue_agency_reports": ["incident_id"],
}


def landing_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Landing rows from files as they arrive in `folder` (any depth)."""
    limit = ("maxBytesPerTrigger", BATCH_SIZE) if max_files is None else ("maxFilesPerTrigger", max_files)
    return (
        spark.readStream.schema(LANDING_SCHEMA)
        .option(*limit)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


def _start(writer, checkpoint: str, trigger: str, interval: str = "30 seconds") -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger == "available":
        writer = writer.trigger(availableNow=True)
    elif trigger == "interval":
        writer = writer.trigger(processingTime=interval)
    else:
        raise ValueError("trigger must be 'available' or 'interval'")
    return writer.start()


def _finish(queries: list[StreamingQuery], trigger: str) -> None:
    if trigger == "available":
        for q in queries:
            q.awaitTermination()


def _running_table(result: DataFrame, job: str, output: str, checkpoint: str, trigger: str, keep: str = "last") -> StreamingQuery:
    writer = result.writeStream.outputMode("update").foreachBatch(keep_table(output, TABLE_KEYS[job], keep))
    return _start(writer, checkpoint, trigger)


def read_running_table(spark: SparkSession, job: str, output: str) -> DataFrame:
    """The table that a job keeps in `output`, as of its last finished micro-batch."""
    return read_table(spark, output, TABLE_KEYS[job], "first" if job == "stream_incident_dedup" else "last")


def stream_incident_count_by_state(spark, landing, output, checkpoint, trigger="available", max_files=None):
    """Running incident counts per state."""
    lines = landing_stream(spark, landing, max_files)
    q = _running_table(incidents.incident_count_by_state(lines), "stream_incident_count_by_state", output, checkpoint, trigger)
    _finish([q], trigger)
    return q


def stream_weapon_count_by_state(spark, landing, output, checkpoint, trigger="available", max_files=None):
    lines = landing_stream(spark, landing, max_files)
    q = _running_table(incidents.weapon_count_by_state(lines), "stream_weapon_count_by_state", output, checkpoint, trigger)
    _finish([q], trigger)
    return q


def stream_word_count(spark, landing, output, checkpoint, trigger="available", max_files=None):
    lines = landing_stream(spark, landing, max_files)
    q = _running_table(text.word_count(lines), "stream_word_count", output, checkpoint, trigger)
    _finish([q], trigger)
    return q


def dated_incidents(lines: DataFrame, max_lateness_days: int = 30) -> DataFrame:
    """Fatality-count lines with a valid date and an arrival stamp, with
    their lateness in days and whether they are on time."""
    date = valid_date(jtrim(F.get(F.col("f"), P["date"])))
    return (
        killed_incidents(lines)
        .withColumn("date", date)
        .where(F.col("date").isNotNull() & F.col("ingested_at").isNotNull())
        .withColumn("lateness_days", F.datediff(F.to_date("ingested_at"), F.col("date")).cast("int"))
        .withColumn("on_time", F.col("lateness_days") <= max_lateness_days)
    )


def stream_daily_fatalities_with_lateness(
    spark, landing, output, late_output, checkpoint, trigger="available", max_files=None, max_lateness_days=30
):
    """Daily killed counts per state from on-time lines; lines later than the
    limit go to a side table instead.

    Two queries share the source: a running aggregate of on-time lines and
    an append-only file sink for late lines (exactly once through the sink's
    own commit log).
    """
    lines = dated_incidents(landing_stream(spark, landing, max_files), max_lateness_days)
    daily = (
        lines.where("on_time")
        .groupBy("state", "date")
        .agg(F.sum(F.col("killed").cast("bigint")).alias("n_killed"), F.count(F.lit(1)).alias("n_lines"))
    )
    late = lines.where(~F.col("on_time")).select(
        "path",
        "offset",
        jtrim(F.get(F.col("f"), P["incident_id"])).alias("incident_id"),
        "date",
        "ingested_at",
        "lateness_days",
    )
    q1 = _running_table(daily, "stream_daily_fatalities_with_lateness", output, f"{checkpoint}/daily", trigger)
    q2 = _start(late.writeStream.outputMode("append").format("parquet").option("path", late_output), f"{checkpoint}/late", trigger)
    _finish([q1, q2], trigger)
    return q1, q2


def stream_incident_dedup(spark, landing, output, checkpoint, trigger="available", max_files=None):
    """Pass on only the first arriving record of each incident id.

    State keeps each id's earliest record: by micro-batch, then ingested_at (NULL
    first), path and offset.  An id is passed on in the micro-batch that its
    earliest record belongs to, so later versions and copies change nothing.
    """
    records = incident_records(landing_stream(spark, landing, max_files)).withColumn("_now", F.current_timestamp())
    first = records.groupBy("incident_id").agg(F.min(F.struct("_now", "ingested_at", "path", "offset")).alias("_first"))
    new = first.where(F.col("_first._now") == F.current_timestamp()).select("incident_id", "_first.path", "_first.offset", "_first.ingested_at")
    q = _running_table(new, "stream_incident_dedup", output, checkpoint, trigger, keep="first")
    _finish([q], trigger)
    return q


def stream_weather_month_maxima(spark, landing, output, quarantine, checkpoint, trigger="available", max_files=None):
    """Running month maxima over 'ok' weather lines; other lines go to a
    quarantine table instead of stopping the stream."""
    parsed = weather_status(landing_stream(spark, landing, max_files))
    maxima = (
        parsed.where(F.col("status") == "ok")
        .groupBy("month")
        .agg(F.max("wind").alias("max_wind"), F.max("temp").alias("max_temp"))
    )
    rejects = parsed.where(F.col("status") != "ok").select("path", "offset", "line", F.col("status").alias("reason"))
    q1 = _running_table(maxima, "stream_weather_month_maxima", output, f"{checkpoint}/maxima", trigger)
    q2 = _start(
        rejects.writeStream.outputMode("append").format("parquet").option("path", quarantine),
        f"{checkpoint}/quarantine",
        trigger,
    )
    _finish([q1, q2], trigger)
    return q1, q2


def stream_listing_latest_price(spark, landing, output, checkpoint, trigger="available", max_files=None):
    """Upsert each listing's latest snapshot as snapshot files arrive.

    The state store keeps the newest record per listing; each micro-batch
    writes only the listings it changed.
    """
    records = listing_records(landing_stream(spark, landing, max_files))
    snapshot = F.struct("price_text", "state", "bedrooms", F.col("ingested_at").alias("last_seen"))
    latest = records.groupBy("listing_id").agg(
        F.max_by(snapshot, newest_first_order()).alias("_latest"), F.count(F.lit(1)).alias("n_snapshots")
    )
    q = _running_table(latest.select("listing_id", "_latest.*", "n_snapshots"), "stream_listing_latest_price", output, checkpoint, trigger)
    _finish([q], trigger)
    return q


def stream_overdue_agency_reports(spark, landing, agency_landing, output, checkpoint, trigger="available", max_files=None):
    """Watch for incidents that no agency reports on, while both kinds of files land.

    One state row for each incident holds its first arrival and its first report.
    The row without an id tells how far the agencies' files have got, whether or not
    their lines can be read.  `overdue_incidents` gives the alerts.
    """
    none = F.lit(None)
    agency_lines = landing_stream(spark, agency_landing, max_files)
    events = [
        (incident_records(landing_stream(spark, landing, max_files), []), F.col("incident_id"), "arrived_at"),
        (agency_reports(agency_lines), F.col("incident_id"), "reported_at"),
        (agency_lines, none.cast("long"), "latest_file_at"),
    ]
    times = ("arrived_at", "reported_at", "latest_file_at")
    rows = [
        event.select(key.alias("incident_id"), *[(F.col("ingested_at") if t == name else none.cast("timestamp_ntz")).alias(t) for t in times])
        for event, key, name in events
    ]
    seen = rows[0].unionByName(rows[1]).unionByName(rows[2]).groupBy("incident_id")
    waiting = seen.agg(F.min("arrived_at").alias("arrived_at"), F.min("reported_at").alias("reported_at"), F.max("latest_file_at").alias("latest_file_at"))
    q = _running_table(waiting, "stream_overdue_agency_reports", output, checkpoint, trigger)
    _finish([q], trigger)
    return q


def overdue_incidents(spark: SparkSession, output: str, days: int = 30) -> DataFrame:
    """`incident_id, arrived_at` of incidents without a report within `days` of their first arrival.

    Incidents whose time was not yet over when the last agency file arrived have
    no row.  Reports that came before the incident count.  Files may be read in any
    order: each incident has one row at most, and a timely report that is read late removes it.
    """
    table = read_running_table(spark, "stream_overdue_agency_reports", output)
    latest = table.where("incident_id IS NULL").select(F.col("latest_file_at").alias("_latest"))
    deadline = F.col("arrived_at") + F.make_dt_interval(F.lit(days))
    late = F.col("reported_at").isNull() | (F.col("reported_at") > deadline)
    overdue = table.where(F.col("incident_id").isNotNull() & late)
    return overdue.join(F.broadcast(latest), deadline < F.col("_latest")).select("incident_id", "arrived_at")
