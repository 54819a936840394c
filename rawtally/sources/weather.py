"""Fire-weather readings: month, temperature and wind by field position."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rawtally.functions import parses_decimal, to_decimal, trimmed_fields
from rawtally.operators.once import compute_once
from rawtally.sources.errors import apply_on_error

WEATHER_POSITIONS = {"month": 2, "temp": 8, "wind": 10}


def weather_status(lines: DataFrame, positions: dict[str, int] | None = None) -> DataFrame:
    """Every weather line with `month`, `temp`, `wind` and a `status`.

    Lines are split on every comma after trailing empty fields are dropped.
    The status is the first failing rule: 'short' (too few fields for the
    wind), 'bad_temp', 'bad_wind'; otherwise 'ok'.  NaN parses but is NULL,
    and `temp` and `wind` are NULL unless the status is 'ok'.
    """
    pos = positions or WEATHER_POSITIONS
    width = max(pos.values()) + 1
    f = F.col("f")
    temp_raw, wind_raw = F.get(f, pos["temp"]), F.get(f, pos["wind"])
    status = (
        F.when(F.size(f) < width, F.lit("short"))
        .when(~parses_decimal(temp_raw), F.lit("bad_temp"))
        .when(~parses_decimal(wind_raw), F.lit("bad_wind"))
        .otherwise(F.lit("ok"))
    )
    ok = F.col("status") == "ok"
    return (
        compute_once(lines, "f", trimmed_fields("line"))
        .withColumn("status", status)
        .select(
            "path",
            "offset",
            "line",
            F.get(f, pos["month"]).alias("month"),
            F.when(ok, to_decimal(temp_raw)).alias("temp"),
            F.when(ok, to_decimal(wind_raw)).alias("wind"),
            "status",
        )
    )


def read_weather(
    lines: DataFrame, on_error: str = "fail", positions: dict[str, int] | None = None
) -> DataFrame:
    """Parse weather lines into `path, offset, month, temp, wind, status`.

    on_error='fail' stops the job at the first line that is not 'ok',
    'skip' keeps only 'ok' lines and 'mark' keeps every line with its status.
    """
    parsed = weather_status(lines, positions)
    return apply_on_error(parsed, on_error, "weather line").select(
        "path", "offset", "month", "temp", "wind", "status"
    )


def weather_temperatures(lines: DataFrame, on_error: str = "fail", temp_position: int = 8) -> DataFrame:
    """Temperatures for the global mean: a line needs only enough fields for
    the temperature, and NaN is kept as a NULL reading."""
    f = F.col("f")
    temp_raw = F.get(f, temp_position)
    status = (
        F.when(F.size(f) < temp_position + 1, F.lit("short"))
        .when(~parses_decimal(temp_raw), F.lit("bad_temp"))
        .otherwise(F.lit("ok"))
    )
    parsed = (
        compute_once(lines, "f", trimmed_fields("line"))
        .withColumn("status", status)
        .select("path", "offset", "line", F.when(F.col("status") == "ok", to_decimal(temp_raw)).alias("temp"), "status")
    )
    return apply_on_error(parsed, on_error, "weather line")
