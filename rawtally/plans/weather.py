"""Fire-weather summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rawtally.sources.weather import WEATHER_POSITIONS, read_weather, weather_temperatures


def avg_temperature(lines: DataFrame, on_error: str = "fail", positions: dict[str, int] | None = None) -> DataFrame:
    """Global mean temperature; NaN readings are missing; no row when none."""
    temps = weather_temperatures(lines, on_error, (positions or WEATHER_POSITIONS)["temp"]).where(F.col("status") == "ok")
    return (
        temps.agg(F.avg("temp").alias("avg_temp"), F.count("temp").alias("_n"))
        .where(F.col("_n") > 0)
        .select("avg_temp")
    )


def max_wind_temp_by_month(lines: DataFrame, on_error: str = "fail", positions: dict[str, int] | None = None) -> DataFrame:
    """Independent wind and temperature maxima per month label as written."""
    return read_weather(lines, on_error, positions).where(F.col("status") == "ok").groupBy("month").agg(
        F.max("wind").alias("max_wind"), F.max("temp").alias("max_temp")
    )


def monthly_weather_means(lines: DataFrame, on_error: str = "skip") -> DataFrame:
    return read_weather(lines, on_error=on_error).where(F.col("status") == "ok").groupBy("month").agg(
        F.count(F.lit(1)).alias("n_lines"), F.avg("temp").alias("avg_temp"), F.avg("wind").alias("avg_wind")
    )


def approx_temperature_quantiles_by_month(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """10th, 50th and 90th temperature percentiles per month from a mergeable
    quantile summary (each returned value is an observed temperature)."""
    q = F.percentile_approx("temp", [0.1, 0.5, 0.9], accuracy)
    return (
        read_weather(lines, on_error="skip")
        .where(F.col("temp").isNotNull())
        .groupBy("month")
        .agg(q.alias("q"))
        .select("month", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))
    )
