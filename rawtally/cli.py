"""Command-line entry point: run one report job from folders of files.

    python -m rawtally JOB INPUT OUTPUT [--intermediate DIR] [--num-files N]
                       [--mode error|overwrite] [--on-error fail|skip]
                       [--dialect raw|csv] [--input-format text|landing]
                       [--rejects DIR] [--positions NAME=I,...]

INPUT is a folder (or file) of raw text files, or with
`--input-format landing` a Parquet landing table with `path, offset, line`
columns.  OUTPUT receives tab-separated report files, sorted by key within
each file.  An existing OUTPUT is refused unless `--mode overwrite`.

The two-step jobs (top_weapon_by_state, symbol_entropy) write their counts to
a new `run=...` folder in `--intermediate` first, and make the report from
those counts only when that step succeeded.  Spark publishes each folder only
after all its tasks finish, so a re-run after a failure writes the same output.

With `--rejects DIR`, jobs that skip lines or fail on them also write these as
Parquet with `path, offset, line, reason`, each run to a `run=...` folder of its own.

`--positions` says where files have their fields if not in the usual places,
for example `state=9,n_killed=3`; positions start at 0.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rawtally.plans import incidents, listings, quality, sequences, text, weather
from rawtally.session import build_session
from rawtally.sources import read_symbol_counts, read_text_lines, read_weapon_counts, write_report
from rawtally.sources.incidents import INCIDENT_POSITIONS, in_standard_order
from rawtally.sources.listings import LISTING_POSITIONS
from rawtally.sources.reports import has_content, new_run
from rawtally.sources.weather import WEATHER_POSITIONS


@dataclass(frozen=True)
class Job:
    run: Callable[..., DataFrame]
    keys: tuple[str, ...]
    values: tuple[str, ...]
    options: tuple[str, ...] = ()


def _avg_killed(lines: DataFrame) -> DataFrame:
    return incidents.avg_fatalities(lines).select(
        F.lit("avg_killed").alias("label"), F.format_string("%.2f", "avg_killed").alias("value")
    )


def _stolen(lines: DataFrame) -> DataFrame:
    return incidents.stolen_gun_incidents(lines).select(F.lit("stolen").alias("label"), F.col("n_incidents").alias("value"))


def _avg_temp(lines: DataFrame, on_error: str) -> DataFrame:
    return weather.avg_temperature(lines, on_error=on_error).select(
        F.lit("avg_temp").alias("label"), F.col("avg_temp").alias("value")
    )


JOBS: dict[str, Job] = {
    "incident_count_by_state": Job(incidents.incident_count_by_state, ("state",), ("n_incidents",), ("dialect",)),
    "fatalities_by_state": Job(incidents.fatalities_by_state, ("state",), ("n_killed",)),
    "avg_fatalities": Job(_avg_killed, ("label",), ("value",)),
    "stolen_gun_incidents": Job(_stolen, ("label",), ("value",)),
    "avg_fatalities_by_weapon": Job(incidents.avg_fatalities_by_weapon, ("weapon_type",), ("avg_killed",)),
    "participants_by_city_gender": Job(
        incidents.participants_by_city_gender, ("city_or_county", "gender"), ("n_participants",)
    ),
    "avg_age_by_weapon_state": Job(incidents.avg_age_by_weapon_state, ("weapon_type", "state"), ("avg_age",)),
    "weapon_count_by_state": Job(incidents.weapon_count_by_state, ("state", "weapon_type"), ("n",), ("dialect",)),
    "incident_pct_by_gender": Job(incidents.incident_pct_by_gender, ("gender",), ("n_incidents", "pct")),
    "word_count": Job(text.word_count, ("word",), ("n",)),
    "symbol_count": Job(sequences.symbol_count, ("symbol",), ("n",)),
    "avg_temperature": Job(_avg_temp, ("label",), ("value",), ("on_error",)),
    "max_wind_temp_by_month": Job(weather.max_wind_temp_by_month, ("month",), ("max_wind", "max_temp"), ("on_error",)),
    "avg_price_by_state": Job(listings.avg_price_by_state, ("state",), ("avg_price",), ("on_error",)),
}



@dataclass(frozen=True)
class Chain:
    """A job that saves counts first and then makes its report from the saved ones."""

    count: Job
    read_counts: Callable[[SparkSession, str], DataFrame]
    finish: Job


CHAINS = {
    "top_weapon_by_state": Chain(
        JOBS["weapon_count_by_state"], read_weapon_counts, Job(incidents.top_weapon_from_counts, ("state",), ("weapon_type", "n"))
    ),
    "symbol_entropy": Chain(JOBS["symbol_count"], read_symbol_counts, Job(sequences.entropy_terms, ("symbol",), ("entropy",))),
}

# What is not an incident job: readers with positions of their own, and jobs that read whole lines.
LAYOUTS = {"avg_temperature": WEATHER_POSITIONS, "max_wind_temp_by_month": WEATHER_POSITIONS, "avg_price_by_state": LISTING_POSITIONS}
NO_FIELDS = ("word_count", "symbol_count", "symbol_entropy")

REJECTS = {
    "fatalities_by_state": quality.incident_rejects,
    "max_wind_temp_by_month": quality.weather_rejects,
    "avg_price_by_state": quality.listing_rejects,
}


def _read(spark: SparkSession, path: str, input_format: str) -> DataFrame:
    if input_format == "text":
        return read_text_lines(spark, path, with_offsets=False)
    if input_format == "landing":
        df = spark.read.parquet(path)
        if "ingested_at" not in df.columns:
            df = df.withColumn("ingested_at", F.lit(None).cast("timestamp_ntz"))
        return df.select("path", "offset", "line", "ingested_at")
    raise ValueError("input format must be 'text' or 'landing'")


def _positions(text: str) -> dict[str, int]:
    """Field positions from text such as `state=9,price=2`."""
    return {name: int(place) for name, place in (item.split("=") for item in text.split(","))}


def run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.mode == "error" and has_content(spark, args.output):
        raise FileExistsError(f"{args.output} already has content; use --mode overwrite to replace it")
    lines = _read(spark, args.input, args.input_format)
    positions = args.positions
    if positions:
        standard = LAYOUTS.get(args.job, INCIDENT_POSITIONS)
        if args.job in NO_FIELDS or not positions.keys() <= standard.keys():
            raise SystemExit(f"--positions of {args.job} may name {'nothing' if args.job in NO_FIELDS else ', '.join(standard)}")
        positions = standard | positions
        if args.job not in LAYOUTS:
            lines = in_standard_order(lines, positions, args.dialect)
    if args.rejects:
        if args.job not in REJECTS:
            raise SystemExit(f"--rejects works with {', '.join(REJECTS)}")
        rejected = REJECTS[args.job](lines, positions) if args.job in LAYOUTS else REJECTS[args.job](lines)
        rejected.write.parquet(new_run(args.rejects))
    if args.job in CHAINS:
        if not args.intermediate:
            raise SystemExit(f"{args.job} needs --intermediate")
        chain = CHAINS[args.job]
        # Each run counts anew and reads its own counts, whatever else the folder holds.
        counts = new_run(args.intermediate)
        options = {name: getattr(args, name) for name in chain.count.options}
        write_report(chain.count.run(lines, **options), counts, chain.count.keys, chain.count.values, args.num_files)
        result = chain.finish.run(chain.read_counts(spark, counts))
        write_report(result, args.output, chain.finish.keys, chain.finish.values, args.num_files, args.mode)
        return
    job = JOBS[args.job]
    options = {name: getattr(args, name) for name in job.options} | ({"positions": positions} if args.job in LAYOUTS else {})
    write_report(job.run(lines, **options), args.output, job.keys, job.values, args.num_files, args.mode)


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m rawtally", description=__doc__.split("\n\n")[0])
    p.add_argument("job", choices=sorted([*JOBS, *CHAINS]))
    p.add_argument("input")
    p.add_argument("output")
    p.add_argument("--intermediate")
    p.add_argument("--rejects")
    p.add_argument("--positions", type=_positions)
    p.add_argument("--num-files", type=int, default=1)
    p.add_argument("--mode", choices=("error", "overwrite"), default="error")
    p.add_argument("--on-error", choices=("fail", "skip"), default="fail")
    p.add_argument("--dialect", choices=("raw", "csv"), default="raw")
    p.add_argument("--input-format", choices=("text", "landing"), default="text")
    return p


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    spark = build_session(f"rawtally-{args.job}")
    run_job(spark, args)
