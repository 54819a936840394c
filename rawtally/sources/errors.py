"""Handling of lines that a reader cannot use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ON_ERROR_MODES = ("fail", "skip", "mark")


def apply_on_error(parsed: DataFrame, on_error: str, what: str, skip_silently: tuple[str, ...] = ()) -> DataFrame:
    """Apply an on_error policy to rows carrying `status`, `path` and `offset`.

    * 'fail': the job raises at the first row whose status is neither 'ok'
      nor one of `skip_silently`; those silently skipped rows are dropped.
    * 'skip': only 'ok' rows remain.
    * 'mark': every row remains, with its status.

    The check is a filter, so it runs as part of the scan and stays in every
    plan, whichever columns are read later.
    """
    if on_error not in ON_ERROR_MODES:
        raise ValueError(f"on_error must be one of {ON_ERROR_MODES}, not {on_error!r}")
    if on_error == "mark":
        return parsed
    if on_error == "skip":
        return parsed.where(F.col("status") == "ok")
    kept = parsed.where(~F.col("status").isin(*skip_silently)) if skip_silently else parsed
    bad = (
        F.raise_error(
            F.concat(
                F.lit(f"bad {what} ("),
                F.col("status"),
                F.lit(") at "),
                F.col("path"),
                F.lit(":"),
                F.coalesce(F.col("offset").cast("string"), F.lit("?")),
            )
        )
    ).cast("boolean")
    return kept.where(F.when(F.col("status") == "ok", F.lit(True)).otherwise(bad))
