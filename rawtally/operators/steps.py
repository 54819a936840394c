"""Reusable cleaning, unnesting and summary steps for any DataFrame.

The analyses in `rawtally.plans` are built from the same column
expressions; these functions expose the common steps for new jobs, each as
a `DataFrame -> DataFrame` function to chain with `DataFrame.transform`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rawtally.functions import GENDERS, code_points, is_int32, jtrim, list_labels, packed_values
from rawtally.operators.ranking import with_group_total

# Substrings that mark a weapon list shifted in from another column.
JUNK_MARKERS = ("Unharmed", "Subject-Suspect")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_prefixed(df: DataFrame, col: str, *prefixes: str) -> DataFrame:
    """Drop rows whose text starts with any prefix (header lines)."""
    keep = F.lit(True)
    for p in prefixes:
        keep = keep & ~F.coalesce(_col(col).startswith(p), F.lit(False))
    return df.where(keep)


def require_width(df: DataFrame, fields: str, n: int) -> DataFrame:
    """Keep rows whose field array has at least `n` entries."""
    return df.where(F.size(fields) >= n)


def require_int(df: DataFrame, col: Column | str) -> DataFrame:
    """Keep rows whose trimmed text is a signed 32-bit integer."""
    return df.where(is_int32(jtrim(_col(col))))


def require_non_empty(df: DataFrame, *cols: Column | str) -> DataFrame:
    """Drop rows where any of the columns is NULL or ''."""
    keep = F.lit(True)
    for c in cols:
        keep = keep & F.coalesce(_col(c) != "", F.lit(False))
    return df.where(keep)


def drop_junk(df: DataFrame, col: Column | str, deny: Sequence[str] = JUNK_MARKERS) -> DataFrame:
    """Drop the whole row when the text has no word character or contains
    any denied substring."""
    c = _col(col)
    keep = c.rlike(r"[A-Za-z0-9_]")
    for d in deny:
        keep = keep & ~c.contains(d)
    return df.where(F.coalesce(keep, F.lit(False)))


def where_any_entry(df: DataFrame, col: Column | str, text: str) -> DataFrame:
    """Keep a row once when any '||' entry of the list contains `text`."""
    entries = F.split(_col(col), r"\|\|", -1)
    return df.where(F.coalesce(F.exists(entries, lambda e: e.contains(text)), F.lit(False)))


def explode_packed(df: DataFrame, col: Column | str, alias: str) -> DataFrame:
    """One row per well-formed `index::value` entry; repeats stay."""
    return df.withColumn(alias, F.explode(packed_values(_col(col))))


def explode_labels(df: DataFrame, col: Column | str, alias: str, labels: Sequence[str] = GENDERS) -> DataFrame:
    """One row per '||' piece that contains a label; a piece with several gets the first of `labels`."""
    return df.withColumn(alias, F.explode(list_labels(_col(col), labels)))


def explode_tokens(df: DataFrame, col: Column | str, alias: str, pattern: str = r"[A-Za-z-]+") -> DataFrame:
    """One row per regex match in the upper-cased text."""
    return df.withColumn(alias, F.explode(F.regexp_extract_all(F.upper(_col(col)), F.lit(pattern), 0)))


def explode_symbols(df: DataFrame, col: Column | str, alias: str) -> DataFrame:
    """One row per code point; an empty text gives one empty symbol."""
    return df.withColumn(alias, F.explode(code_points(_col(col))))


def explode_pairs(df: DataFrame, left: Column | str, right: Column | str, left_alias: str, right_alias: str) -> DataFrame:
    """The cross product of two arrays of the same row, one row per pair.

    A row with an empty array on either side yields nothing.  Both arrays
    belong to one row, so the product is bounded by that row's size.
    """
    return df.withColumn(left_alias, F.explode(_col(left))).withColumn(right_alias, F.explode(_col(right)))


def with_share(counts: DataFrame, n: str, keys: Sequence[str] = (), out: str = "share") -> DataFrame:
    """Divide `n` by its total over each group of `keys` (all rows when none).

    Meant for aggregated rows: with keys the total comes from a window over
    each group's aggregated rows; without keys a one-row total is
    broadcast.
    """
    if keys:
        return with_group_total(counts, list(keys), n, "_total").withColumn(
            out, F.col(n) / F.col("_total")
        ).drop("_total")
    total = counts.agg(F.sum(n).alias("_total"))
    return counts.crossJoin(F.broadcast(total)).withColumn(out, F.col(n) / F.col("_total")).drop("_total")


def with_total_row(counts: DataFrame, key: str, n: str, label: str = "Total") -> DataFrame:
    """Aggregated counts plus one row labelled `label` holding their sum."""
    rolled = counts.rollup(key).agg(F.sum(n).alias("_n"), F.grouping(key).alias("_g"))
    return rolled.select(
        F.when(F.col("_g") == 1, F.lit(label)).otherwise(F.col(key)).alias(key),
        F.col("_n").cast("bigint").alias(n),
    )
