"""Symbol counts and entropy over FASTA-style sequence lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rawtally.functions import code_points
from rawtally.sources.sequences import fasta_records, sequence_lines, with_records

TOTAL = "Total"


def _entropy_term(p):
    """-p ln p, written so that p = 1 gives 0.0 rather than -0.0."""
    return F.when(p >= 1.0, F.lit(0.0)).otherwise(-p * F.log(p))


def symbol_counts(lines: DataFrame) -> DataFrame:
    """Occurrences of each code point in non-header lines (no Total row).

    A blank line contributes one empty symbol.  Characters are exploded
    inside whole-stage code generation and pre-counted per task, so the
    shuffle carries at most one row per symbol per task.
    """
    return (
        sequence_lines(lines)
        .select(F.explode(code_points("line")).alias("symbol"))
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def with_total_row(counts: DataFrame) -> DataFrame:
    """Counts plus a 'Total' row holding their sum, via a rollup of the
    already aggregated counts."""
    return counts.rollup("symbol").agg(F.sum("n").alias("_n"), F.grouping("symbol").alias("_g")).select(
        F.when(F.col("_g") == 1, F.lit(TOTAL)).otherwise(F.col("symbol")).alias("symbol"),
        F.col("_n").cast("bigint").alias("n"),
    )


def symbol_count(lines: DataFrame) -> DataFrame:
    """Case-sensitive code-point counts plus the grand 'Total' row."""
    return with_total_row(symbol_counts(lines))


def entropy_terms(counts_with_total: DataFrame) -> DataFrame:
    """-p ln p per symbol, with p = n / n(Total); the Total row is dropped.

    The one-row total is broadcast: its size is exactly one row.
    """
    total = counts_with_total.where(F.col("symbol") == TOTAL).select(F.col("n").alias("_total"))
    p = F.col("n") / F.col("_total")
    return (
        counts_with_total.where(F.col("symbol") != TOTAL)
        .crossJoin(F.broadcast(total))
        .select("symbol", _entropy_term(p).alias("entropy"))
    )


def symbol_entropy(lines: DataFrame) -> DataFrame:
    return entropy_terms(symbol_count(lines))


def entropy_total(lines: DataFrame) -> DataFrame:
    """Shannon entropy of the pooled symbols in nats, with symbol and total counts."""
    counts = symbol_counts(lines)
    totals = counts.agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("n_symbols"))
    p = F.col("n") / F.col("total")
    return (
        counts.crossJoin(F.broadcast(totals))
        .agg(
            F.sum(_entropy_term(p)).alias("entropy"),
            F.first("n_symbols").alias("n_symbols"),
            F.first("total").alias("total"),
        )
        .select(
            (F.col("entropy") + F.lit(0.0)).alias("entropy"),
            F.col("n_symbols").cast("bigint").alias("n_symbols"),
            F.col("total").cast("bigint").alias("total"),
        )
    )


def line_symbols(line: str = "line") -> Column:
    """`symbol, n` for each distinct symbol of a line."""
    text = F.col(line)

    def count(symbol: Column) -> Column:
        return F.when(symbol == "", 1).otherwise(F.length(text) - F.length(F.replace(text, symbol, F.lit(""))))

    return F.transform(F.array_distinct(code_points(line)), lambda s: F.struct(s.alias("symbol"), count(s).cast("bigint").alias("n")))


def entropy_per_record(lines: DataFrame) -> DataFrame:
    """Shannon entropy of each record's symbols; lines before a file's first
    header are ignored.

    Symbols are counted within each line before lines find their records, so
    a few counts per line are shuffled instead of its text.
    """
    counts = (
        with_records(lines, line_symbols().alias("symbols"))
        .where(F.col("record_id").isNotNull())
        .select("path", "record_id", F.inline("symbols"))
        .groupBy("path", "record_id", "symbol")
        .agg(F.sum("n").alias("n"))
    )
    record = Window.partitionBy("path", "record_id")
    p = F.col("n") / F.col("_length")
    return (
        counts.withColumn("_length", F.sum("n").over(record))
        .groupBy("path", "record_id")
        .agg(F.first("_length").alias("length"), F.sum(_entropy_term(p)).alias("entropy"))
        .select("path", "record_id", F.col("length").cast("bigint").alias("length"), (F.col("entropy") + 0.0).alias("entropy"))
    )


def _count_of(chars: str):
    """Occurrences of any of the one-byte `chars` in the line, from byte
    lengths, without exploding the line."""
    stripped = F.col("line")
    for ch in chars:
        stripped = F.replace(stripped, F.lit(ch), F.lit(""))
    return F.octet_length("line") - F.octet_length(stripped)


def base_composition_per_record(lines: DataFrame) -> DataFrame:
    """Case-insensitive base counts and GC fraction per record.

    Each line is measured with string functions (no row per character)
    before it finds its record, summed per record, and joined to the header
    list so that records without sequence lines appear with zero counts.
    """
    per_line = with_records(
        lines,
        _count_of("Aa").alias("a"),
        _count_of("Cc").alias("c"),
        _count_of("Gg").alias("g"),
        _count_of("Tt").alias("t"),
        _count_of("Nn").alias("nn"),
        F.length("line").alias("len"),
    ).where(F.col("record_id").isNotNull())
    sums = per_line.groupBy("path", "record_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("a", "c", "g", "t", "nn", "len")]
    )
    records = fasta_records(lines).select("path", "record_id").distinct()
    z = F.lit(0).cast("bigint")
    joined = records.join(sums, ["path", "record_id"], "left")
    a, c, g, t, n = (F.coalesce(F.col(x), z) for x in ("a", "c", "g", "t", "nn"))
    acgt = a + c + g + t
    return joined.select(
        "path",
        "record_id",
        a.alias("n_a"),
        c.alias("n_c"),
        g.alias("n_g"),
        t.alias("n_t"),
        n.alias("n_n"),
        (F.coalesce(F.col("len"), z) - acgt - n).alias("n_other"),
        F.when(acgt > 0, (g + c) / acgt).alias("gc_fraction"),
    )
