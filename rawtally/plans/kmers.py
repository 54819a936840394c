"""Short nucleotide runs over sequence records that files break into lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rawtally.sources.sequences import is_fasta_header

#: Positions of a file that one window covers, and characters that one array of positions covers.
_BLOCK = 8 << 20
_STRETCH = 1 << 20


def _last(text: Column, n: int) -> Column:
    return F.when(F.length(text) > n, F.substring(text, -n, n)).otherwise(text)


def _runs_of(text: Column, k: int) -> Column:
    """All runs of `k` characters of a short text."""
    starts = F.when(F.length(text) >= k, F.sequence(F.lit(1), F.length(text) - (k - 1))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda at: F.substring(text, at, F.lit(k)))


def text_before(pieces: DataFrame, n: int, block: int = _BLOCK) -> DataFrame:
    """`path, head, before` for each piece: its own first `n` characters and the `n` before it in its file.

    `pieces` has `path, offset, head, tail`, where head and tail are the first
    and last `n` characters of a text that is not empty.  The `n` pieces before
    one are enough, as each has a character at least.  Windows cover blocks of
    a file, and the last characters of each block go on to the next ones.
    """
    pieces = pieces.withColumn("_block", F.floor(F.col("offset") / block))

    def joined_before(text: str, *keys: str, order: str) -> Column:
        window = Window.partitionBy(*keys).orderBy(order).rowsBetween(-n, -1)
        return _last(F.array_join(F.collect_list(text).over(window), ""), n)

    local = pieces.withColumn("_local", joined_before("tail", "path", "_block", order="offset"))
    ends = local.groupBy("path", "_block").agg(F.max_by(_last(F.concat("_local", "tail"), n), "offset").alias("_end"))
    carried = ends.select("path", "_block", joined_before("_end", "path", order="_block").alias("_carried"))
    return local.join(carried, ["path", "_block"]).select("path", "head", _last(F.concat("_carried", "_local"), n).alias("before"))


def kmer_counts(lines: DataFrame, k: int = 8, block: int = _BLOCK) -> DataFrame:
    """Occurrences of each run of `k` bases, a run and its reverse complement taken together.

    Runs may cross line breaks but not records, and any other character breaks
    them.  Runs within a line are counted where the line is.  For those that
    cross into a line, only the first and last `k` - 1 characters of each line
    are shuffled.  A header line stands for one character that is no base.
    """
    bases = F.when(is_fasta_header("line"), F.lit(">")).otherwise(F.translate("line", "acgt", "ACGT"))
    texts = lines.select("path", "offset", bases.alias("text")).where(F.col("text") != "")
    n = k - 1
    # A line may hold a whole chromosome, so its positions are made in stretches.
    stretch = F.explode(F.sequence(F.lit(1), F.greatest(F.length("text"), F.lit(1)), F.lit(_STRETCH))).alias("_from")
    inside = texts.select("text", stretch).select(F.substring("text", F.col("_from"), F.lit(_STRETCH + n)).alias("text"))
    inside = inside.select(F.explode(_runs_of(F.col("text"), k)).alias("kmer"))
    pieces = texts.select("path", "offset", F.substring("text", 1, n).alias("head"), _last(F.col("text"), n).alias("tail"))
    across = text_before(pieces, n, block).select(F.explode(_runs_of(F.concat("before", "head"), k)).alias("kmer"))
    found = inside.union(across).groupBy("kmer").agg(F.count(F.lit(1)).alias("n"))
    found = found.where(F.col("kmer").rlike(r"\A[ACGT]+\z"))
    other = F.reverse(F.translate("kmer", "ACGT", "TGCA"))
    return found.groupBy(F.least("kmer", other).alias("kmer")).agg(F.sum("n").alias("n"))
