"""Word analyses over prose lines.

A word is a maximal run of A-Z, a-z and '-' after full Unicode
upper-casing of the line, so 'straße' gives 'STRASSE', 'CAT'S' gives 'CAT'
and 'S', and a lone '-' is a word.  Tokens come from one JVM regular
expression per line; partial aggregation keeps each shuffle to the size of
the vocabulary per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rawtally.functions import words
from rawtally.operators.once import compute_once
from rawtally.operators.ranking import top_k
from rawtally.storage import stored


def word_tokens(lines: DataFrame, *keep: str) -> DataFrame:
    """One row per word occurrence, with the requested landing columns."""
    return lines.select(*keep, F.explode(words("line")).alias("word"))


def word_count(lines: DataFrame) -> DataFrame:
    return word_tokens(lines).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def top_words(lines: DataFrame, k: int = 100) -> DataFrame:
    """The k most frequent words, ties by word in code-point order."""
    ranked = top_k(word_count(lines), [F.col("n").desc(), F.col("word")], k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "word", "n")


def word_count_by_file(lines: DataFrame) -> DataFrame:
    return word_tokens(lines, "path").groupBy("path", "word").agg(F.count(F.lit(1)).alias("n"))


def word_relevance_by_file(lines: DataFrame) -> DataFrame:
    """How characteristic each word is of each file: its count there times ln(files / files with the word).

    The counts feed both sides of the join, so they are computed once and kept
    in the checkpoint folder.
    """
    counts = stored(word_count_by_file(lines), "words-by-file")
    files = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_files"))
    total = lines.select("path").distinct().agg(F.count(F.lit(1)).alias("_all"))
    files = files.crossJoin(F.broadcast(total)).select("word", "n_files", F.log(F.col("_all") / F.col("n_files")).alias("_weight"))
    return counts.join(files, "word").select("path", "word", "n", "n_files", (F.col("n") * F.col("_weight")).alias("score"))


def word_line_frequency(lines: DataFrame) -> DataFrame:
    """Lines and files containing each word.

    Words are made distinct within a line, counted per (word, path), and the
    per-file rows summed, which avoids a distinct-count over raw rows.
    """
    per_file = (
        lines.select("path", F.explode(F.array_distinct(words("line"))).alias("word"))
        .groupBy("word", "path")
        .agg(F.count(F.lit(1)).alias("_lines"))
    )
    return per_file.groupBy("word").agg(
        F.sum("_lines").alias("n_lines"), F.count(F.lit(1)).alias("n_files")
    )


def word_bigram_count(lines: DataFrame) -> DataFrame:
    """Occurrences of each pair of adjacent words within a line.

    A line's word array is zipped with itself shifted by one, which pairs
    each word with the next inside generated code.
    """
    w = F.col("_w")
    n = F.size(w) - 1
    return (
        compute_once(lines.select("line"), "_w", words("line"))
        .where(F.size(w) >= 2)
        .select(F.inline(F.arrays_zip(F.slice(w, 1, n).alias("first"), F.slice(w, 2, n).alias("second"))))
        .groupBy("first", "second")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def approx_distinct_words(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated vocabulary size with a HyperLogLog++ sketch."""
    return word_tokens(lines).agg(F.approx_count_distinct("word", rsd).cast("bigint").alias("n_estimate"))


def approx_top_words(lines: DataFrame, k: int = 20, max_items_tracked: int = 100000) -> DataFrame:
    """The approximately k most frequent words in one bounded-memory pass.

    Each task keeps a frequent-items sketch of at most `max_items_tracked`
    entries; the sketches merge without shuffling the words themselves.
    Estimates never fall below the true count.
    """
    top = word_tokens(lines).agg(
        F.expr(f"approx_top_k(word, {int(k)}, {int(max_items_tracked)})").alias("top")
    )
    return top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("word"), F.col("t.count").cast("bigint").alias("n_estimate")
    )
