"""From raw documents to a training stream, one stage after another.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame.  `run`
writes the result of every stage as Parquet and reads it again for the next
one.  All stages but the last return the columns of `documents`; the last
returns the mix in training order, with `pass` and `position`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rawtally.llm import leaks, mixing, near_duplicates, quality, repeated_lines
from rawtally.llm.labels import training_sample
from rawtally.llm.queries import MOST_TRAINING_DOCS, read_documents, read_labels
from rawtally.storage import stored

LEAST_QUALITY = 0.3


def _like(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of `docs`, with `n_chars` counted anew."""
    return changed.select(*[F.length("text").cast("long").alias(c) if c == "n_chars" else F.col(c) for c in docs.columns])


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are likely of poor quality."""
    model = quality.train(training_sample(docs, read_labels(spark, tables_dir), "quality", MOST_TRAINING_DOCS))
    return quality.with_quality(docs, model).where(F.col("_quality") >= LEAST_QUALITY).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take out long lines that five or more documents share."""
    return _like(docs, repeated_lines.without_repeated_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group; rows without an id stay."""
    groups = near_duplicates.near_duplicate_groups(docs)
    dropped = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut ten or more consecutive words of a benchmark item out of the texts."""
    return _like(docs, leaks.without_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet")))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and order the documents so that sources reach their target weights."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", cut_benchmark_passages),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the `documents` table of a folder; the result comes in training order."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    # Files are read back in any order.
    return docs.orderBy("position", "doc_id")
