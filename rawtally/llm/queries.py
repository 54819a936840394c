"""One function of (spark, tables_dir) for each job over the `documents` table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rawtally.llm import fingerprints, language, language_model, leaks, manifest, mixing, near_duplicates, quality, repeated_lines, repeated_passages, token_alignment, toxicity
from rawtally.llm.labels import fold, training_sample

#: Most labelled documents that one classifier learns from.  Languages need fewer, as texts hold many letters.
MOST_TRAINING_DOCS = 20_000
MOST_LANGUAGE_DOCS = 5_000


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without lines of 40 or more characters that five or more of them share."""
    docs = repeated_lines.without_repeated_lines(read_documents(spark, tables_dir).select("doc_id", "text"))
    return docs.select(
        "doc_id",
        F.col("_n_lines").alias("n_lines"),
        F.col("_n_dropped").alias("n_dropped"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the training mix takes from each document, ordered by first use in training."""
    plan = mixing.plan_mix(read_documents(spark, tables_dir))
    position = F.get("passes", F.lit(0))["position"]
    return plan.select("doc_id", "size", "source_size", "target", "taken", position.alias("position")).orderBy(F.col("position").asc_nulls_last(), "doc_id")


def language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of the `lang` column."""
    docs = read_documents(spark, tables_dir)
    sample = training_sample(docs, docs.where(fold(4) != 2), "lang", MOST_LANGUAGE_DOCS, each_label=True)
    found = language.identify_language(docs, language.train(sample.pairs()))
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), F.col("language").alias("lang_pred"), "score")


def read_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/labels.parquet")


def _judged(scores: DataFrame, held_out: Column, *more: str) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), *more)


def toxicity_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic and which sentences make it so, learned from three quarters of the labels."""
    docs = read_documents(spark, tables_dir)
    sample = training_sample(docs, read_labels(spark, tables_dir).where(fold(4) != 2), "toxic", MOST_TRAINING_DOCS)
    return _judged(toxicity.score_toxicity(docs, toxicity.train(sample)), fold(4) == 2, "sentences")


def quality_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is a good one, learned from four fifths of the labels."""
    docs = read_documents(spark, tables_dir)
    sample = training_sample(docs, read_labels(spark, tables_dir).where(fold(5) != 0), "quality", MOST_TRAINING_DOCS)
    scored = quality.with_quality(docs.select("doc_id", "text"), quality.train(sample))
    return _judged(scored.withColumnRenamed("_quality", "score"), fold(5) == 0)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which benchmark items each document holds ten or more consecutive words of."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    found = leaks.without_leaks(read_documents(spark, tables_dir).select("doc_id", "text"), benchmark)
    return found.select(
        "doc_id",
        F.col("_n_words").alias("n_words"),
        F.col("_n_hit").alias("n_hit"),
        F.size("_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("_items", ","), 256).alias("items_sha256"),
        (F.col("_n_hit") > 0).alias("contaminated"),
    )


def passage_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without passages of 20 or more words that occur earlier in the corpus."""
    docs = repeated_passages.without_repeated_passages(read_documents(spark, tables_dir).select("doc_id", "text"))
    return docs.select(
        "doc_id",
        F.col("_n_words").alias("n_words"),
        F.col("_n_removed").alias("n_removed"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"),
    )


def near_duplicates_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles; the first of each is kept."""
    found = near_duplicates.near_duplicate_groups(read_documents(spark, tables_dir), length=4)
    return found.select("*", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely a language model finds each text, learned from nine tenths of them."""
    scores = language_model.score_texts(read_documents(spark, tables_dir), fold(10) != 0)
    return scores.withColumn("held_out", fold(10) == 0)


def manifest_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A Merkle proof for each document, tried on a copy of which every second document lost its line breaks."""
    names = ["doc_id", "source", "lang", "n_chars", "text"]
    docs = read_documents(spark, tables_dir).select(*names)
    lossy = F.when(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(2)) == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "source", manifest.leaf_hash(*map(F.col, names)).alias("leaf"), manifest.leaf_hash(*map(F.col, names[:-1]), lossy).alias("copied"))
    proofs = manifest.with_proofs(leaves, F.col("leaf"), F.col("source"), [F.col("doc_id")])
    found = proofs.select("row.doc_id", "leaf", "subroot", "root", manifest.proof_hash(F.col("proof")).alias("proof_sha256"), manifest.folded_root(F.col("row.copied"), F.col("proof")).alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def near_copies_by_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in three bits or fewer."""
    found = fingerprints.groups_by_fingerprint(read_documents(spark, tables_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def tokenizer_alignment(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers cover each text, and which links between their vocabularies are usual."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_alignment.align_tokens(read_documents(spark, tables_dir), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
