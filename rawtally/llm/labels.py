"""Labelled documents to learn from."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold(parts: int) -> Column:
    """A fixed part (0 to parts - 1) for each doc_id, to hold documents out of training."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts)), F.lit(0))


class TextSample(NamedTuple):
    """Labelled texts.  They stay in one Arrow column: thousands of single strings leave the driver's memory in pieces."""

    texts: pa.Array
    labels: list

    @classmethod
    def of(cls, sample: TextSample | Sequence[tuple[str, object]]) -> TextSample:
        """A sample as it is, or one made of (text, label) pairs."""
        if isinstance(sample, cls):
            return sample
        return cls(pa.array([text for text, _ in sample], pa.large_string()), [label for _, label in sample])

    def pairs(self) -> list[tuple[str, object]]:
        return list(zip(self.texts.to_pylist(), self.labels))


def _first_of_each(chosen: DataFrame, most: int) -> DataFrame:
    """`chosen` with `_turn`, the place of each row by `_order` within its `_label`, up to `most` and a few more.

    Rows are counted by label and slice of `_order` first, so only slices that
    hold a label's first rows are sorted, however frequent the label is.
    """
    chosen = chosen.withColumn("_slice", F.shiftright("_order", 52))
    earlier = Window.partitionBy("_label").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = chosen.groupBy("_label", "_slice").count().withColumn("_before", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
    chosen = chosen.join(slices.where(F.col("_before") < most).drop("count"), ["_label", "_slice"])
    place = F.row_number().over(Window.partitionBy("_label", "_slice").orderBy("_order", "_id"))
    return chosen.withColumn("_turn", F.col("_before") + place).drop("_slice", "_before")


def training_sample(docs: DataFrame, labels: DataFrame, label: str, most_docs: int, each_label: bool = False) -> TextSample:
    """Text and label of at most `most_docs` documents.

    `labels` has `doc_id` and `label`; rows where either is NULL are left
    out.  The documents with the smallest hash of doc_id are taken, so reruns
    agree and every source and length has its share.  Only their ids travel to the
    documents, so the texts of all others stay where they are.

    With `each_label`, labels take turns, so a rare one is as well represented
    as a frequent one, as far as it has documents.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    chosen = known.select(F.col("doc_id").alias("_id"), F.col(label).alias("_label"), F.xxhash64("doc_id").alias("_order"))
    chosen = _first_of_each(chosen, most_docs) if each_label else chosen.withColumn("_turn", F.lit(0))
    chosen = F.broadcast(chosen.orderBy("_turn", "_order", "_id").limit(most_docs).drop("_turn"))
    rows = docs.join(chosen, docs["doc_id"] == F.col("_id")).select("_order", F.coalesce("text", F.lit("")).alias("_text"), "_label")
    table = rows.toArrow()
    order = [("_order", "ascending"), ("_text", "ascending"), ("_label", "ascending")]
    table = table.take(pc.sort_indices(table, order))
    texts = table["_text"].cast(pa.large_string()).combine_chunks()
    pa.default_memory_pool().release_unused()
    return TextSample(texts, table["_label"].to_pylist())
