"""Removing lines that many documents share, such as licences and menus.

A first pass notes every line in two Bloom filters: one of lines seen in a
document, one of lines seen in a second document.  Their size follows the number
of long lines in the corpus.  Only lines that the second filter knows can be
repeated, so only those are sent between machines, where they are counted
exactly.  A filter that is too small for a corpus lets more lines through; it
never loses a repeated one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rawtally.storage import stored

BLANK = " \t\n\x0b\x0c\r"
PROBES = 3
#: Bits for each long line: about 3% of the lines that never repeat pass the filter then.
BITS_PER_LINE = 8
LEAST_FILTER_BITS = 1 << 16
#: The filter goes to every task, so it stops growing at 256 MB.
MOST_FILTER_BITS = 1 << 31
#: Filters are merged in segments of at most so many bits.
SEGMENT_BITS = 1 << 20
#: Lines that a task gathers before it sends their bits.
LINES_AT_ONCE = 1 << 18


def line_keys(text: str | None, min_length: int) -> list[tuple[str, bytes | None]]:
    """Each line of a text with the hash of its key; None for a key that is too short.

    The key is the line without blanks around it and with A-Z lower-cased.
    """
    out = []
    for line in (text or "").split("\n"):
        key = line.strip(BLANK)
        out.append((line, hashlib.blake2b(key.encode().lower(), digest_size=16).digest() if len(key) >= min_length else None))
    return out


def _bits(keys: list[bytes], filter_bits: int) -> np.ndarray:
    """PROBES bit positions for each 16-byte key."""
    halves = np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)
    steps = np.arange(PROBES, dtype=np.uint64)
    return ((halves[:, :1] + steps * (halves[:, 1:] | np.uint64(1))) & np.uint64(filter_bits - 1)).astype(np.int64)


def filter_size(docs: DataFrame, min_length: int) -> int:
    """Bits for a filter of all lines of at least `min_length` code points: a power of two within the bounds above."""
    long_lines = F.regexp_count("text", F.lit(f"[^\\n]{{{min_length},}}+"))
    lines = docs.agg(F.sum(long_lines.cast("long"))).first()[0] or 0
    return min(max(1 << (BITS_PER_LINE * lines - 1).bit_length(), LEAST_FILTER_BITS), MOST_FILTER_BITS)


def _segment_bits(filter_bits: int) -> int:
    return min(SEGMENT_BITS, filter_bits // 64)


def _by_segment(keys: list[bytes], filter_bits: int) -> pa.RecordBatch:
    """For each segment of the filter, the bits that these lines set, and those of lines found more than once."""
    halves = np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)
    _, at, count = np.unique(halves[:, 0], return_index=True, return_counts=True)
    bits = _bits([halves[at].tobytes()], filter_bits)
    once, twice = np.unique(bits), np.unique(bits[count > 1])
    width = _segment_bits(filter_bits)
    segments = np.unique(once // width)
    edges = np.append(segments, segments[-1:] + 1) * width
    columns = [pa.array(segments.astype(np.int32))]
    for some in (once, twice):
        first = np.searchsorted(some, edges)
        inside = (some % width).astype(np.uint32)
        columns.append(pa.array([inside[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary()))
    return pa.RecordBatch.from_arrays(columns, ["segment", "once", "twice"])


def _seen_lines(filter_bits: int, min_length: int):
    """The filter bits of each task's documents, a bounded number of lines at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys: list[bytes] = []
        for batch in batches:
            for text in batch.column(0):
                keys += {key for _, key in line_keys(text.as_py(), min_length) if key}
                if len(keys) >= LINES_AT_ONCE:
                    yield _by_segment(keys, filter_bits)
                    keys = []
        if keys:
            yield _by_segment(keys, filter_bits)

    return run


def _merge_segment(filter_bits: int):
    """Bits that were set once in two places count as set twice."""

    def run(table: pa.Table) -> pa.Table:
        width = _segment_bits(filter_bits)
        once, twice = np.zeros(width, bool), np.zeros(width, bool)
        for mine, again in zip(table["once"], table["twice"]):
            mine = np.frombuffer(mine.as_py(), np.uint32)
            twice[mine] |= once[mine]
            once[mine] = True
            twice[np.frombuffer(again.as_py(), np.uint32)] = True
        return pa.table({"segment": table["segment"][:1], "bits": pa.array([np.packbits(twice).tobytes()], pa.binary())})

    return run


def repeated_line_filter(docs: DataFrame, filter_bits: int, min_length: int) -> np.ndarray:
    """The filter of lines seen in more than one document, as packed bits (filter_bits / 8 bytes)."""
    seen = docs.select("text").mapInArrow(_seen_lines(filter_bits, min_length), "segment int, once binary, twice binary")
    merged = seen.groupBy("segment").applyInArrow(_merge_segment(filter_bits), "segment int, bits binary")
    width = _segment_bits(filter_bits)
    packed = np.zeros((filter_bits // width, width // 8), np.uint8)
    for row in merged.collect():
        packed[row["segment"]] = np.frombuffer(row["bits"], np.uint8)
    return packed.reshape(-1)


def _suspected(shared_filter, filter_bits: int, min_length: int):
    """One row for each document and each of its lines that the filter knows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = shared_filter.value
        for batch in batches:
            ids, found = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                keys = sorted({key for _, key in line_keys(text.as_py(), min_length) if key})
                if doc_id is not None and keys:
                    bits = _bits(keys, filter_bits)
                    known = (packed[bits >> 3] >> (7 - (bits & 7)).astype(np.uint8) & 1).all(axis=1)
                    found += [key for key, yes in zip(keys, known) if yes]
                    ids += [doc_id] * (len(found) - len(ids))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.binary())], ["doc_id", "key"])

    return run


def repeated_lines(docs: DataFrame, min_length: int = 40, min_docs: int = 5, filter_bits: int | None = None) -> DataFrame:
    """`doc_id, keys`: hashes of the lines that each document must lose.

    A line counts by its key (see `line_keys`).  Keys of at least
    `min_length` code points in at least `min_docs` documents go everywhere except in
    the largest doc_id that has them.  Documents that lose nothing have no row.
    Rows without a doc_id are never touched; rows that share a doc_id count
    as so many documents and lose the same lines.

    `filter_bits`, a power of two from 2^16, sets the size of the filter; without it,
    the lines are counted first.
    """
    filter_bits = filter_bits or filter_size(docs, min_length)
    found = repeated_line_filter(docs, filter_bits, min_length)
    shared = docs.sparkSession.sparkContext.broadcast(found)
    pairs = docs.select("doc_id", "text").mapInArrow(_suspected(shared, filter_bits, min_length), "doc_id long, key binary")
    pairs = stored(pairs, "suspected-lines")
    keepers = pairs.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("keeper"))
    keepers = stored(keepers.where(F.col("n") >= min_docs).select("key", "keeper"), "repeated-lines")
    return pairs.join(keepers, "key").where("doc_id < keeper").groupBy("doc_id").agg(F.collect_set("key").alias("keys"))


def _drop_lines(min_length: int, text_at: int):
    """Batches end with the keys to drop; the result ends with n_lines and n_dropped instead."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_lines, n_dropped = [], [], []
            for text, lost in zip(batch.column(text_at).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()):
                total = (text or "").count("\n") + 1
                dropped = 0
                if lost:
                    lost = set(lost)
                    kept = [line for line, key in line_keys(text, min_length) if key not in lost]
                    text, dropped = "\n".join(kept), total - len(kept)
                texts.append(text)
                n_lines.append(total)
                n_dropped.append(dropped)
            columns = batch.columns[:-1]
            columns[text_at] = pa.array(texts, pa.string())
            names = batch.schema.names[:-1] + ["_n_lines", "_n_dropped"]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())], names)

    return run


def without_repeated_lines(docs: DataFrame, min_length: int = 40, min_docs: int = 5, filter_bits: int | None = None) -> DataFrame:
    """`docs` with repeated lines taken out of `text`, as `repeated_lines` finds them.

    All columns of `docs` stay; `_n_lines` (lines before) and `_n_dropped`
    follow.  A NULL text stays NULL and counts as one empty line; a text that
    loses every line becomes empty.
    """
    lost = repeated_lines(docs, min_length, min_docs, filter_bits).select(F.col("doc_id").alias("_lost_id"), F.col("keys").alias("_lost"))
    joined = docs.join(lost, docs["doc_id"] == F.col("_lost_id"), "left").drop("_lost_id")
    schema = docs.select("*", F.lit(0).cast("long").alias("_n_lines"), F.lit(0).cast("long").alias("_n_dropped")).schema
    return joined.mapInArrow(_drop_lines(min_length, docs.columns.index("text")), schema)
