"""Removing passages that already occur earlier in the corpus.

Every tenth word of a text begins an anchor, a block of ten words, and all
anchors together form an index.  Any passage of twenty words holds a whole
anchor wherever it begins, so probing the index with every ten-word window
of every text finds at least one hit inside each repeated passage.  Hits are
then extended: the twenty-word windows around them are compared exactly, and the
ones that begin earlier elsewhere join into maximal repeated stretches.

Positions are counted in words.  The order of occurrences is that of
doc_id, then position.  Equality is that of 64-bit hashes: among 10^9 distinct
windows, one wrong match is expected in about forty runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rawtally.llm.meeting import SENT, Entries, answer_bucket, batch_of, bucket_count, groups, known_answers, meet, positions_by_owner, read_answers, send
from rawtally.storage import stored
from rawtally.llm.words import find_words, is_repeated, run_hashes, text_slices, word_hashes, words_left

SHARD_BYTES = 1 << 22
#: In place of a count, in rows that list a shard's documents.
DIRECTORY = -1


def _word_runs(data: np.ndarray, bounds: np.ndarray, length: int):
    """The words, the position of each in its text, the starts of all runs of `length` words, and the runs' hashes."""
    words = find_words(data, bounds)
    hashes = word_hashes(data, words) if len(words.start) else np.zeros(0, np.uint64)
    start = np.flatnonzero(words_left(words.first) >= length)
    place = np.arange(len(hashes)) - np.repeat(words.first[:-1], np.diff(words.first))
    return words, place, start, run_hashes(hashes, start, start + length)


def _probe(buckets: int, block: int):
    """Windows of `block` words of each shard; those that begin at a multiple of `block` are anchors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for part in text_slices(batch.column(1), SHARD_BYTES):
                words, place, start, hashes = _word_runs(part.data, part.bounds, block)
                repeated = is_repeated(hashes)
                # What repeats in this shard is a hit already; its first place still stands for it elsewhere.
                at = np.flatnonzero(repeated)
                _, firsts = np.unique(hashes[at], return_index=True)
                sent = ~repeated
                sent[at[firsts]] = True
                anchor = (place[start] % block == 0) | repeated
                owner = np.full(sent.sum(), shard)
                rows = list(send(Entries(owner, start[sent], hashes[sent], anchor[sent]), buckets, 4))
                here = np.full(len(at), shard)
                rows += known_answers(here, start[at], here, buckets)
                doc_ids = ids[part.row : part.row + len(part.bounds) - 1].astype(np.int64)
                rows.append((answer_bucket(shard, buckets), shard, DIRECTORY, doc_ids.tobytes() + words.first.astype(np.int64).tobytes()))
                yield batch_of(rows, SENT)
                shard += 1

    return run


def _hits(entries: Entries) -> np.ndarray:
    """Windows that equal an anchor at another place."""
    first, group = groups(entries.hash)
    if not len(first):
        return np.zeros(0, bool)
    anchored = np.logical_or.reduceat(entries.mark, first)
    return (anchored & (np.diff(np.append(first, len(group))) > 1))[group]


def _by_document(table: pa.Table) -> pa.Table:
    """Hits of one shard, given to its documents."""
    rows = list(zip(table["n"].to_pylist(), table["payload"].to_pylist()))
    directory = np.frombuffer(next(data for n, data in rows if n == DIRECTORY), np.int64)
    doc_ids, first = directory[: len(directory) // 2], directory[len(directory) // 2 :]
    _, at = read_answers(*zip(*[(n, data) for n, data in rows if n != DIRECTORY] or [(0, b"")]))
    doc = np.searchsorted(first, at, "right") - 1
    hits = positions_by_owner(doc, at - first[doc])
    return pa.Table.from_batches([batch_of([(int(doc_ids[d]), p) for d, p in hits], "doc_id long, hits binary")])


def _starts(table: pa.Table) -> pa.Table:
    """Where repeated windows begin, for each document of a group."""
    found = read_answers(table["n"].to_pylist(), table["payload"].to_pylist())
    return pa.Table.from_batches([batch_of(list(positions_by_owner(*found)), "owner long, starts binary")])


def _extend(buckets: int, block: int, window: int):
    """Windows of `window` words around each document's hits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, hits = batch.column(0).to_numpy(), batch.column(2)
            for part in text_slices(batch.column(1), SHARD_BYTES):
                words, place, start, hashes = _word_runs(part.data, part.bounds, window)
                near = np.zeros(len(place) + 1, np.int64)
                for i in range(len(part.bounds) - 1):
                    at = np.frombuffer(hits[part.row + i].as_buffer(), np.uint32).astype(np.int64)
                    np.add.at(near, words.first[i] + np.maximum(at - (window - block), 0), 1)
                    np.add.at(near, words.first[i] + at + 1, -1)
                chosen = np.cumsum(near)[start] > 0
                start, hashes = start[chosen], hashes[chosen]
                owner = ids[part.row + np.searchsorted(words.first, start, "right") - 1].astype(np.int64)
                order = np.lexsort((place[start], owner, hashes))
                first, group = groups(hashes[order])
                earliest = order[first]
                later = np.delete(order, first)
                rows = list(known_answers(owner[later], place[start[later]], owner[later] % buckets, buckets))
                earliest.sort()
                sent = Entries(owner[earliest], place[start[earliest]], hashes[earliest], np.zeros(len(earliest), bool))
                yield batch_of(rows + list(send(sent, buckets, 8)), SENT)

    return run


def _later(entries: Entries) -> np.ndarray:
    """Windows that begin earlier in another document; equal ones are in order of document."""
    first, group = groups(entries.hash)
    return entries.owner > entries.owner[first][group] if len(first) else np.zeros(0, bool)


def _cut(window: int, text_at: int):
    """Batches end with where repeated windows begin; the result ends with n_words and n_removed instead."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_words, n_removed = [], [], []
            for text, starts in zip(batch.column(text_at).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()):
                words = (text or "").encode().split()
                n_words.append(len(words))
                if starts:
                    change = np.zeros(len(words) + 1, np.int64)
                    at = np.frombuffer(starts, np.uint32).astype(np.int64)
                    change[at] += 1
                    change[at + window] -= 1
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                n_removed.append(n_words[-1] - len(words))
                texts.append(b" ".join(words).decode() if text is not None else None)
            columns = batch.columns[:-1]
            columns[text_at] = pa.array(texts, pa.string())
            names = [*batch.schema.names[:-1], "_n_words", "_n_removed"]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())], names)

    return run


def without_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """`docs` without the passages of `window` or more words that begin earlier elsewhere.

    The kept words of `text` are joined by one space.  All columns of `docs`
    stay; `_n_words` (before) and `_n_removed` follow.  A NULL text stays NULL and has no words.  Rows
    without a doc_id keep all words and count as no one's earlier occurrence;
    rows that share a doc_id count as one document.
    """
    block = window // 2
    buckets = bucket_count(docs)
    texts = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    met = meet(texts.mapInArrow(_probe(buckets, block), SENT), _hits, 4, lambda shard: shard)
    hits = stored(met.groupBy("target").applyInArrow(_by_document, "doc_id long, hits binary"), "passage-hits")

    near = texts.join(hits, "doc_id").select("doc_id", "text", "hits")
    repeats = meet(near.mapInArrow(_extend(buckets, block, window), SENT), _later, 8, lambda doc_id: doc_id % buckets)
    repeats = repeats.groupBy("target").applyInArrow(_starts, "owner long, starts binary")
    # The last column is for this function alone, so `docs` may have columns of any name.
    repeats = repeats.select(F.struct("owner", "starts").alias(free := "_" + "_".join(docs.columns)))
    joined = docs.join(repeats, docs["doc_id"] == repeats[free]["owner"], "left").select(*docs.columns, repeats[free]["starts"].alias(free))
    schema = docs.select("*", F.lit(0).cast("long").alias("_n_words"), F.lit(0).cast("long").alias("_n_removed")).schema
    return joined.mapInArrow(_cut(window, docs.columns.index("text")), schema)
