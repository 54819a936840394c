"""Finding and cutting benchmark passages out of training texts.

The texts of each shard are indexed once, in an FM-index over their words;
then every benchmark phrase is searched in all of them together.  A backward
search narrows each phrase to a range of the index, a wavelet matrix
answers its rank queries, and every eighth suffix position is kept to find where
the matches lie.  All phrases take each step at once, as numpy arrays.

Words that no phrase has cannot be in a match, so only stretches of known
words that are long enough for the shortest phrase enter the index.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rawtally.llm.words import ALPHANUMERIC, LOWER, find_words, sums_by_text, text_slices, word_hashes

SHARD_BYTES = 1 << 22
SAMPLE_EVERY = 8


class Phrases(NamedTuple):
    """Phrases as rows of word numbers, aligned right and padded with -1.

    Word number v + 1 is vocabulary[v].  Phrase p belongs to the items
    owners[owner_first[p]:owner_first[p + 1]].
    """

    vocabulary: np.ndarray
    words: np.ndarray
    length: np.ndarray
    owner_first: np.ndarray
    owners: np.ndarray
    item_ids: list[str]


def benchmark_phrases(items: list[tuple[object, str | None]], length: int) -> Phrases:
    """Every run of `length` words of each (item_id, text), or all words of a shorter text."""
    number: dict[bytes, int] = {}
    rows, owners = [], []
    texts = pa.array([text for _, text in items], pa.large_string())
    for part in text_slices(texts):
        data = LOWER[part.data]
        words = find_words(data, part.bounds, ALPHANUMERIC)
        hashes = word_hashes(data, words) if len(words.start) else np.zeros(0, np.uint64)
        for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
            for at in range(a, max(b - length, a) + 1 if b > a else a):
                phrase = hashes[at : min(at + length, b)]
                p = number.setdefault(phrase.tobytes(), len(number))
                if p == len(rows):
                    rows.append(phrase)
                    owners.append(set())
                owners[p].add(part.row + i)
    vocabulary = np.unique(np.concatenate(rows)) if rows else np.zeros(0, np.uint64)
    table = np.full((len(rows), length), -1, np.int32)
    for p, phrase in enumerate(rows):
        table[p, length - len(phrase) :] = np.searchsorted(vocabulary, phrase) + 1
    return Phrases(
        vocabulary,
        table,
        (table >= 0).sum(axis=1),
        np.cumsum([0, *map(len, owners)]),
        np.array([o for some in owners for o in sorted(some)], np.int64),
        [str(item_id) for item_id, _ in items],
    )


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by doubling the length that is compared."""
    rank = symbols.astype(np.int64)
    step, n = 1, len(symbols)
    while True:
        following = np.zeros(n, np.int64)
        following[:-step] = rank[step:] + 1
        key = rank * (max(int(rank.max()), n) + 2) + following
        order = np.argsort(key, kind="stable")
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.concatenate(([0], np.diff(key[order]) != 0)))
        step *= 2
        if rank[order[-1]] == n - 1 or step >= n:
            return order


class FMIndex:
    """Counts and finds runs of symbols in one sequence."""

    def __init__(self, symbols: np.ndarray):
        # A symbol of its own, smaller than all others, ends the sequence.
        symbols = np.append(symbols + 1, 0)
        order = suffix_order(symbols)
        last = symbols[order - 1]
        counts = np.bincount(symbols)
        self.before = np.concatenate(([0], np.cumsum(counts)))
        self.bits = max(1, int(symbols.max()).bit_length())
        self.ones: list[np.ndarray] = []
        self.levels: list[np.ndarray] = []
        for bit in range(self.bits - 1, -1, -1):
            level = (last >> bit & 1).astype(bool)
            self.levels.append(level)
            self.ones.append(np.concatenate(([0], np.cumsum(level))))
            last = np.concatenate((last[~level], last[level]))
        sampled = order % SAMPLE_EVERY == 0
        self.sample_rank = np.concatenate(([0], np.cumsum(sampled)))
        self.sampled, self.samples = sampled, order[sampled]
        self.size = len(symbols)

    def _descend(self, rows: np.ndarray, symbols: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """Rows after the last level, following `symbols` or else each row's own one, and those symbols."""
        found = np.zeros(len(rows), np.int64)
        for depth, (level, ones) in enumerate(zip(self.levels, self.ones)):
            bit = level[rows] if symbols is None else (symbols >> (self.bits - 1 - depth) & 1).astype(bool)
            rows = np.where(bit, self.size - ones[-1] + ones[rows], rows - ones[rows])
            found = found * 2 + bit
        return rows, found

    def rank(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """How often each symbol precedes one of the first `rows` suffixes."""
        return self._descend(rows, symbols)[0] - self._descend(np.zeros_like(rows), symbols)[0]

    def ranges(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each right-aligned phrase, the first suffix that begins with it and the one after the last."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self.size)
        for column in phrases.T[::-1] + 1:
            on = np.flatnonzero((column > 0) & (low < high))
            known = column[on] < len(self.before) - 1
            high[on[~known]] = low[on[~known]]
            on = on[known]
            symbols = column[on].astype(np.int64)
            low[on] = self.before[symbols] + self.rank(symbols, low[on])
            high[on] = self.before[symbols] + self.rank(symbols, high[on])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of suffixes, walking back to the nearest sampled one."""
        rows = rows.copy()
        position = np.full(len(rows), -1)
        walked = 0
        open_rows = np.arange(len(rows))
        while len(open_rows):
            here = rows[open_rows]
            done = self.sampled[here]
            position[open_rows[done]] = self.samples[self.sample_rank[here[done]]] + walked
            open_rows, here = open_rows[~done], here[~done]
            if len(here):
                end, symbols = self._descend(here, None)
                start, _ = self._descend(np.zeros_like(here), symbols)
                rows[open_rows] = self.before[symbols] + end - start
            walked += 1
        return position


def _known_stretches(symbols: np.ndarray, text_of: np.ndarray, shortest: int) -> np.ndarray:
    """Positions in runs of at least `shortest` known words of one text."""
    known = symbols > 0
    cut = np.ones(len(symbols) + 1, bool)
    cut[1:-1] = (known[1:] != known[:-1]) | (text_of[1:] != text_of[:-1])
    run = np.flatnonzero(cut)
    length = np.diff(run)
    return np.flatnonzero(np.repeat((length >= shortest) & known[run[:-1]], length))


def matches(hashes: np.ndarray, first: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Word positions at which a phrase begins, and the phrase, over the texts of one shard."""
    none = np.zeros(0, np.int64)
    if not len(hashes) or not len(phrases.vocabulary):
        return none, none
    table = np.zeros(1 << 16, bool)
    table[(phrases.vocabulary >> np.uint64(48)).astype(np.int64)] = True
    symbols = np.zeros(len(hashes), np.int64)
    at = np.flatnonzero(table[(hashes >> np.uint64(48)).astype(np.int64)])
    place = np.minimum(np.searchsorted(phrases.vocabulary, hashes[at]), len(phrases.vocabulary) - 1)
    symbols[at] = np.where(phrases.vocabulary[place] == hashes[at], place + 1, 0)
    text_of = np.repeat(np.arange(len(first) - 1), np.diff(first))
    kept = _known_stretches(symbols, text_of, int(phrases.length.min()))
    if not len(kept):
        return none, none
    # A 0 after every stretch keeps matches inside it.
    ends = np.flatnonzero(np.concatenate(((np.diff(kept) > 1) | (np.diff(text_of[kept]) > 0), [True]))) + 1
    sequence = np.insert(symbols[kept], ends, 0)
    origin = np.insert(kept, ends, -1)
    index = FMIndex(sequence)
    low, high = index.ranges(phrases.words)
    count = np.maximum(high - low, 0)
    phrase = np.repeat(np.arange(len(count)), count)
    rows = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
    return origin[index.locate(rows)], phrase


def _cut(shared_blocks, text_at: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_at).to_pylist()
            n_words, n_hit = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
            items: list[list[str]] = [[] for _ in texts]
            for part in text_slices(batch.column(text_at), SHARD_BYTES):
                data = LOWER[part.data]
                words = find_words(data, part.bounds, ALPHANUMERIC)
                hashes = word_hashes(data, words) if len(words.start) else np.zeros(0, np.uint64)
                rows = slice(part.row, part.row + len(part.bounds) - 1)
                n_words[rows] = np.diff(words.first)
                change = np.zeros(len(hashes) + 1, np.int64)
                for block in shared_blocks:
                    phrases = block.value
                    at, phrase = matches(hashes, words.first, phrases)
                    np.add.at(change, at, 1)
                    np.add.at(change, at + phrases.length[phrase], -1)
                    owned = np.diff(phrases.owner_first)[phrase]
                    doc = np.repeat(np.searchsorted(words.first, at, "right") - 1, owned)
                    owner = np.arange(owned.sum()) - np.repeat(np.cumsum(owned) - owned, owned) + np.repeat(phrases.owner_first[phrase], owned)
                    for d, o in np.unique(np.column_stack((doc, phrases.owners[owner])), axis=0):
                        items[part.row + d].append(phrases.item_ids[o])
                hit = np.cumsum(change[:-1]) > 0
                n_hit[rows] = sums_by_text(hit, words.first)
                for d in np.flatnonzero(n_hit[rows]):
                    mine = np.arange(words.first[d], words.first[d + 1])
                    edge = np.flatnonzero(np.diff(np.concatenate(([0], hit[mine], [0]))))
                    at, kept = part.bounds[d], []
                    for a, b in zip(edge[::2], edge[1::2]):
                        kept.append(part.data[at : words.start[mine[a]]].tobytes())
                        at = words.end[mine[b - 1]]
                    kept.append(part.data[at : part.bounds[d + 1]].tobytes())
                    texts[part.row + d] = b"".join(kept).decode()
            columns = batch.columns
            columns[text_at] = pa.array(texts, pa.string())
            found = [pa.array(n_words), pa.array(n_hit), pa.array([sorted(set(x)) for x in items], pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays([*columns, *found], [*batch.schema.names, "_n_words", "_n_hit", "_items"])

    return run


def without_leaks(docs: DataFrame, benchmark: DataFrame, phrase_words: int = 10, items_per_block: int = 20_000) -> DataFrame:
    """`docs` with every benchmark phrase cut out of `text`.

    A phrase is any `phrase_words` consecutive words of an item of `benchmark`
    (`item_id, text`), or all of a shorter item.  Words are runs of letters, digits and
    characters beyond ASCII; A-Z count as lower case.  All columns of `docs`
    stay; `_n_words`, `_n_hit` (words inside a phrase) and `_items` (ids of
    the items found, as sorted strings) follow.  NULL texts and items have no words.

    The benchmark goes to every task, in blocks of `items_per_block` items.
    """
    context = docs.sparkSession.sparkContext
    blocks, block = [], []
    for item in benchmark.select("item_id", "text").toLocalIterator():
        block.append((item["item_id"], item["text"]))
        if len(block) == items_per_block:
            blocks.append(context.broadcast(benchmark_phrases(block, phrase_words)))
            block = []
    if block:
        blocks.append(context.broadcast(benchmark_phrases(block, phrase_words)))
    added = [F.lit(0).cast("long").alias("_n_words"), F.lit(0).cast("long").alias("_n_hit"), F.array().cast("array<string>").alias("_items")]
    return docs.mapInArrow(_cut(blocks, docs.columns.index("text")), docs.select("*", *added).schema)
