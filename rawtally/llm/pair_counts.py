"""Counting pairs of items over more documents than fit in memory.

Tasks write what they find as sorted runs: records of a pair, a document and
how often it has the pair, split by the pair's first item and compressed in
blocks.  Merging the runs counts the documents of each pair, and as the pairs
of one first item follow each other, also shows its highest count.  The counts
then go back to the records, which yields sums for each document.

A run sends each pair to be counted once, whatever number of its documents has
it, and no merge gets more than a set number of runs, so a pair that every
document has burdens no task.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rawtally.llm.meeting import pack_column, unpack_column
from rawtally.llm.words import sorted_runs
from rawtally.storage import stored

#: Parts that runs are split into, by the first item of a pair.
PARTS = 16
#: Bits of an item, and of a document's number in its run.
ITEM_BITS, DOC_BITS = 18, 28
#: Runs that one merge gets at most, on average.
RUNS_TOGETHER = 64
BLOCK_RECORDS = 1 << 16

#: Beside its number `run`, one part of a run has its pairs with their number of documents, and its records.
RUN = "n_docs int, part int, pairs array<binary>, records array<binary>"
RUN_KINDS = {"n_docs": pa.int32(), "part": pa.int32(), "pairs": pa.list_(pa.binary()), "records": pa.list_(pa.binary())}

_DOC = np.uint64(DOC_BITS)
_PART_ITEMS = (1 << ITEM_BITS) // PARTS
Columns = tuple[np.ndarray, np.ndarray]


def record_keys(first: np.ndarray, second: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Sortable 64-bit keys of records; all pairs of a first item follow each other, and so do the items of a part."""
    place = first % PARTS * _PART_ITEMS + first // PARTS
    return (place << ITEM_BITS + DOC_BITS | second << DOC_BITS | doc).astype(np.uint64)


def _blocks(keys: np.ndarray, values: np.ndarray) -> list[bytes]:
    compress = zstandard.ZstdCompressor(level=1).compress
    cuts = range(0, len(keys), BLOCK_RECORDS)
    return [compress(pack_column(keys[i : i + BLOCK_RECORDS]) + pack_column(values[i : i + BLOCK_RECORDS].astype(np.int64))) for i in cuts]


def _read(blocks: list[bytes]) -> Iterator[Columns]:
    decompress = zstandard.ZstdDecompressor().decompress
    for block in blocks:
        data = np.frombuffer(decompress(block), np.uint8)
        n = len(data) // 16
        yield unpack_column(data[: 8 * n], np.uint64, n), unpack_column(data[8 * n :], np.int64, n)


def summed(keys: np.ndarray, values: np.ndarray) -> Columns:
    """Distinct keys in order, each with the sum of its values."""
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], values[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(values, first) if len(keys) else values


def run_columns(run: int, n_docs: int, keys: np.ndarray, times: np.ndarray) -> dict[str, pa.Array]:
    """Columns `run` and RUN for sorted, distinct record keys of `n_docs` documents; `times` says how often each occurs."""
    edges = np.searchsorted(keys, np.arange(1, PARTS, dtype=np.uint64) * np.uint64(_PART_ITEMS) << np.uint64(ITEM_BITS + DOC_BITS))
    parts = [(part, _blocks(*sorted_runs(own >> _DOC)), _blocks(own, n)) for part, (own, n) in enumerate(zip(np.split(keys, edges), np.split(times, edges))) if len(own)]
    values = [[n_docs] * len(parts), *zip(*parts)]
    return {"run": pa.array([run] * len(parts))} | {name: pa.array(v, kind) for (name, kind), v in zip(RUN_KINDS.items(), values)}


def merged(runs: list[list[bytes]]) -> Iterator[Columns]:
    """Keys of several runs in order, with their summed values.

    A heap tells which run's block ends first.  Up to that key every run has
    been read, so these records are complete and leave; then that run goes on
    with its next block.  Only one block of each run is unpacked at a time.
    """
    readers, held, ends = [_read(blocks) for blocks in runs], {}, []

    def next_block(i: int) -> None:
        if (block := next(readers[i], None)) is not None:
            held[i] = block
            heappush(ends, (block[0][-1], i))

    for i in range(len(runs)):
        next_block(i)
    while ends:
        limit, done = ends[0][0], []
        for i, (keys, values) in held.items():
            n = np.searchsorted(keys, limit, "right")
            done.append((keys[:n], values[:n]))
            held[i] = keys[n:], values[n:]
        while ends and ends[0][0] == limit:
            next_block(heappop(ends)[1])
        yield summed(*map(np.concatenate, zip(*done)))


def _merge(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    found = list(merged(table["pairs"].to_pylist()))
    return tuple(map(np.concatenate, zip(*found)))


def _merge_some(key: tuple, table: pa.Table) -> pa.Table:
    return pa.table({"part": pa.repeat(key[0], 1), "group": pa.repeat(key[1], 1), "pairs": pa.array([_blocks(*_merge(table))], pa.list_(pa.binary()))})


def _is_highest(pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Whether no other pair with the same first item has a higher count."""
    item = pairs >> np.uint64(ITEM_BITS)
    first = np.flatnonzero(np.concatenate(([True], item[1:] != item[:-1])))
    return counts == np.repeat(np.maximum.reduceat(counts, first), np.diff(np.append(first, len(item))))


def _send_back(records: pa.Table, counts: pa.Table) -> pa.Table:
    """For each run of a slice, which may have none: sums over the records of each of its documents."""
    pairs, n = _merge(counts)
    best = _is_highest(pairs, n)
    rows = []
    for run, n_docs, blocks in zip(*(records[name].to_pylist() for name in ("run", "n_docs", "records"))):
        sums = np.zeros((2, n_docs), np.int64)
        for keys, times in _read(blocks):
            at, doc = np.searchsorted(pairs, keys >> _DOC), (keys & np.uint64((1 << DOC_BITS) - 1)).astype(np.int64)
            np.add.at(sums[0], doc, times * best[at])
            np.add.at(sums[1], doc, times * n[at])
        rows.append((run, *sums))
    columns = list(zip(*rows)) or [(), (), ()]
    kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
    return pa.table([pa.array(column, kind) for column, kind in zip(columns, kinds)], ["run", "n_best", "count_sum"])


def _add_parts(key: tuple, table: pa.Table) -> pa.Table:
    best, total = (np.sum(table[name].combine_chunks().flatten().to_numpy().reshape(len(table), -1), axis=0) for name in ("n_best", "count_sum"))
    return pa.table({"run": pa.repeat(key[0], len(best)), "at": np.arange(len(best), dtype=np.int32), "n_best": best, "count_sum": total})


def sums_by_document(runs: DataFrame, runs_together: int = RUNS_TOGETHER) -> DataFrame:
    """`run, at, n_best, count_sum` for each document of stored runs (`run` and the columns of RUN).

    A pair's count is the number of documents that have it.  `count_sum` adds
    up the counts of all pairs of a document, and `n_best` says how many of
    them have the highest count of all pairs with the same first item; a pair
    that a document has several times counts as often.
    """
    groups = -(-runs.select("run").distinct().count() // runs_together)
    slices = max(groups, 1)
    counts = runs.select("part", F.pmod(F.xxhash64("run"), F.lit(slices)).alias("group"), "pairs")
    while groups > 1:
        counts = stored(counts.groupBy("part", "group").applyInArrow(_merge_some, "part int, group long, pairs array<binary>"), "pair-counts")
        groups = -(-groups // runs_together)
        counts = counts.withColumn("group", F.pmod("group", F.lit(groups)))
    final = stored(counts.groupBy("part", "group").applyInArrow(_merge_some, "part int, group long, pairs array<binary>"), "pair-counts")
    final = final.select("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))).alias("slice"), "pairs")
    records = runs.select("part", F.pmod(F.xxhash64("run"), F.lit(slices)).alias("slice"), "run", "n_docs", "records")
    back = records.groupBy("part", "slice").cogroup(final.groupBy("part", "slice"))
    sums = back.applyInArrow(_send_back, "run long, n_best array<long>, count_sum array<long>")
    return sums.groupBy("run").applyInArrow(_add_parts, "run long, at int, n_best long, count_sum long")
