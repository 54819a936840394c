"""Bringing equal hashes of a whole corpus together.

A corpus has as many runs of words as words, too many for a row each.  Tasks
therefore pack the hashes of many documents into one binary column per
bucket of hashes.  A bucket gathers its share from all tasks,
decides which entries matter, and answers with their owners and positions.

Each task sends an equal hash once, whatever number of documents have it, so
a passage found in a third of all documents fills no bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SENT = "bucket int, target long, n long, payload binary"
#: `n` owners and positions that go to the group `target`.
ANSWER = "target long, n long, payload binary"
BUCKET_BYTES = 8 << 20


class Entries(NamedTuple):
    """Parallel arrays; `mark` is a flag of the sender's choice."""

    owner: np.ndarray
    position: np.ndarray
    hash: np.ndarray
    mark: np.ndarray


def bucket_count(docs: DataFrame) -> int:
    """Buckets for a corpus: each gets the hashes of about a million words."""
    size = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    return 1 + size // BUCKET_BYTES


def pack_column(values: np.ndarray) -> bytes:
    """Differences of neighbours, byte by byte; the many zero bytes compress to nothing."""
    steps = np.diff(values, prepend=values.dtype.type(0))
    return np.ascontiguousarray(steps.view(np.uint8).reshape(len(values), -1).T).tobytes()


def unpack_column(data: np.ndarray, kind: type, n: int) -> np.ndarray:
    if not n:
        return np.zeros(0, kind)
    return np.cumsum(np.ascontiguousarray(data.reshape(-1, n).T).reshape(-1).view(kind), dtype=kind)


def send(entries: Entries, buckets: int, hash_bytes: int) -> Iterator[tuple[int, int, int, bytes]]:
    """Rows of SENT for entries, in their order; hashes keep their lowest `hash_bytes` bytes."""
    if not len(entries.hash):
        return
    bucket = (entries.hash >> np.uint64(40)).astype(np.int64) % buckets
    order = np.argsort(bucket.astype(np.uint16 if buckets <= 1 << 16 else np.int64), kind="stable")
    edge = np.searchsorted(bucket[order], np.arange(buckets + 1))
    for b in np.flatnonzero(np.diff(edge)):
        at = order[edge[b] : edge[b + 1]]
        low = entries.hash[at].view(np.uint8).reshape(-1, 8)[:, :hash_bytes]
        parts = pack_column(entries.owner[at]), pack_column(entries.position[at].astype(np.uint32)), low.tobytes(), np.packbits(entries.mark[at]).tobytes()
        yield int(b), 0, len(at), b"".join(parts)


def answer_rows(owner: np.ndarray, position: np.ndarray, target: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
    """One row of ANSWER for each target."""
    order = np.lexsort((position, owner, target))
    owner, position, target = owner[order], position[order].astype(np.uint32), target[order]
    edge = np.append(groups(target)[0], len(target))
    for a, b in zip(edge[:-1], edge[1:]):
        yield int(target[a]), int(b - a), pack_column(owner[a:b]) + pack_column(position[a:b])


def answer_bucket(target: int, buckets: int) -> int:
    """Where answers for a target pass through; both halves of its number count, so shards spread as well as documents."""
    return -1 - (target ^ target >> 32) % buckets


def known_answers(owner: np.ndarray, position: np.ndarray, target: np.ndarray, buckets: int) -> Iterator[tuple[int, int, int, bytes]]:
    """Rows of SENT for what a task has found out alone; they pass through to the answers."""
    for to, n, payload in answer_rows(owner, position, target):
        yield answer_bucket(to, buckets), to, n, payload


def read_answers(counts: list[int], payloads: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Owners and positions of several answers, in order and without repeats."""
    owner, position = [np.zeros(0, np.int64)], [np.zeros(0, np.uint32)]
    for n, payload in zip(counts, payloads):
        data = np.frombuffer(payload, np.uint8)
        owner.append(unpack_column(data[: 8 * n], np.int64, n))
        position.append(unpack_column(data[8 * n :], np.uint32, n))
    owner, position = np.concatenate(owner), np.concatenate(position)
    order = np.lexsort((position, owner))
    owner, position = owner[order], position[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (position[1:] != position[:-1])
    return owner[new], position[new]


def positions_by_owner(owner: np.ndarray, position: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """Each owner with its positions as 32-bit integers; arrays in order of owner."""
    edge = np.append(groups(owner)[0], len(owner))
    for a, b in zip(edge[:-1], edge[1:]):
        yield int(owner[a]), position[a:b].astype(np.uint32).tobytes()


def batch_of(rows: list[tuple], names: str) -> pa.RecordBatch:
    """Rows as a batch; names and types as in a schema string."""
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "double": pa.float64()}
    fields = [field.split() for field in names.split(", ")]
    columns = list(zip(*rows)) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields)], [name for name, _ in fields])


def read_entries(table: pa.Table, hash_bytes: int) -> Entries:
    """All entries that were sent to a bucket, in order of (hash, owner, position)."""
    owner, position, hashes, mark = [], [], [], []
    for n, payload in zip(table["n"].to_pylist(), table["payload"]):
        data = np.frombuffer(payload.as_buffer(), np.uint8)
        owner.append(unpack_column(data[: 8 * n], np.int64, n))
        position.append(unpack_column(data[8 * n : 12 * n], np.uint32, n))
        full = np.zeros((n, 8), np.uint8)
        full[:, :hash_bytes] = data[12 * n : (12 + hash_bytes) * n].reshape(n, -1)
        hashes.append(full.view(np.uint64).reshape(-1))
        mark.append(np.unpackbits(data[(12 + hash_bytes) * n :], count=n).astype(bool))
    entries = Entries(*map(np.concatenate, (owner, position, hashes, mark)))
    order = np.lexsort((entries.position, entries.owner, entries.hash))
    return Entries(*(x[order] for x in entries))


def meet(
    sent: DataFrame, chosen: Callable[[Entries], np.ndarray], hash_bytes: int, target: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Rows of ANSWER for the entries that `chosen` marks; `target` gives the group of each owner.

    `chosen` gets all entries of a bucket in order of (hash, owner,
    position); entries with equal hashes are always in the same bucket.
    """

    def run(table: pa.Table) -> pa.Table:
        if table["bucket"][0].as_py() < 0:
            return table.select(["target", "n", "payload"])
        entries = read_entries(table, hash_bytes)
        found = chosen(entries)
        owner = entries.owner[found]
        return pa.Table.from_batches([batch_of(list(answer_rows(owner, entries.position[found], target(owner))), ANSWER)])

    return sent.groupBy("bucket").applyInArrow(run, ANSWER)


def groups(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For hashes in order: where each group of equal ones begins, and each entry's group."""
    new = np.concatenate(([True], hashes[1:] != hashes[:-1])) if len(hashes) else np.zeros(0, bool)
    return np.flatnonzero(new), np.cumsum(new) - 1
