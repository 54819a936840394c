"""Which tokens of one tokenizer cover the same text as those of another.

Both tokenizers cut a text, with a space before it, into stretches of bytes.
Where a token of each ends at the same byte, a group ends.  Tokens of the two
sides in one group are linked.  Over the corpus, the number of documents that
hold a link tells usual links from accidents, and the most usual partner of a
token shows how to carry its embedding over to the other vocabulary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rawtally.llm.pair_counts import DOC_BITS, RUN, RUN_KINDS, RUNS_TOGETHER, record_keys, run_columns, summed, sums_by_document
from rawtally.llm.token_bytes import ByteTokens, PieceTokens, load
from rawtally.llm.words import sorted_runs
from rawtally.storage import stored

#: Links that a run holds before it is written.
LINKS_IN_RUN = 1 << 22
#: Groups with more links are reduced to distinct tokens first.
_BIG_GROUP = 1 << 12
_LINKS_AT_ONCE = 1 << 21
_SLICE_CHARS = 1 << 20

_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


class Side(NamedTuple):
    """Tokens of one tokenizer over several texts, in order, with the group that each is in."""

    ids: np.ndarray
    group: np.ndarray


class Aligned(NamedTuple):
    """Texts cut by two tokenizers; `text` is the text of each group."""

    a: Side
    b: Side
    text: np.ndarray


def _is_in(values: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Whether each of `values` is among `others`; both are in order."""
    if not len(others):
        return np.zeros(len(values), bool)
    return others[np.minimum(np.searchsorted(others, values), len(others) - 1)] == values


def align(texts: list[str | None], a: ByteTokens, b: PieceTokens) -> Aligned:
    """Tokens and groups of all texts; none for texts that a tokenizer does not give back byte by byte."""
    ids_a, ids_b = [], []
    for text in texts:
        own_a, own_b, data = [], [], b""
        if text:
            own_a, own_b, data = a.encode(" " + text), b.encode(text), b" " + text.encode()
        same = b"".join(map(a.bytes.__getitem__, own_a)) == data == b"".join(map(b.bytes.__getitem__, own_b))
        ids_a.append(np.array(own_a if same else [], np.int64))
        ids_b.append(np.array(own_b if same else [], np.int64))
    text_of_a = np.repeat(np.arange(len(texts)), list(map(len, ids_a)))
    ids_a, ids_b = np.concatenate(ids_a), np.concatenate(ids_b)
    end_a, end_b = np.cumsum(a.lengths[ids_a]), np.cumsum(b.lengths[ids_b])
    last_a, last_b = _is_in(end_a, end_b), _is_in(end_b, end_a)
    return Aligned(Side(ids_a, np.cumsum(last_a) - last_a), Side(ids_b, np.cumsum(last_b) - last_b), text_of_a[last_a])


def _distinct_in(side: Side, big: np.ndarray) -> tuple[Side, np.ndarray]:
    """The side with every token once in each of the `big` groups, and how often it is there."""
    many = big[side.group]
    keys, times = sorted_runs(side.group[many] << 32 | side.ids[many])
    group, ids = np.append(side.group[~many], keys >> 32), np.append(side.ids[~many], keys & 0xFFFFFFFF)
    order = np.argsort(group, kind="stable")
    return Side(ids[order], group[order]), np.append(np.ones(len(group) - len(times), np.int64), times)[order]


def links(found: Aligned) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Record keys of linked tokens and how often each link occurs, with texts numbered from 0.

    A group whose tokens never end together may have more links than fit in
    memory, so it is reduced to distinct tokens, and links are made in pieces.
    """
    n = len(found.text)
    big = np.bincount(found.a.group, minlength=n) * np.bincount(found.b.group, minlength=n) > _BIG_GROUP
    (a, times_a), (b, times_b) = _distinct_in(found.a, big), _distinct_in(found.b, big)
    in_group = np.bincount(b.group, minlength=n)
    first_b = np.cumsum(in_group) - in_group
    partners = in_group[a.group]
    made = np.cumsum(partners)
    at = 0
    while at < len(a.ids):
        to = max(at + 1, int(np.searchsorted(made, (made[at - 1] if at else 0) + _LINKS_AT_ONCE, "right")))
        n_each, group = partners[at:to], a.group[at:to]
        left = np.repeat(np.arange(at, to), n_each)
        right = np.arange(len(left)) + np.repeat(first_b[group] - np.cumsum(n_each) + n_each, n_each)
        yield record_keys(a.ids[left], b.ids[right], found.text[a.group[left]]), times_a[left] * times_b[right]
        at = to


def _digits(largest: int) -> np.ndarray:
    """The decimal digits of 0 to `largest` and a free place, with zero bytes before the first digit."""
    numbers, width = np.arange(largest + 1), len(str(largest))
    tens = 10 ** np.arange(width - 1, -1, -1)
    digits = (numbers[:, None] // tens % 10 + ord("0")).astype(np.uint8)
    digits[(numbers[:, None] < tens) & (tens > 1)] = 0
    return np.column_stack([digits, np.zeros(largest + 1, np.uint8)])


def _group_hashes(found: Aligned, digits: np.ndarray, n_texts: int) -> list[str]:
    """SHA-256 of each text's groups, written as `a1,a2|b1;a3|b2`; an empty string for a text without tokens."""
    (ids_a, group_a), (ids_b, group_b), text = found
    n_a, n_b = np.bincount(group_a, minlength=len(text)), np.bincount(group_b, minlength=len(text))
    before = np.cumsum(n_b) - n_b
    place_a = np.arange(len(ids_a)) + before[group_a]
    place_b = np.arange(len(ids_b)) + np.cumsum(n_a)[group_b]
    written = np.empty((len(ids_a) + len(ids_b), digits.shape[1]), np.uint8)
    written[place_a], written[place_b] = digits[ids_a], digits[ids_b]
    written[:, -1] = ord(",")
    ends = np.cumsum(n_a + n_b)
    written[ends - n_b - 1, -1], written[ends - 1, -1] = ord("|"), ord(";")
    used = written != 0
    letters = np.append(0, np.cumsum(used.sum(axis=1)))
    data = written[used].tobytes()
    edges = letters[np.append(0, ends)[np.searchsorted(text, np.arange(n_texts + 1))]]
    return [sha256(data[x : y - 1]).hexdigest() if y > x else "" for x, y in zip(edges[:-1], edges[1:])]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str | None]]]:
    """Ids and texts of about a million letters, or of one longer text."""
    for batch in batches:
        texts, size = [], 0
        for at, text in enumerate(batch["text"], 1):
            texts.append(text.as_py())
            size += len(texts[-1] or "")
            if size >= _SLICE_CHARS or at == len(batch):
                yield batch["doc_id"].slice(at - len(texts), len(texts)), texts
                texts, size = [], 0


def _counted(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with their sums; sorting alone does for the many keys that count once."""
    once = times == 1
    distinct, n = sorted_runs(keys[once])
    return (distinct, n) if once.all() else summed(np.append(distinct, keys[~once]), np.append(n, times[~once]))


def _rows(columns: dict[str, pa.Array], kinds: dict[str, pa.DataType]) -> pa.RecordBatch:
    """Rows with all columns of `kinds`; those that are not given are NULL."""
    n = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([columns[name].cast(kind) if name in columns else pa.nulls(n, kind) for name, kind in kinds.items()], list(kinds))


def _aligner(a_file: bytes, b_file: bytes, links_in_run: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function over batches of `doc_id, text` that gives a row for each text, and runs of the links in them."""

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = load(ByteTokens, a_file), load(PieceTokens, b_file)
        digits = _digits(max(len(a.bytes), len(b.bytes)))
        run, n_docs, held, size = TaskContext.get().partitionId() << 32, 0, [], 0
        for ids, texts in _slices(batches):
            kinds = {"run": pa.int64(), "at": pa.int32(), "doc_id": ids.type} | dict.fromkeys(_COUNTS, pa.int64()) | {"groups_sha256": pa.string()} | RUN_KINDS
            found = align(texts, a, b)
            n_a, n_b = (np.bincount(side.group, minlength=len(found.text)) for side in (found.a, found.b))
            counts = np.zeros((4, len(texts)), np.int64)
            for row, values in zip(counts, (n_a, n_b, np.ones_like(n_a), n_a * n_b)):
                np.add.at(row, found.text, values)
            at = np.arange(n_docs, n_docs + len(texts))
            hashes = pa.array(_group_hashes(found, digits, len(texts)), pa.string())
            yield _rows({"run": pa.array(np.full(len(texts), run)), "at": pa.array(at), "doc_id": ids, **dict(zip(_COUNTS, map(pa.array, counts))), "groups_sha256": hashes}, kinds)
            for keys, times in links(found):
                held.append((keys + np.uint64(n_docs), times))
                size += len(keys)
            n_docs += len(texts)
            if size >= links_in_run or n_docs >> DOC_BITS - 1:
                yield _rows(run_columns(run, n_docs, *_counted(*map(np.concatenate, zip(*held)))), kinds)
                run, n_docs, held, size = run + 1, 0, [], 0
        if size:
            yield _rows(run_columns(run, n_docs, *_counted(*map(np.concatenate, zip(*held)))), kinds)

    return align_batches


def align_tokens(docs: DataFrame, byte_vocabulary: str, piece_model: str, links_in_run: int = LINKS_IN_RUN, runs_together: int = RUNS_TOGETHER) -> DataFrame:
    """For each row of `docs` (`doc_id, text`): its tokens, groups and links, and how usual the links are.

    The two paths name tokenizer files (see `token_bytes`); vocabularies of
    any size go to the tasks, documents and links stay there.  `n_best` counts
    the links that are the most usual ones of their first token, `count_sum`
    adds up in how many documents each link occurs.  NULL and empty texts, and
    those that a tokenizer does not give back unchanged, have no tokens; rows
    that repeat count as documents of their own.
    """
    a_file, b_file = (Path(path).read_bytes() for path in (byte_vocabulary, piece_model))
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"run long, at int, doc_id {kind}, {', '.join(f'{name} long' for name in _COUNTS)}, groups_sha256 string, {RUN}"
    found = stored(docs.select("doc_id", "text").mapInArrow(_aligner(a_file, b_file, links_in_run), schema), "aligned-texts")
    sums = sums_by_document(found.where("part IS NOT NULL").select("run", *RUN_KINDS), runs_together)
    texts = found.where("part IS NULL").select("run", "at", "doc_id", *_COUNTS, "groups_sha256")
    usual = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("n_best", "count_sum")]
    return texts.join(sums, ["run", "at"], "left").select("doc_id", *_COUNTS, *usual, "groups_sha256")
