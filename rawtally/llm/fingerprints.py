"""Near copies of texts, found through 64-bit fingerprints.

A text's fingerprint has a bit set if more than half of the hashes of its
three-word shingles have it, so texts that share most shingles differ in few
bits.  Documents are linked if their fingerprints differ in three bits at
most, and grouped by their links.

Two such fingerprints agree in at least one of their four quarters.  Every
distinct fingerprint therefore goes, once for each quarter, to where all those
with the same quarter are; there an index in Gray order finds the links.  If
too many meet, the remaining bits are quartered again, until they fit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rawtally.llm.gray_index import groups_of_near_codes
from rawtally.operators.components import link_components
from rawtally.storage import stored

SHINGLE_WORDS = 3
HASH_SEED = 42
MOST_BITS = 3
#: Fingerprints that one call of the index gets at most, and about as many as it should get.
MOST_TOGETHER = 1 << 17
CODES_IN_SLICE = 1 << 13
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None) -> int:
    """The fingerprint of a text as a signed integer; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *accumulate(len(word) + 1 for word in words)]
    spans = zip(starts, starts[SHINGLE_WORDS:]) if len(words) >= SHINGLE_WORDS else [(0, starts[-1])]
    hashes = np.array([xxh64_intdigest(joined[a : b - 1], HASH_SEED) for a, b in spans], np.uint64)
    set_in = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _HASHES_AT_ONCE):
        part = hashes[at : at + _HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        set_in += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_in > len(hashes)).view(np.int64)[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = [fingerprint(text.as_py()) for text in batch["text"]]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(codes, pa.int64())], ["doc_id", "fingerprint"])


def _quarters(fixed: int) -> list[int]:
    """`fixed` with each quarter of the other bits added; as signed integers."""
    free = [bit for bit in range(64) if not fixed >> bit & 1]
    parts = [free[i * len(free) // 4 : (i + 1) * len(free) // 4] for i in range(4)]
    return [int(np.uint64((fixed | sum(1 << bit for bit in part)) & (1 << 64) - 1).astype(np.int64)) for part in parts]


def _meeting_places(codes: DataFrame, most_together: int) -> DataFrame:
    """`fingerprint, fixed`: each fingerprint with the bits that its partners at a place share with it.

    Any two fingerprints that differ in three bits or fewer meet at one place at least.
    """
    done, masks = None, _quarters(0)
    places = codes.select("fingerprint", F.explode(F.array(*map(F.lit, masks))).alias("fixed"))
    while True:
        here = F.col("fingerprint").bitwiseAND(F.col("fixed"))
        crowds = places.groupBy("fixed", here.alias("value")).count().where(F.col("count") > most_together)
        crowds = stored(crowds.select(F.col("fixed").alias("_fixed"), F.col("value").alias("_value")), "crowded-places")
        if crowds.isEmpty():
            return places if done is None else done.union(places)
        crowded = (F.col("fixed") == F.col("_fixed")) & (here == F.col("_value"))
        calm = places.join(crowds, crowded, "left_anti")
        done = calm if done is None else done.union(calm)
        finer = {mask: _quarters(mask & (1 << 64) - 1) for mask in masks}
        masks = [mask for parts in finer.values() for mask in parts]
        parts = F.create_map(*[F.lit(x) if isinstance(x, int) else F.array(*map(F.lit, x)) for item in finer.items() for x in item])
        places = stored(places.join(crowds, crowded, "left_semi").select("fingerprint", F.explode(parts[F.col("fixed")]).alias("fixed")), "split-places")


def _links(table: pa.Table) -> pa.Table:
    """Each fingerprint of a slice that has a near one, with the one that stands for its group."""
    codes, fixed = (table[name].to_numpy() for name in ("fingerprint", "fixed"))
    found = [np.zeros((0, 2), np.int64)]
    for mask in np.unique(fixed):
        own = codes[fixed == mask]
        other = own[groups_of_near_codes(own.view(np.uint64), int(mask) & (1 << 64) - 1, MOST_BITS)]
        found.append(np.column_stack([own, other])[own != other])
    return pa.table(list(map(pa.array, np.concatenate(found).T)), ["fingerprint", "near"])


def linked_fingerprints(codes: DataFrame, most_together: int = MOST_TOGETHER) -> DataFrame:
    """Links that join all distinct values of `fingerprint` within three bits of each other, not every pair of them."""
    places = _meeting_places(codes, most_together)
    slices = 1 + 4 * codes.count() // CODES_IN_SLICE
    value = F.xxhash64("fixed", F.col("fingerprint").bitwiseAND(F.col("fixed")))
    return places.withColumn("slice", F.pmod(value, F.lit(slices))).groupBy("slice").applyInArrow(_links, "fingerprint long, near long")


def groups_by_fingerprint(docs: DataFrame) -> DataFrame:
    """`doc_id, fingerprint, component_id` for each row of `docs` (`doc_id, text`).

    `component_id` is the smallest `doc_id` that links lead to, the row's own
    included; rows without an id get one only from others.  A NULL, empty or
    blank text has fingerprint 0 and is linked like any other, and rows that
    repeat are in one group.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    marked = stored(docs.select("doc_id", "text").mapInArrow(_fingerprints, f"doc_id {kind}, fingerprint long"), "fingerprints")
    codes = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("_first")), "distinct-fingerprints")
    groups = link_components(stored(linked_fingerprints(codes.select("fingerprint")), "near-fingerprints"))
    members = codes.join(groups.select(F.col("node").alias("fingerprint"), "component"), "fingerprint", "left")
    members = members.select("fingerprint", "_first", F.coalesce("component", "fingerprint").alias("_group"))
    firsts = members.groupBy("_group").agg(F.min("_first").alias("component_id"))
    return marked.join(members.join(firsts, "_group").select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")
