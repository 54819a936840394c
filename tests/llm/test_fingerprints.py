"""Fingerprints and their groups against comparing all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rawtally.llm import fingerprints, gray_index


def plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_reachable(codes: dict, most_bits: int = 3) -> dict:
    """For each key, the smallest key that links between codes lead to."""
    group = {key: key for key in codes}
    for a in codes:
        for b in codes:
            if a < b and group[a] != group[b] and (codes[a] ^ codes[b]).bit_count() <= most_bits:
                low, high = sorted((group[a], group[b]))
                group = {key: low if g == high else g for key, g in group.items()}
    return group


def test_groups_equal_all_pairs(spark):
    # Made-up texts: copies with small changes, short ones and blank ones.
    rng = random.Random(4)
    texts = [" ".join(f"Word{rng.randrange(900)}" for _ in range(rng.choice([1, 2, 3, 40, 400]))) for _ in range(60)]
    texts += [rng.choice(texts) + rng.choice(["", " end", "\n\tmore words here", " É"]) for _ in range(90)]
    texts += [None, "", " \n", "a", "A", "b a " * 70_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs = docs.withColumns({"fingerprint": F.lit("x"), "fixed": F.lit(1), "component_id": F.lit(2)}).repartition(4)
    codes = {i: plain_fingerprint(text) for i, text in enumerate(texts)}
    found = fingerprints.groups_by_fingerprint(docs).collect()
    groups = smallest_reachable(codes)
    assert {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in found} == {i: (codes[i], groups[i]) for i in codes}
    assert 5 < len(set(groups.values())) < 140


def near_codes(rng, n: int) -> np.ndarray:
    codes = rng.integers(0, 1 << 63, 6, dtype=np.uint64)[rng.integers(0, 6, n)]
    for _ in range(rng.integers(1, 7)):
        codes = codes ^ (np.uint64(1) << rng.integers(0, 64, n).astype(np.uint64))
    return np.unique(codes)


def same_groups(a, b) -> bool:
    return len(set(zip(a, b))) == len(set(a)) == len(set(b))


@pytest.mark.parametrize("fixed", [0, 0xFFFF, 0xFF00FF << 20])
def test_index_finds_the_groups_of_all_pairs(fixed):
    rng = np.random.default_rng(fixed % 97)
    for _ in range(15):
        codes = near_codes(rng, int(rng.integers(1, 150)))
        # Codes that differ in a fixed bit must not be linked, so such a bit counts as four.
        spread = {i: int(c) | (int(c) & fixed) << 64 | (int(c) & fixed) << 128 | (int(c) & fixed) << 192 for i, c in enumerate(codes)}
        found = gray_index.groups_of_near_codes(codes, fixed, 3)
        assert same_groups(found.tolist(), list(smallest_reachable(spread).values()))


def test_crowded_places_are_split_without_losing_links(spark):
    codes = near_codes(np.random.default_rng(3), 400).view(np.int64).tolist()
    frame = spark.createDataFrame([(c,) for c in codes], "fingerprint long")
    links = {(r.fingerprint, r.near) for r in fingerprints.linked_fingerprints(frame, most_together=20).collect()}
    group = {c: c for c in codes}
    for a, b in links:
        low, high = sorted((group[a], group[b]))
        group = {c: low if g == high else g for c, g in group.items()}
    expected = smallest_reachable({c: c % (1 << 64) for c in codes})
    assert same_groups([group[c] for c in codes], [expected[c] for c in codes])


def test_rows_without_ids_and_empty_tables(spark):
    rows = [(None, "a b c d"), (None, None), (5, "a b c d"), (5, "a b c d"), (7, "x y z")]
    found = fingerprints.groups_by_fingerprint(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 5), (5, 5), (5, 5), (7, 7)]
    assert fingerprints.groups_by_fingerprint(spark.createDataFrame([], "doc_id long, text string")).count() == 0
