"""Base runs that cross line, block and stretch borders, against whole records."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from rawtally.plans import kmers
from tests.conftest import landing


def plain_counts(lines: list[str], k: int) -> dict[str, int]:
    records = [""]
    for line in lines:
        records = [*records, ""] if line.startswith(">") else [*records[:-1], records[-1] + line.upper()]
    found = Counter()
    for text in records:
        for run in (text[i : i + k] for i in range(len(text) - k + 1)):
            if set(run) <= set("ACGT"):
                found[min(run, run[::-1].translate(str.maketrans("ACGT", "TGCA")))] += 1
    return dict(found)


# Made-up records; lines as short as one letter make a run cross many of them.
@pytest.mark.parametrize("longest, k, block", [(1, 8, 7), (5, 3, 40), (90, 8, 300), (3, 8, 1 << 23)])
def test_counts_do_not_depend_on_line_width(spark, monkeypatch, longest, k, block):
    monkeypatch.setattr(kmers, "_STRETCH", 20)
    rng = random.Random(longest)
    lines = []
    for i in range(150):
        lines.append(f">r{i}" if rng.random() < 0.05 else "".join(rng.choice("ACGTacgtACGTN\t") for _ in range(rng.randrange(longest + 1))))
    frame = landing(spark, lines, "a.fa").union(landing(spark, lines[::-1], "b.fa")).repartition(5)
    expected = Counter(plain_counts(lines, k)) + Counter(plain_counts(lines[::-1], k))
    assert {r.kmer: r.n for r in kmers.kmer_counts(frame, k, block).collect()} == dict(expected)
