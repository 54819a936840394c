"""Merkle proofs against a plain version of the tree."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from rawtally.llm import manifest


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def encoded(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over `nodes`, and for each of them the siblings before and after it, level by level."""
    proofs, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(places):
            first = at - at % 3
            proofs[i].append(("".join(nodes[first:at]), "".join(nodes[at + 1 : first + 3])))
            places[i] = at // 3
        nodes = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], proofs


def expected(rows) -> dict:
    """`id, text`: leaf, subroot, root and proof, from (id, source, text) rows that differ in their id."""
    by_source = defaultdict(list)
    for row in rows:
        by_source[row[1]].append(row)
    trees = {}
    for source, members in by_source.items():
        members.sort(key=lambda r: (r[0] is not None, r[0] or 0, digest(*map(encoded, r))))
        trees[source] = members, plain_tree([digest(*map(encoded, r)) for r in members])
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    root, upper = plain_tree([trees[s][1][0] for s in order])
    found = {}
    for source, above in zip(order, upper):
        members, (subroot, proofs) = trees[source]
        for row, proof in zip(members, proofs):
            found[row] = digest(*map(encoded, row)), subroot, root, proof + above
    return found


def proved(spark, rows):
    # A made-up extra column with a name that the tree could use itself.
    frame = spark.createDataFrame(rows, "id long, source string, text string").withColumn("leaf", F.lit("x")).repartition(5)
    return manifest.with_proofs(frame, manifest.leaf_hash(F.col("id"), F.col("source"), F.col("text")), F.col("source"), [F.col("id")])


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 3, None: 1}, {"": 5, None: 2187, "é": 2188, "z": 730, "y": 1, "x": 27, "w": 28}])
def test_proofs_equal_a_plain_tree(spark, sizes):
    rows = [(i * 7 % 100_003, s, None if i % 11 == 0 else f"text {i}\n") for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    found = proved(spark, rows).collect()
    assert {(r.row.id, r.row.source, r.row.text): (r.leaf, r.subroot, r.root, [tuple(p) for p in r.proof]) for r in found} == expected(rows)
    assert len(found) == len(rows) and {r.row.leaf for r in found} == {"x"}


def test_a_changed_row_no_longer_leads_to_the_root(spark):
    found = proved(spark, [(i, "s", f"text {i}") for i in range(40)])
    changed = manifest.leaf_hash(F.col("row.id"), F.col("row.source"), F.concat("row.text", F.when(F.col("row.id") == 7, "!").otherwise("")))
    wrong = found.where(manifest.folded_root(changed, F.col("proof")) != F.col("root"))
    assert [r.row.id for r in wrong.collect()] == [7]


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    rows = [(None, "s", "a"), (None, "s", "b"), (1, "s", "c"), (1, "s", "c"), (1, None, None)]
    found = proved(spark, rows).withColumn("again", manifest.folded_root(F.col("leaf"), F.col("proof"))).collect()
    assert len(found) == 5 and all(r.again == r.root for r in found)
    assert proved(spark, []).count() == 0
