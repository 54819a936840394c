"""Grouping near-duplicate documents.

A text is the set of its runs of a few consecutive words (shingles).  Two
texts are linked when their sets overlap enough, and linked texts form
groups.  To find links without comparing all pairs, every set gets a MinHash
signature; two sets agree in a coordinate as often as they overlap.

Documents are posted under each of their coordinate values.  A linked pair
agrees in most coordinates, so it also meets in the shortest of its lists:
only those are joined, and the long ones are skipped and looked up in the
signatures afterwards.  Links count only when the full sets confirm them.

Texts with equal sets stand behind one of them from the start.  Nor are all
pairs of a group compared: members are first compared with the hub of each
list, its best connected text.  What that leaves apart is usually a text just
below the limit.  With the shingles of each text in order of rarity, two
linked texts also share one of the first few, so only texts that meet there
are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rawtally.llm.meeting import ANSWER, SENT, Entries, batch_of, bucket_count, groups, known_answers, meet, positions_by_owner, read_answers, send
from rawtally.llm.words import LOWER, find_words, is_repeated, mix, run_hashes, text_slices, word_hashes, words_left
from rawtally.operators.components import link_components
from rawtally.storage import stored

COORDINATES = 64
#: Of 64 coordinates, two sets that overlap by 80% agree in fewer than 36 once in 300,000 pairs.
LEAST_MATCHES = 36
BLOCK = 2048
_random = np.random.default_rng(20)
FACTORS = (_random.integers(0, 2**63, (COORDINATES, 1), dtype=np.uint64) << np.uint64(1)) | np.uint64(1)
OFFSETS = _random.integers(0, 2**63, (COORDINATES, 1), dtype=np.uint64)


def shingle_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """For each text, the sorted hashes of its runs of `length` words.

    A-Z count as lower case.  A shorter text has one run, of all its words; a text without words has none.
    """
    for part in text_slices(texts):
        data = LOWER[part.data]
        words = find_words(data, part.bounds)
        if not len(words.start):
            yield from [np.zeros(0, np.uint64)] * (len(part.bounds) - 1)
            continue
        at = np.arange(len(words.start))
        runs = run_hashes(word_hashes(data, words), at, at + np.minimum(words_left(words.first), length))
        for a, b in zip(words.first[:-1], words.first[1:]):
            mine = np.sort(runs[a : max(b - length + 1, min(a + 1, b))])
            yield mine[np.concatenate(([True], mine[1:] != mine[:-1]))] if len(mine) else mine


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of COORDINATES hash functions over a set."""
    least = np.full(COORDINATES, 2**32 - 1, np.uint64)
    for at in range(0, len(shingles), BLOCK):
        np.minimum(least, ((shingles[at : at + BLOCK] * FACTORS + OFFSETS) >> np.uint64(32)).min(axis=1), out=least)
    return least.astype(np.uint32).view(np.int32)


def _identity(shingles: np.ndarray) -> tuple[int, int]:
    """128 bits that only equal sets share."""
    with np.errstate(over="ignore"):
        return int(shingles.sum(dtype=np.uint64).view(np.int64)), int(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).view(np.int64))


SIGNED = "doc_id long, n_shingles long, set_a long, set_b long, signature array<int>"


def _sign(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, a, b, signatures = [], [], [], []
            for shingles in shingle_sets(batch.column(1), length):
                n.append(len(shingles))
                for column, half in zip((a, b), _identity(shingles)):
                    column.append(half)
                signatures.append(signature(shingles))
            ends = pa.array(np.arange(0, (len(n) + 1) * COORDINATES, COORDINATES, dtype=np.int32))
            values = pa.array(np.concatenate(signatures) if signatures else np.zeros(0, np.int32))
            columns = [batch.column(0), *[pa.array(x, pa.int64()) for x in (n, a, b)], pa.ListArray.from_arrays(ends, values)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_a", "set_b", "signature"])

    return run


def _gather_sets(length: int):
    """Full sets of the documents that stand for a class."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, a, b, shingles in zip(*[batch.column(i).to_pylist() for i in (0, 2, 3)], shingle_sets(batch.column(1), length)):
                if _identity(shingles) == (a, b):
                    rows.append((doc_id, signature(shingles).tobytes(), shingles.tobytes()))
            yield batch_of(rows, "id long, signature binary, shingles binary")

    return run


def _confirm(percent: int, least_matches: int):
    """Pairs that agree in `least_matches` coordinates and whose full sets overlap by `percent` or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = np.zeros(batch.num_rows, bool)
            for i, (mine, other) in enumerate(zip(batch.column(2), batch.column(4))):
                if (np.frombuffer(mine.as_buffer(), np.int32) == np.frombuffer(other.as_buffer(), np.int32)).sum() >= least_matches:
                    sets = [np.frombuffer(batch.column(c)[i].as_buffer(), np.uint64) for c in (3, 5)]
                    both = np.sort(np.concatenate(sets))
                    common = int((both[1:] == both[:-1]).sum())
                    kept[i] = 100 * common >= percent * (len(both) - common)
            yield batch.select([0, 1]).filter(pa.array(kept))

    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int, least_matches: int = LEAST_MATCHES) -> DataFrame:
    mine, other = (sets.select(F.col("id").alias(f"_{x}"), F.col("signature").alias(f"{x}_signature"), F.col("shingles").alias(f"{x}_shingles")) for x in "ab")
    joined = pairs.join(mine, F.col("a") == F.col("_a")).join(other, F.col("b") == F.col("_b"))
    return joined.select("a", "b", "a_signature", "a_shingles", "b_signature", "b_shingles").mapInArrow(_confirm(percent, least_matches), "a long, b long")


def _send_sets(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column(1)]
            sizes = np.array([len(x) for x in sets], np.int64)
            owner = np.repeat(batch.column(0).to_numpy().astype(np.int64), sizes)
            position = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            hashes = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
            repeated = is_repeated(hashes)
            at = np.flatnonzero(repeated)
            _, firsts = np.unique(hashes[at], return_index=True)
            rows = list(known_answers(owner[at], position[at], owner[at] % buckets, buckets))
            sent = ~repeated
            sent[at[firsts]] = True
            yield batch_of(rows + list(send(Entries(owner[sent], position[sent], hashes[sent], repeated[sent]), buckets, 5)), SENT)

    return run


def _in_two_sets(entries: Entries) -> np.ndarray:
    first, group = groups(entries.hash)
    return (np.diff(np.append(first, len(group))) > 1)[group] if len(first) else np.zeros(0, bool)


def _gather_shared(table: pa.Table) -> pa.Table:
    found = read_answers(table["n"].to_pylist(), table["payload"].to_pylist())
    return pa.Table.from_batches([batch_of(list(positions_by_owner(*found)), "id long, shared binary")])


def shared_shingles(sets: DataFrame, buckets: int) -> DataFrame:
    """`id, shared`: which shingles of each set another set has too, as 32-bit positions in the set."""
    sent = sets.select("id", "shingles").mapInArrow(_send_sets(buckets), SENT)
    answers = meet(sent, _in_two_sets, 5, lambda doc_id: doc_id % buckets)
    return answers.groupBy("target").applyInArrow(_gather_shared, "id long, shared binary")


def _one_row_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each shared shingle of `id, component, n, shared, shingles`."""
    for batch in batches:
        sets = [np.frombuffer(x.as_buffer(), np.uint64)[np.frombuffer(at.as_buffer(), np.uint32)] for at, x in zip(batch.column(3), batch.column(4))]
        rows = pa.array(np.repeat(np.arange(len(sets)), [len(x) for x in sets]))
        values = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
        yield pa.RecordBatch.from_arrays([*[batch.column(i).take(rows) for i in range(3)], pa.array(values.view(np.int64))], ["id", "component", "n", "shingle"])


def _size_class(n: Column) -> Column:
    return F.floor(F.log(F.greatest(n, F.lit(1.0))) / np.log(1.1))


def _leading_posts(texts: DataFrame, percent: int) -> DataFrame:
    """Rarest shared shingles of each text, enough for linked texts to meet in one; `texts` has `id, component, n, shared, shingles`.

    `left` counts the text's shared shingles from this one on; `weight` is higher for texts that share more with others.
    """
    rows = stored(texts.mapInArrow(_one_row_each, "id long, component long, n long, shingle long"), "open-shingles")
    # Shingles of one component only are common to no pair in question.
    known = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("texts"), F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    ranked = rows.join(known.select("shingle", "texts"), "shingle").groupBy("id", "component", "n").agg(F.array_sort(F.collect_list(F.struct("texts", "shingle"))).alias("ranked"))
    # Linked texts share `percent` of n shingles or more, so the first common one leaves as many from it on.
    leading = F.size("ranked") - F.ceil(F.col("n") * percent / 100) + 1
    weight = F.aggregate("ranked", F.lit(0).cast("long"), lambda total, e: total + e["texts"])
    first = F.posexplode(F.slice("ranked", F.lit(1), leading.cast("int")))
    posts = ranked.where(leading > 0).select("id", "component", "n", weight.alias("weight"), F.size("ranked").alias("size"), first)
    return stored(posts.select("id", "component", "n", "weight", F.col("col.shingle").alias("shingle"), (F.col("size") - F.col("pos")).alias("left")), "leading-shingles")


def _hub_pairs(posts: DataFrame) -> DataFrame:
    """Pairs `a, b` of each text and the heaviest one that has a leading shingle in common with it, if components differ."""
    hubs = posts.groupBy("shingle").agg(F.max(F.struct("weight", "id", "component")).alias("hub"))
    met = posts.join(hubs, "shingle").where(F.col("component") != F.col("hub.component"))
    return met.select(F.least("id", "hub.id").alias("a"), F.greatest("id", "hub.id").alias("b")).distinct()


def _open_pairs(posts: DataFrame, percent: int) -> DataFrame:
    """Pairs `a, b` of different components that may be linked, from their leading posts."""
    by_group = posts.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("members"))
    mains = by_group.groupBy("shingle").agg(F.max(F.struct("members", "component"))["component"].alias("main"), F.count(F.lit(1)).alias("parts"))
    # With c common of n and m shingles, c / (n + m - c) >= p means c >= (n + m) * p / (1 + p).
    smallest = F.col("n") * percent / 100 - 1e-6
    largest = F.least(F.col("n") * 100 / percent, F.col("left") * (100 + percent) / percent - F.col("n")) + 1e-6
    posts = posts.join(mains.where("parts > 1").drop("parts"), "shingle").where(largest >= smallest)
    posts = posts.withColumns({"own": _size_class(F.col("n")), "other": F.explode(F.sequence(_size_class(smallest), _size_class(largest)))})
    posts = stored(posts, "posts")
    apart = posts.where("component != main").select(*[F.col(c).alias(f"_{c}") for c in posts.columns])
    meets = (F.col("shingle") == F.col("_shingle")) & (F.col("own") == F.col("_other")) & (F.col("other") == F.col("_own"))
    fits = F.least("left", "_left") * (100 + percent) >= (F.col("n") + F.col("_n")) * percent
    found = posts.join(apart, meets & fits & (F.col("component") != F.col("_component")))
    return found.select(F.least("id", "_id").alias("a"), F.greatest("id", "_id").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """`doc_id, n_shingles, component_id` for each row of `docs`.

    Documents are linked when `percent` of all shingles of both, each of `length`
    words, are common to both.  `component_id` is the smallest doc_id
    that links lead to.  Documents without words are linked with nothing,
    and rows without a doc_id have no component.  Repeated rows share theirs.
    """
    signed = stored(docs.select("doc_id", "text").mapInArrow(_sign(length), SIGNED), "signatures")
    identity = ["n_shingles", "set_a", "set_b"]
    some = signed.where("n_shingles > 0 and doc_id is not null")
    classes = stored(some.groupBy(*identity).agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature")), "equal-sets")

    # Lists with one document link nothing; each document keeps its shortest others.
    posts = classes.select("id", F.posexplode("signature")).select("id", (F.col("pos").cast("long") * 2**32 + F.col("col")).alias("list"))
    lists = stored(posts.groupBy("list").agg(F.count(F.lit(1)).alias("size")).where("size > 1"), "shared-values")
    own = posts.join(lists, "list").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("size", "list"))).alias("own"))
    own = own.where(F.size("own") >= LEAST_MATCHES)
    weight = F.aggregate("own", F.lit(0).cast("long"), lambda total, e: total + e["size"])
    shortest = F.slice("own", F.lit(1), F.size("own") - LEAST_MATCHES + 1)
    candidates = stored(own.select("id", weight.alias("weight"), shortest["list"].alias("lists")), "short-lists")

    wanted = candidates.select("id").join(classes.select("id", "set_a", "set_b"), "id")
    texts = docs.select("doc_id", "text").join(wanted, F.col("doc_id") == F.col("id")).select("doc_id", "text", "set_a", "set_b")
    sets = stored(texts.mapInArrow(_gather_sets(length), "id long, signature binary, shingles binary"), "full-sets")

    members = candidates.select("id", "weight", F.explode("lists").alias("list"))
    hubs = stored(members.groupBy("list").agg(F.max(F.struct("weight", "id"))["id"].alias("hub")), "list-hubs")
    pairs = members.join(hubs, "list").where("id != hub").select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct()
    links = stored(_confirmed(pairs, sets, percent), "links")
    found = link_components(links).select(F.col("node").alias("id"), "component")

    # Only texts that share enough shingles with any others can have links that are not found yet.
    shared = shared_shingles(sets, bucket_count(docs))
    known = candidates.join(shared, "id").join(classes.select("id", F.col("n_shingles").alias("n")), "id").join(found, "id", "left")
    known = stored(known.where(F.octet_length("shared") / 4 * 100 >= F.col("n") * percent).select("id", F.coalesce("component", "id").alias("component"), "n", "shared", "lists"), "linkable")
    posted = known.select("id", "component", F.explode("lists").alias("list"))
    split = posted.groupBy("list").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    texts = known.drop("lists").join(posted.join(split, "list").select("id").distinct(), "id").join(sets.select("id", "shingles"), "id")
    leading = _leading_posts(texts, percent)
    # Most texts of a group are linked with its heaviest one, and need no comparison with each other then.
    near = stored(_confirmed(_hub_pairs(leading), sets, percent, 0), "open-links")
    if not near.isEmpty():
        links = stored(links.union(near), "more-links")
        found = link_components(links).select(F.col("node").alias("id"), "component")
        leading = stored(leading.drop("component").join(found, "id", "left").withColumn("component", F.coalesce("component", "id")), "leading-shingles")
    rest = stored(_open_pairs(leading, percent), "open-pairs")
    if not rest.isEmpty():
        found = link_components(links.union(_confirmed(rest, sets, percent, 0))).select(F.col("node").alias("id"), "component")

    groups_of = stored(classes.join(found, "id", "left").select(*[F.col(c).alias(f"_{c}") for c in identity], F.coalesce("component", "id").alias("_component")), "groups")
    same = F.lit(True)
    for c in identity:
        same = same & (F.col(c) == F.col(f"_{c}"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("_component", "doc_id"))
    return signed.drop("signature").join(groups_of, same, "left").select("doc_id", "n_shingles", component.alias("component_id"))
