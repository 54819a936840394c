"""The corpus queries as they are run, against plain versions over made-up tables."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rawtally.llm import queries, toxicity
from rawtally.llm.labels import training_sample

WORDS = [f"word{i}" for i in range(60)] + ["Straße", "naïve,", "x"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Documents, labels and a benchmark, made up for these tests; some texts are copied, shared in part or missing."""
    rng = random.Random(12)

    def prose(n: int) -> str:
        return "".join(rng.choice(WORDS) + rng.choice([" ", " ", " ", "\n"]) for _ in range(n))

    line, passage = "A line that several documents share, longer than forty letters.", prose(40)
    texts = [prose(rng.randrange(3, 150)) for _ in range(60)]
    texts += [texts[0], texts[1].upper(), texts[2] + " one more", passage + texts[3], texts[4] + passage, None, "", " ", "one"]
    texts += [f"{text}\n{line}" for text in texts[10:17]]
    rows = [(i, text, rng.choice(["en", "de"]), rng.choice(["web", "books", None]), len(text or "")) for i, text in enumerate(texts)]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, i % 2, int(i % 7 == 0)) for i in range(0, 70, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    items = [("q1", " ".join(texts[20].split()[:14])), ("q2", "nothing that any text has in it"), ("q3", "word1 word2")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, rows


def result(frame, *columns) -> dict:
    return {r.doc_id: tuple(r[c] for c in columns) for r in frame.collect()}


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_near_duplicates_of_four_word_shingles(spark, tables):
    folder, rows = tables
    sets = {}
    for i, text, *_ in rows:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    expected = {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert result(queries.near_duplicates_of_documents(spark, folder), "n_shingles", "component_id", "kept") == expected


def test_passages_that_begin_earlier_are_removed(spark, tables):
    folder, rows = tables
    seen, expected = set(), {}
    for i, text, *_ in rows:
        words = (text or "").split()
        cut = set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            cut |= set(range(at, at + 20)) if window in seen else set()
            seen.add(window)
        expected[i] = len(words), len(cut), sha(" ".join(w for k, w in enumerate(words) if k not in cut))
    assert any(n for _, n, _ in expected.values())
    assert result(queries.passage_dedup(spark, folder), "n_words", "n_removed", "kept_sha256") == expected


def test_shared_lines_stay_in_the_last_document(spark, tables):
    folder, rows = tables
    keys = {i: [line.strip(" \t\n\v\f\r").lower() for line in (text or "").split("\n")] for i, text, *_ in rows}
    holders = defaultdict(set)
    for i, found in keys.items():
        for key in found:
            holders[key].add(i)
    lost = {key: max(docs) for key, docs in holders.items() if len(key) >= 40 and len(docs) >= 5}
    expected = {}
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [line for line, key in zip(lines, keys[i]) if lost.get(key, i) == i]
        expected[i] = len(lines), len(lines) - len(kept), sha("\n".join(kept))
    assert lost and result(queries.line_dedup(spark, folder), "n_lines", "n_dropped", "kept_sha256") == expected


def test_benchmark_words_are_hit(spark, tables):
    folder, rows = tables
    def cut(text):
        return "".join(c if c.isalnum() or ord(c) > 127 else " " for c in (text or "").lower()).split(" ")

    items = {r.item_id: [w for w in cut(r.text) if w] for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()}
    expected = {}
    for i, text, *_ in rows:
        words, hit, found = [w for w in cut(text) if w], set(), set()
        for item, phrase in items.items():
            n = min(10, len(phrase))
            windows = {tuple(phrase[k : k + n]) for k in range(len(phrase) - n + 1)}
            for at in range(len(words) - n + 1):
                if tuple(words[at : at + n]) in windows:
                    hit |= set(range(at, at + n))
                    found.add(item)
        expected[i] = len(words), len(hit), len(found), sha(",".join(sorted(found))), bool(hit)
    assert any(n for _, n, *_ in expected.values())
    assert result(queries.benchmark_leaks(spark, folder), "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == expected


def test_mix_targets_share_the_budget_by_weight(spark, tables):
    folder, rows = tables
    sizes = Counter()
    for _, text, _, source, _ in rows:
        sizes[source] += len((text or "").split())
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = dict(zip(order, (3, 1, 2)))
    targets, open_, budget = {}, set(order), 1.5 * sum(sizes.values())
    while open_:
        share = {s: budget * weight[s] / sum(weight[x] for x in open_) for s in open_}
        full = {s for s in open_ if share[s] > 2 * sizes[s]}
        targets |= {s: 2.0 * sizes[s] for s in full} if full else share
        budget -= sum(2 * sizes[s] for s in full)
        open_ = open_ - full if full else set()
    found = queries.source_mix(spark, folder).collect()
    taken = Counter()
    for r in found:
        source = rows[r.doc_id][3]
        assert r.target == pytest.approx(targets[source]) and r.source_size == sizes[source] and r.taken <= 2 * r.size
        taken[source] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 150 for s in order)


def test_insults_are_found_in_few_labels_and_length_is_no_offence():
    # Made-up labelled texts; the insult is a made-up word.
    rng = random.Random(3)

    def prose(n: int) -> str:
        return " ".join(rng.choice(WORDS) + rng.choice(["", "", "."]) for _ in range(n))

    sample = [(prose(80) + (" You are a grumblewort." if i % 8 == 0 else ""), int(i % 8 == 0)) for i in range(64)]
    model = toxicity.train(sample)
    assert 0 < len(model.hashes) < 10 and model.rest < 0.1
    nothing = toxicity.train([(prose(80), int(i % 8 == 0)) for i in range(64)])
    assert nothing.rest < 0.3


def test_toxic_sentences_are_named_and_long_texts_are_not_suspected(spark):
    rng = random.Random(4)
    plain = [" ".join(rng.choice(WORDS) for _ in range(60)) + "." for _ in range(80)]
    model = toxicity.train([(text + (" You grumblewort!" if i % 8 == 0 else ""), int(i % 8 == 0)) for i, text in enumerate(plain)])
    docs = spark.createDataFrame([(1, " ".join(plain * 20)), (2, "Hello. You grumblewort! Bye."), (3, None), (3, "")], "doc_id long, text string")
    found = toxicity.score_toxicity(docs, model).collect()
    assert [r.score >= 0.3 for r in found] == [False, True, False, False]
    assert found[1].sentences == [" You grumblewort!"]


def test_a_rare_language_is_in_the_sample(spark):
    docs = spark.createDataFrame([(i, f"text {i}", "rare" if i in (5, 900) else "common") for i in range(1000)], "doc_id long, text string, lang string")
    sample = training_sample(docs, docs, "lang", 20, each_label=True)
    assert Counter(sample.labels) == {"rare": 2, "common": 18}


def test_passages_with_columns_of_any_name(spark):
    from rawtally.llm.repeated_passages import without_repeated_passages

    text = " ".join(WORDS[:30])
    docs = spark.createDataFrame([(1, text, "a", "b"), (2, "so " + text, "c", "d")], "doc_id long, text string, owner string, starts string")
    assert [(r.doc_id, r.text == text, r.owner, r.starts) for r in without_repeated_passages(docs).orderBy("doc_id").collect()] == [(1, True, "a", "b"), (2, False, "c", "d")]
