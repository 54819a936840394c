"""Aligned tokens and link counts against a plain version over made-up texts."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rawtally.llm import pair_counts, token_alignment

FOLDER = Path(os.environ["TOKENIZER_DIR"])
FILES = str(FOLDER / "byte_bpe_50k.json"), str(FOLDER / "piece_bpe_32k.model")


def plain_groups(text: str | None, a: Tokenizer, b: SentencePieceProcessor) -> list[tuple[list, list]]:
    """Tokens of both sides for each stretch between common ends."""
    if not text:
        return []
    letters = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(x): x for x in letters} | {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in letters)}
    own_a = [(i, bytes(byte_of[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
    own_b = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]
    if not b"".join(t for _, t in own_a) == b"".join(t for _, t in own_b) == (" " + text).encode():
        return []
    groups, left, right = [], 0, 0
    while own_a or own_b:
        if not groups or left == right:
            groups.append(([], []))
            left = right = 0
        if left <= right:
            i, token = own_a.pop(0)
            left += len(token)
            groups[-1][0].append(i)
        else:
            i, token = own_b.pop(0)
            right += len(token)
            groups[-1][1].append(i)
    return groups


def expected(texts: list[str | None]) -> list[tuple]:
    a, b = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    cut = [plain_groups(text, a, b) for text in texts]
    linked = [Counter((x, y) for xs, ys in groups for x in xs for y in ys) for groups in cut]
    count = Counter(pair for pairs in linked for pair in pairs)
    highest: dict = {}
    for (x, _), n in count.items():
        highest[x] = max(n, highest.get(x, 0))
    rows = []
    for groups, pairs in zip(cut, linked):
        written = ";".join(",".join(map(str, xs)) + "|" + ",".join(map(str, ys)) for xs, ys in groups)
        n_best = sum(n for (x, y), n in pairs.items() if count[x, y] == highest[x])
        sums = sum(len(xs) for xs, _ in groups), sum(len(ys) for _, ys in groups), len(groups), sum(pairs.values()), n_best
        rows.append((*sums, sum(n * count[pair] for pair, n in pairs.items()), sha256(written.encode()).hexdigest() if groups else ""))
    return rows


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    words = ["the", "Straße", "tokenizer", "2019", "co-op", "don't", "…", "数据集", "🙂", "x1y2", "naïve", "\n", "\t", "<|endoftext|>", "</s>", "internationally"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randrange(1, 60))) for _ in range(60)]
    return [*texts, texts[0], texts[0], None, "", " ", "a", "two  spaces", "a▁b", "\x00", "é", "é", "ab" * 3_000, " " * 500 + "x", "word " * 30_000]


@pytest.mark.parametrize("sizes", [{}, {"links_in_run": 300, "runs_together": 3}])
def test_alignment_equals_a_plain_version(spark, texts, sizes):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns({"run": F.lit("x"), "n_a": F.lit(1)})
    found = token_alignment.align_tokens(docs.repartition(3), *FILES, **sizes).orderBy("doc_id").collect()
    assert [(r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in found] == expected(texts)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    rows = [(None, "a text"), (3, "a text"), (3, "a text"), (4, None)]
    found = token_alignment.align_tokens(spark.createDataFrame(rows, "doc_id long, text string"), *FILES).collect()
    assert sorted((r.doc_id or 0, r.n_a, r.count_sum) for r in found) == [(0, 2, 6), (3, 2, 6), (3, 2, 6), (4, 0, 0)]
    assert token_alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string"), *FILES).count() == 0


def test_runs_merge_into_sums_in_order(monkeypatch):
    monkeypatch.setattr(pair_counts, "BLOCK_RECORDS", 7)
    rng = np.random.default_rng(1)
    runs = [pair_counts.summed(rng.integers(0, 90, n).astype(np.uint64), rng.integers(1, 5, n)) for n in (0, 1, 30, 80, 80, 400)]
    merged = list(pair_counts.merged([pair_counts._blocks(*run) for run in runs]))
    keys, sums = map(np.concatenate, zip(*merged))
    plain = Counter()
    for run in runs:
        plain.update(dict(zip(*map(np.ndarray.tolist, run))))
    assert list(zip(keys.tolist(), sums.tolist())) == sorted(plain.items())
