"""Language identification from character n-grams.

A multinomial logistic regression over TF-IDF weighted pairs and triples of
characters.  It learns with follow-the-regularised-leader, whose elastic-net
penalty leaves most weights at zero, and a temperature fitted on documents set apart
turns its scores into honest probabilities.

A text's score is the mean over its n-grams of one row of a weight table,
so whole batches are scored by table look-ups.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

UNKNOWN = "und"
LETTER = re.compile(r"[^\W\d_]")
BUCKET_BITS = 15
#: Brings the small relative frequencies of n-grams to about 1.
SCALE = 100.0
SLICE_CHARS = 1 << 19


class LanguageModel(NamedTuple):
    """Row g of `weights` has, for each language, what n-gram g adds to its score."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float


def ngrams(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the character pairs and triples of texts, and where each text's begin.

    Texts are lower-cased; ASCII characters other than letters count as blanks.
    """
    lowered = [f" {t.lower()}   " for t in texts]
    chars = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = (chars >= 128) | ((chars >= 97) & (chars <= 122))
    chars = np.where(letter, chars, np.uint32(32))
    pairs = chars[:-2] * np.uint32(0x9E3779B1) + chars[1:-1] * np.uint32(0x85EBCA77)
    triples = pairs + chars[2:] * np.uint32(0xC2B2AE3D) + np.uint32(0x27D4EB2F)
    both = np.empty(2 * len(pairs), np.uint32)
    both[0::2], both[1::2] = pairs, triples
    both ^= both >> np.uint32(15)
    both *= np.uint32(0x2C1B3C6D)
    starts = np.cumsum([0, *map(len, lowered[:-1])])
    return (both >> np.uint32(32 - BUCKET_BITS)).astype(np.int32), 2 * starts


def _frequencies(texts: Sequence[str]) -> np.ndarray:
    """Relative n-gram frequencies, one row per text."""
    grams, starts = ngrams(texts)
    counts = np.diff(np.append(starts, len(grams)))
    cells = np.repeat(np.arange(len(texts)) << BUCKET_BITS, counts) + grams
    table = np.bincount(cells, minlength=len(texts) << BUCKET_BITS).reshape(len(texts), -1)
    return (table * (SCALE / counts[:, None])).astype(np.float32)


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def train(
    sample: Sequence[tuple[str, str]],
    rate: float = 0.5,
    l1: float = 0.02,
    l2: float = 0.01,
    epochs: int = 6,
    batch: int = 64,
) -> LanguageModel:
    """Learn from (text, language) pairs; every fifth pair only sets the temperature.

    Without pairs, the model knows no language.
    """
    sample = [(text, lang) for text, lang in sample if LETTER.search(text)]
    languages = sorted({lang for _, lang in sample})
    size = 1 << BUCKET_BITS
    if not languages:
        return LanguageModel([], np.zeros((size, 0), np.float32), np.zeros(0), 1.0)
    number = {lang: i for i, lang in enumerate(languages)}
    apart = sample[4::5] if len(sample) >= 50 else sample
    learned = [pair for i, pair in enumerate(sample) if i % 5 != 4] if len(sample) >= 50 else sample

    seen = np.zeros(size)
    for at in range(0, len(learned), batch):
        seen += (_frequencies([t for t, _ in learned[at : at + batch]]) > 0).sum(axis=0)
    idf = (np.log((1 + len(learned)) / (1 + seen)) + 1).astype(np.float32)

    # One more feature, always 1, carries the bias.
    weights, leaders, squares = (np.zeros((size + 1, len(languages))) for _ in range(3))
    for _ in range(epochs):
        for at in range(0, len(learned), batch):
            part = learned[at : at + batch]
            x = np.hstack([_frequencies([t for t, _ in part]) * idf, np.ones((len(part), 1), np.float32)])
            miss = _softmax(x @ weights)
            miss[np.arange(len(part)), [number[lang] for _, lang in part]] -= 1
            used = np.flatnonzero(x.any(axis=0))
            gradient = x[:, used].T @ miss / len(part)
            steps = (np.sqrt(squares[used] + gradient**2) - np.sqrt(squares[used])) / rate
            leaders[used] += gradient - steps * weights[used]
            squares[used] += gradient**2
            pull = np.sign(leaders[used]) * np.maximum(np.abs(leaders[used]) - l1, 0)
            weights[used] = -pull / ((1 + np.sqrt(squares[used])) / rate + l2)
    model = LanguageModel(languages, (weights[:-1] * idf[:, None]).astype(np.float32), weights[-1], 1.0)

    scores = np.vstack([language_scores(model, [t for t, _ in apart[at : at + batch]]) for at in range(0, len(apart), batch)])
    right = np.array([number[lang] for _, lang in apart])
    loss = {t: -np.log(_softmax(scores / t)[np.arange(len(right)), right] + 1e-12).mean() for t in np.geomspace(0.1, 10, 41)}
    return model._replace(temperature=float(min(loss, key=loss.get)))


def language_scores(model: LanguageModel, texts: Sequence[str]) -> np.ndarray:
    """Scores of each text (rows) for each language, before calibration."""
    grams, starts = ngrams(texts)
    counts = np.diff(np.append(starts, len(grams)))
    sums = np.stack([np.add.reduceat(column[grams], starts, dtype=np.float64) for column in np.ascontiguousarray(model.weights.T)], axis=1)
    return sums * (SCALE / counts[:, None]) + model.bias


def _identify(shared_model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared_model.value
        for batch in batches:
            texts = batch.column(1).to_pylist()
            found, score = [UNKNOWN] * len(texts), [0.0] * len(texts)
            rows = [i for i, t in enumerate(texts) if t and LETTER.search(t)] if model.languages else []
            while rows:
                part, chars = [], 0
                while rows and chars < SLICE_CHARS:
                    part.append(rows.pop())
                    chars += len(texts[part[-1]])
                chances = _softmax(language_scores(model, [texts[i] for i in part]) / model.temperature)
                for i, best, chance in zip(part, chances.argmax(axis=1), chances.max(axis=1)):
                    found[i], score[i] = model.languages[best], float(chance)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string()), pa.array(score, pa.float64())], ["doc_id", "language", "score"])

    return run


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """`doc_id, language, score` (the language's probability) for each row of `docs`.

    A NULL text or one without a letter gets `und` and 0, as does every text
    when the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select("doc_id", "text").mapInArrow(_identify(shared), "doc_id long, language string, score double")
