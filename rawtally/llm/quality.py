"""Quality scores from the statistics of a text.

Good texts resemble each other in length of words, share of symbols,
repetition and so on; poor ones differ in several ways at once.  A quadratic
discriminant describes each class by the mean and covariance of those
statistics.  Covariances are shrunk towards a common, simpler one, so that
classes with few documents, or statistics that never vary, do no harm.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rawtally.llm.labels import TextSample
from rawtally.llm.words import SPACED, find_words, is_repeated, of_text, run_hashes, sums_by_text, text_slices, word_hashes, words_left


def _members(characters: bytes) -> np.ndarray:
    table = np.zeros(256, np.int8)
    table[list(characters)] = 1
    return table


UPPER = _members(bytes(range(0x41, 0x5B)))
LETTER = _members(bytes([*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC0, 0x100)]))
DIGIT = _members(b"0123456789")
STOP = _members(b".,;:?'\"()-")
FIRST_BYTE = _members(bytes([*range(0x80), *range(0xC0, 0x100)]))
SYMBOL = _members(bytes(c for c in range(0x21, 0x7F) if not (LETTER[c] or DIGIT[c] or STOP[c])))


class QualityModel(NamedTuple):
    """Standardisation of the statistics; mean, inverse Cholesky factor and log density constant of classes 0 and 1."""

    centre: np.ndarray
    spread: np.ndarray
    means: np.ndarray
    whiten: np.ndarray
    constants: np.ndarray
    scale: float


def document_statistics(texts: pa.Array) -> np.ndarray:
    """One row of transformed statistics for each text; all are finite, also for empty texts.

    Logarithm of the number of words, their mean length, square roots of
    the shares of symbols, capitals, digits and punctuation, of words that
    repeat the one before, of words in repeated three-word windows and of words that
    occur twice, and the logarithm of words per line.
    """
    parts = [np.zeros((0, 10))]
    for part in text_slices(texts):
        data, bounds = part.data, part.bounds
        words = find_words(data, bounds, SPACED)
        hashes = word_hashes(data, words) if len(words.start) else np.zeros(0, np.uint64)
        n_words = np.diff(words.first)
        per_word = 1.0 / np.maximum(n_words, 1)
        marks = {name: sums_by_text(table[data], bounds) for name, table in (("symbol", SYMBOL), ("upper", UPPER), ("letter", LETTER), ("digit", DIGIT), ("stop", STOP), ("char", FIRST_BYTE))}
        lines = 1 + sums_by_text(data == 10, bounds)
        at = np.arange(len(hashes))
        left = words_left(words.first)
        same = np.zeros(len(hashes), bool)
        same[1:] = (hashes[1:] == hashes[:-1]) & (left[:-1] > 1)
        windows = of_text(run_hashes(hashes, at, at + np.minimum(left, 3)), words.first)
        again = is_repeated(windows) & (left >= 3)
        twice = is_repeated(of_text(hashes, words.first))
        chars = np.maximum(marks["char"], 1)
        parts.append(
            np.column_stack(
                [
                    np.log1p(n_words),
                    np.log1p(marks["char"] * per_word),
                    np.sqrt(marks["symbol"] / chars),
                    np.sqrt(marks["upper"] / np.maximum(marks["letter"], 1)),
                    np.sqrt(marks["digit"] / chars),
                    np.sqrt(marks["stop"] / chars),
                    np.sqrt(sums_by_text(same, words.first) * per_word),
                    np.sqrt(sums_by_text(again, words.first) * per_word),
                    np.sqrt(sums_by_text(twice, words.first) * per_word),
                    np.log1p(n_words / lines),
                ]
            )
        )
    return np.vstack(parts)


def train(sample: TextSample | Sequence[tuple[str, int]], shrinkage: float = 0.1) -> QualityModel:
    """Learn from (text, 0 or 1) pairs; 1 is good.

    Each class covariance is `shrinkage` parts the pooled one's diagonal.  The
    difference of log densities is then scaled to fit the labels.  Without
    pairs of both kinds every text scores the share of good ones.
    """
    texts, labels = TextSample.of(sample)
    labels = np.array([int(label) for label in labels], np.int64)
    x = document_statistics(texts)
    d = x.shape[1]
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    prior = np.log([1 - share, share])
    if min(labels.sum(), len(labels) - labels.sum()) < 2:
        return QualityModel(np.zeros(d), np.ones(d), np.zeros((2, d)), np.zeros((2, d, d)), prior, 1.0)
    centre, spread = x.mean(axis=0), x.std(axis=0) + 1e-6
    x = (x - centre) / spread
    means = np.stack([x[labels == k].mean(axis=0) for k in (0, 1)])
    pooled = np.diag(((x - means[labels]) ** 2).mean(axis=0) + 1e-3)
    whiten, constants = [], []
    for k in (0, 1):
        factor = np.linalg.cholesky((1 - shrinkage) * np.cov(x[labels == k].T) + shrinkage * pooled)
        whiten.append(np.linalg.inv(factor))
        constants.append(prior[k] - np.log(np.diag(factor)).sum())
    model = QualityModel(centre, spread, means, np.stack(whiten), np.array(constants), 1.0)
    margin = _margins(model, x * spread + centre)
    loss = {s: np.logaddexp(0, np.where(labels == 1, -1, 1) * margin * s).mean() for s in np.geomspace(0.05, 2, 40)}
    return model._replace(scale=float(min(loss, key=loss.get)))


def _margins(model: QualityModel, statistics: np.ndarray) -> np.ndarray:
    """Log density of class 1 less that of class 0."""
    x = (statistics - model.centre) / model.spread
    density = [c - 0.5 * (((x - m) @ w.T) ** 2).sum(axis=1) for m, w, c in zip(model.means, model.whiten, model.constants)]
    return density[1] - density[0]


def quality_scores(model: QualityModel, texts: pa.Array) -> np.ndarray:
    """The chance that each text is a good one."""
    return 1 / (1 + np.exp(-np.clip(_margins(model, document_statistics(texts)) * model.scale, -500, 500)))


def _score(shared_model, text_at: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(quality_scores(shared_model.value, batch.column(text_at)))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, "_quality"])

    return run


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """All columns of `docs` and `_quality`, from 0 (poor) to 1 (good).

    NULL and empty texts are scored like any other, by their statistics.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = docs.select("*", F.lit(0.0).alias("_quality")).schema
    return docs.mapInArrow(_score(shared, docs.columns.index("text")), schema)
