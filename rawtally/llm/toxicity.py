"""Toxicity scores that point at the offending sentences.

Labels are known for whole documents only, yet one sentence is enough to
make a document toxic.  So every sentence gets a chance of being toxic, and
the document's chance is that of at least one such sentence (noisy-or).
Training from document labels moves the blame to the sentences that explain
them.

Sentences without a word that tells cannot be blamed.  What the known words
miss is one chance for the whole document, so long texts are not suspected for
their length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rawtally.llm.labels import TextSample
from rawtally.llm.words import ALPHANUMERIC, LOWER, find_words, sorted_runs, text_slices, word_hashes

SENTENCE_END = np.zeros(256, bool)
SENTENCE_END[list(b".!?\n")] = True
TABLE_BITS = 20


class ToxicityModel(NamedTuple):
    """A weight for each word that tells, in a table by the leading bits of its hash."""

    hashes: np.ndarray
    weights: np.ndarray
    bias: float
    #: The chance that a document is toxic although no word tells.
    rest: float


class Sentences(NamedTuple):
    """Sentence s has the bytes bounds[s] to bounds[s + 1]; text i has sentences first[i] to first[i + 1] - 1."""

    bounds: np.ndarray
    first: np.ndarray


def _chance(scores: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(scores, -500, 500)))


def find_sentences(data: np.ndarray, bounds: np.ndarray) -> Sentences:
    """Sentences end after a full stop, exclamation mark, question mark or line break, and with their text."""
    cuts = np.union1d(np.flatnonzero(SENTENCE_END[data]) + 1, bounds)
    return Sentences(cuts, np.searchsorted(cuts, bounds))


def _words_by_sentence(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, Sentences]:
    """Word hashes, the sentence of each word, and the sentences."""
    data = LOWER[data]
    words = find_words(data, bounds, ALPHANUMERIC)
    sentences = find_sentences(data, bounds)
    return word_hashes(data, words), np.searchsorted(sentences.bounds, words.start, "right") - 1, sentences


def _telling(have: np.ndarray, bad: np.ndarray, rate: float) -> np.ndarray:
    """Words that are in toxic documents more often than chance explains.

    `have` and `bad` count the documents and the toxic ones with each word.
    Chernoff's bound limits how likely a word without meaning is to have such
    counts.  A word is taken if, among all words in as many documents or more,
    less than one is expected to get there by chance; so small samples find
    their clearest words and large ones are not flooded with accidents.
    """
    share = bad / have
    with np.errstate(divide="ignore", invalid="ignore"):
        distance = share * np.log(share / rate) + np.where(share < 1, (1 - share) * np.log((1 - share) / (1 - rate)), 0)
    as_many = len(have) - np.searchsorted(np.sort(have), have)
    return np.where(share > rate, have * distance - np.log(as_many), -1.0)


def train(sample: TextSample | Sequence[tuple[str, int]], most_words: int = 20_000, rounds: int = 300, l2: float = 1e-3, least_chance: float = 0.1) -> ToxicityModel:
    """Learn from (text, 0 or 1) pairs.

    At most `most_words` words take part (see `_telling`).  Those that give a
    sentence less than `least_chance` on their own are dropped in the end, as
    they would add up over a long text.  Without any word, as without pairs of
    both kinds, every text gets the share of toxic ones.  Pairs that repeat
    count as often.
    """
    texts, labels = TextSample.of(sample)
    labels = np.array([int(label) for label in labels], np.float64)
    rate = (labels.sum() + 0.5) / (len(labels) + 1)
    none = ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 0.0, float(rate))
    if not 0 < labels.sum() < len(labels):
        return none
    slices = []
    for part in text_slices(texts):
        hashes, sentence, sentences = _words_by_sentence(part.data, part.bounds)
        doc = np.searchsorted(sentences.first, sentence, "right") - 1 + part.row
        slices.append((hashes, sentence.astype(np.int32), doc.astype(np.int32), np.repeat(np.arange(len(part.bounds) - 1), np.diff(sentences.first)) + part.row))

    # How many documents of each kind have a word, over distinct (word, document) pairs.
    known, toxic = (sorted_runs(np.concatenate([_distinct_in_docs(h[labels[d] >= kind], d[labels[d] >= kind]) for h, _, d, _ in slices])) for kind in (0, 1))
    if not len(known[0]):
        return none
    bad = np.zeros(len(known[0]))
    bad[np.searchsorted(known[0], toxic[0])] = toxic[1]
    evidence = _telling(known[1].astype(np.float64), bad, rate)
    chosen = np.sort(np.argsort(-evidence)[:most_words])
    chosen = chosen[evidence[chosen] > 0]
    if not len(chosen):
        return none
    vocabulary = known[0][chosen]

    word, sentence, doc_of, done = [], [], [], 0
    for hashes, at, _, docs in slices:
        place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
        hit = vocabulary[place] == hashes
        telling, number = np.unique(at[hit], return_inverse=True)
        word.append(place[hit])
        sentence.append(number + done)
        doc_of.append(docs[telling])
        done += len(telling)
    word, sentence, doc_of = map(np.concatenate, (word, sentence, doc_of))

    silent = np.bincount(doc_of, minlength=len(labels)) == 0
    rest = float((labels[silent].sum() + rate) / (silent.sum() + 1))
    weights, bias = np.zeros(len(vocabulary)), 0.0
    squares, bias_square = np.full(len(vocabulary), 1e-8), 1e-8
    for _ in range(rounds):
        p = _chance(bias + np.bincount(sentence, weights[word], minlength=done))
        clean = np.bincount(doc_of, np.log1p(-np.minimum(p, 1 - 1e-9)), minlength=len(labels)) + np.log1p(-rest)
        blame = np.where(labels == 1, -np.exp(clean) / np.maximum(-np.expm1(clean), 1e-9), 1.0) / len(labels)
        step = blame[doc_of] * p
        gradient = np.bincount(word, step[sentence], minlength=len(vocabulary)) + l2 * weights / len(vocabulary)
        squares += gradient**2
        weights -= 0.5 * gradient / np.sqrt(squares)
        bias_square += step.sum() ** 2
        bias -= 0.5 * step.sum() / np.sqrt(bias_square)
    accusing = _chance(bias + weights) >= least_chance
    return ToxicityModel(vocabulary[accusing], weights[accusing], float(bias), rest)


def _distinct_in_docs(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """The hashes with repeats inside one document left out."""
    order = np.lexsort((hashes, docs))
    hashes, docs = hashes[order], docs[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (docs[1:] != docs[:-1])
    return hashes[new]


def sentence_chances(model: ToxicityModel, data: np.ndarray, bounds: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, Sentences]:
    """Each sentence's chance of being toxic, 0 without a known word; `table` marks the leading bits of known words."""
    hashes, sentence, sentences = _words_by_sentence(data, bounds)
    scores = np.full(max(len(sentences.bounds) - 1, 0), -np.inf)
    at = np.flatnonzero(table[(hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)])
    if len(at):
        place = np.minimum(np.searchsorted(model.hashes, hashes[at]), len(model.hashes) - 1)
        hit = model.hashes[place] == hashes[at]
        told = np.bincount(sentence[at[hit]], minlength=len(scores)) > 0
        scores[told] = model.bias + np.bincount(sentence[at[hit]], model.weights[place[hit]], minlength=len(scores))[told]
    return _chance(scores), sentences


def _score(shared_model, threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared_model.value
        table = np.zeros(1 << TABLE_BITS, bool)
        table[(model.hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)] = True
        for batch in batches:
            scores, found = [], []
            for part in text_slices(batch.column(1)):
                p, sentences = sentence_chances(model, part.data, part.bounds, table)
                clean = np.concatenate(([0.0], np.cumsum(np.log1p(-np.minimum(p, 1 - 1e-12)))))
                toxic_chance = 1 - (1 - model.rest) * np.exp(clean[sentences.first[1:]] - clean[sentences.first[:-1]])
                scores.append(np.where(np.diff(sentences.first) > 0, toxic_chance, 0))
                toxic = np.flatnonzero(p >= threshold)
                at = np.searchsorted(toxic, sentences.first)
                spans = [part.data[sentences.bounds[s] : sentences.bounds[s + 1]].tobytes().decode() for s in toxic]
                found += [spans[a:b] for a, b in zip(at[:-1], at[1:])]
            score = np.clip(np.concatenate(scores), 0, 1) if scores else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score), pa.array(found, pa.list_(pa.string()))], ["doc_id", "score", "sentences"])

    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """`doc_id, score, sentences` for each row of `docs`.

    `score` is the chance that a document is toxic, `sentences` are those
    whose own chance reaches `threshold`.  A NULL or empty text has no
    sentence and scores 0.  Rows that repeat get the same score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select("doc_id", "text").mapInArrow(_score(shared, threshold), "doc_id long, score double, sentences array<string>")
