"""Scoring texts with a log-bilinear language model.

The most frequent words have a symbol each; the others share one of 254 symbols,
after their last letters.  A small neural
model predicts the next symbol: it adds up the vectors of the eight symbols
before, each scaled by its distance, and compares the sum with the vector of every symbol.
It learns with noise-contrastive estimation from every token of all training
texts: each task learns from its own texts, and after each round the tasks'
models are averaged.  Within a symbol, words are as likely as their counts
say, and those counts come from all training texts.

Word counts have no bound, so only those of common tokens are sent to the
documents.  The other words of each document meet their counts in the buckets
of `meeting`, which answer with sums for each document.  So no bucket gets an
entry for each document of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rawtally.llm.meeting import SENT, Entries, batch_of, bucket_count, groups, pack_column, read_entries, send, unpack_column
from rawtally.llm.words import LOWER, find_words, mix, sorted_runs, sums_by_text, text_slices, word_hashes
from rawtally.storage import stored

#: Symbols from CLASSES on stand for one frequent word each.
CLASSES = 256
SYMBOLS = 512
END, START = 0, 1
REACH = 8
WIDTH = 24
HASH_BYTES = 7
UNSEEN = 0.1
TOTALS = -1
TOKENS_AT_ONCE = 1 << 10
#: The training texts are dealt over the rounds once there are ROUND_TOKENS for each; fewer are read again.
ROUNDS = 4
ROUND_TOKENS = 1_000_000
SLOTS = 16
#: A token is common if it occurs more than RARE times, and more often than the corpus has bytes / COMMON_BYTES.
#: A word takes two bytes or more, so there are at most about COMMON_BYTES / 2 of them in any corpus.
RARE = 8
COMMON_BYTES = 1 << 19


class CommonTokens(NamedTuple):
    """Hashes in order, how often training texts have each, and its symbol."""

    hash: np.ndarray
    count: np.ndarray
    symbol: np.ndarray

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each hash, and whether it is there."""
        if not len(self.hash):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        place = np.minimum(np.searchsorted(self.hash, hashes), len(self.hash) - 1)
        return place, self.hash[place] == hashes

    def symbols(self, hashes: np.ndarray) -> np.ndarray:
        """The symbol of each token, common or not."""
        place, is_common = self.find(hashes)
        symbols = (hashes & np.uint64(CLASSES - 1)).astype(np.int64)
        symbols[is_common] = self.symbol[place[is_common]]
        return symbols


class SymbolModel(NamedTuple):
    """Vectors of symbols as context and as prediction, scales by distance, and the bias of each symbol."""

    context: np.ndarray
    target: np.ndarray
    scale: np.ndarray
    bias: np.ndarray


SHAPES = SymbolModel((SYMBOLS, WIDTH), (SYMBOLS, WIDTH), (REACH, WIDTH), (SYMBOLS,))


def tokens(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each token, and where each text's tokens begin.

    Tokens are the words with A-Z in lower case, then one end.  The lowest byte of a hash is
    the symbol of tokens that have none of their own.
    """
    data = LOWER[data]
    words = find_words(data, bounds)
    hashes, symbols = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    if len(words.start):
        hashes = word_hashes(data, words)
        last = sum(np.where(words.end - back > words.start, data[np.maximum(words.end - 1 - back, 0)], 0).astype(np.uint64) << np.uint64(8 * back) for back in range(3))
        symbols = 2 + (mix(last) % np.uint64(CLASSES - 2)).astype(np.int64)
    hashes = np.insert(hashes, words.first[1:], np.uint64(0))
    symbols = np.insert(symbols, words.first[1:], END)
    return (hashes & ~np.uint64(255)) | symbols.astype(np.uint64), words.first + np.arange(len(bounds))


def _places(first: np.ndarray) -> np.ndarray:
    """Where `spaced` puts each symbol."""
    return np.arange(first[-1]) + REACH * np.repeat(np.arange(1, len(first)), np.diff(first))


def spaced(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The symbols with REACH times START before each text, so that no context reaches into another text."""
    result = np.full(len(symbols) + REACH * (len(first) - 1), START)
    result[_places(first)] = symbols
    return result


def as_model(values: np.ndarray) -> SymbolModel:
    """The parts of a model that lie one after the other in `values`."""
    parts = np.split(values, np.cumsum([np.prod(shape) for shape in SHAPES])[:-1])
    return SymbolModel(*(part.reshape(shape) for part, shape in zip(parts, SHAPES)))


def new_state(share: np.ndarray) -> np.ndarray:
    """An untrained model that knows the share of each symbol, and below it the sums of squared steps."""
    random = np.random.default_rng(3)
    vectors = [random.normal(0, 0.1, shape).ravel() for shape in SHAPES[:2]]
    values = np.concatenate([*vectors, np.full(REACH * WIDTH, 1 / REACH**0.5), np.log(share)])
    return np.stack([values, np.full(len(values), 1e-6)]).astype(np.float32)


def _context_sums(model: SymbolModel, seen: np.ndarray) -> np.ndarray:
    """For each row of `seen` from REACH on, the scaled sum of the REACH rows before."""
    n = len(seen) - REACH
    return sum(model.scale[back - 1] * seen[REACH - back : REACH - back + n] for back in range(1, REACH + 1))


def _sums_by_symbol(symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
    order = np.argsort(symbols.astype(np.uint16), kind="stable")
    at = groups(symbols[order])[0]
    result = np.zeros((SYMBOLS, rows.shape[1]), np.float32)
    result[symbols[order[at]]] = np.add.reduceat(rows[order], at, axis=0)
    return result


def learn(state: np.ndarray, symbols: np.ndarray, share: np.ndarray, random: np.random.Generator, batch: int = 2048, noise: int = 64, rate: float = 0.1) -> None:
    """Improve `state` with spaced symbols, telling each from symbols drawn by their `share`."""
    model, squares = as_model(state[0]), as_model(state[1])
    expected = np.log(noise * share).astype(np.float32)
    edges = np.linspace(REACH, len(symbols), 2 + (len(symbols) - REACH) // batch).astype(np.int64)
    for low, high in zip(edges[:-1], edges[1:]):
        part = symbols[low - REACH : high]
        at = np.flatnonzero(part[REACH:] != START)
        if not len(at):
            continue
        right, seen = part[REACH:][at], model.context[part]
        sums = _context_sums(model, seen)[at]
        # Each token stands against the same `noise` drawn symbols.
        wrong = random.choice(SYMBOLS, noise, p=share)
        target, others = model.target[right], model.target[wrong]
        odds_right = np.einsum("ij,ij->i", sums, target) + model.bias[right] - expected[right]
        odds_wrong = sums @ others.T + (model.bias[wrong] - expected[wrong])
        miss_right = 1 / (1 + np.exp(-np.clip(odds_right, -30, 30))) - 1
        miss_wrong = 1 / (1 + np.exp(-np.clip(odds_wrong, -30, 30)))
        pull = np.zeros((high - low, WIDTH), np.float32)
        pull[at] = miss_right[:, None] * target + miss_wrong @ others
        to_seen, to_scale = np.zeros_like(seen), np.zeros_like(model.scale)
        for back in range(1, REACH + 1):
            window = slice(REACH - back, REACH - back + len(pull))
            to_seen[window] += model.scale[back - 1] * pull
            to_scale[back - 1] = np.einsum("ij,ij->j", seen[window], pull)
        to_target = _sums_by_symbol(right, miss_right[:, None] * sums)
        np.add.at(to_target, wrong, miss_wrong.T @ sums)
        to_bias = np.bincount(right, miss_right, minlength=SYMBOLS).astype(np.float32)
        np.add.at(to_bias, wrong, miss_wrong.sum(axis=0))
        for value, square, step in zip(model, squares, (_sums_by_symbol(part, to_seen), to_target, to_scale, to_bias)):
            step /= len(at)
            square += step**2
            value -= rate * step / np.sqrt(square)


def _learn(shared_state, share: np.ndarray, shared_common, batch_tokens: int):
    """What one task's texts make of the model, in SLOTS pieces; `n` is the number of tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, random, n = shared_state.value.copy(), np.random.default_rng(3), 0
        for batch in batches:
            for part in text_slices(batch.column(0)):
                hashes, first = tokens(part.data, part.bounds)
                learn(state, spaced(shared_common.value.symbols(hashes), first), share, random, batch_tokens)
                n += len(hashes)
        pieces = np.array_split(state, SLOTS, axis=1) if n else []
        yield batch_of([(slot, n, piece.tobytes()) for slot, piece in enumerate(pieces)], "slot long, n long, payload binary")

    return run


def _average(table: pa.Table) -> pa.Table:
    pieces = np.stack([np.frombuffer(payload, np.float32) for payload in table["payload"].to_pylist()])
    mean = np.average(pieces, axis=0, weights=table["n"].to_numpy()).astype(np.float32)
    return pa.Table.from_batches([batch_of([(table["slot"][0].as_py(), sum(table["n"].to_pylist()), mean.tobytes())], "slot long, n long, payload binary")])


def train(rows: DataFrame, common: CommonTokens, totals: np.ndarray) -> SymbolModel:
    """Learn from every text of `rows` (`doc_id, text`), whose symbols occur `totals` times."""
    context = rows.sparkSession.sparkContext
    share = (totals + 0.1) / (totals + 0.1).sum()
    state, shared_common = new_state(share), context.broadcast(common)
    parts = int(np.clip(totals.sum() // ROUND_TOKENS, 1, ROUNDS))
    # Few tokens need small steps to be enough steps.
    batch_tokens = int(np.clip(totals.sum() // 2000, 256, 2048))
    for turn in range(ROUNDS):
        texts = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) == turn % parts).select("text")
        learned = texts.mapInArrow(_learn(context.broadcast(state), share, shared_common, batch_tokens), "slot long, n long, payload binary")
        found = learned.groupBy("slot").applyInArrow(_average, "slot long, n long, payload binary").toArrow().sort_by("slot")
        if len(found):
            state = np.concatenate([np.frombuffer(piece, np.float32).reshape(2, -1) for piece in found["payload"].to_pylist()], axis=1)
    return as_model(state[0])


def symbol_chances(model: SymbolModel, symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Natural logarithm of the chance of each token's symbol among all symbols."""
    padded, ones = spaced(symbols, first), np.ones(SYMBOLS, np.float32)
    result = np.zeros(len(padded))
    for low in range(REACH, len(padded), TOKENS_AT_ONCE):
        part = padded[low - REACH : low + TOKENS_AT_ONCE]
        scores = _context_sums(model, model.context[part]) @ model.target.T
        scores += model.bias
        # Within these limits the sum of all exponentials is a 32-bit number.
        np.clip(scores, -80, 80, out=scores)
        right = scores[np.arange(len(scores)), part[REACH:]]
        result[low : low + len(scores)] = right - np.log(np.exp(scores, out=scores) @ ones)
    return result[_places(first)]


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often some texts have each token, and how often those of them that train."""
    for batch in batches:
        trains = batch.column(2).to_numpy(zero_copy_only=False)
        for part in text_slices(batch.column(1), 1 << 22):
            hashes, first = tokens(part.data, part.bounds)
            distinct, n = sorted_runs(hashes)
            trained = np.zeros(len(distinct), np.int64)
            again, times = sorted_runs(hashes[np.repeat(trains[part.row : part.row + len(first) - 1].astype(bool), np.diff(first))])
            trained[np.searchsorted(distinct, again)] = times
            yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(n), pa.array(trained)], ["hash", "n", "trained"])


def common_tokens(rows: DataFrame) -> CommonTokens:
    """The tokens of `rows` (`doc_id, text, _trains`) that are too frequent to gather in one bucket."""
    size = rows.select(F.sum(F.octet_length("text"))).first()[0] or 0
    counts = rows.mapInArrow(_count_tokens, "hash long, n long, trained long").groupBy("hash").agg(F.sum("n").alias("n"), F.sum("trained").alias("trained"))
    found = counts.where(F.col("n") > max(RARE, size // COMMON_BYTES)).select("hash", "trained").toArrow()
    hashes = found["hash"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    hashes, count = hashes[order], found["trained"].to_numpy()[order].astype(np.float64)
    symbol = (hashes & np.uint64(CLASSES - 1)).astype(np.int64)
    # The end has a symbol of its own already.
    frequent = np.argsort(np.where(symbol == END, 0, -count), kind="stable")[: SYMBOLS - CLASSES]
    frequent = frequent[(count[frequent] > 0) & (symbol[frequent] != END)]
    symbol[frequent] = CLASSES + np.arange(len(frequent))
    return CommonTokens(hashes, count, symbol)


def _sums(owner: np.ndarray, known: np.ndarray, counted: np.ndarray, buckets: int) -> Iterator[tuple[int, int, bytes]]:
    """Sums of documents, one row for each group of documents."""
    order = np.argsort(owner % buckets, kind="stable")
    edge = np.append(groups((owner % buckets)[order])[0], len(owner))
    for a, b in zip(edge[:-1], edge[1:]):
        at = order[a:b]
        yield int(owner[at[0]] % buckets), len(at), pack_column(owner[at]) + pack_column(known[at].astype(np.uint32)) + counted[at].astype(np.float32).tobytes()


def _send_words(buckets: int, shared_common):
    """Each document's sums over common tokens, and its other distinct tokens.

    The number of a token in the document takes the place of a position.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = shared_common.value
        weight = np.log10(common.count + UNSEEN)
        sums = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for batch in batches:
            ids, trains = batch.column(0).to_numpy(), batch.column(2).to_numpy(zero_copy_only=False)
            for part in text_slices(batch.column(1), 1 << 22):
                hashes, first = tokens(part.data, part.bounds)
                place, is_common = common.find(hashes)
                known, counted = np.zeros(len(hashes), np.int64), np.zeros(len(hashes))
                known[is_common] = common.count[place[is_common]] > 0
                counted[is_common] = weight[place[is_common]]
                sums.append((ids[part.row : part.row + len(first) - 1].astype(np.int64), sums_by_text(known, first), sums_by_text(counted, first)))
                hashes, first = hashes[~is_common], first - np.append(0, np.cumsum(is_common))[first]
                found, counts, owner = [], [], []
                for i, (a, b) in enumerate(zip(first[:-1], first[1:])):
                    mine = np.sort(hashes[a:b])
                    at = groups(mine)[0]
                    found.append(mine[at])
                    counts.append(np.diff(np.append(at, len(mine))))
                    owner.append(np.full(len(at), part.row + i))
                owner = np.concatenate(owner)
                entries = Entries(ids[owner].astype(np.int64), np.concatenate(counts), np.concatenate(found), trains[owner].astype(bool))
                yield batch_of(list(send(entries, buckets, HASH_BYTES)), SENT)
        yield batch_of([(-1 - row[0], *row) for row in _sums(*map(np.concatenate, zip(*sums)), buckets)], SENT)

    return run


def _count_words(buckets: int):
    """Sums over the words of one bucket, for groups of documents; and the bucket's totals for each symbol."""

    def run(table: pa.Table) -> pa.Table:
        if table["bucket"][0].as_py() < 0:
            return table.select(["target", "n", "payload"])
        entries = read_entries(table, HASH_BYTES)
        first, group = groups(entries.hash)
        n = entries.position.astype(np.float64)
        count = np.add.reduceat(n * entries.mark, first)
        symbol = (entries.hash[first] & np.uint64(CLASSES - 1)).astype(np.int64)
        totals = np.stack([np.bincount(symbol, count, minlength=SYMBOLS), np.bincount(symbol, count > 0, minlength=SYMBOLS)])
        owner, place = np.unique(entries.owner, return_inverse=True)
        sums = np.bincount(place, n * (count > 0)[group]), np.bincount(place, n * np.log10(count + UNSEEN)[group])
        rows = [(TOTALS, 0, totals.tobytes()), *_sums(owner, *sums, buckets)]
        return pa.Table.from_batches([batch_of(rows, "target long, n long, payload binary")])

    return run


def _add_up(table: pa.Table) -> pa.Table:
    parts = []
    for n, payload in zip(table["n"].to_pylist(), table["payload"].to_pylist()):
        data = np.frombuffer(payload, np.uint8)
        parts.append((unpack_column(data[: 8 * n], np.int64, n), data[12 * n :].view(np.float32), unpack_column(data[8 * n : 12 * n], np.uint32, n)))
    owner, place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    sums = [np.bincount(place, np.concatenate([p[i] for p in parts])) for i in (1, 2)]
    return pa.table({"_owner": pa.array(owner, pa.int64()), "_counted": pa.array(sums[0]), "_known": pa.array(sums[1].astype(np.int64))})


def _score(shared_model, shared_spread, shared_common):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_tokens, scores = [np.zeros(0, np.int64)], [np.zeros(0)]
            for part in text_slices(batch.column(1)):
                hashes, first = tokens(part.data, part.bounds)
                symbols = shared_common.value.symbols(hashes)
                chance = symbol_chances(shared_model.value, symbols, first) / np.log(10) - shared_spread.value[symbols]
                n_tokens.append(np.diff(first))
                scores.append(sums_by_text(chance, first))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(n_tokens)), pa.array(np.concatenate(scores))], ["doc_id", "n_tokens", "symbols"])

    return run


def score_texts(docs: DataFrame, trains: Column) -> DataFrame:
    """Log10 probabilities of each text of `docs` (`doc_id, text`), learned where `trains` is true.

    Returns `doc_id, n_tokens, n_known` (tokens that training texts have),
    `train_tokens` (tokens of all training texts), `base_score` (from word counts alone) and
    `score`.  A NULL text is an empty one: a single end token.
    Rows without a doc_id do not train and have no scores; rows that share a
    doc_id have the word counts of all of them.

    The neural model and the word counts both cover every training text.
    """
    context = docs.sparkSession.sparkContext
    buckets = bucket_count(docs)
    rows = docs.select("doc_id", "text", F.coalesce(trains, F.lit(False)).alias("_trains")).where("doc_id is not null")
    common = common_tokens(rows)
    shared_common = context.broadcast(common)
    counted = rows.mapInArrow(_send_words(buckets, shared_common), SENT).groupBy("bucket").applyInArrow(_count_words(buckets), "target long, n long, payload binary")
    counted = stored(counted, "word-sums")
    totals = np.stack([np.bincount(common.symbol, common.count, minlength=SYMBOLS), np.bincount(common.symbol, common.count > 0, minlength=SYMBOLS)]).astype(np.float64)
    for row in counted.where(F.col("target") == TOTALS).select("payload").toLocalIterator():
        totals += np.frombuffer(row["payload"], np.float64).reshape(2, SYMBOLS)
    words, distinct = totals.sum(axis=1)

    model = context.broadcast(train(rows.where("_trains"), common, totals[0]))
    # Only the symbols that words share can stand for a word that no training text has.
    unseen = totals[1] + (np.arange(SYMBOLS) < CLASSES)
    spread = context.broadcast(np.log10(np.maximum(totals[0] + UNSEEN * unseen, UNSEEN)))

    sums = counted.where(F.col("target") != TOTALS).groupBy("target").applyInArrow(_add_up, "_owner long, _counted double, _known long")
    scored = docs.select("doc_id", "text").mapInArrow(_score(model, spread, shared_common), "doc_id long, n_tokens long, symbols double")
    joined = scored.join(sums, F.col("doc_id") == F.col("_owner"), "left")
    base = F.col("_counted") - F.col("n_tokens") * float(np.log10(words + UNSEEN * (distinct + 1)))
    return joined.select(
        "doc_id",
        "n_tokens",
        F.col("_known").alias("n_known"),
        F.lit(int(words)).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        (F.col("_counted") + F.col("symbols")).alias("score"),
    )
