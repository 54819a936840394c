"""Words of many texts at once, as numpy arrays.

An Arrow string column is one buffer of UTF-8 bytes.  Splitting and hashing
it as a whole costs a few array passes instead of a Python loop per word.
Texts are taken in slices of about `SLICE_BYTES`, so memory stays bounded
whatever the batch holds; a slice always holds whole texts.

Hashes are polynomials over 64-bit integers (wrapping), followed by a
bit mixer.  With an odd base the powers have inverses, so the hash of any
stretch comes from two running sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95


def _table(members, value: int = 1) -> np.ndarray:
    table = np.zeros(256, np.uint8)
    table[list(members)] = value
    return table


#: 1 for bytes of words that are separated by space, tab, line and page breaks.
SPACED = 1 - _table([0x20, *range(0x09, 0x0E)])
#: 1 for ASCII letters and digits and every byte of a character beyond ASCII.
ALPHANUMERIC = _table([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])
#: Lower-cases A-Z and leaves every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


class TextSlice(NamedTuple):
    """Rows `row` to `row + len(bounds) - 1` of a batch; text i is data[bounds[i]:bounds[i + 1]]."""

    row: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Word w is data[start[w]:end[w]]; text i has the words first[i] to first[i + 1] - 1."""

    first: np.ndarray
    start: np.ndarray
    end: np.ndarray


def text_slices(column: pa.Array | pa.ChunkedArray, slice_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Slices of a string column; a NULL text counts as an empty one."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    row = 0
    for chunk in chunks:
        if not len(chunk):
            continue
        chunk = pc.fill_null(chunk.cast(pa.large_string()), "")
        _, offsets, data = chunk.buffers()
        offsets = np.frombuffer(offsets, np.int64)[chunk.offset : chunk.offset + len(chunk) + 1]
        data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        at = 0
        while at < len(chunk):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + slice_bytes, "right")) - 1)
            yield TextSlice(row + at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
            at = to
        row += len(chunk)


def find_words(data: np.ndarray, bounds: np.ndarray, member: np.ndarray = SPACED) -> Words:
    """The maximal runs of bytes that `member` marks, never across texts."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(len(bounds), np.int64), none, none)
    inside = member[data].view(bool)
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    start = np.flatnonzero(starts)
    return Words(np.searchsorted(start, bounds), start, np.flatnonzero(ends) + 1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit integers over all their bits."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers_of(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of `base` and of its inverse, at least n of each."""
    have = _powers.get(base)
    if have is None or len(have[0]) < n:
        size = max(n, SLICE_BYTES)
        both = []
        for b in (base, pow(base, -1, 1 << 64)):
            steps = np.full(size, b, np.uint64)
            steps[0] = 1
            both.append(np.cumprod(steps, dtype=np.uint64))
        have = _powers[base] = (both[0], both[1])
    return have


def _stretch_hash(values: np.ndarray, start: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    power, inverse = _powers_of(base, len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start])


def word_hashes(data: np.ndarray, words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    return _stretch_hash(data.astype(np.uint64) + np.uint64(1), words.start, words.end, _BYTE_BASE)


def run_hashes(hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each sequence of words start[i] to end[i] - 1."""
    return _stretch_hash(hashes, start, end, _WORD_BASE)


def words_left(first: np.ndarray) -> np.ndarray:
    """For each word, how many words its text has from it on."""
    counts = np.diff(first)
    return np.repeat(first[1:], counts) - np.arange(first[-1])


def sorted_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and how often each occurs."""
    values = np.sort(values)
    at = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))) if len(values) else np.zeros(0, np.int64)
    return values[at], np.diff(np.append(at, len(values)))


def is_repeated(values: np.ndarray) -> np.ndarray:
    """Whether each 64-bit value occurs at least twice among `values`.

    Sorting plain values is several times faster than sorting their
    positions, so the few repeated ones are found first and looked up again
    through a small table of their leading bits.
    """
    distinct, counts = sorted_runs(values)
    again = distinct[counts > 1]
    shift = np.uint64(44)
    table = np.zeros(1 << 20, bool)
    table[(again >> shift).astype(np.int64)] = True
    found = table[(values >> shift).astype(np.int64)]
    at = np.flatnonzero(found)
    if len(at):
        place = np.minimum(np.searchsorted(again, values[at]), len(again) - 1)
        found[at] = again[place] == values[at]
    return found


def of_text(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Hashes that also tell texts apart: equal only for equal values of one text."""
    return mix(hashes + np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first)) * np.uint64(0x9E3779B97F4A7C15))


def sums_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of values[first[i]:first[i + 1]]; 0 where a text has none."""
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]
