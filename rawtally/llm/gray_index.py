"""An index over 64-bit codes that finds all codes within a few bits of each other.

Codes are sorted by Gray rank, which puts codes with small differences close
together.  Runs of neighbours form nodes, and runs of nodes form larger nodes.
Each node keeps the bits that all its codes share.  A search walks down pairs
of nodes and adds up their differences in shared bits; a pair that differs in
too many already is dropped with all codes below it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_NODES_IN_ONE = 8
_PAIRS_AT_ONCE = 1 << 18
_ALL_BITS = np.uint64(0xFFFFFFFFFFFFFFFF)


class Level(NamedTuple):
    """Nodes side by side: which bits all codes of a node share, and their values there."""

    shared: np.ndarray
    pattern: np.ndarray


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the order in which neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def build_levels(codes: np.ndarray) -> list[Level]:
    """The codes themselves, and nodes of eight above them up to a single one."""
    levels = [Level(np.full(len(codes), _ALL_BITS), codes)]
    while len(levels[-1].pattern) > 1:
        shared, pattern = levels[-1]
        first = np.arange(0, len(pattern), _NODES_IN_ONE)
        own = np.repeat(pattern[first], _NODES_IN_ONE)[: len(pattern)]
        same = np.bitwise_and.reduceat(shared & ~(pattern ^ own), first)
        levels.append(Level(same, pattern[first] & same))
    return levels


def _merged(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member of each group after linking codes a[i] and b[i]."""
    while len(a):
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        apart = low != high
        a, b, low, high = a[apart], b[apart], low[apart], high[apart]
        np.minimum.at(labels, high, low)
        while not np.array_equal(labels, further := labels[labels]):
            labels = further
    return labels


def _one_group(labels: np.ndarray, n_levels: int) -> list[np.ndarray]:
    """For the nodes of each level: the group that all their codes are in, or -1."""
    found = [labels]
    for _ in range(n_levels - 1):
        first = np.arange(0, len(found[-1]), _NODES_IN_ONE)
        low, high = np.minimum.reduceat(found[-1], first), np.maximum.reduceat(found[-1], first)
        found.append(np.where(low == high, low, -1))
    return found


def groups_of_near_codes(codes: np.ndarray, fixed: int, most_bits: int) -> np.ndarray:
    """For each of the distinct `codes`, the position of one code that stands for its group.

    Codes are linked if they agree in all `fixed` bits and differ in at most
    `most_bits` others; groups are what links join.  Nodes whose codes are in
    one group already are not compared, so a dense group costs far less than
    all its pairs.
    """
    fixed = np.uint64(fixed)
    order = np.lexsort((gray_rank(codes & ~fixed), codes & fixed))
    levels = build_levels(codes[order])
    labels = np.arange(len(codes))
    known, fresh = _one_group(labels, len(levels)), 0
    top, none = len(levels) - 1, np.zeros(1, np.int64)
    todo = [(top, none, none, none)] if len(codes) else []
    steps = np.arange(_NODES_IN_ONE)
    left, right = (x.ravel() for x in np.meshgrid(steps, steps, indexing="ij"))
    while todo:
        level, a, b, differing = todo.pop()
        if len(a) > _PAIRS_AT_ONCE >> 6 and level:
            half = len(a) // 2
            todo += [(level, a[half:], b[half:], differing[half:]), (level, a[:half], b[:half], differing[:half])]
            continue
        apart = (known[level][a] != known[level][b]) | (known[level][a] < 0)
        a, b, differing = a[apart], b[apart], differing[apart]
        if not level:
            labels, fresh = _merged(labels, a, b), fresh + len(a)
            if fresh > len(codes):
                known, fresh = _one_group(labels, len(levels)), 0
            continue
        shared, pattern = levels[level]
        before = np.repeat(shared[a] & shared[b], len(left))
        differing = np.repeat(differing, len(left))
        a, b = (a[:, None] * _NODES_IN_ONE + left).ravel(), (b[:, None] * _NODES_IN_ONE + right).ravel()
        shared, pattern = levels[level - 1]
        real = (a <= b) & (b < len(pattern))
        if level == 1:
            real &= a != b
        a, b, before, differing = a[real], b[real], before[real], differing[real]
        both = shared[a] & shared[b]
        changed = (pattern[a] ^ pattern[b]) & both
        differing = differing + np.bitwise_count(changed & ~before)
        near = (differing <= most_bits) & (changed & fixed == 0)
        if near.any():
            todo.append((level - 1, a[near], b[near], differing[near]))
    found = np.empty(len(codes), np.int64)
    found[order] = order[labels]
    return found
