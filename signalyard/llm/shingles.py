"""Hashes of words and word shingles, computed over whole blocks of texts.

Words are runs of bytes other than space and tab to carriage return, with
A-Z lowered unless asked otherwise.  A word's hash is a polynomial over random byte values, read
from prefix sums; a shingle's hash mixes the hashes of its words.
"""

from __future__ import annotations

import numpy as np

_BYTES = np.random.Generator(np.random.PCG64(20240611)).integers(1, 2**64, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15 | 1
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_VALUES = _BYTES[_LOWER]
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_WORD_FACTORS = [np.uint64(pow(_BASE, 3 * i + 5, 2**64)) for i in range(64)]
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, ``size`` of each at least."""
    global _powers
    if len(_powers[0]) < size:
        size = 1 << (size - 1).bit_length()
        both = []
        for x in (_BASE, pow(_BASE, -1, 2**64)):
            steps = np.full(size, x, np.uint64)
            steps[0] = 1
            both.append(np.cumprod(steps, dtype=np.uint64))
        _powers = tuple(both)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def words(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and hashes of all words, and each row's first word (with the total at the end)."""
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    space = _SPACE[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    begin, end = ~space, ~space
    begin[1:] &= space[:-1] | edge[1:-1]
    end[:-1] &= space[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(begin), np.flatnonzero(end) + 1
    up, down = powers(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((_VALUES if lower else _BYTES)[data] * up[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return starts, ends, hashes, np.searchsorted(starts, offsets)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` consecutive words, over row borders too."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total += hashes[i:i + count] * _WORD_FACTORS[i]
    return mix(total)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    """Each row's distinct shingles as sorted hashes.

    A row of fewer than ``size`` words has its whole sequence as its one
    shingle; a row without words has none.
    """
    _, _, hashes, first = words(data, offsets)
    runs = windows(hashes, size)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            run = np.sort(runs[a:b - size + 1])
            keep = np.ones(len(run), bool)
            np.not_equal(run[1:], run[:-1], out=keep[1:])
            sets.append(run[keep])
        elif b > a:
            sets.append(windows(hashes[a:b], b - a) + np.uint64(b - a))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
