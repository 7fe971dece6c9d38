"""Hashes of words and of word shingles, computed for whole texts at once.

Words are runs of characters other than ASCII white space, compared with A-Z in
lower case.  Hashes have 64 bits and are the same on every machine.
"""

from __future__ import annotations

import numpy as np

_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_BASE = 0x9E3779B97F4A7C15 | 1


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection that spreads every bit over all others."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


def _letters() -> tuple[np.ndarray, np.ndarray]:
    value = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    value[65:91] = value[97:123]
    space = np.zeros(256, dtype=bool)
    space[[32, 9, 10, 11, 12, 13]] = True
    return value, space


_VALUE, _SPACE = _letters()
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers[0]) < n:
        size = max(1 << 16, 1 << (n - 1).bit_length())
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            factors = np.full(size, base, dtype=np.uint64)
            factors[0] = 1
            _powers[i] = np.multiply.accumulate(factors)
    return _powers


def word_hashes(text: bytes) -> np.ndarray:
    """One hash for each word of a UTF-8 text, in order."""
    b = np.frombuffer(text, dtype=np.uint8)
    edges = np.flatnonzero(np.diff(_SPACE[b], prepend=True, append=True))
    if not len(edges):
        return np.zeros(0, dtype=np.uint64)
    up, down = _power_tables(len(b))
    sums = np.zeros(len(b) + 1, dtype=np.uint64)
    np.cumsum(_VALUE[b] * up[:len(b)], out=sums[1:])
    starts, ends = edges[::2], edges[1::2]
    return mixed((sums[ends] - sums[starts]) * down[starts])


def combined(parts: list[np.ndarray]) -> np.ndarray:
    """One hash for each row of hashes, depending on their order."""
    total = parts[0]
    for part in parts[1:]:
        total = mixed(total * np.uint64(_BASE) + part)
    return total


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; a shorter text is
    one shingle, a text without words none."""
    words = word_hashes(text)
    if 0 < len(words) < width:
        return combined([np.array([len(words)], dtype=np.uint64), *(words[i:i + 1] for i in range(len(words)))])
    return np.unique(combined([words[i:len(words) - width + 1 + i] for i in range(width)])) if len(words) else words
