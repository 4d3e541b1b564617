"""Hashes of word sequences, the same in every process."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
#: Words hashed together; bounds the memory for very long texts.
SLICE = 1 << 17
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse."""
    global _powers
    if len(_powers[0]) < n:
        tables = []
        for factor in (_BASE, _INVERSE):
            table = np.full(2 * n, factor, np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        _powers = tables[0], tables[1]
    return _powers


def sequence_hashes(words: list[bytes], width: int) -> np.ndarray:
    """A 64-bit hash of each run of ``width`` words, in order.

    Two different sequences share a hash with a chance of about 2 ** -64.
    """
    n = len(words) - width + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    if n > SLICE:
        return np.concatenate([sequence_hashes(words[i : i + SLICE + width - 1], width) for i in range(0, n, SLICE)])
    data = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    power, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(power[: len(data)] * data, out=sums[1:])
    starts = np.zeros(len(words) + 1, np.int64)
    starts[1:] = np.flatnonzero(data == 32) + 1
    h = (sums[starts[width:]] - sums[starts[:n]]) * inverse[starts[:n]]
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))
