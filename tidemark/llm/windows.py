"""Hashes of all windows of a token sequence, by running sums over the whole sequence."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_powers: dict[str, np.ndarray] = {}


def _power(kind: str, n: int) -> np.ndarray:
    """The first ``n`` powers of BASE ("up") or of its inverse ("down"), modulo 2**64."""
    if len(_powers.get(kind, ())) < n:
        step = BASE if kind == "up" else pow(BASE, -1, 1 << 64)
        factors = np.full(max(n, 1 << 16), step, dtype=np.uint64)
        factors[0] = 1
        _powers[kind] = np.cumprod(factors)
    return _powers[kind][:n]


class WindowHashes:
    """64-bit polynomial hashes of stretches of ``tokens`` (unsigned 64-bit numbers)."""

    def __init__(self, tokens: np.ndarray):
        self.up = _power("up", len(tokens) + 1)
        self.sums = np.zeros(len(tokens) + 1, dtype=np.uint64)
        np.cumsum(tokens * _power("down", len(tokens)), out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.up[starts]

    def all(self, length: int) -> np.ndarray:
        """Of the window of ``length`` tokens at each position where one fits."""
        windows = max(0, len(self.sums) - length)
        return (self.sums[length:] - self.sums[:windows]) * self.up[:windows] if windows else self.sums[:0]


def mixed(hashes: np.ndarray) -> np.ndarray:
    """The hashes with their bits spread, so that any of them order the windows at random."""
    x = hashes ^ (hashes >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))
