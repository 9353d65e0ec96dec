"""Hashes of all words of many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from farpoint.llm.core import flat_bytes, strings

BLANK = np.array([b == 32 or 9 <= b <= 13 for b in range(256)])

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE = np.random.default_rng(20240229).integers(0, 1 << 64, 256, np.uint64)
_LOWERED = _BYTE.copy()
_LOWERED[65:91] = _BYTE[97:123]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Words:
    """The words of texts: runs of characters other than ASCII white space.

    ``hashes`` has one 64-bit hash for each word, and ``first`` the number of
    words before each text (with the total at the end). ``lower`` reads A-Z as
    a-z. Null texts have no words.
    """

    _powers = np.ones((2, 1), np.uint64)

    def __init__(self, texts: pa.Array, lower: bool = False):
        data, at = flat_bytes(strings(texts))
        n = len(data)
        inside = np.zeros(n + 2, bool)
        inside[1:-1] = ~BLANK[data]
        edge = np.zeros(n + 1, bool)
        edge[at] = True
        self.starts = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
        self.ends = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
        self.first = np.searchsorted(self.starts, at)
        power, inverse = self._power(n + 1)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((_LOWERED if lower else _BYTE)[data] * power[:n], out=sums[1:])
        length = (self.ends - self.starts).astype(np.uint64)
        self.hashes = mix((sums[self.ends] - sums[self.starts]) * inverse[self.starts] + length)

    @classmethod
    def _power(cls, n: int) -> np.ndarray:
        if cls._powers.shape[1] < n:
            size = 1 << n.bit_length()
            factors = np.full((2, size), [[_BASE], [_INVERSE]], np.uint64)
            factors[:, 0] = 1
            cls._powers = np.cumprod(factors, 1)
        return cls._powers
