"""A minimal perfect hash over distinct 64-bit keys, in about three bits a key.

Keys are hashed into a bit field. Those that land alone keep their bit; the
others try again in a further, smaller field. A key's number is the count of
set bits before its own, so lookups take constant time and numbers run from 0
to n - 1 without gaps.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from lumenflow.llm.words import mix

_STEP = 0x9E3779B97F4A7C15
BITS_PER_KEY = 1.6


def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys ^ np.uint64(_STEP * (level + 1) & (2**64 - 1))) % np.uint64(size)).astype(np.int64)


def fingerprints(keys: np.ndarray) -> np.ndarray:
    """32 bits kept beside each key's number, to tell apart keys that were never stored."""
    return (mix(keys.view(np.uint64) + np.uint64(_STEP)) >> np.uint64(32)).astype(np.uint32)


@dataclass
class PerfectHash:
    sizes: np.ndarray  # bits of each level, multiples of 8
    field: np.ndarray  # the levels' bits, packed one after the other

    @staticmethod
    def build(keys: np.ndarray) -> PerfectHash:
        """Index ``keys``, which must be distinct."""
        left, sizes, fields = keys.view(np.uint64), [], []
        while len(left):
            size = max(64, int(len(left) * BITS_PER_KEY) // 8 * 8)
            at = _place(left, len(sizes), size)
            hits = np.bincount(at, minlength=size)
            fields.append(np.packbits(hits == 1))
            sizes.append(size)
            left = left[hits[at] > 1]
        return PerfectHash(np.array(sizes, np.int64), np.concatenate(fields) if fields else np.zeros(0, np.uint8))

    def __post_init__(self) -> None:
        self._before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.field), dtype=np.int64)])

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; of keys that were not indexed, -1 or any number."""
        keys = keys.view(np.uint64)
        out, open_, base = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = base + _place(keys[open_], level, int(size))
            byte, bit = at >> 3, (at & 7).astype(np.uint8)
            held = self.field[byte]
            found = (held >> (7 - bit) & 1).astype(bool)
            rank = self._before[byte] + np.bitwise_count(held >> (7 - bit)) - 1
            out[open_[found]] = rank[found]
            open_, base = open_[~found], base + int(size)
        return out
