"""Array kernels over the words of many texts at once.

Tasks receive texts as Arrow string columns. The kernels here work on the
UTF-8 bytes of a whole block of texts with numpy, so no Python object is made
per word. A word's hash depends on its bytes only, and a window's hash on the
hashes of its words only, so equal sequences hash alike wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

# Bytes of text handled at once; bounds the memory of a task's arrays.
BLOCK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the splitmix64 finalizer)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def byte_table(members) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


# Everything but space, tab, newline, vertical tab, form feed and return.
NOT_BLANK = byte_table(b for b in range(256) if b not in b" \t\n\r\x0b\x0c")
# ASCII letters and digits, and every byte of a character outside ASCII.
ALPHANUMERIC = byte_table(b for b in range(256) if chr(b).isalnum() or b >= 0x80)

_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for ``size`` positions."""
    up, down = np.full(size, _BASE, np.uint64), np.full(size, _INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Those of usual blocks are kept; a longer text has its own, which go with it."""
    up, down = _powers(2 * BLOCK_BYTES) if size <= 2 * BLOCK_BYTES else _powers.__wrapped__(size)
    return up[:size], down[:size]


def _prefix(values: np.ndarray) -> np.ndarray:
    out = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values, dtype=np.uint64, out=out[1:])
    return out


@dataclass
class Words:
    """Words of a block of texts: byte bounds, and for each text its range of word numbers."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray  # text i has words bounds[i] to bounds[i + 1]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """One 64-bit hash per word; ``lower`` ignores the case of A-Z."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        up, down = powers(len(self.data))
        total = _prefix((_LOWER_CODES if lower else _BYTE_CODES)[self.data] * up)
        return mix((total[self.ends] - total[self.starts]) * down[self.starts])

    def fits(self, length: int) -> np.ndarray:
        """For each word, whether ``length`` words from it on lie in the same text."""
        last = np.repeat(self.bounds[1:], self.counts)
        return np.arange(len(self.starts)) + length <= last


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` word hashes, by the position of its first word."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    up, down = powers(len(words))
    total = _prefix(words * up)
    return mix((total[length:] - total[:-length]) * down[:n])


def find_words(data: np.ndarray, offsets: np.ndarray, member: np.ndarray) -> Words:
    """Maximal runs of ``member`` bytes inside each text of ``data``."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = member[data]
    begins, stops = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cuts = offsets[:-1][np.diff(offsets) > 0]  # a text's first byte starts a word of its own
    begins[cuts] = inside[1:-1][cuts]
    cuts = cuts[cuts > 0]
    stops[cuts - 1] = inside[cuts]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the byte offsets of its texts; null is empty."""
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    held = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return held[at[0]:at[-1]], at - at[0]


def blocks(batch: pa.RecordBatch, column: str, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose texts hold about ``size`` bytes, or one longer text."""
    _, offsets = text_bytes(batch.column(column))
    row = 0
    while row < batch.num_rows:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        yield batch.slice(row, stop - row)
        row = stop
