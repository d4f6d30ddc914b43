"""Words of whole Arrow text columns as NumPy arrays.

A word is a longest run of characters other than the six ASCII white-space
characters, the same rule as the pattern ``[^\\x20\\x09-\\x0D]+``. Words are
found and hashed for many documents at once, so tasks that compare word
sequences run no Python code per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Text bytes handled at once; bounds the memory of a task. A longer document is handled alone.
SLICE_BYTES = 2_000_000

_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Everything in ASCII but letters and digits, for words without punctuation.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of SplitMix64)."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_BYTE_LOWER = _BYTE[_LOWER]


class _Powers:
    """Powers of the odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up), 1 << 16)
            up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
            up[0] = down[0] = 1
            self.up, self.down = np.multiply.accumulate(up), np.multiply.accumulate(down)
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run ``values[start:end]``, equal for equal runs wherever they stand."""
    up, down = _POWERS.upto(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


class Words(NamedTuple):
    """Words of some consecutive documents: row ``first`` up to ``first + n_docs``."""

    first: int
    n_docs: int
    text: np.ndarray  # UTF-8 bytes of all these documents
    offsets: np.ndarray  # where each document's bytes start, and the end of the last
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    hashes: np.ndarray  # of each word
    bounds: np.ndarray  # index of each document's first word, and the number of words


def string_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a text column, nulls as empty texts."""
    column = column.cast(pa.large_string()) if column.type != pa.large_string() else column
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1 + column.offset)[column.offset:]
    return offsets, np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)


def words_of(column: pa.Array, lower: bool = False, hashed: bool = True,
             between: np.ndarray = _SPACE) -> Iterator[Words]:
    """The words of every text of ``column``, a bounded slice of documents at a time.

    ``lower`` makes A-Z equal to a-z in the hashes, which are left out unless
    ``hashed``. ``between`` marks the bytes that part words. Nulls and empty texts
    have no words.
    """
    if not len(column):
        return
    offsets, data = string_buffers(column)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(column))
        at = offsets[first:last + 1] - offsets[first]
        text = data[offsets[first]:offsets[last]]
        inside = np.zeros(len(text) + 2, bool)
        np.logical_not(between[text], out=inside[1:-1])
        start, end = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        # A document's edge also ends a word.
        edges = at[(at > 0) & (at < len(text))]
        start[edges] = inside[1:-1][edges]
        end[edges - 1] = inside[1:-1][edges - 1]
        starts, ends = np.flatnonzero(start), np.flatnonzero(end) + 1
        hashes = run_hashes((_BYTE_LOWER if lower else _BYTE)[text], starts, ends) if hashed else np.zeros(0, np.uint64)
        yield Words(first, last - first, text, at, starts, ends, hashes, np.searchsorted(starts, at))
        first = last


def window_starts(words: Words, length: int) -> np.ndarray:
    """Indexes of the words at which ``length`` consecutive words of one document start."""
    left = np.repeat(words.bounds[1:], np.diff(words.bounds)) - np.arange(len(words.starts))
    return np.flatnonzero(left >= length)
