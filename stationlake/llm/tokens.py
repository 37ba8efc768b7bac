"""Words of many texts as numpy arrays, without a Python object per word.

A word is a run of bytes other than ASCII white space (0x20, 0x09-0x0D), which in UTF-8
is the same as a run of such characters.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_RANDOM = np.random.default_rng(7)
_BYTE_VALUE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Words(NamedTuple):
    """Byte ranges of words in ``data`` and the number of the text each lies in."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray


class Powers:
    """Powers of an odd base modulo 2**64 and of its inverse, grown on demand."""

    def __init__(self, base: int):
        self.base = base | 1
        self.inverse = pow(self.base, -1, 2**64)
        self.up = self.down = np.ones(1, np.uint64)

    def to(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 1 << 16)
            factors = np.ones((2, size + 1), np.uint64)
            factors[:, 1:] = np.array([[self.base], [self.inverse]], np.uint64)
            self.up, self.down = np.cumprod(factors, axis=1)
        return self.up[:n], self.down[:n]


_BYTES = Powers(0x9E3779B97F4A7C15)


def release_memory() -> None:
    """Hand back memory that Arrow and the C library have freed but keep for themselves. Spark
    reuses its Python workers, so it would otherwise add to what the next job needs."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (trim := getattr(ctypes.CDLL(None), "malloc_trim", None)):
        trim(0)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column laid end to end, and the texts' offsets.
    Null texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    n = len(column)
    if not n:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + n + 1]
    at = at.astype(np.int64)
    data = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, at - at[0]


def text_offsets(column: pa.Array) -> np.ndarray:
    """The offsets that ``text_bytes`` gives, without touching the texts themselves."""
    return np.concatenate([[0], np.cumsum(pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)])


def slices(offsets: np.ndarray, limit: int = 1 << 21) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``limit`` bytes, at least one text each."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def words_of(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = SPACE) -> Words:
    """The words of the texts in ``data``, in order; ``gaps`` tells which bytes separate them."""
    space = np.ones(len(data) + 2, bool)
    space[1:-1] = gaps[data]
    filled = offsets[:-1][offsets[1:] > offsets[:-1]]
    starts, ends = ~space[1:-1] & space[:-2], ~space[1:-1] & space[2:]
    starts[filled] = ~space[1:-1][filled]
    ends[filled[1:] - 1] = ~space[1:-1][filled[1:] - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(data, start, end, np.searchsorted(offsets, start, "right") - 1)


def word_texts(words: Words, which: np.ndarray) -> pa.Array:
    """The chosen words as an Arrow array of strings."""
    start, size = words.start[which], words.end[which] - words.start[which]
    ends = np.cumsum(size)
    at = np.repeat(start - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)
    offsets = np.concatenate([[0], ends]).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(size), pa.py_buffer(offsets), pa.py_buffer(words.data[at]))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def run_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray, powers: Powers) -> np.ndarray:
    """Rabin-Karp hashes of ``values[start:end]`` from prefix sums: equal runs have equal
    hashes wherever they lie."""
    up, down = powers.to(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def word_hashes(words: Words) -> np.ndarray:
    """One 64-bit hash per word, the same for equal words in any batch or process."""
    return run_hashes(_BYTE_VALUE[words.data], words.start, words.end, _BYTES)
