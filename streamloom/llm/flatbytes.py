"""Numpy helpers over a column of texts laid out as one run of UTF-8 bytes.

Arrow already keeps a text column as one byte buffer with offsets.  Working on
that buffer lets numpy hash every word or every byte window of thousands of
documents in a few passes, without a Python object per word.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_CODE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def flatten(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the n + 1 bounds between them; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(batch: pa.RecordBatch, column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch whose texts hold about max_bytes; one longer text is a part of its own."""
    _, bounds = flatten(batch.column(column))
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(bounds, bounds[start] + max_bytes, "right")) - 1
        stop = min(max(stop, start + 1), batch.num_rows)
        yield batch.slice(start, stop - start)
        start = stop


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


@functools.lru_cache(maxsize=2)
def _powers_up_to(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return _powers_up_to(int(base), 1 << n.bit_length())[:n]


class SpanHasher:
    """Hashes of any spans of bytes or whole numbers from one prefix sum (polynomial, modulo 2**64)."""

    def __init__(self, data: np.ndarray):
        code = _BYTE_CODE[data] if data.dtype == np.uint8 else mix(data.astype(np.uint64) + np.uint64(1))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(code * _powers(_BASE, len(data)), out=self._sums[1:])
        self._back = _powers(_INVERSE, len(data) + 1)

    def spans(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((self._sums[stop] - self._sums[start]) * self._back[start])

    def windows(self, width: int) -> np.ndarray:
        """The hash of every window of the width, by start."""
        return mix((self._sums[width:] - self._sums[:-width]) * self._back[: len(self._sums) - width])


def word_spans(data: np.ndarray, bounds: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and stop of each maximal run of word bytes within a text, and the index of its text."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = is_word[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = bounds[:-1][bounds[:-1] < len(data)]
    first[edges] = inside[edges]
    last = inside[:-1].copy()
    last &= ~inside[1:] | first[1:]
    start, stop = np.flatnonzero(first), np.flatnonzero(last) + 1
    return start, stop, np.searchsorted(bounds, start, "right") - 1
