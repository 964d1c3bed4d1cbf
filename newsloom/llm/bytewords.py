"""Word arithmetic on UTF-8 buffers: spans, hashes and windows as NumPy vectors.

Word rules of this package name ASCII separators only, so words can be found on
the encoded bytes without decoding them. All functions take one contiguous
buffer of texts with their offsets, as Arrow stores a string column.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BYTES = np.arange(256)
#: Words are runs of anything but the six ASCII white-space characters.
NOT_SPACE = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
#: Words are runs of ASCII letters and digits and of all non-ASCII characters.
ALPHANUMERIC = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122) | (_BYTES >= 128)
#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)

_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    global _powers
    if len(_powers[0]) < n:
        size = 1 << int(n).bit_length()
        inverse = pow(_BASE, -1, 1 << 64)
        _powers = tuple(np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, b, np.uint64)]))
                        for b in (_BASE, inverse))
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h = h * np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def text_slices(column: pa.Array, max_bytes: int = 1 << 19) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cuts a string column into runs of rows of at most ``max_bytes`` (or one row).

    Yields ``(first row, end row, bytes, offsets)``; NULL counts as empty. The
    working memory of a kernel then depends on the slice, not on the batch.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_binary())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + max_bytes, "right")) - 1)
        yield lo, hi, data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo]
        lo = hi


def word_spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and the index of each text's first word (with a final total)."""
    word = inside[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], word[:-1]]) if len(word) else word
    after = np.concatenate([word[1:], [False]]) if len(word) else word
    starts = np.flatnonzero(word & (~before | edge[:-1]))
    ends = np.flatnonzero(word & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span."""
    power, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * power[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


class WordRuns:
    """Hashes of runs of consecutive words, any length at any place in constant time."""

    def __init__(self, words: np.ndarray):
        self.count = len(words)
        self._power, self._inverse = _power_tables(len(words) + 1)
        self._sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * self._power[:len(words)], out=self._sums[1:])

    def at(self, start: np.ndarray, n: int | np.ndarray) -> np.ndarray:
        """A 64-bit hash of the ``n`` words from each ``start``."""
        length = np.asarray(n).astype(np.uint64)
        return mix((self._sums[start + n] - self._sums[start]) * self._inverse[start] + length)

    def every(self, n: int) -> np.ndarray:
        """The hash of every run of ``n`` words, by its first word."""
        if self.count < n:
            return np.zeros(0, np.uint64)
        return mix((self._sums[n:] - self._sums[:-n]) * self._inverse[:self.count - n + 1] + np.uint64(n))


def rows_of(first: np.ndarray) -> np.ndarray:
    """The text each word belongs to, from the index of each text's first word."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))
