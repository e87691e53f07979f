"""Words of whole Arrow text columns as numpy arrays.

Texts are scanned as UTF-8 bytes, a few hundred kilobytes at a time. Word boundaries are
ASCII characters, so bytes of longer code points always belong to words. Each word
gets a 64-bit hash from a prefix sum, which makes the hash of any byte range two
lookups, without building a Python string per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18

_rng = np.random.Generator(np.random.PCG64(20240607))
BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_WEIGHTS = _rng.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
NOT_ALPHANUMERIC = np.zeros(256, bool)
NOT_ALPHANUMERIC[:128] = [not chr(i).isalnum() for i in range(128)]

LOWER_CASED = BYTE_VALUES.copy()
LOWER_CASED[65:91] = BYTE_VALUES[97:123]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a bijection."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of the hash base and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) <= n:
        size = max(n + 1, SLICE_BYTES + 1)
        both = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            p = np.full(size, base, np.uint64)
            p[0] = 1
            both.append(np.multiply.accumulate(p))
        _powers = both[0], both[1]
    return _powers


@dataclass
class Text:
    """Consecutive rows of a text column: their bytes and where each row starts."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def row(self, i: int) -> bytes:
        return self.data[self.offsets[i]:self.offsets[i + 1]].tobytes()

    def prefix_hash(self, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
        up, _ = powers(len(self.data))
        out = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(values[self.data] * up[:len(self.data)], out=out[1:])
        return out

    def counts(self, table: np.ndarray) -> np.ndarray:
        """Per row, the number of bytes for which ``table`` is true."""
        total = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum(table[self.data], out=total[1:])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


def range_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges from ``start`` to ``end``."""
    _, down = powers(len(prefix))
    return mix((prefix[end] - prefix[start]) * down[start])


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[Text]:
    """The rows of ``texts`` in runs of about ``size`` bytes; null counts as empty.

    A text is never cut: one that is longer than ``size`` makes a run of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    texts = texts.cast(pa.large_string())
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield Text(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end
    pa.default_memory_pool().release_unused()  # workers live on between batches and tasks


@dataclass
class Words:
    """Words of a run of rows: hash and byte range of each, and each row's first word."""

    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def word_ranges(text: Text, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of other bytes than ``separators``."""
    inside = np.zeros(len(text.data) + 2, bool)
    inside[1:-1] = ~separators[text.data]
    opens = inside[1:] & ~inside[:-1]
    closes = inside[:-1] & ~inside[1:]
    edge = text.offsets[1:-1]
    edge = edge[inside[edge] & inside[edge + 1]]  # words meeting where two rows meet
    opens[edge] = closes[edge] = True
    return np.flatnonzero(opens), np.flatnonzero(closes)


def words_of(text: Text, separators: np.ndarray, values: np.ndarray = BYTE_VALUES) -> Words:
    """All words of a run of rows, hashed through ``values`` (see ``LOWER_CASED``)."""
    start, end = word_ranges(text, separators)
    first = np.searchsorted(start, text.offsets)
    return Words(range_hash(text.prefix_hash(values), start, end), start, end, first)


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``n`` words within a row, and the index of its first word."""
    at = np.arange(max(0, len(words.hash) - n + 1))
    last = np.repeat(words.first[1:], words.counts())[:len(at)]
    at = at[at + n <= last]
    total = np.zeros(len(at), np.uint64)
    for k in range(n):
        total += words.hash[at + k] * _WEIGHTS[k]
    return mix(total), at
