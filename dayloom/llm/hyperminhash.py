"""HyperMinHash sketches of sets: compressed minima of one hash function in buckets.

A set's hashes are dealt into buckets by their leading bits. Of the smallest hash in a
bucket a register keeps the number of leading zeros and the first bits after them, so a
sketch takes two bytes a bucket and still tells sets apart. Small sets leave buckets
empty; those copy a filled bucket that a fixed random order picks, so equal registers
stay as likely as the sets are similar.
"""

from __future__ import annotations

import numpy as np

BUCKETS = 256
_BUCKET_BITS = 8
MANTISSA_BITS = 10

#: For each empty bucket, the order in which it prefers filled ones.
_ORDER = np.random.Generator(np.random.PCG64(7)).permuted(
    np.tile(np.arange(BUCKETS, dtype=np.uint16), (BUCKETS, 1)), axis=1)


def _bit_length(x: np.ndarray) -> np.ndarray:
    """Bit length of integers below 2**57, exactly."""
    high = (x >> np.uint64(28)).astype(np.float64)
    low = (x & np.uint64((1 << 28) - 1)).astype(np.float64)
    return np.where(high > 0, 28 + np.frexp(high)[1], np.frexp(low)[1]).astype(np.uint64)


def smallest(hashes: np.ndarray) -> np.ndarray:
    """Per bucket the smallest of the sorted ``hashes``; the largest number if empty."""
    edge = np.arange(BUCKETS + 1, dtype=np.uint64)[:-1] << np.uint64(64 - _BUCKET_BITS)
    at = np.append(np.searchsorted(hashes, edge), len(hashes))
    filled = at[:-1] < at[1:]
    out = np.full(BUCKETS, np.iinfo(np.uint64).max, np.uint64)
    out[filled] = hashes[at[:-1][filled]]
    return out


def registers(minima: np.ndarray, block: int = 64) -> np.ndarray:
    """Registers (rows by buckets, 16 bits each) from rows of ``smallest``.

    Every row must have a filled bucket.
    """
    empty = minima == np.iinfo(np.uint64).max
    rest = minima & np.uint64((1 << (64 - _BUCKET_BITS)) - 1)
    length = _bit_length(rest)
    zeros = np.uint64(64 - _BUCKET_BITS) - length
    shift = np.maximum(length.astype(np.int64) - 1 - MANTISSA_BITS, 0).astype(np.uint64)
    bits = (rest >> shift) & np.uint64((1 << MANTISSA_BITS) - 1)
    out = ((zeros << np.uint64(MANTISSA_BITS)) | bits).astype(np.uint16)
    for at in np.array_split(np.flatnonzero(empty.any(1)), len(out) // block + 1):
        rank = np.where(empty[at][:, None, :], np.uint16(BUCKETS), _ORDER)
        chosen = np.take_along_axis(out[at], rank.argmin(2), 1)
        out[at] = np.where(empty[at], chosen, out[at])
    return out


def similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of rows of registers.

    Registers of unlike minima agree by chance now and then; how often follows from the
    sizes of both sets, and that share is taken off.
    """
    same = (a == b).mean(1)
    total = size_a.astype(float) + size_b
    chance = 0.7213 * 2.0**-MANTISSA_BITS * size_a * size_b / np.maximum(total, 1) ** 2
    return np.clip((same - chance) / (1 - chance), 0, 1)
