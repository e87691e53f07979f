"""Exact integer inner products by looked-up subset sums (the method of Four Russians).

Vectors to be scored are cut into bit planes, and each plane into bytes of eight
dimensions. For an anchor and eight of its dimensions, a table holds the sum of every
subset, so a byte is an index into it. A score adds the looked-up sums of a plane and
doubles them from plane to plane; the plane of signs counts as negative.
"""

from __future__ import annotations

import numpy as np

GROUP = 8
ROWS, ANCHORS = 2048, 64

_SUBSETS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")


def planes_of(vectors: np.ndarray) -> np.ndarray:
    """Bytes by plane, group of dimensions and row; the plane of signs comes first."""
    rows, size = vectors.shape
    bits = max(int(vectors.max(initial=0)), ~int(vectors.min(initial=0))).bit_length() + 1
    padded = np.zeros((rows, -(-size // GROUP) * GROUP), np.int64)
    padded[:, :size] = vectors
    return np.stack([np.packbits((padded >> bit & 1).astype(np.uint8), axis=1, bitorder="little").T
                     for bit in reversed(range(bits))])


def tables_of(anchors: np.ndarray, number: type) -> np.ndarray:
    """Subset sums by group of dimensions, subset and anchor."""
    count, size = anchors.shape
    padded = np.zeros((count, -(-size // GROUP) * GROUP), np.int64)
    padded[:, :size] = anchors
    grouped = padded.reshape(count, -1, GROUP).transpose(1, 2, 0)
    return (_SUBSETS.astype(np.int64) @ grouped).astype(number)


def scores(planes: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Inner products of every row of ``planes_of`` with every anchor of ``tables_of``."""
    out = np.zeros((planes.shape[2], tables.shape[2]), tables.dtype)
    looked_up = np.empty_like(out)
    for number, plane in enumerate(planes):
        out += out
        for table, index in zip(tables, plane):
            np.take(table, index, axis=0, out=looked_up, mode="clip")
            out += looked_up
        if number == 0:
            np.negative(out, out=out)
    return out


def score_blocks(vectors: np.ndarray, anchors: np.ndarray):
    """Scores in blocks that fit the processor's cache: first row, first anchor, matrix."""
    if not len(vectors) or not len(anchors):
        return
    largest = int(np.abs(vectors).max(initial=0)) + 1
    most = 2 * largest * int(np.abs(anchors).sum(1).max(initial=0))
    planes = planes_of(vectors)
    for a in range(0, len(anchors), ANCHORS):
        tables = tables_of(anchors[a:a + ANCHORS], np.int32 if most < 2**31 else np.int64)
        for r in range(0, len(vectors), ROWS):
            yield r, a, scores(planes[:, :, r:r + ROWS], tables)
