"""Hard-negative mining against scoring all pairs in plain Python, on made-up vectors."""

from __future__ import annotations

from math import floor, inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from dayloom.llm import hard_negatives as H
from dayloom.llm import subset_sums

rng = np.random.default_rng(17)


@pytest.mark.parametrize("size, largest", [(1, 1), (8, 300), (13, 2**24 - 1), (64, 256)])
def test_scores_are_exact(size, largest):
    vectors = rng.integers(-largest, largest + 1, (2100, size))
    anchors = rng.integers(-largest, largest + 1, (70, size))
    vectors[0], anchors[0] = -largest, -largest
    out = np.zeros((2100, 70), np.int64)
    for r, a, block in subset_sums.score_blocks(vectors, anchors):
        out[r:r + block.shape[0], a:a + block.shape[1]] = block
    assert (out == vectors @ anchors.T).all()


def plain(rows: list[tuple]) -> list[tuple]:
    usable = {(i, label, tuple(floor(256 * x) for x in v)) for i, v, label in rows
              if label is not None and v is not None
              and all(x is not None and abs(x) < inf for x in v)}
    out = []
    for anchor, label, own in sorted(usable):
        if anchor % 10:
            continue
        scored = [(-sum(x * y for x, y in zip(own, v)), i, lab) for i, lab, v in usable if i != anchor]
        near = sorted(s for s in scored if s[2] == label)[:5]
        for score, positive, _ in near:
            fit = sorted(s for s in scored if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score)
            out += [(anchor, positive, n + 1, s[1], -score, -s[0]) for n, s in enumerate(fit[:3])]
    return sorted(out)


def test_negatives_equal_scoring_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(H, "BLOCK_VECTORS", 40)
    monkeypatch.setattr(H, "BLOCK_ANCHORS", 7)
    centres = rng.normal(0, 0.4, (3, 12))
    rows = [(i, (centres[i % 3] + rng.normal(0, 0.2, 12)).astype(np.float32).tolist(), i % 4)
            for i in range(260)]
    rows += [rows[20], rows[20], rows[33], (300, rows[20][1], 0), (301, rows[20][1], 1),
             (310, [0.5, -0.25], 2), (320, [0.0] * 12, 1), (321, [], 1), (330, None, 1),
             (340, [0.5, None], 1), (350, [nan, 1.0], 1), (351, [inf], 1), (360, [1.0], None),
             (370, [0.1] * 12, 99)]
    df = spark.createDataFrame([(*r, "x") for r in rows],
                               "vec_id long, embedding array<float>, label int, vector string")
    found = H.hard_negatives(df.repartition(5), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain(rows)


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert H.hard_negatives(empty, F.col("vec_id") % 10 == 0).collect() == []
