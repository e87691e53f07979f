"""Mine hard negatives: vectors of another label that score close to an anchor's positives.

Every anchor is scored against all vectors, exactly and in whole numbers. Anchors and
vectors are dealt into blocks, and every block of anchors meets every block of vectors in a
task of its own; a task passes on only its best few for each anchor. A first pass finds the
positives, a second one the negatives whose scores lie in the range that those set.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dayloom.llm.batches import prepare_workers
from dayloom.llm.subset_sums import score_blocks
from dayloom.sources.workspace import new_work_dir

SCALE = 256
#: Components have to stay below this number, so that scores fit 64 bits.
LARGEST = 1 << 24
BLOCK_VECTORS, BLOCK_ANCHORS = 1 << 16, 1 << 13

POSITIVES, NEGATIVES = 5, 3
LOW_PERCENT, HIGH_PERCENT = 50, 95


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` in whole numbers, ``floor(scale * x)``.

    Left out are rows with a null label or vector and those with a null or non-finite
    component. Rows that repeat one another are kept once.
    """
    x = F.transform("embedding", lambda v: v.cast("double") * scale)
    usable = F.col("label").isNotNull() & F.coalesce(
        F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False))), F.lit(False))
    fits = F.forall(x, lambda v: F.abs(v) < LARGEST)
    number = F.when(fits, F.transform(x, lambda v: F.floor(v).cast("int"))).otherwise(
        F.raise_error(F.lit(f"vector components must lie below {LARGEST} after scaling")))
    return (vectors.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"),
                                         F.col("label").cast("long").alias("label"),
                                         number.alias("vector")).distinct())


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of a list column; shorter vectors are filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(sizes), int(sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = min(a.shape[1], b.shape[1])  # what only one side has meets zeros
    return a[:, :width], b[:, :width]


def best(ids: np.ndarray, score: np.ndarray, count: int) -> np.ndarray:
    """Indices of the highest scores, equal ones by smaller id."""
    if len(ids) > 4 * count:
        edge = np.partition(score, len(score) - count)[len(score) - count]
        likely = np.flatnonzero(score >= edge)
        return likely[np.lexsort((ids[likely], -score[likely]))[:count]]
    return np.lexsort((ids, -score))[:count]


def _against_all(anchors: DataFrame, rows: DataFrame, search: Callable, schema: str) -> DataFrame:
    """Run ``search(anchors, vectors)`` on every block of anchors and every block of vectors."""
    spark = rows.sparkSession
    wide = spark.sparkContext.defaultParallelism
    a = -(-anchors.count() // BLOCK_ANCHORS) or 1
    b = max(-(-rows.count() // BLOCK_VECTORS), -(-2 * wide // a))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, copies: int) -> DataFrame:
        return df.withColumns({
            own: F.pmod(F.xxhash64("vec_id", "vector"), F.lit(blocks)).cast("int"),
            other: F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))})

    left, right = dealt(anchors, "a", a, "b", b), dealt(rows, "b", b, "a", a)
    return left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInArrow(search, schema)


def find_positives(anchors: pa.Table, vectors: pa.Table, count: int) -> pa.Table:
    """The best ``count`` vectors of each anchor's own label."""
    found = []
    labels, own = vectors["label"].to_numpy(), anchors["label"].to_numpy()
    ids, anchor_ids = vectors["vec_id"].to_numpy(), anchors["vec_id"].to_numpy()
    data, wanted = same_width(_matrix(vectors["vector"]), _matrix(anchors["vector"]))
    for label in np.unique(own):
        rows, mine = np.flatnonzero(labels == label), np.flatnonzero(own == label)
        for r, a, score in score_blocks(data[rows], wanted[mine]):
            row_ids = ids[rows[r:r + len(score)]]
            for k in range(score.shape[1]):
                anchor = anchor_ids[mine[a + k]]
                other = row_ids != anchor
                at = best(row_ids[other], score[other, k], count)
                found.append((np.full(len(at), anchor), row_ids[other][at],
                              score[other, k][at].astype(np.int64)))
    return _columns(found, ["anchor_id", "positive_id", "positive_score"])


def find_negatives(anchors: pa.Table, vectors: pa.Table, count: int, low: int,
                   high: int) -> pa.Table:
    """The best ``count`` vectors of other labels in the range that each positive sets."""
    found = []
    labels, own = vectors["label"].to_numpy(), anchors["label"].to_numpy()
    ids, anchor_ids = vectors["vec_id"].to_numpy(), anchors["vec_id"].to_numpy()
    data, wanted = same_width(_matrix(vectors["vector"]), _matrix(anchors["vector"]))
    positives = anchors["positives"].to_pylist()
    least = np.array([min(-(-low * p["positive_score"] // 100) for p in ps) for ps in positives])
    for r, a, score in score_blocks(data, wanted):
        here = slice(a, a + score.shape[1])
        close = (score >= least[here]) & (labels[r:r + len(score), None] != own[here])
        for k in np.flatnonzero(close.any(0)):
            at = np.flatnonzero(close[:, k])
            row_ids, of = ids[r + at], score[at, k].astype(np.int64)
            for p in positives[a + k]:
                fits = np.flatnonzero((low * p["positive_score"] <= 100 * of)
                                      & (100 * of <= high * p["positive_score"]))
                top = fits[best(row_ids[fits], of[fits], count)]
                found.append((np.full(len(top), anchor_ids[a + k]),
                              np.full(len(top), p["positive_id"]), row_ids[top],
                              np.full(len(top), p["positive_score"]), of[top]))
    return _columns(found, ["anchor_id", "positive_id", "negative_id", "positive_score",
                            "negative_score"])


def _columns(found: list[tuple], names: list[str]) -> pa.Table:
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * len(names)
    return pa.table([pa.array(c, pa.int64()) for c in columns], names)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES,
                   negatives: int = NEGATIVES, low: int = LOW_PERCENT,
                   high: int = HIGH_PERCENT, scale: int = SCALE) -> DataFrame:
    """For each anchor and positive, the best vectors of another label in a range of scores.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` picks anchors by
    these columns. An anchor's positives are its ``positives`` best other vectors of the same
    label. A negative scores ``low`` to ``high`` percent of the positive. Higher scores come
    first, equal ones by smaller ``vec_id``. Vectors of different length are compared over
    the dimensions that both have; unusable rows take no part (see ``whole_vectors``). Of
    anchors that share a ``vec_id``, the smallest by label and vector counts.

    Columns: ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score``, ``negative_score``.
    """
    spark = vectors.sparkSession
    prepare_workers(spark)
    here = new_work_dir(spark, "hard-negatives")
    whole_vectors(vectors, scale).write.parquet(f"{here}/vectors")
    rows = spark.read.parquet(f"{here}/vectors")
    (rows.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("own"))
     .select("vec_id", "own.*").write.parquet(f"{here}/anchors"))
    anchors = spark.read.parquet(f"{here}/anchors")

    near = _against_all(anchors, rows, lambda a, v: find_positives(a, v, positives),
                        "anchor_id long, positive_id long, positive_score long")
    order = [F.desc("positive_score"), "positive_id"]
    (near.withColumn("n", F.row_number().over(Window.partitionBy("anchor_id").orderBy(*order)))
     .where(F.col("n") <= positives).groupBy("anchor_id")
     .agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
     .write.parquet(f"{here}/positives"))
    asking = anchors.join(spark.read.parquet(f"{here}/positives"),
                          F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")

    hard = _against_all(
        asking, rows, lambda a, v: find_negatives(a, v, negatives, low, high),
        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    order = [F.desc("negative_score"), "negative_id"]
    pair = Window.partitionBy("anchor_id", "positive_id", "positive_score").orderBy(*order)
    return hard.withColumn("rank", F.row_number().over(pair)).where(
        F.col("rank") <= negatives).select("anchor_id", "positive_id", "rank", "negative_id",
                                           "positive_score", "negative_score")
