"""Quality rules for documents: fixed text rules, then boosted trees over statistics.

``text_stats`` counts what the rules and the trees need in one pass over each text.
``fit_quality`` trains the trees on labelled documents, and ``judge`` adds counts and
verdicts to a table of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.llm import words as W
from dayloom.llm.batches import prepare_workers
from dayloom.llm.boosting import Forest, fit_forest
from dayloom.sources.catalog import scan_table

WINDOW = 8
MAX_LABELS = 20_000
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_upper", "n_digits", "n_marks", "n_distinct")

_byte = np.arange(256)
_ascii = [chr(i) for i in range(128)]


def _table(test) -> np.ndarray:
    out = np.zeros(256, bool)
    out[:128] = [test(c) for c in _ascii]
    return out


SYMBOLS = _table(lambda c: c in "#*$%&|<>")
UPPER = _table(str.isupper)
DIGITS = _table(str.isdigit)
MARKS = _table(lambda c: c in "!?.,;:")
WORD_CHARACTERS = ~W.WHITE_SPACE & ((_byte & 0xC0) != 0x80)

#: The trees' features, and the way in which each may move the chance of good quality.
FEATURES = {
    "log_words": 0, "word_length": 0, "symbol_share": -1, "dup_line_share": -1,
    "repeat_share": -1, "upper_share": -1, "digit_share": -1, "mark_share": 0,
    "distinct_share": 0, "line_words": 0,
}


def _repeats(row: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal keys of a row side by side, and for each place in that
    order whether it equals the place before."""
    key = W.mix(key + W.mix(row.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(key)
    key = key[order]
    same = np.zeros(len(key), bool)
    same[1:] = key[1:] == key[:-1]
    return order, same


def text_stats(texts: pa.Array) -> np.ndarray:
    """One row of ``COUNTS`` per text; null and empty texts count zero everywhere."""
    out = np.zeros((len(texts), len(COUNTS)), np.int64)
    for text in W.slices(texts):
        n = len(text.offsets) - 1
        words = W.words_of(text, W.WHITE_SPACE)
        row = words.rows()

        breaks = np.flatnonzero(text.data == 10)
        opens = np.zeros(len(text.data) + 1, bool)
        opens[text.offsets[:-1]] = opens[breaks + 1] = True
        begins = np.flatnonzero(opens[:-1])
        ends = np.minimum(
            np.append(breaks, len(text.data))[np.searchsorted(breaks, begins)],
            text.offsets[np.searchsorted(text.offsets, begins, "right")],
        )
        filled = np.searchsorted(words.start, ends) > np.searchsorted(words.start, begins)
        begins, ends = begins[filled], ends[filled]
        line_row = np.searchsorted(text.offsets, begins, "right") - 1
        order, same = _repeats(line_row, W.range_hash(text.prefix_hash(), begins, ends))
        dup_lines = np.bincount(line_row[order[same]], minlength=n)

        window, at = W.shingles(words, WINDOW)
        order, same = _repeats(row[at], window)
        again = same.copy()
        again[:-1] |= same[1:]
        change = np.zeros(len(row) + WINDOW + 1, np.int64)
        np.add.at(change, at[order[again]], 1)
        np.add.at(change, at[order[again]] + WINDOW, -1)
        repeated = np.bincount(row[np.cumsum(change)[:len(row)] > 0], minlength=n)

        order, same = _repeats(row, words.hash)
        distinct = words.counts() - np.bincount(row[order[same]], minlength=n)
        out[text.first_row:text.first_row + n] = np.stack([
            words.counts(), text.counts(WORD_CHARACTERS), text.counts(SYMBOLS), dup_lines,
            repeated, np.bincount(line_row, minlength=n), text.counts(UPPER),
            text.counts(DIGITS), text.counts(MARKS), distinct,
        ], 1)
    return out


def features(counts: np.ndarray) -> np.ndarray:
    """The columns of ``FEATURES`` from those of ``COUNTS``."""
    c = dict(zip(COUNTS, counts.T.astype(float)))
    n, chars, lines = (np.maximum(c[k], 1) for k in ("n_words", "word_chars", "n_lines"))
    return np.stack([
        np.log1p(c["n_words"]), chars / n, c["n_symbols"] / n, c["n_dup_lines"] / lines,
        c["n_repeat_words"] / n, c["n_upper"] / chars, c["n_digits"] / chars,
        c["n_marks"] / n, c["n_distinct"] / n, n / lines,
    ], 1)


def base_failed(counts: np.ndarray) -> np.ndarray:
    """Texts that are too short (under 20 words) or repeat over 30 % of their words."""
    n, repeated = counts[:, 0], counts[:, COUNTS.index("n_repeat_words")]
    return (n < 20) | (100 * repeated > 30 * n)


def fit_quality(documents: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS) -> Forest:
    """Train the trees on documents that ``labels`` marks as good (1) or bad (0).

    At most ``max_labels`` labelled documents are used, chosen by a hash of the id, so
    reruns train on the same ones. Null labels and ids are left out; of several labels
    for one id the lowest counts. Without both classes every document scores alike.
    """
    prepare_workers(documents.sparkSession)
    chosen = (
        labels.where("quality is not null and doc_id is not null")
        .groupBy(F.col("doc_id").alias("labelled_id")).agg(F.min("quality").alias("label"))
        .orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(max_labels)
    )
    texts = documents.select("doc_id", "text").join(
        F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id")
    ).select("doc_id", "label", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counted = text_stats(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label").cast(pa.int64()),
                 *map(pa.array, counted.T)], ["doc_id", "label", *COUNTS])

    schema = "doc_id long, label long, " + ", ".join(f"{c} long" for c in COUNTS)
    # One row per labelled id, so that repeated documents cannot exceed the bound.
    rows = (texts.mapInArrow(count, schema).groupBy("doc_id")
            .agg(F.min(F.struct("label", *COUNTS)).alias("s")).select("doc_id", "s.*")
            .toPandas().sort_values("doc_id"))
    return fit_forest(
        features(rows[list(COUNTS)].to_numpy(np.int64)), rows["label"].to_numpy(float),
        np.array(list(FEATURES.values())),
    )


def judge(documents: DataFrame, forest: Forest, column: str = "quality",
          threshold: float = 0.5) -> DataFrame:
    """Add struct ``column``: the counts, ``base_failed``, ``score`` and ``kept``.

    All rows and columns stay. A null text counts as one without words, which fails
    the fixed rules. ``kept`` needs a score of at least ``threshold``.
    """
    prepare_workers(documents.sparkSession)
    counts = ", ".join(f"{c}: long" for c in COUNTS)

    @F.arrow_udf(f"struct<{counts}, base_failed: boolean, score: double, kept: boolean>")
    def verdict(texts: pa.Array) -> pa.Array:
        counted = text_stats(texts)
        failed, score = base_failed(counted), forest.probability(features(counted))
        return pa.StructArray.from_arrays(
            [*map(pa.array, counted.T), pa.array(failed), pa.array(score),
             pa.array(~failed & (score >= threshold))],
            [*COUNTS, "base_failed", "score", "kept"])

    return documents.withColumn(column, verdict.asNondeterministic()("text"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: word, symbol and repetition counts and whether it is worth keeping."""
    documents = scan_table(spark, folder, "documents").select("doc_id", "text")
    forest = fit_quality(documents, scan_table(spark, folder, "labels"))
    return judge(documents, forest).select(
        "doc_id", *(f"quality.{c}" for c in COUNTS[:5]),
        "quality.base_failed", "quality.kept", "quality.score",
    )
