"""Find licence statements in texts by ordered signature rules.

A rule runs only on texts that hold its keywords; words are compared by hash for a whole
batch at once, so nearly all texts are settled without running any pattern. Where
detections overlap, one that lies inside another of the same or a higher priority is
dropped: "general public license" inside "general public license version 3".
"""

from __future__ import annotations

import re
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.llm import words as W
from dayloom.llm.batches import prepare_workers
from dayloom.llm.license_rules import STRENGTH, Rule, rules
from dayloom.sources.catalog import scan_table

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
RESULT = ("struct<n_words: long, detections: array<struct<label: string, first_word: long, "
          "last_word: long, strength: double, base: boolean>>>")
_DETECTIONS = pa.list_(pa.struct([
    ("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()),
    ("strength", pa.float64()), ("base", pa.bool_())]))


class Scanner:
    """The rules with their keywords as word hashes."""

    def __init__(self, signatures: list[Rule]):
        self.rules = signatures
        keywords = sorted({w for r in signatures for group in r.needs for w in group})
        batch = next(W.slices(pa.array(keywords)))
        hashes = W.words_of(batch, W.NOT_ALPHANUMERIC, W.LOWER_CASED).hash
        order = np.argsort(hashes)
        self.hashes, self.keywords = hashes[order], [keywords[i] for i in order]

    def keyword_rows(self, words: W.Words) -> dict[int, set[str]]:
        """The keywords that each row holds."""
        at = np.minimum(np.searchsorted(self.hashes, words.hash), len(self.hashes) - 1)
        hit = np.flatnonzero(self.hashes[at] == words.hash)
        row = np.searchsorted(words.first, hit, "right") - 1
        pairs = np.unique(row * len(self.hashes) + at[hit])
        out: dict[int, set[str]] = {}
        for pair in pairs.tolist():
            r, k = divmod(pair, len(self.hashes))
            out.setdefault(r, set()).add(self.keywords[k])
        return out

    def detections(self, text: bytes, keywords: set[str]) -> list[tuple]:
        """Detections that stay, as (label, first word, last word, strength, base)."""
        chosen = [r for r in self.rules if all(not g.isdisjoint(keywords) for g in r.needs)]
        if not chosen:
            return []
        words = WORD.findall(text.lower())
        joined = b" " + b" ".join(words) + b" "
        starts = np.cumsum([1, *(len(w) + 1 for w in words)]).tolist()
        found = []
        for order, rule in enumerate(chosen):
            for m in rule.pattern.finditer(joined):
                first = bisect_left(starts, m.start() + 1)
                last = bisect_left(starts, m.end()) - 1
                found.append((first, -last, rule.priority, order, rule))
        found.sort(key=lambda f: f[:4])
        reach = [-1] * len(STRENGTH)  # how far detections of each priority go so far
        kept = []
        for first, last, priority, _, rule in found:
            if rule.base or max(reach[:priority + 1]) < -last:
                kept.append((rule.label, first, -last, STRENGTH[priority], rule.base))
            reach[priority] = max(reach[priority], -last)
        return kept


def find_licenses(documents: DataFrame, text: str = "text", column: str = "license") -> DataFrame:
    """Add struct ``column``: ``n_words`` and the ``detections`` of each text.

    All rows and other columns stay. A null or empty text has no words or detections.
    Detections of the fixed phrases (``base``) are always kept.
    """
    prepare_workers(documents.sparkSession)
    scanner = Scanner(rules())

    @F.arrow_udf(RESULT)
    def scan(texts: pa.Array) -> pa.Array:
        counts, found = np.zeros(len(texts), np.int64), [[] for _ in range(len(texts))]
        for part in W.slices(texts):
            words = W.words_of(part, W.NOT_ALPHANUMERIC, W.LOWER_CASED)
            counts[part.first_row:part.first_row + len(words.first) - 1] = words.counts()
            for row, keywords in scanner.keyword_rows(words).items():
                found[part.first_row + row] = [
                    dict(zip(("label", "first_word", "last_word", "strength", "base"), d))
                    for d in scanner.detections(part.row(row), keywords)]
        return pa.StructArray.from_arrays(
            [pa.array(counts), pa.array(found, _DETECTIONS)], ["n_words", "detections"])

    return documents.withColumn(column, scan.asNondeterministic()(text))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: where the fixed phrases stand, and the labels of all licences found.

    ``score`` is the strength of the surest detection, 0 without any.
    """
    found = find_licenses(scan_table(spark, folder, "documents").select("doc_id", "text"))
    every = F.col("license.detections")
    base = F.filter(every, lambda d: d.base)

    def labels(detections):
        return F.array_join(F.array_sort(F.array_distinct(
            F.transform(detections, lambda d: d.label))), ",")

    def starts(detections):
        return F.transform(detections, lambda d: d.first_word)

    return found.select("doc_id", "license").select(
        "doc_id", "license.n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(starts(base)).alias("first_word"),
        F.array_max(starts(base)).alias("last_word"),
        labels(base).alias("base_labels"), labels(every).alias("labels"),
        F.coalesce(F.array_max(F.transform(every, lambda d: d.strength)), F.lit(0.0))
        .alias("score"))
