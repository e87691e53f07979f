"""Find benchmark items inside long documents by MinHash containment.

Similarity of whole sets says little about a short item in a long document, so items are
searched by containment: the share of an item's word runs that the document holds.
Items are partitioned by size. Each partition fixes how many of an item's smallest
hashes form its sketch: so many that a document with enough of the item must hold one
of them. Documents are probed with the sketches of all items at once, and every
candidate is verified on the words themselves.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.llm import words as W
from dayloom.llm.batches import prepare_workers
from dayloom.sources import storage
from dayloom.sources.catalog import scan_table
from dayloom.sources.workspace import new_work_dir

SHINGLE = 5
CONTAINMENT = 0.8
BLOCK_BYTES = 16_000_000
MATCHES = "doc_id long, item_id long, n_shared long, n_shingles long, containment double"
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_FILTER_BITS = 20


def word_runs(text: bytes, n: int) -> set[tuple[bytes, ...]]:
    """Distinct runs of ``n`` lower-cased words."""
    words = _WORD.findall(text.lower())
    return set(zip(*(words[i:] for i in range(n))))


class ItemIndex:
    """Sketches of a block of items, and their texts for verification.

    Every worker holds one, so it is made of flat arrays; the word runs of an item are only
    built while documents are compared with it. Items are numbered by their place in the
    block, as several may share an id. An item with fewer than ``n`` words is one run.
    """

    def __init__(self, items: list[tuple[int, str]], n: int, containment: float):
        self.containment = containment
        self.ids = np.array([i or 0 for i, _ in items], np.int64)
        self.texts = [t.encode() for _, t in items]
        self.length = np.zeros(len(items), np.int8)  # words in a run of each item
        values, holders = [np.zeros(0, np.uint64)], [np.zeros(0, np.int32)]
        for part in W.slices(pa.array([t for _, t in items], pa.large_string())):
            words = W.words_of(part, W.NOT_ALPHANUMERIC, W.LOWER_CASED)
            counts = np.minimum(words.counts(), n)
            self.length[part.first_row:part.first_row + len(counts)] = counts
            for size in np.unique(counts[counts > 0]):
                hashes, at = W.shingles(words, size)
                bounds = np.searchsorted(at, words.first)
                for row in np.flatnonzero(counts == size):
                    own = np.unique(hashes[bounds[row]:bounds[row + 1]])
                    # The partition of items with under 2**bits runs. A document that holds
                    # enough of them lacks at most this many, so it holds one of the sketch.
                    bits = len(own).bit_length()
                    values.append(own[:int((1 - containment) * 2**bits + 1e-9) + 1].copy())
                    holders.append(np.full(len(values[-1]), part.first_row + row, np.int32))
        values, holders = np.concatenate(values), np.concatenate(holders)
        order = np.argsort(values, kind="stable")
        self.holders = holders[order]
        self.values, self.start = np.unique(values[order], return_index=True)
        self.start = np.append(self.start, len(values)).astype(np.int32)
        self.sizes = np.unique(self.length[self.length > 0]).tolist()
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.values >> np.uint64(64 - _FILTER_BITS)] = True

    def candidates(self, words: W.Words) -> dict[int, set[int]]:
        """Per row, the items whose sketch shares a hash with it."""
        out: dict[int, set[int]] = defaultdict(set)
        for size in self.sizes:
            hashes, at = W.shingles(words, size)
            maybe = np.flatnonzero(self.filter[hashes >> np.uint64(64 - _FILTER_BITS)])
            place = np.minimum(np.searchsorted(self.values, hashes[maybe]), len(self.values) - 1)
            equal = self.values[place] == hashes[maybe]
            rows = np.searchsorted(words.first, at[maybe[equal]], "right") - 1
            for row, value in set(zip(rows.tolist(), place[equal].tolist())):
                out[row].update(self.holders[self.start[value]:self.start[value + 1]].tolist())
        return out

    def matches(self, text: bytes, items: set[int]) -> Iterator[tuple[int, int, int, float]]:
        """Items that ``text`` holds: id, shared runs, runs of the item, their ratio."""
        own = {size: word_runs(text, size) for size in {int(self.length[i]) for i in items}}
        for item in sorted(items):
            runs = word_runs(self.texts[item], int(self.length[item]))
            shared = len(runs & own[int(self.length[item])])
            if shared >= self.containment * len(runs) - 1e-9:
                yield int(self.ids[item]), shared, len(runs), shared / len(runs)


def _item_indexes(items: DataFrame, n: int, containment: float,
                  block_bytes: int) -> Iterator[Broadcast]:
    """An index of each block of about ``block_bytes`` of text of ``items``, which have
    distinct pairs of ``item_id`` and ``text``. There is at least one, if only an empty one."""
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // block_bytes) or 1
    for block in range(blocks):
        rows = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield items.sparkSession.sparkContext.broadcast(
            ItemIndex([(r.item_id, r.text) for r in rows], n, containment))


def find_leaks(documents: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT,
               shingle: int = SHINGLE, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds at least ``containment``.

    Words are runs of letters and digits, A to Z in either case, so changed punctuation or
    line breaks do not hide an item. An item under ``shingle`` words is held by documents with
    all its words in a row. Null texts, null ids and items without words match nothing. Items
    count as one only if both id and text are equal: a document that holds several texts of an
    id has a row for each. Repeated documents give repeated rows.

    The benchmark goes to the executors in blocks of about ``block_bytes`` of text (an
    item is never cut), and each block costs one scan of the documents.
    """
    prepare_workers(documents.sparkSession)
    items = benchmark.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    texts = documents.where("text is not null and doc_id is not null").select(
        F.col("doc_id").cast("long"), "text")
    found = []
    for index in _item_indexes(items, shingle, containment, block_bytes):
        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                out = []
                for part in W.slices(batch.column("text")):
                    words = W.words_of(part, W.NOT_ALPHANUMERIC, W.LOWER_CASED)
                    for row, items in index.value.candidates(words).items():
                        out += [(part.first_row + row, *m)
                                for m in index.value.matches(part.row(row), items)]
                if out:
                    row, item, shared, size, share = zip(*out)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array(row)), pa.array(item, pa.int64()),
                         pa.array(shared, pa.int64()), pa.array(size, pa.int64()),
                         pa.array(share, pa.float64())],
                        ["doc_id", "item_id", "n_shared", "n_shingles", "containment"])

        found.append(texts.mapInArrow(search, MATCHES))
    out = found[0]
    for more in found[1:]:
        out = out.unionAll(more)
    return out


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the share that they hold."""
    return find_leaks(scan_table(spark, folder, "documents"),
                      scan_table(spark, folder, "benchmark"))


def _holds_item(index: Broadcast, text: str) -> Column:
    """Boolean column: whether ``text`` holds an item of ``index``; false for null."""
    @F.arrow_udf("boolean")
    def holds(texts: pa.Array) -> pa.Array:
        found = np.zeros(len(texts), bool)
        for part in W.slices(texts):
            words = W.words_of(part, W.NOT_ALPHANUMERIC, W.LOWER_CASED)
            for row, items in index.value.candidates(words).items():
                found[part.first_row + row] = any(
                    True for _ in index.value.matches(part.row(row), items))
        return pa.array(found)

    return holds.asNondeterministic()(text)


def drop_leaks(documents: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT,
               shingle: int = SHINGLE, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``documents`` without those that hold a benchmark item; null texts stay.

    Each row is judged by its text alone, so ids may be null or repeated on both sides.
    With several blocks of items (see ``find_leaks``), what is left after each but the last
    is stored, so that workers hold one index at a time.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    items = benchmark.where("text is not null").select(
        F.lit(None).cast("long").alias("item_id"), "text").distinct()
    kept, stored = documents, []
    for number, index in enumerate(_item_indexes(items, shingle, containment, block_bytes)):
        if number:
            stored.append(new_work_dir(spark, "decontaminated"))
            kept.write.parquet(stored[-1])
            kept = spark.read.schema(documents.schema).parquet(stored[-1])
            for read in stored[:-1]:
                storage.delete_own(spark, read)
            del stored[:-1]
        kept = kept.where(~_holds_item(index, "text"))
    return kept
