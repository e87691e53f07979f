"""Pack tokenized documents into as few fixed-length sequences as possible.

Lengths are bounded by the sequence length, so a corpus of any size comes down to one
count per length. The plan is made on those counts: a sequence takes the longest piece
left, then one, two or three lengths whose sum fills the gap exactly, or else the
longest piece that fits. Each step uses its combination as often as the counts allow.
Pieces then find their places by their length and their number within that length.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.llm.batches import prepare_workers
from dayloom.llm.numbering import number_within
from dayloom.llm.token_ids import TokenIds
from dayloom.sources.catalog import scan_table
from dayloom.sources.workspace import new_work_dir

CAPACITY = 2048
END = 0

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class LengthCounts:
    """How many pieces of each length are left, with an index of the sums of pairs."""

    def __init__(self, counts: np.ndarray):
        self.left = counts.copy()
        self.there = counts > 0
        n = len(counts)
        self.pairs = np.zeros(2 * n, np.int64)  # ways to reach a sum with two lengths
        for length in np.flatnonzero(self.there):
            self.pairs[length:length + n] += self.there

    def take(self, parts: Counter[int], times: int) -> None:
        for length, n in parts.items():
            self.left[length] -= n * times
            if not self.left[length]:
                both = self.there.astype(np.int64) * 2
                both[length] = 1
                self.pairs[length:length + len(both)] -= both
                self.there[length] = False

    def has(self, parts: Counter[int]) -> bool:
        return all(self.left[length] >= n for length, n in parts.items())

    def pair(self, total: int, used: Counter[int]) -> list[int] | None:
        """Two lengths that add up to ``total``, the longer one as long as possible."""
        long = np.arange(min(total - 1, len(self.left) - 1), (total - 1) // 2, -1)
        for a in long[self.there[long] & self.there[total - long]].tolist():
            if self.has(used + Counter([a, total - a])):
                return [a, total - a]
        return None

    def fill(self, gap: int, used: Counter[int]) -> list[int] | None:
        """One, two or three lengths that fill ``gap`` exactly, besides ``used``."""
        if self.there[gap] and self.has(used + Counter([gap])):
            return [gap]
        if self.pairs[gap] and (found := self.pair(gap, used)):
            return found
        first = np.arange(gap - 2, 0, -1)
        for a in first[self.there[first] & (self.pairs[gap - first] > 0)].tolist():
            if found := self.pair(gap - a, used + Counter([a])):
                return [a, *found]
        return None

    def longest(self, most: int, used: Counter[int]) -> int | None:
        for length in np.flatnonzero(self.there[:most + 1])[::-1].tolist():
            if self.has(used + Counter([length])):
                return length
        return None


def plan_sequences(counts: np.ndarray) -> pd.DataFrame:
    """Places for ``counts[n]`` pieces of each length ``n`` up to ``len(counts) - 1``.

    A row gives the pieces of one length with numbers from ``first`` to ``last`` their
    place: ``at`` in sequences ``sequence``, ``sequence + 1`` and so on. The number of
    rows depends on the sequence length, not on the number of pieces.
    """
    capacity = len(counts) - 1
    stock, seen = LengthCounts(counts), np.zeros(len(counts), np.int64)
    rows, sequence = [], 0
    while (longest := stock.longest(capacity, Counter())) is not None:
        parts, gap = [longest], capacity - longest
        while gap:
            used = Counter(parts)
            more = stock.fill(gap, used)
            if not more:
                one = stock.longest(gap, used)
                if one is None:
                    break
                more = [one]
            parts += more
            gap -= sum(more)
        used = Counter(parts)
        times = min(int(stock.left[length]) // n for length, n in used.items())
        stock.take(used, times)
        at = 0
        for length in parts:
            rows.append((length, seen[length], seen[length] + times - 1, sequence, at))
            seen[length] += times
            at += length
        sequence += times
    return pd.DataFrame(rows, columns=["size", "first", "last", "sequence", "at"]).astype("int64")


def cut_tokens(n: int, capacity: int) -> list[tuple[int, int]]:
    """Start and end of each piece of ``n`` tokens; only the first may be shorter."""
    first = n % capacity or capacity
    return [(0, min(first, n)), *((a, a + capacity) for a in range(first, n, capacity))]


_encoders: dict[int, TokenIds] = {}


def _encoder(definition) -> TokenIds:
    """This worker's encoder for a broadcast vocabulary; one vocabulary is kept at a time."""
    key = hash(definition.value)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TokenIds(definition.value)
    return _encoders[key]


def tokenized_pieces(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Per piece of a document: its place there, its length and a checksum of its ids.

    A document's ids are those of its text under the vocabulary file ``tokenizer``, then
    the end mark 0; a null or empty text is the end mark alone. Only documents above
    ``capacity`` ids are cut.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    with open(tokenizer, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(definition)
        for batch in batches:
            out = []
            for row, text in enumerate(batch.column("text")):
                ids = np.append(encode(text.as_py()), np.uint32(END))
                for piece, (a, b) in enumerate(cut_tokens(len(ids), capacity)):
                    out.append((row, piece, a, b - a, zlib.crc32(ids[a:b].astype("<u4"))))
            if out:
                row, piece, *rest = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()),
                     *(pa.array(c, pa.int64()) for c in rest)],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias(
        "text")).mapInArrow(cut, PIECES)


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Place all documents in sequences of at most ``capacity`` tokens.

    Returns one row per piece: those of ``tokenized_pieces``, ``sequence_id`` and
    ``offset``, the piece's place in its sequence. Places in a sequence leave no gaps.
    The pieces are written to the shared work folder once, so texts are tokenized once.
    An empty table gives no rows.
    """
    spark = documents.sparkSession
    stored = new_work_dir(spark, "pieces")
    tokenized_pieces(documents, tokenizer, capacity).write.parquet(stored)
    pieces = spark.read.schema(PIECES).parquet(stored)

    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # at most capacity rows
        counts[length] = n
    plan = plan_sequences(counts)
    places = spark.createDataFrame(
        plan, "size long, first long, last long, sequence long, at long")
    numbered = number_within(pieces, ["length"], "number")
    # The plan's size depends on the capacity alone, so it can go to every executor.
    return numbered.join(
        F.broadcast(places),
        (F.col("length") == F.col("size")) & F.col("number").between(F.col("first"), F.col("last")),
    ).select(*pieces.columns,
             (F.col("sequence") + F.col("number") - F.col("first")).alias("sequence_id"),
             F.col("at").alias("offset"))


def packed_pieces(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Per piece of each document: its sequence of 2048 tokens and its place there."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(scan_table(spark, folder, "documents"), tokenizer)
