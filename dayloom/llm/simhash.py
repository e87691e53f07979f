"""Find near-duplicate documents by 64-bit similarity hashes (SimHash).

Two fingerprints that differ in at most three bits agree in at least five of their eight
bytes. An inverted index finds such pairs: its entries name positions and the bytes there.
One byte alone is shared by every 256th document, so an entry takes three positions of one
half; five equal bytes always include such three. Within an entry the equal bytes of two
fingerprints are counted, and only pairs with five or more are compared bit by bit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dayloom.llm.batches import prepare_workers
from dayloom.llm.components import connected, groups_by_smallest_id
from dayloom.llm.families import Similar, links_within
from dayloom.sources.catalog import scan_table
from dayloom.sources.workspace import new_work_dir

SHINGLE, SEED = 3, 42
MOST_BITS = 3
LEAST_BYTES = 8 - MOST_BITS
ENTRIES = [c for half in (range(4), range(4, 8)) for c in combinations(half, 3)]
PIECE_BYTES = 1 << 18
BLOCK_MEMBERS = 4096

_WHITE_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def word_lists(text: bytes, overlap: int) -> Iterator[list[bytes]]:
    """The lower-cased words of a text in pieces, which share ``overlap`` words."""
    start, words = 0, []
    while start < len(text):
        gap = _WHITE_SPACE.search(text, start + PIECE_BYTES)
        end = gap.start() if gap else len(text)
        words = words[-overlap:] + text[start:end].lower().split()
        start = end
        if len(words) > overlap or start == len(text):
            yield words


def fingerprint(text: bytes) -> int:
    """Bits that are set in over half of the hashes of all runs of three words.

    Runs count as often as they occur. A text with fewer words is one run; one without
    words has the fingerprint zero.
    """
    ones, total = np.zeros(64, np.int64), 0
    for words in word_lists(text, SHINGLE - 1):
        runs = map(b" ".join, zip(*(words[i:] for i in range(SHINGLE)))) if len(
            words) >= SHINGLE else [b" ".join(words)] if words and not total else []
        hashes = np.fromiter(map(xxh64_intdigest, runs, repeat(SEED)), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def fingerprints(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (its 64 bits as a long) of each document."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            own = [fingerprint(text or b"") for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(own, np.uint64).view(np.int64))],
                ["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        compute, "doc_id long, fingerprint long")


def by_bytes(block: pa.Table) -> Similar:
    """The test of similarity: equal bytes first, then differing bits."""
    prints = block["key"].to_numpy()

    def similar(i: int, others: np.ndarray) -> np.ndarray:
        differ = prints[others] ^ prints[i]
        equal_bytes = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(1)
        others, differ = others[equal_bytes >= LEAST_BYTES], differ[equal_bytes >= LEAST_BYTES]
        return others[np.bitwise_count(differ.view(np.uint64)) <= MOST_BITS]

    return similar


def index_entries(prints: DataFrame) -> DataFrame:
    """``group``, ``key`` and ``weight``: every fingerprint under each of its entries."""
    masks = [sum(0xFF << 8 * i for i in places) for places in ENTRIES]
    entries = F.array(*(
        F.xxhash64(F.lit(n), F.col("fingerprint").bitwiseAND(F.lit(mask - (mask >> 63 << 64))))
        for n, mask in enumerate(masks)))
    return prints.select(F.explode(entries).alias("group"), F.col("fingerprint").alias("key"),
                         F.lit(1).alias("weight"))


def similar_texts(documents: DataFrame) -> DataFrame:
    """Per document: ``fingerprint`` in hexadecimal digits, and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over fingerprints which
    differ in at most three bits. Texts without words, null texts included, have the
    fingerprint zero and are linked like any other. Repeated rows stay repeated. A document
    without id is in a group, but names it only if no other can.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    here = new_work_dir(spark, "simhash")
    fingerprints(documents).write.parquet(f"{here}/documents")
    rows = spark.read.parquet(f"{here}/documents")
    rows.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")).write.parquet(f"{here}/classes")
    classes = spark.read.parquet(f"{here}/classes")
    links = links_within(index_entries(classes), lambda members: members, by_bytes, BLOCK_MEMBERS)
    named = groups_by_smallest_id(
        classes.withColumnRenamed("fingerprint", "key"), connected(links))
    return rows.join(named, F.col("fingerprint") == F.col("class")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its similarity hash and the group of near duplicates that it is in."""
    return similar_texts(scan_table(spark, folder, "documents"))
