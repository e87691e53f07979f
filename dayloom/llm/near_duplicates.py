"""Find near-duplicate documents with HyperMinHash sketches and exact verification.

1. Every text becomes a set of word runs. Texts with equal sets form one class, so
   exact copies cost one row each from here on.
2. Each class is sketched, and bands of registers are compared: classes with an equal
   band are candidates. Candidates chained together form a family.
3. The members of a family are compared in blocks of bounded size (see ``families``).
   Sketches estimate each similarity; pairs that may reach the limit are verified on their
   full sets, and the links found give the final groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.llm import bloom
from dayloom.llm import hyperminhash as H
from dayloom.llm import words as W
from dayloom.llm.batches import prepare_workers
from dayloom.llm.components import connected, groups_by_smallest_id
from dayloom.llm.families import Similar, links_within
from dayloom.sources import storage
from dayloom.sources.catalog import scan_table
from dayloom.sources.workspace import new_work_dir

#: Two sets with a similarity of 0.8 share none of the bands with a chance of 3 in a
#: million; sets with a similarity of 0.1 share one with a chance of 4 in 100,000.
BAND_ROWS = 6
BANDS = H.BUCKETS // BAND_ROWS
PERCENT = 80
#: An estimate this far below the limit rules a pair out: over six standard deviations.
MARGIN = 0.3
#: Small blocks spread a large family over many tasks.
BLOCK_MEMBERS = 128
BLOCK_SHINGLES = 4_000_000

_BAND_WEIGHTS = W.mix(np.arange(1, BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of the runs of ``n`` words of each text.

    A text with fewer words has one element, its whole sequence of words; one without
    words has none.
    """
    for part in W.slices(texts):
        words = W.words_of(part, W.WHITE_SPACE, W.LOWER_CASED)
        hashes, at = W.shingles(words, n)
        bounds = np.searchsorted(at, words.first)
        for row, count in enumerate(words.counts()):
            if count >= n:
                yield np.unique(hashes[bounds[row]:bounds[row + 1]])
            else:
                own = words.hash[words.first[row]:words.first[row + 1]]
                # Another last step than that of full runs keeps the two kinds apart.
                whole = np.uint64(count)
                for h in own:
                    whole = W.mix(np.array([whole + h], np.uint64))[0]
                yield np.array([whole] if count else [], np.uint64)


def set_key(hashes: np.ndarray) -> int:
    """A 64-bit key of a set."""
    total = np.add.reduce(W.mix(hashes ^ np.uint64(0xA5A5A5A5A5A5A5A5)))
    return int(W.mix(np.array([total + np.uint64(len(hashes))], np.uint64)).view(np.int64)[0])


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One 64-bit key per row and band."""
    used = registers[:, :BANDS * BAND_ROWS].reshape(-1, BANDS, BAND_ROWS).astype(np.uint64)
    return W.mix((used * _BAND_WEIGHTS).sum(2) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def sketches(documents: DataFrame, n: int) -> DataFrame:
    """Per document: size and key of its set, and its band keys (empty without words)."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, minima = [], [], []
            for hashes in shingle_sets(batch.column("text"), n):
                sizes.append(len(hashes))
                keys.append(set_key(hashes) if len(hashes) else None)
                if len(hashes):
                    minima.append(H.smallest(hashes))
            filled = np.array(sizes, np.int64) > 0
            bands = band_keys(H.registers(np.array(minima))) if minima else np.zeros(0, np.int64)
            ends = np.concatenate([[0], np.cumsum(filled) * BANDS]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("place"), pa.array(sizes, pa.int64()),
                 pa.array(keys, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.ravel()))],
                ["doc_id", "place", "n_shingles", "key", "bands"])

    return documents.select(F.col("doc_id").cast("long"), _place().alias("place"), "text").mapInArrow(
        sketch, "doc_id long, place long, n_shingles long, key long, bands array<long>")


def by_sets(percent: int) -> Callable[[pa.Table], Similar]:
    """The test of similarity for members with ``hashes``: by sketch, then exactly.

    Elements are numbered, so one look-up per element tells how many of a member's elements
    each other one has.
    """
    def compare(block: pa.Table) -> Similar:
        sets = [np.frombuffer(data, np.uint64) for data in block["hashes"].to_pylist()]
        sizes = np.array([len(s) for s in sets])
        sketch = H.registers(np.array([H.smallest(s) for s in sets]))
        distinct, element = np.unique(np.concatenate(sets), return_inverse=True)
        members = np.split(element.astype(np.int32), np.cumsum(sizes)[:-1])
        own = np.zeros(len(distinct), np.uint8)

        def similar(i: int, others: np.ndarray) -> np.ndarray:
            small, large = np.minimum(sizes[others], sizes[i]), np.maximum(sizes[others], sizes[i])
            others = others[100 * small >= percent * large]
            likely = H.similarity(sketch[others], sketch[i], sizes[others], sizes[i])
            others = others[likely >= percent / 100 - MARGIN]
            if not len(others):
                return others
            own[members[i]] = 1
            theirs = own[np.concatenate([members[j] for j in others])]
            both = np.add.reduceat(theirs, np.cumsum(sizes[others]) - sizes[others], dtype=np.int64)
            own[members[i]] = 0
            return others[100 * both >= percent * (sizes[i] + sizes[others] - both)]

        return similar

    return compare


def stored_sets(documents: DataFrame, chosen: DataFrame, n: int, stored: str) -> DataFrame:
    """``own_key`` and ``hashes`` of the documents whose row hash is in ``chosen`` (place).

    A Bloom filter keeps most other texts out of the join. Repeated rows are reduced to one
    before they are sent, so only one text a class is turned into a set again. The sets are
    written to the folder ``stored``.
    """
    spark = documents.sparkSession
    wanted = bloom.build(chosen)
    texts = documents.select(_place().alias("found"), "text").where(
        bloom.maybe_in(wanted, F.col("found"))).groupBy("found").agg(F.first("text").alias("text"))
    texts = texts.join(chosen, F.col("found") == F.col("place")).select("text")

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column("text"), n))
            yield pa.RecordBatch.from_arrays(
                [pa.array([set_key(s) for s in sets], pa.int64()),
                 pa.array([s.tobytes() for s in sets], pa.binary())], ["own_key", "hashes"])

    texts.mapInArrow(load, "own_key long, hashes binary").write.parquet(stored)
    return spark.read.parquet(stored)


def _place() -> Column:
    """A hash of a row's id and text, by which its text can be found again."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def near_duplicate_groups(documents: DataFrame, shingle: int = 5,
                          percent: int = PERCENT) -> DataFrame:
    """Per document: ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if their sets of runs of ``shingle`` words have a Jaccard
    similarity of at least ``percent`` %. ``component_id`` is the smallest ``doc_id``
    that links lead to; ``kept`` marks the documents that have that id. Documents
    without words, null texts included, are linked with nothing. Repeated rows stay
    repeated. A document without id is in a group, but names it only if no other can.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    here = new_work_dir(spark, "near-duplicates")
    sketches(documents, shingle).write.parquet(f"{here}/sketches")
    rows = spark.read.parquet(f"{here}/sketches")
    (rows.where("key is not null").groupBy("key").agg(
        F.min("doc_id").alias("doc_id"), F.min("place").alias("place"),
        F.max("n_shingles").alias("weight")).write.parquet(f"{here}/classes"))
    classes = spark.read.parquet(f"{here}/classes")

    # Copies have equal bands, so distinct pairs leave one row per class and band.
    bands = rows.select("key", F.explode("bands").alias("band")).distinct()
    lead = (bands.groupBy(F.col("band").alias("shared"))
            .agg(F.min("key").alias("leader"), F.max("key").alias("last"))
            .where("leader != last"))
    candidates = bands.join(lead, F.col("band") == F.col("shared")).where(
        "key != leader").select("leader", "key").distinct()
    families = connected(candidates)
    classes.join(families, F.col("key") == F.col("node")).select(
        F.col("root").alias("group"), "key", "weight", "place").write.parquet(f"{here}/members")
    members = spark.read.parquet(f"{here}/members")

    sets = stored_sets(documents, members.select("place"), shingle, f"{here}/sets")
    links = links_within(
        members, lambda placed: placed.join(sets, F.col("key") == F.col("own_key")).drop("own_key"),
        by_sets(percent), BLOCK_MEMBERS, BLOCK_SHINGLES)
    groups = connected(links)
    storage.delete_own(spark, f"{here}/sets")  # large, and only the links needed them
    component = groups_by_smallest_id(classes, groups)
    grouped = rows.where("key is not null").join(component, F.col("key") == F.col("class")).select(
        "doc_id", "n_shingles", "component_id")
    alone = rows.where("key is null").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return grouped.union(alone).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the group of near duplicates (on pairs of words) that it is in."""
    return near_duplicate_groups(scan_table(spark, folder, "documents"), shingle=2)


def drop_near_duplicates(documents: DataFrame, shingle: int = 5,
                         percent: int = PERCENT) -> DataFrame:
    """``documents`` with one document of each group of near duplicates.

    The one with the smallest id stays, and rows that repeat an id and a text stay once.
    Documents without id, and ids that also belong to another text that stays, are never
    dropped. Only rows whose id may have to go are shuffled.
    """
    groups = near_duplicate_groups(documents, shingle, percent)
    stored = new_work_dir(documents.sparkSession, "doubtful")
    (groups.where("doc_id is not null").groupBy(F.col("doc_id").alias("doubtful_id"))
     .agg(F.max("kept").alias("stays"), F.count("*").alias("n"))
     .where("not stays or n > 1").select("doubtful_id", "stays").write.parquet(stored))
    doubtful = documents.sparkSession.read.parquet(stored)
    maybe = bloom.maybe_in(bloom.build(doubtful), F.col("doc_id").cast("long"))
    dropped = doubtful.where("not stays")
    checked = documents.where(maybe)
    checked = checked.join(dropped, checked["doc_id"] == dropped["doubtful_id"], "left_anti")
    return documents.where(~maybe).unionAll(checked.dropDuplicates(["doc_id", "text"]))
