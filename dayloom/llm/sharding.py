"""Jump consistent hashing: stable keys to shards without a ring table.

A key's shard depends on the key and the number of shards only. Going from ``n`` to
``n + 1`` shards moves one row in ``n + 1``, always into the new shard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.llm.batches import prepare_workers
from dayloom.llm.numbering import number_within
from dayloom.sources.catalog import scan_table

SHARDS = 40


def jump(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each 64-bit key, from 0 to ``shards - 1``."""
    state = keys.astype(np.uint64)
    at, ahead = np.full(len(keys), -1, np.int64), np.zeros(len(keys), np.int64)
    moving = np.flatnonzero(ahead < shards)
    while len(moving):
        at[moving] = ahead[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1
        ahead[moving] = ((at[moving] + 1) * (2.0**31 / draw)).astype(np.int64)
        moving = moving[ahead[moving] < shards]
    return at


def shard_of(key: Column, shards: int) -> Column:
    """The shard of ``key``, a column of any type, among ``shards`` shards.

    Equal keys share a shard; null keys count as one key. Keys are hashed first, so
    consecutive ids spread evenly.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")

    @F.arrow_udf("int")
    def place(keys: pa.Array) -> pa.Array:
        return pa.array(jump(keys.to_numpy(zero_copy_only=False), shards).astype(np.int32))

    return place(F.xxhash64(key))


def write_shards(documents: DataFrame, path: str, shards: int = SHARDS, key: str = "doc_id",
                 tasks_per_shard: int = 4) -> None:
    """Write ``documents`` to one folder ``shard=<n>`` per shard under ``path``.

    Each shard is written by several tasks, so a large one does not wait for a single
    writer. ``path`` must not exist yet.
    """
    prepare_workers(documents.sparkSession)
    placed = documents.withColumn("shard", shard_of(F.col(key), shards))
    part = F.pmod(F.xxhash64(*documents.columns), F.lit(tasks_per_shard))
    placed.repartition(shards * tasks_per_shard, "shard", part).write.partitionBy(
        "shard").parquet(path)


def shard_plan(spark: SparkSession, folder: str, shards: int = SHARDS) -> DataFrame:
    """Where each document goes: its shard, its place there, and its shard after growth.

    The text's size and checksum come along, so a reader can check a written shard. A
    null text has no bytes. Documents without an id share one shard.
    """
    prepare_workers(spark)
    text = F.coalesce("text", F.lit(""))
    rows = scan_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + F.lit(16)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        shard_of(F.col("doc_id"), shards).alias("shard"))
    return number_within(rows, ["shard"], "slot").select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"))
