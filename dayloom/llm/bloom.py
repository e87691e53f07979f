"""A blocked Bloom filter of 64-bit keys: all bits of a key lie in one 64-byte block.

Spark sets the bits with a distributed aggregate; the finished filter has a fixed
largest size, so it can go to every executor whatever the number of keys. Beyond that
size it lets more other keys through, but never loses one of its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BITS = 512
BITS_PER_KEY = 12
PROBES = 7
MAX_BYTES = 32_000_000


def build(keys: DataFrame, max_bytes: int = MAX_BYTES) -> Broadcast:
    """A filter of the first column of ``keys`` (long; nulls are left out)."""
    key = F.col(keys.columns[0])
    rows = keys.where(key.isNotNull())
    blocks = min(rows.count() * BITS_PER_KEY // BLOCK_BITS + 1, max_bytes * 8 // BLOCK_BITS)
    places = F.xxhash64(key)  # nine bits of it for each probe
    bit = F.explode(F.array(*(
        F.shiftrightunsigned(places, 9 * i).bitwiseAND(F.lit(BLOCK_BITS - 1))
        for i in range(PROBES))))
    words = (
        rows.select(F.pmod(key, F.lit(blocks)).alias("block"), bit.alias("bit"))
        .groupBy((F.col("block") * 8 + F.shiftright("bit", 6)).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")))
    found = words.toArrow()  # at most max_bytes / 8 rows
    out = np.zeros(blocks * 8, np.uint64)
    out[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return keys.sparkSession.sparkContext.broadcast(out)


def may_contain(words: np.ndarray, keys: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether the filter may hold each of ``keys``; ``places`` are their hashes."""
    start = keys.astype(np.int64) % (len(words) // 8) * 8
    places = places.astype(np.int64).view(np.uint64)
    out = np.ones(len(keys), bool)
    for i in range(PROBES):
        bit = places >> np.uint64(9 * i) & np.uint64(BLOCK_BITS - 1)
        word = words[start + (bit >> np.uint64(6)).astype(np.int64)]
        out &= (word >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
    return out


def maybe_in(filter_: Broadcast, key: Column) -> Column:
    """Boolean column: false for keys that are surely not in the filter, nulls included."""
    @F.arrow_udf("boolean")
    def probe(keys: pa.Array, places: pa.Array) -> pa.Array:
        known = keys.is_valid().to_numpy(zero_copy_only=False)
        found = may_contain(filter_.value, keys.fill_null(0).to_numpy(), places.to_numpy())
        return pa.array(known & found)

    return probe.asNondeterministic()(key, F.xxhash64(key))
