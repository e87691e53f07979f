"""Compare the members of groups, so that a very large group is never one task's work.

All that is wanted are links that join similar members, directly or by way of others. So
groups are dealt into blocks, and members are compared in two passes:

1. Every member meets those of its own block and a few pivots, which are the same for all
   blocks of a group. In a group of much the same things that joins nearly all of them.
2. Of groups with several blocks, members that are not joined to the largest part yet meet
   all blocks. Members of the largest part need no comparison with each other, so what is
   sent grows with the group, not with its square.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayloom.llm.components import connected
from dayloom.sources.workspace import new_work_dir

PIVOTS = 16
PLACE = ["group", "block", "part"]

#: Given an index and the indices of others, those of the others that are similar to it.
Similar = Callable[[int, np.ndarray], np.ndarray]


def join_similar(roots: np.ndarray, asks: np.ndarray, similar: Similar) -> list[tuple[int, int]]:
    """Index pairs that join similar members; equal ``roots`` are joined already.

    Each member that ``asks`` is compared with all that it is not joined to yet.
    """
    group, links = np.unique(roots, return_inverse=True)[1], []
    for i in np.flatnonzero(asks):
        others = np.flatnonzero(group != group[i])
        others = others[(others > i) | ~asks[others]]
        if len(others):
            for j in similar(i, others):
                if group[j] != group[i]:
                    links.append((i, j))
                    group[group == group[j]] = group[i]
    return links


def links_within(members: DataFrame, load: Callable[[DataFrame], DataFrame],
                 compare: Callable[[pa.Table], Similar], block_members: int,
                 block_weight: int = 1 << 62) -> DataFrame:
    """Links ``a``, ``b`` that join the similar members of each group.

    ``members`` has the long columns ``group``, ``key`` and ``weight``, each key once in a
    group. ``load`` adds to rows with a ``key`` what ``compare`` needs to build the test of
    similarity for the members of a block. A block has about ``block_members`` members,
    and at most about ``block_weight`` in weight.
    """
    spark = members.sparkSession
    here = new_work_dir(spark, "families")
    full = F.greatest(F.count("*") / block_members, F.sum("weight") / block_weight)
    (members.groupBy(F.col("group").alias("g"))
     .agg(F.count("*").alias("size"), F.ceil(full).cast("int").alias("blocks"))
     .where("size > 1").write.parquet(f"{here}/sizes"))
    sizes = spark.read.parquet(f"{here}/sizes")
    placed = members.join(sizes, F.col("group") == F.col("g")).select(
        "group", "key", "blocks",
        F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int").alias("block"),
        (F.pmod(F.xxhash64("key", F.lit(1)), F.col("size")) < PIVOTS).alias("pivot"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            key = block["key"].to_numpy()
            asks = block["asks"].to_numpy(zero_copy_only=False)
            if found := join_similar(block["root"].to_numpy(), asks, compare(block)):
                yield pa.RecordBatch.from_arrays([key[list(ends)] for ends in zip(*found)], ["a", "b"])

    # A fixed number of partitions: the rows are small, but comparing them takes time.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def compared(rows: DataFrame) -> DataFrame:
        return (load(rows).repartition(tasks, *PLACE).sortWithinPartitions(*PLACE, "key")
                .mapInArrow(link, "a long, b long"))

    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    own = F.array("block")
    first = placed.select("group", "key", F.lit(0).alias("part"), F.col("key").alias("root"),
                          F.lit(True).alias("asks"), F.explode(F.when(
                              F.col("pivot") & (F.col("blocks") > 1), every).otherwise(own)).alias("block"))
    compared(first).write.parquet(f"{here}/first")
    links = spark.read.parquet(f"{here}/first")
    if sizes.where("blocks > 1").isEmpty():
        return links

    # Second pass: large groups only, and in them only what is not in the largest part.
    large = placed.where("blocks > 1").join(
        connected(links), F.col("key") == F.col("node"), "left").select(
        "group", "key", "blocks", "block", F.coalesce("root", "key").alias("root"))
    parts = large.groupBy("group", "root").agg(F.count("*").alias("n"))
    parts.groupBy(F.col("group").alias("g")).agg(
        F.max(F.struct("n", "root"))["root"].alias("main"), F.sum("n").alias("size"),
        F.max("n").alias("most")).where("most < size").write.parquet(f"{here}/parts")
    parts = spark.read.parquet(f"{here}/parts").withColumn(
        "parts", F.ceil((F.col("size") - F.col("most")) / block_members).cast("int"))
    large = large.join(parts, F.col("group") == F.col("g"))
    part = F.pmod(F.xxhash64("key", F.lit(2)), F.col("parts")).cast("int")
    fields = ["group", "key", "part", "root", "asks"]
    home = large.select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                        F.lit(False).alias("asks")).where(
        ~((F.col("root") != F.col("main")) & (F.col("part") == part))).select(*fields, "block")
    asking = large.where("root != main").select("*", part.alias("part"), F.lit(True).alias("asks"))
    return links.unionAll(compared(home.unionAll(
        asking.select(*fields, F.explode(every).alias("block")))))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each block, which come one after the other; repeated keys once."""
    place, held = None, []
    for batch in batches:
        places = np.stack([batch.column(c).to_numpy() for c in PLACE])
        ends = np.flatnonzero((places[:, 1:] != places[:, :-1]).any(0)) + 1
        for start, end in zip([0, *ends], [*ends, batch.num_rows]):
            if start == end:
                continue
            if held and (places[:, start] != place).any():
                yield _whole(held)
                held = []
            place = places[:, start]
            held.append(batch.slice(start, end - start))
    if held:
        yield _whole(held)


def _whole(held: list[pa.RecordBatch]) -> pa.Table:
    block = pa.Table.from_batches(held)
    key = block["key"].to_numpy()
    return block.filter(pa.array(np.append(True, key[1:] != key[:-1])))
