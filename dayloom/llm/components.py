"""Connected components of a graph of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayloom.sources import storage
from dayloom.sources.workspace import new_work_dir

#: A node is a hub if it has over one in so many of all link ends, so hubs are always few.
HUB_SHARE = 500


def connected(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root`` for each node of ``links``.

    ``links`` has two long columns, the ends of each link. The root is the smallest node
    that can be reached. Each round first points the larger neighbours of every node to
    its smallest one, then the smaller ones; the number of rounds grows with the
    logarithm of the longest path. Rounds are written to the shared work folder, where each
    replaces the one before.
    """
    spark = links.sparkSession
    a, b = links.columns
    here = new_work_dir(spark, "components")
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v")
    before, turn = None, 0
    while True:
        edges.distinct().write.parquet(f"{here}/{turn}")
        edges = spark.read.parquet(f"{here}/{turn}")
        if turn:
            storage.delete_own(spark, f"{here}/{turn - 1}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 1_000_000_007)).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                edges.select("v", "v").distinct())
        before, turn = now, turn + 1
        both = edges.union(edges.select("v", "u"))
        large = _with_smallest(both, 2 * now[0]).where("v > u").select(
            F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        edges = _with_smallest(large, now[0]).select(
            F.explode(F.array(F.struct(F.col("u"), F.col("m").alias("v")),
                              F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e")
        ).select("e.*").where("u != v")


def _with_smallest(links: DataFrame, ends: int) -> DataFrame:
    """``links`` (u, v) with ``m``, the smallest of u and the nodes that u is linked to.

    The links of a hub would meet in one task of the join. Hubs are few, at most
    ``HUB_SHARE`` of about ``ends`` link ends, so they are sent to all tasks instead.
    """
    low = links.groupBy(F.col("u").alias("n")).agg(
        F.least("n", F.min("v")).alias("m"), F.count("*").alias("ends"))
    is_hub = F.col("ends") > max(ends // HUB_SHARE, 1)
    hubs = F.broadcast(low.where(is_hub).select(F.col("n").alias("hub"), F.col("m").alias("hub_m")))
    marked = links.join(hubs, F.col("u") == F.col("hub"), "left")
    others = marked.where("hub is null").join(low.where(~is_hub), F.col("u") == F.col("n"))
    return marked.where("hub is not null").select("u", "v", F.col("hub_m").alias("m")).unionAll(
        others.select("u", "v", "m"))


def groups_by_smallest_id(classes: DataFrame, groups: DataFrame) -> DataFrame:
    """``class`` and ``component_id``: the smallest ``doc_id`` in the group of each class.

    ``classes`` has ``key`` and ``doc_id``; ``groups`` is a result of ``connected`` on keys.
    """
    joined = classes.join(groups, F.col("key") == F.col("node"), "left").select(
        "key", "doc_id", F.coalesce("root", "key").alias("root"))
    here = new_work_dir(classes.sparkSession, "names")  # a table of its own lets a large group be split
    (joined.groupBy(F.col("root").alias("r")).agg(F.min("doc_id").alias("component_id"))
     .write.parquet(here))
    first = classes.sparkSession.read.parquet(here)
    return joined.join(first, F.col("root") == F.col("r")).select(
        F.col("key").alias("class"), "component_id")
