"""Task dependency graphs: edges, reachability with shortest hops, and levels.

The graph of each pipeline is its task list; edges run from each upstream task to
the task that lists it. Reachability with shortest and longest path lengths is
computed for all pipelines at once by path doubling, so depth is unbounded and the
number of distributed rounds grows with its logarithm. Each round is checkpointed
to the session's checkpoint folder, which keeps the plan small and survives
executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def task_edges(tasks: DataFrame, drop_unknown: bool = True) -> DataFrame:
    """``(dag_id, up_task_id, task_id)`` edges; with ``drop_unknown`` upstream ids
    that name no task of the pipeline are dropped."""
    raw = tasks.select(
        "dag_id", F.explode("upstream_task_ids").alias("up_task_id"), "task_id"
    ).distinct()
    if not drop_unknown:
        return raw
    nodes = tasks.select("dag_id", F.col("task_id").alias("up_task_id")).distinct()
    return raw.join(nodes, ["dag_id", "up_task_id"], "left_semi")


def closure(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """All ``(dag_id, src, dst, min_hops, max_hops)`` with ``dst`` reachable from
    ``src``: the shortest and the longest path length.

    Path doubling: each round joins the closure with itself, so paths of up to
    2^k edges are known after k rounds and the number of rounds grows with the
    logarithm of the graph depth. A round ends the loop when the pair count and
    the sums of both hop counts stop changing (all three move one way only). Each
    round is checkpointed to the session's checkpoint folder. A cycle keeps the
    longest paths growing and stops with an error after ``max_rounds``.
    """
    c = edges.groupBy("dag_id", F.col("up_task_id").alias("src"), F.col("task_id").alias("dst")) \
        .agg(F.lit(1).alias("min_hops"), F.lit(1).alias("max_hops")).checkpoint()

    def summary(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum("min_hops"), F.sum("max_hops")).first())

    seen = summary(c)
    for _ in range(max_rounds):
        a, b = c.alias("a"), c.alias("b")
        longer = a.join(b, (F.col("a.dag_id") == F.col("b.dag_id")) & (F.col("a.dst") == F.col("b.src"))) \
            .select(F.col("a.dag_id").alias("dag_id"), F.col("a.src").alias("src"),
                    F.col("b.dst").alias("dst"),
                    (F.col("a.min_hops") + F.col("b.min_hops")).alias("min_hops"),
                    (F.col("a.max_hops") + F.col("b.max_hops")).alias("max_hops"))
        nxt = c.unionByName(longer).groupBy("dag_id", "src", "dst").agg(
            F.min("min_hops").alias("min_hops"), F.max("max_hops").alias("max_hops")
        ).checkpoint()
        now = summary(nxt)
        if now == seen:
            return nxt
        c, seen = nxt, now
    raise RuntimeError("task graph has a cycle or is deeper than 2^max_rounds")


def reachability(edges: DataFrame) -> DataFrame:
    """``(dag_id, src, dst, hops)``: every reachable pair with its shortest path."""
    return closure(edges).select("dag_id", "src", "dst", F.col("min_hops").alias("hops"))


def downstream_of_failed(current: DataFrame, reach: DataFrame) -> DataFrame:
    """For each failed task of each run, every task downstream of it with the
    shortest number of hops."""
    failed = current.where(F.col("state") == "failed").select(
        "dag_id", "run_id", F.col("task_id").alias("src")
    )
    return failed.join(reach, ["dag_id", "src"]).select(
        "dag_id", "run_id", F.col("src").alias("failed_task_id"),
        F.col("dst").alias("downstream_task_id"), F.col("hops").cast("int").alias("hops"),
    )


def depth_levels(tasks: DataFrame) -> DataFrame:
    """Per task: its level (0 without upstream tasks, else the longest chain of
    dependencies leading to it) and the number of distinct tasks it depends on."""
    reach = closure(task_edges(tasks))
    per_task = reach.groupBy("dag_id", F.col("dst").alias("task_id")).agg(
        F.max("max_hops").alias("level"), F.count(F.lit(1)).alias("ancestors")
    )
    nodes = tasks.select("dag_id", "task_id").distinct()
    return nodes.join(per_task, ["dag_id", "task_id"], "left").select(
        "dag_id", "task_id", F.coalesce(F.col("level"), F.lit(0)).cast("int").alias("level"),
        F.coalesce(F.col("ancestors"), F.lit(0)).cast("int").alias("ancestors"),
    )
