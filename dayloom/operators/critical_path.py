"""The chain of dependent tasks that bounds how fast a pipeline run can be.

A pipeline's tasks are put in an order in which upstream tasks come first. Per run, one
pass over that list finds for every task the heaviest chain that ends with it. What is held
at once is the task list of one pipeline, never the reports of a run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayloom.operators import graph
from dayloom.operators.runs import RUN
from dayloom.operators.stats import TRY

_CHAINS = "array<struct<task_id:string,path_s:double,path:array<string>>>"


def task_seconds(log: DataFrame) -> DataFrame:
    """``seconds`` per run as a map from task to time spent, summed over its tries.

    A try counts with its largest-``seq`` duration; one without, or with a negative or
    non-finite one, counts as zero. Runs without any duration have a row too.
    """
    known = F.when(F.col("duration_s").isNotNull(), F.struct("seq", "duration_s"))
    spent = F.max(known)["duration_s"]
    tries = log.groupBy(*TRY).agg(spent.alias("s"))
    sound = F.when((F.col("s") >= 0) & (F.col("s") < float("inf")), F.col("s")).otherwise(0.0)
    tasks = tries.groupBy(*RUN, "task_id").agg(F.sum(sound).alias("s"))
    named = F.when(F.col("task_id").isNotNull(), F.struct("task_id", "s"))
    return tasks.groupBy(*RUN).agg(F.map_from_entries(F.collect_list(named)).alias("seconds"))


def ordered_tasks(tasks: DataFrame) -> DataFrame:
    """``tasks`` per pipeline: its tasks with their upstream tasks, those first."""
    upstream = graph.task_edges(tasks).groupBy("dag_id", "task_id").agg(
        F.collect_list("up_task_id").alias("upstream"))
    nodes = graph.depth_levels(tasks).join(upstream, ["dag_id", "task_id"], "left")
    none = F.array().cast("array<string>")
    return nodes.groupBy("dag_id").agg(F.sort_array(F.collect_list(F.struct(
        "level", "task_id", F.coalesce("upstream", none).alias("upstream")))).alias("tasks"))


def heaviest_chains(tasks: Column, seconds: Column) -> Column:
    """For every task of an ordered list, the heaviest chain that ends with it."""
    def extend(done: Column, task: Column) -> Column:
        before = F.filter(done, lambda d: F.array_contains(task["upstream"], d["task_id"]))
        best = F.array_max(F.transform(before, lambda d: F.struct(
            d["path_s"].alias("path_s"), d["path"].alias("path"))))
        own = F.coalesce(F.try_element_at(seconds, task["task_id"]), F.lit(0.0))
        here = F.array(task["task_id"])
        return F.concat(done, F.array(F.struct(
            task["task_id"].alias("task_id"),
            (F.coalesce(best["path_s"], F.lit(0.0)) + own).alias("path_s"),
            F.coalesce(F.concat(best["path"], here), here).alias("path"))))

    return F.aggregate(tasks, F.array().cast(_CHAINS), extend)


def critical_paths(log: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per run: the heaviest chain of dependent tasks and the time of all tasks.

    Runs of pipelines without a task list are left out, and so is the time of tasks that
    the list does not have. A cycle among the tasks is an error.
    """
    runs = task_seconds(log).join(ordered_tasks(tasks), "dag_id")
    chains = heaviest_chains(F.col("tasks"), F.col("seconds"))
    best = F.array_max(F.transform("chains", lambda c: F.struct(
        c["path_s"].alias("path_s"), c["path"].alias("path"))))
    total = F.aggregate("tasks", F.lit(0.0), lambda sum_, task: sum_ + F.coalesce(
        F.try_element_at("seconds", task["task_id"]), F.lit(0.0)))
    return runs.withColumn("chains", chains).withColumn("best", best).select(
        *RUN, "best.path_s", "best.path", total.alias("total_s"))
