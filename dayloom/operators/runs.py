"""Operators over the task log: current states, trigger rules, run progress and timing.

The task log holds one row per state report of a task try, keyed by ``seq``. Exact
repeats share a ``seq``. All grouping here is a hash aggregate with map-side partial
aggregation, so a pipeline that owns a large share of the rows never lands in one
task: the latest report per key is picked with ``max(struct(seq, ...))`` rather than
a sorted window.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayloom.functions.dates import date_spine, day_start, seconds_between
from dayloom.functions.values import normalize_state

INSTANCE = ("dag_id", "run_id", "task_id")
RUN = ("dag_id", "run_id")

# The five task states the run model documents; anything else counts as "other".
DOCUMENTED_STATES = ("running", "success", "failed", "skipped", "up_for_retry")

# The eight trigger rules, by name.
TRIGGER_RULES = (
    "all_success", "all_failed", "all_done", "one_success",
    "one_failed", "none_failed", "none_skipped", "dummy",
)


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str],
              values: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the ``values`` of the row with the greatest ``order``.

    Ties on ``order`` are exact repeats in the logs handled here. Runs as a partial
    hash aggregate; no sort of the whole input.
    """
    packed = F.max(F.struct(*[F.col(c) for c in (*order, *values)])).alias("_w")
    return df.groupBy(*keys).agg(packed).select(
        *keys, *[F.col(f"_w.{c}").alias(c) for c in (*order, *values)]
    )


def latest_state(log: DataFrame, keys: Sequence[str] = INSTANCE) -> DataFrame:
    """Current state of each task instance: its largest-``seq`` report.

    States are trimmed and lower-cased; reports with a NULL state are ignored.
    Returns ``keys + (dt, seq, try_number, state, logged_at)``.
    """
    carried = [c for c in ("dt", "try_number", "state", "logged_at") if c not in keys]
    reports = log.where(F.col("state").isNotNull()).withColumn(
        "state", normalize_state("state")
    )
    out = [c for c in ("dt", "seq", "try_number", "state", "logged_at") if c not in keys]
    return latest_by(reports, keys, ["seq"], carried).select(*keys, *out)


def rule_columns(state: Column) -> dict[str, Column]:
    """The eight trigger-rule aggregates over a group of task ``state`` values."""
    return {
        "all_success": F.bool_and(state == "success"),
        "all_failed": F.bool_and(state == "failed"),
        "all_done": F.bool_and(state.isin("success", "failed")),
        "one_success": F.bool_or(state == "success"),
        "one_failed": F.bool_or(state == "failed"),
        "none_failed": ~F.bool_or(state == "failed"),
        "none_skipped": ~F.bool_or(state == "skipped"),
        "dummy": F.lit(True),
    }


def status_rules(current: DataFrame, by: Sequence[str] = RUN) -> DataFrame:
    """Evaluate the eight trigger rules over the current states of each group.

    ``current`` is the output of ``latest_state``. Only the exact word ``failed``
    counts as failed.
    """
    rules = rule_columns(F.col("state"))
    return current.groupBy(*by).agg(*[c.alias(n) for n, c in rules.items()])


def run_progress(current: DataFrame, by: Sequence[str] = RUN) -> DataFrame:
    """Per group, the number of tasks currently in each documented state, other
    states, and all tasks with a current state."""
    st = F.col("state")
    counts = [F.count_if(st == s).alias(s) for s in DOCUMENTED_STATES]
    other = F.count_if(~st.isin(*DOCUMENTED_STATES)).alias("other")
    return current.groupBy(*by).agg(*counts, other, F.count(F.lit(1)).alias("tasks"))


def day_task_states(log: DataFrame) -> DataFrame:
    """State of each task on each pipeline day: its largest-``seq`` report over all
    runs of that day (NULL-state reports ignored)."""
    return latest_state(log, keys=("dag_id", "dt", "task_id"))


def previous_success(day_states: DataFrame) -> DataFrame:
    """Per pipeline day: whether every task succeeded, and the latest earlier day of
    the same pipeline that did (NULL if none).

    The window runs over one row per pipeline day, after aggregation, so each
    partition holds at most one row per logical date of a pipeline.
    """
    from pyspark.sql import Window

    days = day_states.groupBy("dag_id", "dt").agg(
        F.bool_and(F.col("state") == "success").alias("day_success")
    )
    earlier = Window.partitionBy("dag_id").orderBy("dt").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return days.select(
        "dag_id", "dt", "day_success",
        F.max(F.when(F.col("day_success"), F.col("dt"))).over(earlier).alias("prev_success_dt"),
    )


def run_status(current: DataFrame, tasks: DataFrame) -> DataFrame:
    """Overall state of each run from its tasks' current states and the task list.

    ``failed`` if a listed task is failed or upstream_failed; else ``success`` when
    every listed task is success or skipped; else ``running``. Task ids that the
    pipeline does not list are ignored. Counts are one aggregate per run joined with
    one row per pipeline; the task list is never expanded per run.
    """
    listed = tasks.select("dag_id", "task_id").distinct()
    totals = listed.groupBy("dag_id").agg(F.count(F.lit(1)).alias("tasks_total"))
    flagged = current.join(
        listed.withColumn("_listed", F.lit(True)), ["dag_id", "task_id"], "left"
    )
    st = F.col("state")
    on_list = F.col("_listed").isNotNull()
    per_run = flagged.groupBy("dag_id", "run_id").agg(
        F.count_if(on_list & st.isin("failed", "upstream_failed")).alias("_bad"),
        F.count_if(on_list & st.isin("success", "skipped")).alias("_ok"),
        F.count_if(on_list & st.isin("success", "skipped", "failed", "upstream_failed"))
        .alias("tasks_done"),
    )
    out = per_run.join(totals, "dag_id", "left").withColumn(
        "tasks_total", F.coalesce(F.col("tasks_total"), F.lit(0)).cast("bigint")
    )
    state = (
        F.when(F.col("_bad") > 0, "failed")
        .when(F.col("_ok") == F.col("tasks_total"), "success")
        .otherwise("running")
    )
    return out.select("dag_id", "run_id", state.alias("state"), "tasks_done", "tasks_total")


def retry_summary(log: DataFrame) -> DataFrame:
    """Per task instance: tries, distinct reports, final state and recovery.

    ``recovered`` is true when the final state is success and some report was
    failed or up_for_retry. Exact repeats count once.
    """
    st = normalize_state("state")
    last = F.max(F.when(F.col("state").isNotNull(), F.struct(F.col("seq"), st.alias("s"))))
    agg = log.groupBy(*INSTANCE).agg(
        F.max("try_number").alias("tries"),
        F.count_distinct("seq").alias("reports"),
        last.alias("_last"),
        F.bool_or(st.isin("failed", "up_for_retry")).alias("_bad"),
    )
    final = F.col("_last.s")
    return agg.select(
        *INSTANCE, "tries", "reports", final.alias("final_state"),
        (F.coalesce(final == "success", F.lit(False)) & F.coalesce(F.col("_bad"), F.lit(False)))
        .alias("recovered"),
    )


def run_durations(log: DataFrame) -> DataFrame:
    """Per run: first start, last finish and the span between them in seconds."""
    agg = log.groupBy(*RUN).agg(
        F.min("start_ts").alias("first_start"), F.max("end_ts").alias("last_end")
    )
    wall = F.when(
        F.col("last_end") >= F.col("first_start"),
        seconds_between("first_start", "last_end"),
    )
    return agg.select(*RUN, "first_start", "last_end", wall.alias("wall_s"))


def late_reports(log: DataFrame, lateness_days: int = 2) -> DataFrame:
    """Per logical date: reports, those logged after ``dt + 1 day + lateness``, share.

    The default allows 48 hours after the end of the day.
    """
    deadline = day_start(F.date_add(F.col("dt"), 1 + lateness_days))
    agg = log.groupBy("dt").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(F.col("logged_at") > deadline).alias("late"),
    )
    return agg.select("dt", "reports", "late",
                      (F.col("late") / F.col("reports")).cast("double").alias("late_share"))


def has_rows(expected_keys: DataFrame, log: DataFrame, cond: Column,
             keys: Sequence[str]) -> DataFrame:
    """Per expected key: whether ``log`` holds a row meeting ``cond`` (never NULL).

    Keys without rows read false. The log is aggregated to one row per key before
    the join.
    """
    hits = log.groupBy(*keys).agg(F.bool_or(cond).alias("_hit"))
    return expected_keys.join(hits, list(keys), "left").select(
        *keys, F.coalesce(F.col("_hit"), F.lit(False)).alias("ready")
    )


def pipeline_days(pipelines: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Every pipeline crossed with every date in ``[start, end]``, built per row
    with ``explode(sequence(...))``."""
    return pipelines.select("dag_id", F.explode(date_spine(start, end)).alias("dt"))


def upstream_ready(waiting_days: DataFrame, log: DataFrame, upstream_dag: str,
                   upstream_task: str, allowed: Iterable[str] = ("success",)) -> DataFrame:
    """For each waiting ``(dag_id, dt)``: the upstream task's state on the same
    logical date (largest ``seq`` over all runs of the day) and whether it is allowed.
    """
    up = log.where(
        (F.col("dag_id") == upstream_dag) & (F.col("task_id") == upstream_task)
        & F.col("state").isNotNull()
    ).select("dt", "seq", normalize_state("state").alias("state"))
    per_day = latest_by(up, ["dt"], ["seq"], ["state"]).select(
        "dt", F.col("state").alias("upstream_state")
    )
    allowed = list(allowed)
    return waiting_days.join(per_day, "dt", "left").select(
        "dag_id", "dt", "upstream_state",
        F.coalesce(F.col("upstream_state").isin(*allowed), F.lit(False)).alias("ready"),
    )


def trigger_rule_readiness(runs: DataFrame, tasks: DataFrame, current: DataFrame) -> DataFrame:
    """For each run and each task with upstream tasks: is its trigger rule met?

    The upstream set is the current states of the listed upstream tasks; an upstream
    task without a current state has state ``none``. Each run is joined with its
    pipeline's edge list (one row per task and upstream id), then aggregated per task.
    """
    edges = tasks.where(F.size("upstream_task_ids") > 0).select(
        "dag_id", "task_id", "trigger_rule",
        F.explode("upstream_task_ids").alias("up_task_id"),
    ).distinct()
    up_state = current.select(
        "dag_id", "run_id", F.col("task_id").alias("up_task_id"), F.col("state").alias("_s")
    )
    pairs = runs.select(*RUN).distinct().join(edges, "dag_id").join(
        up_state, ["dag_id", "run_id", "up_task_id"], "left"
    )
    state = F.coalesce(F.col("_s"), F.lit("none"))
    rules = rule_columns(state)
    agg = pairs.groupBy("dag_id", "run_id", "task_id", "trigger_rule").agg(
        *[c.alias(n) for n, c in rules.items()]
    )
    chosen = F.lit(None).cast("boolean")
    for name in TRIGGER_RULES:
        chosen = F.when(F.col("trigger_rule") == name, F.col(name)).otherwise(chosen)
    return agg.select("dag_id", "run_id", "task_id", "trigger_rule", chosen.alias("satisfied"))


def missing_dates(df: DataFrame, date_col: str, start: _dt.date, end: _dt.date,
                  latest_only: bool = False) -> DataFrame:
    """Dates in ``[start, end]`` for which ``df`` has no row at all.

    With ``latest_only`` only the last date of the range is tested, as a pipeline
    without catch-up would. The calendar is one exploded row; the data side is
    reduced to its distinct dates before the anti join.
    """
    first = end if latest_only else start
    spine = df.sparkSession.range(1).select(F.explode(date_spine(first, end)).alias(date_col))
    seen = df.select(date_col).distinct()
    return spine.join(seen, date_col, "left_anti")
