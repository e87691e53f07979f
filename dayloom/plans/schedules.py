"""Jobs that expand pipeline schedules (``dag_registry``) into logical timestamps."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.functions import cron as C
from dayloom.functions.dates import date_spine, day_start
from dayloom.sources.catalog import scan_table
from dayloom.sources.workspace import work_root

WINDOW_START = _dt.date(2025, 1, 1)
WINDOW_END = _dt.date(2025, 4, 30)

_DAILY_CRON = r"^(\d{1,2}) (\d{1,2}) \* \* \*$"


def _active_days(registry: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    lo = F.greatest(F.col("start_date"), F.lit(start))
    hi = F.least(F.coalesce(F.col("end_date"), F.lit(end)), F.lit(end))
    return registry.select("dag_id", "schedule", "start_date",
                           F.explode(date_spine(lo, hi)).alias("day"))


def schedule_spine(spark: SparkSession, root: str, start: _dt.date = WINDOW_START,
                   end: _dt.date = WINDOW_END) -> DataFrame:
    """Logical timestamps of daily (``@daily``, ``1 day``, ``M H * * *``) and
    ``@hourly`` schedules within the window; other schedules give no rows."""
    days = _active_days(scan_table(spark, root, "dag_registry"), start, end)
    sched = F.col("schedule")
    minute = F.regexp_extract(sched, _DAILY_CRON, 1).try_cast("int")
    hour = F.regexp_extract(sched, _DAILY_CRON, 2).try_cast("int")
    daily_cron = sched.rlike(_DAILY_CRON) & (minute < 60) & (hour < 24)
    offsets = (
        F.when(sched.isin("@daily", "1 day"), F.array(F.lit(0)))
        .when(daily_cron, F.array(hour * 60 + minute))
        .when(sched == "@hourly", F.sequence(F.lit(0), F.lit(23 * 60), F.lit(60)))
    )
    stamps = F.transform(
        offsets, lambda m: day_start("day") + F.make_dt_interval(F.lit(0), F.lit(0), m)
    )
    return days.where(offsets.isNotNull()).select("dag_id", F.explode(stamps).alias("logical_ts"))


def cron_schedule_spine(spark: SparkSession, root: str, start: _dt.date = WINDOW_START,
                        end: _dt.date = WINDOW_END) -> DataFrame:
    """Logical timestamps of any five-field cron schedule, preset or fixed step
    within the window, with the schedule each came from."""
    work_root(spark)
    return expand_schedules(scan_table(spark, root, "dag_registry"), start, end)


def expand_schedules(registry: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """``(dag_id, schedule, logical_ts)`` for every pipeline of ``registry``
    (``dag_id, schedule, start_date, end_date``) within ``[start, end]``.

    Each schedule is parsed once per pipeline and the parse is checkpointed, then
    expanded per active day with array functions and ``explode``.
    """
    registry = C.with_parsed_cron(registry, "schedule", "_cron").checkpoint()
    lo = F.greatest(F.col("start_date"), F.lit(start))
    hi = F.least(F.coalesce(F.col("end_date"), F.lit(end)), F.lit(end))
    parsed = registry.select("dag_id", "schedule", "start_date", "_cron",
                             F.explode(date_spine(lo, hi)).alias("day"))
    by_cron = parsed.where(F.col("_cron").isNotNull() & C.day_matches(F.col("_cron"), F.col("day")))
    stamps = F.flatten(F.transform(
        F.col("_cron.hours"),
        lambda h: F.transform(
            F.col("_cron.minutes"),
            lambda m: day_start("day") + F.make_dt_interval(F.lit(0), h, m),
        ),
    ))
    by_cron = by_cron.select("dag_id", "schedule", F.explode(stamps).alias("logical_ts"))
    step = C.fixed_step_seconds(F.col("schedule"))
    stepped = parsed.where(F.col("_cron").isNull() & step.isNotNull()).select(
        "dag_id", "schedule", "day", "start_date", step.alias("_step"),
    )
    # Fixed steps run from the start date at midnight: keep the step multiples that
    # fall on this day.
    since = F.datediff(F.col("day"), F.col("start_date")).cast("long") * 86_400
    first = F.when(since % F.col("_step") == 0, since).otherwise(
        since + F.col("_step") - since % F.col("_step"))
    within = F.sequence(first - since, F.lit(86_399).cast("long"), F.col("_step"))
    stamps = F.transform(
        within, lambda sec: day_start("day") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), sec)
    )
    stepped = stepped.where(first - since < 86_400).select(
        "dag_id", "schedule", F.explode(stamps).alias("logical_ts")
    )
    return by_cron.unionByName(stepped)


# Reference SQL (DuckDB, tables as views under their names).
SCHEDULE_SPINE_SQL = """
    WITH days AS (
        SELECT r.dag_id, r.schedule, CAST(d AS DATE) AS day FROM dag_registry r,
        generate_series(DATE '2025-01-01', DATE '2025-04-30', INTERVAL 1 DAY) AS g(d)
        WHERE CAST(d AS DATE) >= r.start_date AND (r.end_date IS NULL OR CAST(d AS DATE) <= r.end_date)),
    offs AS (
        SELECT dag_id, day, 0 AS minutes FROM days WHERE schedule IN ('@daily', '1 day')
        UNION ALL
        SELECT dag_id, day, CAST(split_part(schedule, ' ', 2) AS INTEGER) * 60
                            + CAST(split_part(schedule, ' ', 1) AS INTEGER)
        FROM days WHERE regexp_matches(schedule, '^[0-9]{1,2} [0-9]{1,2} \\* \\* \\*$')
          AND CAST(split_part(schedule, ' ', 1) AS INTEGER) < 60
          AND CAST(split_part(schedule, ' ', 2) AS INTEGER) < 24
        UNION ALL
        SELECT dag_id, day, h * 60 FROM days, range(0, 24) AS t(h) WHERE schedule = '@hourly')
    SELECT dag_id, CAST(day AS TIMESTAMP) + to_minutes(minutes) AS logical_ts FROM offs
"""
