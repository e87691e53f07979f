"""Jobs over the task log (``task_runs``) and task list (``dag_tasks``)."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.functions import dates as D
from dayloom.functions.values import normalize_state
from dayloom.operators import graph, runs, stats
from dayloom.operators.critical_path import critical_paths
from dayloom.operators.outputs import lookup_output as _lookup
from dayloom.operators.sql import run_bound_sql
from dayloom.sources.catalog import scan_table

WINDOW_START = _dt.date(2025, 1, 1)
WINDOW_END = _dt.date(2025, 4, 30)


def _log(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "task_runs")


def latest_state(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every task instance: the state of its most recent report."""
    return runs.latest_state(_log(spark, root))


def status_rules(spark: SparkSession, root: str) -> DataFrame:
    """The eight trigger rules over the current task states of each run."""
    return runs.status_rules(runs.latest_state(_log(spark, root)))


def run_progress(spark: SparkSession, root: str) -> DataFrame:
    """Tasks of each run currently in each documented state."""
    return runs.run_progress(runs.latest_state(_log(spark, root)))


def previous_success(spark: SparkSession, root: str) -> DataFrame:
    """Per pipeline day, the latest earlier day on which the pipeline fully succeeded."""
    return runs.previous_success(runs.day_task_states(_log(spark, root)))


def run_status(spark: SparkSession, root: str) -> DataFrame:
    """Overall state of each run from its tasks and the pipeline's task list."""
    return runs.run_status(runs.latest_state(_log(spark, root)),
                           scan_table(spark, root, "dag_tasks"))


def retry_summary(spark: SparkSession, root: str) -> DataFrame:
    """Tries, reports, final state and recovery of each task instance."""
    return runs.retry_summary(_log(spark, root))


def trigger_rule_readiness(spark: SparkSession, root: str) -> DataFrame:
    """Whether each task's trigger rule is met by its upstream tasks' states, per run."""
    log = _log(spark, root)
    return runs.trigger_rule_readiness(
        log.select("dag_id", "run_id"), scan_table(spark, root, "dag_tasks"),
        runs.latest_state(log),
    )


def failed_task_impact(spark: SparkSession, root: str) -> DataFrame:
    """Every task downstream of each failed task of each run, with shortest hops."""
    tasks = scan_table(spark, root, "dag_tasks")
    # Every listed upstream id is an edge here, even one that names no listed task.
    reach = graph.reachability(graph.task_edges(tasks, drop_unknown=False))
    return graph.downstream_of_failed(runs.latest_state(_log(spark, root)), reach)


def task_depth_levels(spark: SparkSession, root: str) -> DataFrame:
    """Level of each task in its pipeline graph and its number of ancestors."""
    return graph.depth_levels(scan_table(spark, root, "dag_tasks"))


def run_critical_path(spark: SparkSession, root: str) -> DataFrame:
    """The chain of dependent tasks with the largest total run time, for each run."""
    return critical_paths(_log(spark, root), scan_table(spark, root, "dag_tasks"))


def run_durations(spark: SparkSession, root: str) -> DataFrame:
    """First start, last finish and wall-clock span of each run."""
    return runs.run_durations(_log(spark, root))


def late_reports(spark: SparkSession, root: str) -> DataFrame:
    """Per logical date, reports logged more than 48 hours after the day ended."""
    return runs.late_reports(_log(spark, root), lateness_days=2)


def has_rows(spark: SparkSession, root: str) -> DataFrame:
    """For every pipeline and day of the window, whether a successful report exists."""
    keys = runs.pipeline_days(scan_table(spark, root, "dag_registry").select("dag_id"),
                              WINDOW_START, WINDOW_END)
    log = _log(spark, root).where(F.col("dt").between(WINDOW_START, WINDOW_END))
    return runs.has_rows(keys, log, normalize_state("state") == "success", ["dag_id", "dt"])


def recent_window_runs(spark: SparkSession, root: str, as_of: _dt.date = WINDOW_END,
                       n: int = 7) -> DataFrame:
    """Pipeline days whose logical date lies within ``n`` days before ``as_of``."""
    return _log(spark, root).where(
        F.col("dt").between(D.days_ago(as_of, n), F.lit(as_of))
    ).select("dag_id", "dt").distinct()


def weekday_controller_runs(spark: SparkSession, root: str) -> DataFrame:
    """Pipeline days a controller fires for: logical dates from Monday to Friday."""
    days = D.weekdays_only(_log(spark, root).select("dag_id", "dt").distinct(), "dt")
    return days.select(
        "dag_id", "dt", F.date_format("dt", "EEEE").alias("day_name")
    )


def slice_interval(spark: SparkSession, root: str,
                   start: _dt.datetime = _dt.datetime(2025, 3, 1),
                   end: _dt.datetime = _dt.datetime(2025, 3, 2)) -> DataFrame:
    """Task reports logged in the half-open interval ``[start, end)``."""
    return D.slice_interval(_log(spark, root), "logged_at", start, end)


# Reports per task of one pipeline day; values are bound as parameters.
RUN_SQL = (
    "SELECT task_id, COUNT(*) AS reports FROM {log} "
    "WHERE dt = :ds AND dag_id = :dag GROUP BY task_id"
)


def run_sql(spark: SparkSession, root: str, ds: _dt.date = _dt.date(2025, 2, 14),
            dag: str = "warehouse_hourly_sync") -> DataFrame:
    """Count reports per task for one pipeline day with bound SQL parameters."""
    return run_bound_sql(spark, RUN_SQL, {"ds": ds, "dag": dag}, log=_log(spark, root))


def upstream_task_wait(spark: SparkSession, root: str, upstream_dag: str = "warehouse_hourly_sync",
                       upstream_task: str = "publish") -> DataFrame:
    """Per day of each waiting pipeline, whether the upstream task succeeded that day."""
    tasks = scan_table(spark, root, "dag_tasks")
    waiting = tasks.where(F.col("task_id") == "wait_upstream").select("dag_id").distinct()
    log = _log(spark, root)
    days = log.select("dag_id", "dt").distinct().join(waiting, "dag_id", "left_semi")
    return runs.upstream_ready(days, log, upstream_dag, upstream_task, ("success",))


def _distinct_runs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ``(dag_id, run_id)`` with the run's logical timestamp ``t``.

    ``t`` is its own projection, so the run-id parse runs once per run even though
    later columns use it several times.
    """
    return _log(spark, root).select("dag_id", "run_id").distinct().select(
        "dag_id", "run_id", D.logical_ts_from_run_id("run_id").alias("t")
    )


def _runs_with_step(spark: SparkSession, root: str) -> DataFrame:
    registry = scan_table(spark, root, "dag_registry").select("dag_id", "schedule")
    return _distinct_runs(spark, root).join(registry, "dag_id", "left").select(
        "dag_id", "run_id", "t", D.schedule_step("schedule").alias("step"),
    )


def adjacent_ds(spark: SparkSession, root: str) -> DataFrame:
    """Previous and next scheduled dates of each run."""
    r = _runs_with_step(spark, root)
    prev_ds, next_ds = D.adjacent_ds(F.col("t"), F.col("step"))
    return r.select("dag_id", "run_id", prev_ds.alias("prev_ds"), next_ds.alias("next_ds"))


def data_interval(spark: SparkSession, root: str) -> DataFrame:
    """Half-open data interval of each run."""
    r = _runs_with_step(spark, root)
    start, end = D.data_interval(F.col("t"), F.col("step"))
    return r.select("dag_id", "run_id", start.alias("interval_start"), end.alias("interval_end"))


def templated_run_paths(spark: SparkSession, root: str,
                        export_root: str = "s3://lake-stage/exports") -> DataFrame:
    """Template values of each run and an export path built from a setting."""
    t = F.col("t")
    nodash = D.ts_nodash(t)
    base = export_root.rstrip("/")
    return _distinct_runs(spark, root).select(
        "dag_id", "run_id", D.ds(t).alias("ds"), D.ds_nodash(t).alias("ds_nodash"),
        D.ts_iso(t).alias("ts"), nodash.alias("ts_nodash"),
        D.ds_format(nodash, "yyyyMMdd'T'HHmmss", "yyyy-MM-dd-HH-mm").alias("formatted"),
        F.when(t.isNotNull(), F.concat_ws("/", F.lit(base), "dag_id",
                                          F.concat(D.ds_nodash(t), F.lit(".csv"))))
        .alias("export_path"),
    )


def lookup_output(spark: SparkSession, root: str) -> DataFrame:
    """For every pipeline day, the value push_result last handed on as return_value."""
    consumers = _log(spark, root).select("dag_id", "dt").distinct()
    return _lookup(consumers, scan_table(spark, root, "task_outputs"), "push_result",
                   "return_value")


def pool_concurrency_peak(spark: SparkSession, root: str) -> DataFrame:
    """Largest number of task tries of each pool running at one instant, per day."""
    return stats.concurrency_peaks(stats.try_intervals(_log(spark, root)))


def task_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile run time of every pipeline task."""
    return stats.duration_quantiles(_log(spark, root))


# Reference SQL (DuckDB, tables as views under their names) stating what the jobs
# above return. Current states pick the largest seq per task instance.
CURRENT_STATES_SQL = """
    SELECT dag_id, run_id, task_id, dt, seq, try_number, lower(trim(state)) AS state, logged_at
    FROM (SELECT *, row_number() OVER (PARTITION BY dag_id, run_id, task_id ORDER BY seq DESC) AS rn
          FROM task_runs WHERE state IS NOT NULL) WHERE rn = 1
"""

LATEST_STATE_SQL = CURRENT_STATES_SQL

STATUS_RULES_SQL = f"""
    SELECT dag_id, run_id,
           bool_and(state = 'success') AS all_success, bool_and(state = 'failed') AS all_failed,
           bool_and(state IN ('success', 'failed')) AS all_done,
           bool_or(state = 'success') AS one_success, bool_or(state = 'failed') AS one_failed,
           NOT bool_or(state = 'failed') AS none_failed, NOT bool_or(state = 'skipped') AS none_skipped,
           TRUE AS dummy
    FROM ({CURRENT_STATES_SQL}) GROUP BY dag_id, run_id
"""

RUN_PROGRESS_SQL = f"""
    SELECT dag_id, run_id,
           CAST(count_if(state = 'running') AS BIGINT) AS running,
           CAST(count_if(state = 'success') AS BIGINT) AS success,
           CAST(count_if(state = 'failed') AS BIGINT) AS failed,
           CAST(count_if(state = 'skipped') AS BIGINT) AS skipped,
           CAST(count_if(state = 'up_for_retry') AS BIGINT) AS up_for_retry,
           CAST(count_if(state NOT IN ('running', 'success', 'failed', 'skipped', 'up_for_retry'))
                AS BIGINT) AS other,
           CAST(count(*) AS BIGINT) AS tasks
    FROM ({CURRENT_STATES_SQL}) GROUP BY dag_id, run_id
"""

PREVIOUS_SUCCESS_SQL = """
    WITH st AS (
        SELECT dag_id, dt, lower(trim(state)) AS state FROM (
            SELECT *, row_number() OVER (PARTITION BY dag_id, dt, task_id ORDER BY seq DESC) AS rn
            FROM task_runs WHERE state IS NOT NULL) WHERE rn = 1),
    days AS (SELECT dag_id, dt, bool_and(state = 'success') AS day_success FROM st GROUP BY 1, 2)
    SELECT dag_id, dt, day_success,
           max(CASE WHEN day_success THEN dt END) OVER (
               PARTITION BY dag_id ORDER BY dt ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS prev_success_dt
    FROM days
"""

RUN_STATUS_SQL = f"""
    WITH cur AS ({CURRENT_STATES_SQL}),
    listed AS (SELECT DISTINCT dag_id, task_id FROM dag_tasks),
    totals AS (SELECT dag_id, count(*) AS n FROM listed GROUP BY dag_id),
    runs AS (SELECT DISTINCT dag_id, run_id FROM cur),
    agg AS (
        SELECT c.dag_id, c.run_id,
               count_if(c.state IN ('failed', 'upstream_failed')) AS bad,
               count_if(c.state IN ('success', 'skipped')) AS ok,
               count_if(c.state IN ('success', 'skipped', 'failed', 'upstream_failed')) AS done
        FROM cur c JOIN listed l ON c.dag_id = l.dag_id AND c.task_id = l.task_id
        GROUP BY 1, 2)
    SELECT r.dag_id, r.run_id,
           CASE WHEN coalesce(a.bad, 0) > 0 THEN 'failed'
                WHEN coalesce(a.ok, 0) = coalesce(t.n, 0) THEN 'success' ELSE 'running' END AS state,
           CAST(coalesce(a.done, 0) AS BIGINT) AS tasks_done,
           CAST(coalesce(t.n, 0) AS BIGINT) AS tasks_total
    FROM runs r LEFT JOIN agg a USING (dag_id, run_id) LEFT JOIN totals t USING (dag_id)
"""

RETRY_SUMMARY_SQL = """
    WITH d AS (SELECT DISTINCT * FROM task_runs),
    last AS (
        SELECT dag_id, run_id, task_id, lower(trim(state)) AS final_state FROM (
            SELECT *, row_number() OVER (PARTITION BY dag_id, run_id, task_id ORDER BY seq DESC) AS rn
            FROM d WHERE state IS NOT NULL) WHERE rn = 1)
    SELECT g.dag_id, g.run_id, g.task_id, g.tries, g.reports, l.final_state,
           coalesce(l.final_state = 'success' AND g.bad, FALSE) AS recovered
    FROM (SELECT dag_id, run_id, task_id, max(try_number) AS tries,
                 CAST(count(DISTINCT seq) AS BIGINT) AS reports,
                 coalesce(bool_or(lower(trim(state)) IN ('failed', 'up_for_retry')), FALSE) AS bad
          FROM d GROUP BY 1, 2, 3) g
    LEFT JOIN last l USING (dag_id, run_id, task_id)
"""

RUN_DURATIONS_SQL = """
    SELECT dag_id, run_id, min(start_ts) AS first_start, max(end_ts) AS last_end,
           CASE WHEN max(end_ts) >= min(start_ts)
                THEN date_diff('microsecond', min(start_ts), max(end_ts)) / 1e6 END AS wall_s
    FROM task_runs GROUP BY dag_id, run_id
"""

LATE_REPORTS_SQL = """
    SELECT dt, CAST(count(*) AS BIGINT) AS reports,
           CAST(count_if(logged_at > CAST(dt + INTERVAL 3 DAY AS TIMESTAMP)) AS BIGINT) AS late,
           count_if(logged_at > CAST(dt + INTERVAL 3 DAY AS TIMESTAMP)) / count(*) AS late_share
    FROM task_runs GROUP BY dt
"""

HAS_ROWS_SQL = """
    WITH keys AS (
        SELECT r.dag_id, CAST(d AS DATE) AS dt FROM dag_registry r,
        generate_series(DATE '2025-01-01', DATE '2025-04-30', INTERVAL 1 DAY) AS g(d))
    SELECT k.dag_id, k.dt, coalesce(bool_or(lower(trim(t.state)) = 'success'), FALSE) AS ready
    FROM keys k LEFT JOIN task_runs t ON t.dag_id = k.dag_id AND t.dt = k.dt
    GROUP BY k.dag_id, k.dt
"""

RECENT_WINDOW_RUNS_SQL = """
    SELECT DISTINCT dag_id, dt FROM task_runs
    WHERE dt BETWEEN DATE '2025-04-23' AND DATE '2025-04-30'
"""

WEEKDAY_CONTROLLER_RUNS_SQL = """
    SELECT DISTINCT dag_id, dt, dayname(dt) AS day_name FROM task_runs WHERE isodow(dt) <= 5
"""

SLICE_INTERVAL_SQL = """
    SELECT * FROM task_runs
    WHERE logged_at >= TIMESTAMP '2025-03-01 00:00:00' AND logged_at < TIMESTAMP '2025-03-02 00:00:00'
"""

RUN_SQL_SQL = """
    SELECT task_id, CAST(count(*) AS BIGINT) AS reports FROM task_runs
    WHERE dt = DATE '2025-02-14' AND dag_id = 'warehouse_hourly_sync' GROUP BY task_id
"""

UPSTREAM_TASK_WAIT_SQL = """
    WITH waiting AS (SELECT DISTINCT dag_id FROM dag_tasks WHERE task_id = 'wait_upstream'),
    up AS (
        SELECT dt, lower(trim(state)) AS upstream_state FROM (
            SELECT *, row_number() OVER (PARTITION BY dt ORDER BY seq DESC) AS rn FROM task_runs
            WHERE dag_id = 'warehouse_hourly_sync' AND task_id = 'publish' AND state IS NOT NULL)
        WHERE rn = 1),
    days AS (SELECT DISTINCT dag_id, dt FROM task_runs WHERE dag_id IN (SELECT dag_id FROM waiting))
    SELECT d.dag_id, d.dt, u.upstream_state, coalesce(u.upstream_state = 'success', FALSE) AS ready
    FROM days d LEFT JOIN up u USING (dt)
"""

LOOKUP_OUTPUT_SQL = """
    WITH c AS (SELECT DISTINCT dag_id, dt FROM task_runs),
    o AS (
        SELECT dag_id, dt, value FROM (
            SELECT *, row_number() OVER (PARTITION BY dag_id, dt ORDER BY seq DESC) AS rn
            FROM task_outputs WHERE task_id = 'push_result' AND key = 'return_value') WHERE rn = 1)
    SELECT c.dag_id, c.dt, o.value FROM c LEFT JOIN o USING (dag_id, dt)
"""

_RUN_TS_SQL = """
    (CASE WHEN regexp_matches(run_id, '__\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}\\+00:00$')
          THEN TRY_CAST(replace(regexp_extract(run_id, '__(.*)\\+00:00$', 1), 'T', ' ') AS TIMESTAMP)
     END)
"""

ADJACENT_DS_SQL = f"""
    WITH r AS (
        SELECT DISTINCT t.dag_id, t.run_id, {_RUN_TS_SQL} AS ts,
               CASE WHEN g.schedule = '@hourly' THEN INTERVAL 1 HOUR ELSE INTERVAL 1 DAY END AS step
        FROM task_runs t LEFT JOIN dag_registry g USING (dag_id))
    SELECT dag_id, run_id, strftime(ts - step, '%Y-%m-%d') AS prev_ds,
           strftime(ts + step, '%Y-%m-%d') AS next_ds FROM r
"""

DATA_INTERVAL_SQL = f"""
    WITH r AS (
        SELECT DISTINCT t.dag_id, t.run_id, {_RUN_TS_SQL} AS ts,
               CASE WHEN g.schedule = '@hourly' THEN INTERVAL 1 HOUR ELSE INTERVAL 1 DAY END AS step
        FROM task_runs t LEFT JOIN dag_registry g USING (dag_id))
    SELECT dag_id, run_id, ts AS interval_start, CAST(ts + step AS TIMESTAMP) AS interval_end FROM r
"""

TEMPLATED_RUN_PATHS_SQL = f"""
    WITH r AS (SELECT DISTINCT dag_id, run_id, {_RUN_TS_SQL} AS ts FROM task_runs)
    SELECT dag_id, run_id, strftime(ts, '%Y-%m-%d') AS ds, strftime(ts, '%Y%m%d') AS ds_nodash,
           strftime(ts, '%Y-%m-%dT%H:%M:%S') || '+00:00' AS ts,
           strftime(ts, '%Y%m%dT%H%M%S') AS ts_nodash,
           strftime(strptime(strftime(ts, '%Y%m%dT%H%M%S'), '%Y%m%dT%H%M%S'), '%Y-%m-%d-%H-%M')
               AS formatted,
           CASE WHEN ts IS NOT NULL
                THEN 's3://lake-stage/exports/' || dag_id || '/' || strftime(ts, '%Y%m%d') || '.csv'
           END AS export_path
    FROM r
"""

TRIGGER_RULE_READINESS_SQL = f"""
    WITH cur AS ({CURRENT_STATES_SQL}),
    runs AS (SELECT DISTINCT dag_id, run_id FROM task_runs),
    edges AS (SELECT DISTINCT dag_id, task_id, trigger_rule, unnest(upstream_task_ids) AS up
              FROM dag_tasks WHERE len(upstream_task_ids) > 0),
    pairs AS (
        SELECT r.dag_id, r.run_id, e.task_id, e.trigger_rule, coalesce(c.state, 'none') AS s
        FROM runs r JOIN edges e USING (dag_id)
        LEFT JOIN cur c ON c.dag_id = r.dag_id AND c.run_id = r.run_id AND c.task_id = e.up)
    SELECT dag_id, run_id, task_id, trigger_rule,
           CASE trigger_rule
               WHEN 'all_success' THEN bool_and(s = 'success')
               WHEN 'all_failed' THEN bool_and(s = 'failed')
               WHEN 'all_done' THEN bool_and(s IN ('success', 'failed'))
               WHEN 'one_success' THEN bool_or(s = 'success')
               WHEN 'one_failed' THEN bool_or(s = 'failed')
               WHEN 'none_failed' THEN NOT bool_or(s = 'failed')
               WHEN 'none_skipped' THEN NOT bool_or(s = 'skipped')
               WHEN 'dummy' THEN TRUE END AS satisfied
    FROM pairs GROUP BY dag_id, run_id, task_id, trigger_rule
"""

_EDGES_SQL = """
    nodes AS (SELECT DISTINCT dag_id, task_id FROM dag_tasks),
    raw AS (SELECT DISTINCT dag_id, unnest(upstream_task_ids) AS src, task_id AS dst FROM dag_tasks),
    edges AS (SELECT r.* FROM raw r JOIN nodes n ON n.dag_id = r.dag_id AND n.task_id = r.src),
"""

_ALL_EDGES_SQL = """
    edges AS (SELECT DISTINCT dag_id, unnest(upstream_task_ids) AS src, task_id AS dst FROM dag_tasks),
"""

_PATHS_SQL = """
    paths(dag_id, src, dst, hops) AS (
        SELECT dag_id, src, dst, 1 FROM edges
        UNION
        SELECT p.dag_id, p.src, e.dst, p.hops + 1
        FROM paths p JOIN edges e ON p.dag_id = e.dag_id AND p.dst = e.src)
    SELECT * FROM paths
"""

_REACH_SQL = "WITH RECURSIVE " + _EDGES_SQL + _PATHS_SQL
_REACH_ALL_SQL = "WITH RECURSIVE " + _ALL_EDGES_SQL + _PATHS_SQL

FAILED_TASK_IMPACT_SQL = f"""
    WITH cur AS ({CURRENT_STATES_SQL}),
    reach AS (SELECT dag_id, src, dst, min(hops) AS hops FROM ({_REACH_ALL_SQL}) GROUP BY 1, 2, 3)
    SELECT c.dag_id, c.run_id, c.task_id AS failed_task_id, r.dst AS downstream_task_id,
           CAST(r.hops AS INTEGER) AS hops
    FROM cur c JOIN reach r ON r.dag_id = c.dag_id AND r.src = c.task_id
    WHERE c.state = 'failed'
"""

TASK_DEPTH_LEVELS_SQL = f"""
    WITH p AS ({_REACH_SQL}),
    agg AS (SELECT dag_id, dst AS task_id, max(hops) AS level, count(DISTINCT src) AS ancestors
            FROM p GROUP BY 1, 2)
    SELECT t.dag_id, t.task_id, CAST(coalesce(a.level, 0) AS INTEGER) AS level,
           CAST(coalesce(a.ancestors, 0) AS INTEGER) AS ancestors
    FROM (SELECT DISTINCT dag_id, task_id FROM dag_tasks) t LEFT JOIN agg a USING (dag_id, task_id)
"""

POOL_CONCURRENCY_PEAK_SQL = """
    WITH r AS (
        SELECT pool, start_ts, end_ts FROM (
            SELECT *, row_number() OVER (PARTITION BY dag_id, run_id, task_id, try_number
                                         ORDER BY seq DESC) AS rn
            FROM task_runs WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL)
        WHERE rn = 1 AND end_ts > start_ts),
    days AS (
        SELECT pool, start_ts, end_ts, CAST(d AS DATE) AS day
        FROM r, generate_series(CAST(CAST(start_ts AS DATE) AS TIMESTAMP),
                                end_ts - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY) AS g(d)),
    pieces AS (
        SELECT pool, day, greatest(start_ts, CAST(day AS TIMESTAMP)) AS s,
               least(end_ts, CAST(day AS TIMESTAMP) + INTERVAL 1 DAY) AS e FROM days),
    ev AS (SELECT pool, day, s AS ts, 1 AS delta FROM pieces
           UNION ALL SELECT pool, day, e AS ts, -1 AS delta FROM pieces),
    run AS (SELECT pool, day, sum(delta) OVER (PARTITION BY pool, day ORDER BY ts, delta
                                               ROWS UNBOUNDED PRECEDING) AS open FROM ev)
    SELECT pool, day, CAST(max(open) AS BIGINT) AS peak FROM run GROUP BY pool, day
"""


def team_worker_time(spark: SparkSession, root: str) -> DataFrame:
    """Worker time of each team per pool and month, and how much of it failed tries took."""
    return stats.worker_time(_log(spark, root), scan_table(spark, root, "dag_registry"))


TEAM_WORKER_TIME_SQL = """
    WITH said AS (SELECT dag_id, run_id, task_id, try_number, arg_max(lower(trim(state)), seq) AS state
                  FROM task_runs WHERE state IS NOT NULL GROUP BY ALL),
    t AS (SELECT dag_id, run_id, task_id, try_number, pool, start_ts, end_ts FROM task_runs
          WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY dag_id, run_id, task_id, try_number
                                     ORDER BY seq DESC) = 1),
    m AS (SELECT t.*, state, CAST(m AS DATE) AS month,
                 epoch_us(least(end_ts, m + INTERVAL 1 MONTH)) - epoch_us(greatest(start_ts, m)) AS us
          FROM t LEFT JOIN said USING (dag_id, run_id, task_id, try_number),
               range(TIMESTAMP '2024-01-01', TIMESTAMP '2027-01-01', INTERVAL 1 MONTH) AS g(m)
          WHERE end_ts > start_ts AND start_ts < m + INTERVAL 1 MONTH AND end_ts > m)
    SELECT owner, pool, month, sum(us) / 1e6 AS worker_s,
           coalesce(sum(us) FILTER (state IN ('failed', 'up_for_retry')), 0) / 1e6 AS failed_s
    FROM m LEFT JOIN dag_registry r ON r.dag_id = m.dag_id GROUP BY owner, pool, month
"""


def sensor_overruns(spark: SparkSession, root: str) -> DataFrame:
    """Sensor task tries that ran longer than the sensor's declared timeout."""
    return stats.sensor_overruns(_log(spark, root), scan_table(spark, root, "dag_tasks"))


def pool_slot_waits(spark: SparkSession, root: str) -> DataFrame:
    """Per pool and day, how long task tries waited queued before they started."""
    return stats.slot_waits(_log(spark, root))


def run_concurrency_excess(spark: SparkSession, root: str) -> DataFrame:
    """Per pipeline and day, the most runs active at once against its
    ``max_active_runs``, with ``excess`` when the limit was passed."""
    intervals = stats.run_intervals(_log(spark, root)).withColumnRenamed("dag_id", "pool")
    peaks = stats.concurrency_peaks(intervals).withColumnRenamed("pool", "dag_id")
    limits = scan_table(spark, root, "dag_registry").select("dag_id", "max_active_runs")
    return peaks.join(limits, "dag_id", "left").select(
        "dag_id", "day", "peak", "max_active_runs",
        F.coalesce(F.col("peak") > F.col("max_active_runs"), F.lit(False)).alias("excess"),
    )


SENSOR_OVERRUNS_SQL = """
    WITH s AS (SELECT DISTINCT dag_id, task_id, timeout_s FROM dag_tasks WHERE timeout_s IS NOT NULL),
    t AS (SELECT * FROM (
        SELECT r.*, row_number() OVER (PARTITION BY r.dag_id, r.run_id, r.task_id, r.try_number
                                       ORDER BY r.seq DESC) AS rn
        FROM task_runs r WHERE r.duration_s IS NOT NULL
          AND (r.dag_id, r.task_id) IN (SELECT dag_id, task_id FROM s)) WHERE rn = 1)
    SELECT t.dag_id, t.run_id, t.task_id, t.try_number, t.dt, t.duration_s, s.timeout_s,
           t.duration_s - s.timeout_s AS overrun_s
    FROM t JOIN s USING (dag_id, task_id) WHERE t.duration_s > s.timeout_s
"""

RUN_CONCURRENCY_EXCESS_SQL = """
    WITH r AS (SELECT dag_id, min(start_ts) AS start_ts, max(end_ts) AS end_ts
               FROM task_runs GROUP BY dag_id, run_id HAVING max(end_ts) > min(start_ts)),
    days AS (SELECT dag_id, start_ts, end_ts, CAST(d AS DATE) AS day
             FROM r, generate_series(CAST(CAST(start_ts AS DATE) AS TIMESTAMP),
                                     end_ts - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY) AS g(d)),
    pieces AS (SELECT dag_id, day, greatest(start_ts, CAST(day AS TIMESTAMP)) AS s,
                      least(end_ts, CAST(day AS TIMESTAMP) + INTERVAL 1 DAY) AS e FROM days),
    ev AS (SELECT dag_id, day, s AS ts, 1 AS delta FROM pieces
           UNION ALL SELECT dag_id, day, e, -1 FROM pieces),
    run AS (SELECT dag_id, day, sum(delta) OVER (PARTITION BY dag_id, day ORDER BY ts, delta
                                                 ROWS UNBOUNDED PRECEDING) AS open FROM ev),
    peaks AS (SELECT dag_id, day, CAST(max(open) AS BIGINT) AS peak FROM run GROUP BY 1, 2)
    SELECT p.dag_id, p.day, p.peak, g.max_active_runs,
           coalesce(p.peak > g.max_active_runs, FALSE) AS excess
    FROM peaks p LEFT JOIN dag_registry g USING (dag_id)
"""
