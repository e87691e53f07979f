"""Jobs that store, rewrite, export and hand on the task log itself."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayloom.functions.dates import date_spine
from dayloom.operators import tables as TB
from dayloom.sources import files
from dayloom.sources.catalog import TASK_RUNS, scan_table
from dayloom.sources.workspace import new_work_dir

TASK_RUNS_SPEC = TB.TableSpec(schema=TASK_RUNS, partition_by="dt")

RUN_TABLE = T.StructType([
    T.StructField("dag_id", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("dt", T.DateType()),
])
RUN_RECORD = T.StructType([T.StructField("dag_id", T.StringType()),
                           T.StructField("dt", T.DateType())])

WINDOW_START = _dt.date(2025, 1, 1)
WINDOW_END = _dt.date(2025, 4, 30)


def _log(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "task_runs")


def _columns(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType) for f in TASK_RUNS.fields])


def new_table(spark: SparkSession, label: str, spec: TB.TableSpec) -> str:
    """Create an empty catalog table with a fresh location; returns its name."""
    location = new_work_dir(spark, label)
    name = "dayloom_" + location.rsplit("/", 1)[-1].replace("-", "_")
    TB.create_table(spark, name, spec, location)
    return name


def insert_run_records(spark: SparkSession, root: str) -> DataFrame:
    """One record per run, inserted in the order of first reports into a table keyed by
    day and pipeline; ``stored`` tells which inserts the key accepted."""
    spec = TB.TableSpec(schema=RUN_RECORD, primary_key=("dt", "dag_id"))
    runs = _log(spark, root).groupBy("dag_id", "dt", "run_id").agg(F.min("seq").alias("first_seq"))
    judged = TB.insert_records(runs, new_table(spark, "run-records", spec), spec,
                               ["first_seq", "run_id"])
    return judged.select("dag_id", "dt", "run_id", "stored")


def catalogue_export(spark: SparkSession, root: str) -> DataFrame:
    """The pipeline catalogue with run counts, exported as CSV and read back as text.

    NULL and the empty string both come back as the empty string.
    """
    runs = _log(spark, root).groupBy("dag_id", "run_id").agg(F.max("dt").alias("dt")).groupBy(
        F.col("dag_id").alias("_dag")).agg(F.count("run_id").alias("runs"), F.max("dt").alias("last_dt"))
    registry = scan_table(spark, root, "dag_registry")
    result = registry.join(runs, F.col("dag_id") == F.col("_dag"), "left").select(
        "dag_id", "owner", "schedule", "description",
        F.coalesce("runs", F.lit(0)).alias("runs"), "last_dt")
    path = new_work_dir(spark, "catalogue-csv")
    files.export_query_csv(result, path)
    text = T.StructType([T.StructField(c, T.StringType()) for c in result.columns])
    return files.read_query_csv(spark, path, text).fillna("")


def delete_where(spark: SparkSession, root: str, day: _dt.date = _dt.date(2025, 2, 14),
                 dag: str = "warehouse_hourly_sync") -> DataFrame:
    """The stored task log after deleting one pipeline's rows for one logical date."""
    table = new_table(spark, "task-log", TASK_RUNS_SPEC)
    TB.insert_rows(_log(spark, root), table)
    TB.delete_where(spark, table, (F.col("dt") == F.lit(day)) & (F.col("dag_id") == dag), "dt")
    return _columns(spark.table(table))


def write_day_partitions(spark: SparkSession, root: str) -> DataFrame:
    """The task log stored per logical date, then February rewritten on its own."""
    path = new_work_dir(spark, "task-log-days")
    log = _log(spark, root)
    TB.write_day_partitions(log, path, "dt")
    feb = log.where(F.col("dt").between(_dt.date(2025, 2, 1), _dt.date(2025, 2, 28)))
    TB.write_day_partitions(feb, path, "dt")
    return _columns(spark.read.schema(TASK_RUNS).parquet(path))


def task_log_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """The task log exported as CSV with a header and read back losing nothing."""
    path = new_work_dir(spark, "task-log-csv")
    files.export_csv(_log(spark, root), path)
    return files.read_csv(spark, path, TASK_RUNS)


def large_result_handoff(spark: SparkSession, root: str) -> DataFrame:
    """A large result handed between steps as a URI to its staged copy."""
    uri = files.stage_dataset(_log(spark, root), new_work_dir(spark, "handoff"), "task_runs")
    return _columns(files.fetch_dataset(spark, uri))


def run_record_reload(spark: SparkSession, root: str) -> DataFrame:
    """A run table with one row per pipeline and logical date, loaded day by day so
    that a rerun replaces each day's row."""
    spec = TB.TableSpec(schema=RUN_RECORD, primary_key=("dt", "dag_id"), partition_by="dt")
    table = new_table(spark, "run-records", spec)
    records = _log(spark, root).select("dt", "dag_id").distinct()
    TB.replace_by_key(spark, records, table, ["dt", "dag_id"], "dt")
    TB.replace_by_key(spark, records, table, ["dt", "dag_id"], "dt")
    return spark.table(table).select("dt", "dag_id")


def missed_days(registry: DataFrame, log: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Days in ``[start, end]`` that catch-up pipelines should have run but have no
    task log rows, with the backfill run id for each."""
    eligible = registry.where(F.col("catchup") & ~F.col("is_paused") & F.col("schedule").isNotNull())
    lo = F.greatest(F.col("start_date"), F.lit(start))
    hi = F.least(F.coalesce(F.col("end_date"), F.lit(end)), F.lit(end))
    days = eligible.select("dag_id", F.explode(date_spine(lo, hi)).alias("dt"))
    seen = log.where(F.col("dt").between(start, end)).select("dag_id", "dt").distinct()
    return days.join(seen, ["dag_id", "dt"], "left_anti").select(
        "dag_id", "dt",
        F.concat(F.lit("backfill__"), F.date_format("dt", "yyyy-MM-dd"),
                 F.lit("T00:00:00+00:00")).alias("run_id"),
    )


def catchup_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Missed days of catch-up pipelines, loaded through the rerun-safe daily load."""
    spec = TB.TableSpec(schema=RUN_TABLE, primary_key=("dag_id", "dt"), partition_by="dt")
    table = new_table(spark, "backfill-runs", spec)
    missed = missed_days(scan_table(spark, root, "dag_registry"), _log(spark, root),
                         WINDOW_START, WINDOW_END)
    TB.replace_by_key(spark, missed, table, ["dag_id", "dt"], "dt")
    return spark.table(table).select("dag_id", "dt", "run_id")


def daily_report(log: DataFrame) -> DataFrame:
    """Reports per logical date and pipeline, repeats counted."""
    return log.groupBy("dt", "dag_id").agg(F.count(F.lit(1)).alias("reports"))


# Reference SQL (DuckDB, tables as views under their names).
DELETE_WHERE_SQL = """
    SELECT * FROM task_runs
    WHERE ((dt = DATE '2025-02-14' AND dag_id = 'warehouse_hourly_sync') IS NOT TRUE)
"""
WRITE_DAY_PARTITIONS_SQL = "SELECT * FROM task_runs"
TASK_LOG_CSV_EXPORT_SQL = "SELECT * FROM task_runs"
LARGE_RESULT_HANDOFF_SQL = "SELECT * FROM task_runs"
RUN_RECORD_RELOAD_SQL = "SELECT DISTINCT dt, dag_id FROM task_runs"

CATCHUP_BACKFILL_SQL = """
    WITH days AS (
        SELECT r.dag_id, CAST(d AS DATE) AS dt FROM dag_registry r,
        generate_series(DATE '2025-01-01', DATE '2025-04-30', INTERVAL 1 DAY) AS g(d)
        WHERE r.catchup AND NOT r.is_paused AND r.schedule IS NOT NULL
          AND CAST(d AS DATE) >= r.start_date
          AND (r.end_date IS NULL OR CAST(d AS DATE) <= r.end_date))
    SELECT dag_id, dt, 'backfill__' || strftime(dt, '%Y-%m-%d') || 'T00:00:00+00:00' AS run_id
    FROM days WHERE (dag_id, dt) NOT IN (SELECT DISTINCT dag_id, dt FROM task_runs)
"""

INSERT_RUN_RECORDS_SQL = """
    WITH runs AS (SELECT dag_id, dt, run_id, min(seq) AS s FROM task_runs GROUP BY ALL)
    SELECT dag_id, dt, run_id, dag_id IS NOT NULL AND dt IS NOT NULL AND row_number() OVER (
        PARTITION BY dag_id, dt ORDER BY s NULLS FIRST, run_id NULLS FIRST) = 1 AS stored
    FROM runs
"""

CATALOGUE_EXPORT_SQL = """
    SELECT coalesce(r.dag_id, '') AS dag_id, coalesce(owner, '') AS owner,
           coalesce(schedule, '') AS schedule, coalesce(description, '') AS description,
           CAST(coalesce(runs, 0) AS VARCHAR) AS runs, coalesce(CAST(last_dt AS VARCHAR), '') AS last_dt
    FROM dag_registry r LEFT JOIN (SELECT dag_id, count(DISTINCT run_id) AS runs, max(dt) AS last_dt
                                   FROM task_runs GROUP BY dag_id) t ON t.dag_id = r.dag_id
"""
