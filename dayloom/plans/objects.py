"""Jobs over storage notifications (``landed_objects``) and awaited objects
(``expected_objects``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.operators import objects as O
from dayloom.operators.gates import all_passed
from dayloom.operators.outputs import current_outputs
from dayloom.operators.rates import sensor_windows
from dayloom.plans.outputs import OUTPUT_HANDOFF_SQL
from dayloom.plans.rates import RATES_SENSOR_CHECK_SQL
from dayloom.sources.catalog import scan_table


def object_uri(spark: SparkSession, root: str) -> DataFrame:
    """URI of every distinct storage notification."""
    return O.event_uris(scan_table(spark, root, "landed_objects"))


def landed_object_current(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every stored object: exists, versions, size, etag, time."""
    return O.current_objects(scan_table(spark, root, "landed_objects"))


def arrived_within(spark: SparkSession, root: str) -> DataFrame:
    """Whether each awaited object landed before its sensor's timeout ran out."""
    return O.arrived_within(scan_table(spark, root, "expected_objects"),
                            scan_table(spark, root, "landed_objects"))


def input_readiness_report(spark: SparkSession, root: str) -> DataFrame:
    """Per pipeline day, awaited inputs that arrived in time, late or never."""
    return O.readiness_report(scan_table(spark, root, "expected_objects"),
                              scan_table(spark, root, "landed_objects"))


def gated_start_times(spark: SparkSession, root: str) -> DataFrame:
    """Whether all sensors of each pipeline day passed, and when its next step could start.

    Every awaited object is a check. Pipelines with a task ``wait_for_api`` have one more,
    on the day's exchange rates, which a day without responses fails.
    """
    day = ["dag_id", "dt"]
    arrivals = O.arrived_within(scan_table(spark, root, "expected_objects"),
                                scan_table(spark, root, "landed_objects"), [*day, "expected_at"])
    files = arrivals.select(*day, F.when(
        F.col("arrived"), F.greatest("expected_at", "arrived_at")).alias("passed_at"))
    ready = sensor_windows(scan_table(spark, root, "rate_responses")).where("ready").groupBy(
        F.col("requested_dt").alias("dt")).agg(F.min("ready_at").alias("passed_at"))
    waits = scan_table(spark, root, "dag_tasks").where("task_id = 'wait_for_api'")
    rates = files.select(*day).distinct().join(waits, "dag_id", "left_semi").join(
        ready, "dt", "left").select(*day, "passed_at")
    return all_passed(files.unionAll(rates), day)


def unclaimed_objects(spark: SparkSession, root: str) -> DataFrame:
    """Stored objects that nothing waits for or points to, as candidates for a clean-up."""
    current = O.current_objects(scan_table(spark, root, "landed_objects")).where("exists").select(
        *O.OBJECT_KEY, "size_bytes", "landed_at")
    values = current_outputs(scan_table(spark, root, "task_outputs"))
    pointers = values.where(F.col("value").rlike("^(s3|gs|file)://")).select(F.col("value").alias("uri"))
    return O.unclaimed_objects(current, scan_table(spark, root, "expected_objects"), pointers)


def distinct_objects_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct objects landed per bucket and day."""
    return O.distinct_objects_estimate(scan_table(spark, root, "landed_objects"))


# Reference SQL (DuckDB, tables as views under their names).
_URI_SQL = ("CASE WHEN store = 'file' THEN 'file://' || object_key "
            "ELSE store || '://' || bucket || '/' || object_key END")

OBJECT_URI_SQL = f"SELECT DISTINCT event_id, {_URI_SQL} AS uri FROM landed_objects"

LANDED_OBJECT_CURRENT_SQL = """
    WITH d AS (SELECT DISTINCT * FROM landed_objects),
    last AS (SELECT store, bucket, object_key, event_type FROM (
        SELECT *, row_number() OVER (PARTITION BY store, bucket, object_key ORDER BY event_id DESC) AS rn
        FROM d) WHERE rn = 1),
    lastc AS (SELECT store, bucket, object_key, size_bytes, etag, landed_at FROM (
        SELECT *, row_number() OVER (PARTITION BY store, bucket, object_key ORDER BY event_id DESC) AS rn
        FROM d WHERE event_type = 'created') WHERE rn = 1),
    v AS (SELECT store, bucket, object_key,
                 CAST(count(DISTINCT CASE WHEN event_type = 'created' THEN event_id END) AS BIGINT) AS versions
          FROM d GROUP BY 1, 2, 3)
    SELECT v.store, v.bucket, v.object_key, l.event_type = 'created' AS exists, v.versions,
           c.size_bytes, c.etag, c.landed_at
    FROM v JOIN last l ON v.store = l.store AND v.bucket IS NOT DISTINCT FROM l.bucket
                       AND v.object_key = l.object_key
    LEFT JOIN lastc c ON v.store = c.store AND v.bucket IS NOT DISTINCT FROM c.bucket
                      AND v.object_key = c.object_key
"""

ARRIVED_WITHIN_SQL = f"""
    WITH l AS (SELECT {_URI_SQL} AS uri, landed_at FROM landed_objects WHERE event_type = 'created')
    SELECT e.expect_id, min(l.landed_at) AS arrived_at, min(l.landed_at) IS NOT NULL AS arrived
    FROM expected_objects e LEFT JOIN l
      ON l.uri = e.uri AND l.landed_at <= e.expected_at + to_seconds(e.timeout_s)
    GROUP BY e.expect_id
"""

INPUT_READINESS_REPORT_SQL = f"""
    WITH l AS (SELECT {_URI_SQL} AS uri, landed_at FROM landed_objects WHERE event_type = 'created'),
    per AS (
        SELECT e.expect_id, e.dag_id, e.dt,
               bool_or(l.landed_at <= e.expected_at + to_seconds(e.timeout_s)) AS ready,
               bool_or(l.landed_at > e.expected_at + to_seconds(e.timeout_s)) AS after
        FROM expected_objects e LEFT JOIN l ON l.uri = e.uri
        GROUP BY 1, 2, 3)
    SELECT dag_id, dt, CAST(count(*) AS BIGINT) AS expected,
           CAST(count_if(coalesce(ready, FALSE)) AS BIGINT) AS ready,
           CAST(count_if(NOT coalesce(ready, FALSE) AND coalesce(after, FALSE)) AS BIGINT) AS late,
           CAST(count_if(NOT coalesce(ready, FALSE) AND NOT coalesce(after, FALSE)) AS BIGINT) AS missing
    FROM per GROUP BY dag_id, dt
"""

GATED_START_TIMES_SQL = f"""
    WITH arrived AS ({ARRIVED_WITHIN_SQL}), ready AS ({RATES_SENSOR_CHECK_SQL}),
    checks AS (
        SELECT dag_id, dt, CASE WHEN arrived THEN greatest(expected_at, arrived_at) END AS ok_at
        FROM expected_objects JOIN arrived USING (expect_id)
        UNION ALL
        SELECT d.dag_id, d.dt, (SELECT min(ready_at) FROM ready WHERE ready AND requested_dt = d.dt)
        FROM (SELECT DISTINCT dag_id, dt FROM expected_objects) d
        WHERE d.dag_id IN (SELECT dag_id FROM dag_tasks WHERE task_id = 'wait_for_api'))
    SELECT dag_id, dt, count(*) AS checks, count(ok_at) AS passed, count(ok_at) = count(*) AS go,
           CASE WHEN count(ok_at) = count(*) THEN max(ok_at) END AS start_at
    FROM checks GROUP BY dag_id, dt
"""

UNCLAIMED_OBJECTS_SQL = f"""
    WITH o AS (SELECT *, {_URI_SQL} AS uri FROM ({LANDED_OBJECT_CURRENT_SQL}) WHERE "exists"),
    p AS (SELECT DISTINCT value FROM ({OUTPUT_HANDOFF_SQL})
          WHERE starts_with(value, 's3://') OR starts_with(value, 'gs://') OR starts_with(value, 'file://'))
    SELECT store, bucket, object_key, size_bytes, landed_at FROM o
    WHERE uri IS NULL OR (
        uri NOT IN (SELECT uri FROM expected_objects) AND NOT EXISTS (
            SELECT 1 FROM p WHERE o.uri = value
            OR starts_with(o.uri, CASE WHEN ends_with(value, '/') THEN value ELSE value || '/' END)))
"""
