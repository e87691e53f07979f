"""Streaming jobs over the stored tables, each run to the end of its input and
then restarted from its checkpoint (the restart finds nothing new)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.operators import rates as R
from dayloom.sources.catalog import LANDED_OBJECTS, RATE_RESPONSES, TASK_RUNS, stream_source
from dayloom.sources.workspace import new_work_dir
from dayloom.streaming import alerts, ingest, messages
from dayloom.streaming.upsert import run_to_end

LANDED_COLUMNS = [f.name for f in LANDED_OBJECTS.fields]
STATE_COLUMNS = ["dag_id", "run_id", "task_id", "dt", "seq", "try_number", "state", "logged_at"]


def ingest_landed(spark: SparkSession, source: str, table: str, checkpoint: str) -> DataFrame:
    """Ingest notification files under ``source`` into ``table``; returns the table."""
    stream = ingest.read_stream(spark, source, LANDED_OBJECTS)
    ingest.ingest_arrivals(spark, stream, table, checkpoint)
    return spark.read.parquet(table).select(*LANDED_COLUMNS)


def ingest_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Storage notifications ingested as a stream, each held once."""
    work = new_work_dir(spark, "arrivals")
    src = stream_source(spark, root, "landed_objects")
    ingest_landed(spark, src, f"{work}/table", f"{work}/checkpoint")
    return ingest_landed(spark, src, f"{work}/table", f"{work}/checkpoint")


def track_states(spark: SparkSession, source: str, table: str, checkpoint: str) -> DataFrame:
    """Stream task reports under ``source`` into the current-state table."""
    stream = ingest.read_stream(spark, source, TASK_RUNS)
    ingest.run_state_stream(spark, stream, table, checkpoint)
    return spark.read.parquet(table).select(*STATE_COLUMNS)


def run_state_stream(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every task instance, maintained from the streamed task log."""
    work = new_work_dir(spark, "states")
    src = stream_source(spark, root, "task_runs")
    track_states(spark, src, f"{work}/table", f"{work}/checkpoint")
    return track_states(spark, src, f"{work}/table", f"{work}/checkpoint")


def alert_failures(spark: SparkSession, source: str, owners: DataFrame, table: str,
                   checkpoint: str) -> DataFrame:
    """Stream task reports under ``source`` into the table of alerts; returns the table."""
    stream = ingest.read_stream(spark, source, TASK_RUNS)
    alerts.failure_alert_stream(spark, stream, owners, table, checkpoint)
    return spark.read.schema(alerts.ALERTS).parquet(table).select(*alerts.KEY, "owner")


def curate_stream(spark: SparkSession, source: str, work: str) -> DataFrame:
    """Stream responses under ``source`` into the curated rates table in ``work``."""
    stream = ingest.read_stream(spark, source, RATE_RESPONSES)
    ingest.rates_stream_ingest(spark, stream, f"{work}/table", f"{work}/quarantine",
                               f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/table").select(
        F.col("requested_dt").cast("date"), "base", "currency",
        F.col("rate").cast(R.RATE_TYPE), "rate_date", "fetch_id",
    )


def rates_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The curated daily rates table maintained from streamed responses."""
    work = new_work_dir(spark, "rates-stream")
    src = stream_source(spark, root, "rate_responses")
    curate_stream(spark, src, work)
    return curate_stream(spark, src, work)


def encode_to(spark: SparkSession, source: str, sink: str, checkpoint: str) -> DataFrame:
    """Encode streamed task reports under ``source`` as keyed messages into ``sink``."""
    stream = ingest.read_stream(spark, source, TASK_RUNS)
    out = messages.encode_messages(stream, ["dag_id"])
    run_to_end(out.writeStream.format("parquet").option("path", sink)
               .option("checkpointLocation", checkpoint))
    return spark.read.parquet(sink)


def encode_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every task-log row as a keyed JSON message, timestamps to the microsecond."""
    work = new_work_dir(spark, "messages")
    return encode_to(spark, stream_source(spark, root, "task_runs"), f"{work}/topic", f"{work}/checkpoint")


def decode_from(spark: SparkSession, source: str, sink: str, checkpoint: str) -> DataFrame:
    """Decode streamed ``(key, value)`` message files under ``source`` into typed
    task-log rows written to ``sink``."""
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("key", T.StringType()),
                           T.StructField("value", T.StringType())])
    stream = ingest.read_stream(spark, source, schema)
    rows = messages.decode_messages(stream, TASK_RUNS)
    run_to_end(rows.writeStream.format("parquet").option("path", sink)
               .option("checkpointLocation", checkpoint))
    return spark.read.schema(TASK_RUNS).parquet(sink)


# Reference SQL (DuckDB, tables as views under their names).
INGEST_ARRIVALS_SQL = "SELECT DISTINCT * FROM landed_objects"

RUN_STATE_STREAM_SQL = """
    SELECT dag_id, run_id, task_id, dt, seq, try_number, lower(trim(state)) AS state, logged_at
    FROM (SELECT *, row_number() OVER (PARTITION BY dag_id, run_id, task_id ORDER BY seq DESC) AS rn
          FROM task_runs WHERE state IS NOT NULL) WHERE rn = 1
"""

FAILURE_ALERT_STREAM_SQL = """
    SELECT DISTINCT t.dag_id, run_id, task_id, try_number,
           CASE lower(trim(state)) WHEN 'failed' THEN 'failure' ELSE 'retry' END AS kind, owner
    FROM task_runs t LEFT JOIN dag_registry r ON r.dag_id = t.dag_id
    WHERE lower(trim(state)) IN ('failed', 'up_for_retry')
"""
