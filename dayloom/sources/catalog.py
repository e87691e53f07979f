"""Access to the stored tables of a pipeline deployment.

Every table lives at ``<root>/<name>.parquet``. Reads are lazy, so filters and
column selections made later are pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared schemas of the pipeline tables, used wherever text formats or streams
# are read back (text formats never infer types).
TASK_RUNS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("dag_id", T.StringType()),
    T.StructField("dt", T.DateType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("task_id", T.StringType()),
    T.StructField("try_number", T.IntegerType()),
    T.StructField("state", T.StringType()),
    T.StructField("start_ts", T.TimestampNTZType()),
    T.StructField("end_ts", T.TimestampNTZType()),
    T.StructField("duration_s", T.DoubleType()),
    T.StructField("hostname", T.StringType()),
    T.StructField("pool", T.StringType()),
    T.StructField("logged_at", T.TimestampNTZType()),
])

ROSTER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("src_key", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("loaded_dt", T.DateType()),
])

ROSTER_BATCHES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("batch_dt", T.DateType()),
    T.StructField("src_key", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("age", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

LANDED_OBJECTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("store", T.StringType()),
    T.StructField("bucket", T.StringType()),
    T.StructField("object_key", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("etag", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])

EXPECTED_OBJECTS = T.StructType([
    T.StructField("expect_id", T.LongType()),
    T.StructField("dag_id", T.StringType()),
    T.StructField("dt", T.DateType()),
    T.StructField("uri", T.StringType()),
    T.StructField("expected_at", T.TimestampNTZType()),
    T.StructField("timeout_s", T.IntegerType()),
    T.StructField("poke_interval_s", T.IntegerType()),
    T.StructField("mode", T.StringType()),
])

RATE_RESPONSES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("requested_dt", T.DateType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

TASK_OUTPUTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("dag_id", T.StringType()),
    T.StructField("dt", T.DateType()),
    T.StructField("task_id", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("pushed_at", T.TimestampNTZType()),
])

SCHEMAS = {
    "task_runs": TASK_RUNS,
    "roster": ROSTER,
    "roster_batches": ROSTER_BATCHES,
    "landed_objects": LANDED_OBJECTS,
    "expected_objects": EXPECTED_OBJECTS,
    "rate_responses": RATE_RESPONSES,
    "task_outputs": TASK_OUTPUTS,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """All rows of a stored table, in no order (``SELECT * FROM name``)."""
    return spark.read.parquet(table_path(root, name))


def stream_source(spark: SparkSession, root: str, name: str) -> str:
    """Path to hand to a file stream source for table ``name``.

    A table stored as a folder is streamed as that folder. A table stored as a
    single file is named by a glob that matches exactly that file, since a stream
    source needs a folder or a pattern.
    """
    from dayloom.sources import storage

    path = table_path(root, name)
    fs, p = storage._fs_and_path(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return path
    return f"{path[:-1]}[{path[-1]}]"
