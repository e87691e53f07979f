"""Jobs over values handed on between tasks (``task_outputs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.operators import outputs as X
from dayloom.operators.tables import write_day_partitions
from dayloom.sources import files
from dayloom.sources.catalog import scan_table
from dayloom.sources.objects import offload_values
from dayloom.sources.workspace import new_work_dir


def _outputs(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "task_outputs")


def store_current(current: DataFrame, path: str) -> None:
    """Store current values partitioned by ``dt``, replacing only the days present."""
    write_day_partitions(current, path, "dt")


def output_handoff(spark: SparkSession, root: str) -> DataFrame:
    """Current value of every handed-on key per pipeline day, last push winning."""
    path = new_work_dir(spark, "outputs")
    store_current(X.current_outputs(_outputs(spark, root)), path)
    return read_current(spark, path)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """Stored current values with their declared column order and types."""
    return spark.read.parquet(path).select(
        "dag_id", F.col("dt").cast("date"), "task_id", "key", "value", "pushed_at", "pushes"
    )


def oversized_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Current values over the 64 KB limit, which must go through storage."""
    return X.oversized(_outputs(spark, root))


def output_offload(spark: SparkSession, root: str) -> DataFrame:
    """Current values with those over 64 KB moved to storage behind a pointer URI."""
    store = new_work_dir(spark, "offload")
    current = X.current_outputs(_outputs(spark, root)).select(*X.OUTPUT_KEY, "value")
    out = offload_values(current, "value", store, X.VALUE_LIMIT_BYTES)
    path = new_work_dir(spark, "offloaded")
    out.write.parquet(path)
    return spark.read.parquet(path).select(*X.OUTPUT_KEY, "value", "offloaded")


def text_file_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Handed-on values written as text lines (twice, replacing) and read back."""
    path = new_work_dir(spark, "values-text")
    values = _outputs(spark, root)
    files.write_text(values, "value", path)
    files.write_text(values, "value", path)
    return files.read_text(spark, path)



# Reference SQL (DuckDB, tables as views under their names).
OUTPUT_HANDOFF_SQL = """
    WITH d AS (SELECT DISTINCT * FROM task_outputs),
    last AS (SELECT dag_id, dt, task_id, key, value, pushed_at FROM (
        SELECT *, row_number() OVER (PARTITION BY dag_id, dt, task_id, key ORDER BY seq DESC) AS rn
        FROM d) WHERE rn = 1),
    n AS (SELECT dag_id, dt, task_id, key, CAST(count(DISTINCT seq) AS BIGINT) AS pushes
          FROM d GROUP BY 1, 2, 3, 4)
    SELECT * FROM last JOIN n USING (dag_id, dt, task_id, key)
"""

OVERSIZED_OUTPUTS_SQL = """
    SELECT dag_id, dt, task_id, key, CAST(octet_length(encode(value)) AS BIGINT) AS bytes FROM (
        SELECT *, row_number() OVER (PARTITION BY dag_id, dt, task_id, key ORDER BY seq DESC) AS rn
        FROM task_outputs) WHERE rn = 1 AND octet_length(encode(value)) > 65536
"""

TEXT_FILE_ROUNDTRIP_SQL = "SELECT value FROM task_outputs WHERE value IS NOT NULL"
