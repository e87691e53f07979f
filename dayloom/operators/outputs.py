"""Values handed on between tasks: current value per key, lookups and size limits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayloom.functions.values import utf8_length
from dayloom.operators.runs import latest_by

OUTPUT_KEY = ("dag_id", "dt", "task_id", "key")

# Smallest stated limit for a value passed between tasks: 64 KB.
VALUE_LIMIT_BYTES = 65_536


def current_outputs(outputs: DataFrame) -> DataFrame:
    """Current value per ``(dag_id, dt, task_id, key)``: the largest-``seq`` push wins
    (a NULL pushed last wins too); ``pushes`` counts distinct pushes."""
    agg = outputs.groupBy(*OUTPUT_KEY).agg(
        F.max(F.struct("seq", "value", "pushed_at")).alias("_w"),
        F.count_distinct("seq").alias("pushes"),
    )
    return agg.select(
        *OUTPUT_KEY, F.col("_w.value").alias("value"), F.col("_w.pushed_at").alias("pushed_at"),
        "pushes",
    )


def lookup_output(consumers: DataFrame, outputs: DataFrame, task_id: str, key: str) -> DataFrame:
    """For each ``(dag_id, dt)`` consumer, the value ``task_id`` last pushed under
    ``key`` on that day (NULL when there is none)."""
    pushed = outputs.where((F.col("task_id") == task_id) & (F.col("key") == key))
    last = latest_by(pushed, ["dag_id", "dt"], ["seq"], ["value"]).select("dag_id", "dt", "value")
    return consumers.join(last, ["dag_id", "dt"], "left").select("dag_id", "dt", "value")


def oversized(outputs: DataFrame, limit: int = VALUE_LIMIT_BYTES) -> DataFrame:
    """Current values of ``outputs`` whose UTF-8 length exceeds ``limit`` bytes.

    Values are measured first, so only their lengths are shuffled.
    """
    measured = outputs.select(*OUTPUT_KEY, "seq", utf8_length("value").cast("bigint").alias("bytes"))
    return latest_by(measured, OUTPUT_KEY, ["seq"], ["bytes"]).select(*OUTPUT_KEY, "bytes") \
        .where(F.col("bytes") > limit)
