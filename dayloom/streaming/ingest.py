"""Streaming ingests: storage notifications, task states and exchange rates.

Each job reads new files of a folder with a declared schema, updates a table per
micro-batch through a keyed, idempotent merge, and keeps its progress in a
checkpoint, so a stopped job resumes where it left off and a replayed batch
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayloom.functions.dates import run_day
from dayloom.operators import rates as R
from dayloom.operators.runs import INSTANCE, latest_state
from dayloom.streaming.upsert import merge_into, run_to_end


def read_stream(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                files_per_batch: int | None = None) -> DataFrame:
    """New files under ``path`` as a stream, read with the declared ``schema``."""
    reader = spark.readStream.format(fmt).schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(path)


def ingest_arrivals(spark: SparkSession, source: DataFrame, table: str, checkpoint: str) -> None:
    """Storage notifications into ``table``, one row per ``event_id``.

    The table is partitioned by the landing day; a replayed batch adds nothing.
    """
    def write(batch: DataFrame, _: int) -> None:
        rows = batch.dropDuplicates(["event_id"]).withColumn("landed_day", F.to_date("landed_at"))
        merge_into(batch.sparkSession, rows, table, ["event_id"], [], "landed_day")

    run_to_end(source.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))


def run_state_stream(spark: SparkSession, source: DataFrame, table: str, checkpoint: str) -> None:
    """Keep each task instance's current state in ``table`` as reports stream in.

    A late report with a smaller ``seq`` never replaces a newer one. The table is
    partitioned by the day in the run id, so a late report rewrites only that day, and an
    instance keeps one row even if its reports name different dates.
    """
    def write(batch: DataFrame, _: int) -> None:
        states = latest_state(batch).withColumn("run_day", run_day("run_id"))
        merge_into(batch.sparkSession, states, table, list(INSTANCE), ["seq"], "run_day")

    run_to_end(source.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))


def rates_stream_ingest(spark: SparkSession, source: DataFrame, table: str, quarantine: str,
                        checkpoint: str) -> None:
    """Maintain the curated daily exchange-rate table from streaming responses.

    Each micro-batch is validated before parsing (failures go to ``quarantine``) and
    upserted by ``(requested_dt, base, currency)``; a late response replaces an entry
    only if its ``(fetched_at, fetch_id)`` is greater.
    """
    def write(batch: DataFrame, epoch: int) -> None:
        entries, rejected = R.split_usable(batch)
        # One folder per batch, so a replayed batch replaces its rows.
        rejected.withColumn("epoch", F.lit(epoch)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(quarantine)
        merge_into(batch.sparkSession, R.curate_rates(entries), table, list(R.CURATED_KEY),
                   ["fetched_at", "fetch_id"], "requested_dt")

    run_to_end(source.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))
