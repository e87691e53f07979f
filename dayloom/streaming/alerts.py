"""Alerts that are written once, however often their cause is reported.

The table of alerts is its own ledger: a micro-batch writes only alerts that earlier ones
have not written. Each batch has folders of its own, which a replay after a stop replaces,
so a restart neither loses nor repeats an alert. The ledger is partitioned by the logical
day in the run id, which is part of the key, so a batch reads only the days it reports on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.functions.dates import run_day
from dayloom.functions.values import normalize_state
from dayloom.operators.stats import TRY
from dayloom.sources import storage
from dayloom.streaming.upsert import run_to_end

KINDS = {"failed": "failure", "up_for_retry": "retry"}
ALERTS = ("dag_id string, run_id string, task_id string, try_number int, kind string, "
          "owner string, run_day string, epoch long")
KEY = [*TRY, "kind"]


def alerts_due(reports: DataFrame) -> DataFrame:
    """One row per task try and kind of alert that ``reports`` call for."""
    state = normalize_state("state")
    kind = F.coalesce(*(F.when(state == name, kind) for name, kind in KINDS.items()))
    return reports.select(*TRY, kind.alias("kind")).where("kind is not null").distinct()


def failure_alert_stream(spark: SparkSession, source: DataFrame, owners: DataFrame, table: str,
                         checkpoint: str) -> None:
    """Write an alert to ``table`` when the first report of a failed or retried try arrives.

    ``owners`` has ``dag_id`` and ``owner``. Repeated and late reports add nothing.
    """
    owners = owners.select("dag_id", "owner").dropDuplicates(["dag_id"])

    def write(batch: DataFrame, epoch: int) -> None:
        due = alerts_due(batch).withColumn("run_day", run_day("run_id"))
        if storage.exists(spark, table):
            days = [r[0] for r in due.select("run_day").distinct().collect()]
            written = spark.read.schema(ALERTS).parquet(table).where(
                F.col("run_day").isin(days) & (F.col("epoch") != epoch))
            same = [F.col(f"due.{c}").eqNullSafe(F.col(f"written.{c}")) for c in KEY]
            due = due.alias("due").join(written.alias("written"), same, "left_anti")
        due.join(owners, "dag_id", "left").withColumn("epoch", F.lit(epoch)).repartition(
            "run_day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "run_day", "epoch").parquet(table)

    run_to_end(source.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))
