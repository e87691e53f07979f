"""Session settings for jobs that send whole texts to Python workers."""

from __future__ import annotations

from pyspark.sql import SparkSession

from dayloom.sources.workspace import ship_package

RECORDS = 1000
_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Make the package importable in Python workers, and keep their batches small.

    Whole texts are a few kilobytes each and at times far longer, so Spark's usual
    10,000 rows a batch can take hundreds of megabytes in each worker. A smaller
    setting of the session stays.
    """
    ship_package(spark)
    if not 0 < int(spark.conf.get(_SETTING)) <= RECORDS:
        spark.conf.set(_SETTING, str(RECORDS))
