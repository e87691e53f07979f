"""SQL with run values bound as parameters."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def run_bound_sql(spark: SparkSession, sql: str, params: Mapping[str, Any],
                  **frames: DataFrame) -> DataFrame:
    """Run ``sql`` with ``:name`` markers bound to ``params`` and ``{name}``
    placeholders replaced by the given DataFrames.

    Values are bound, never pasted into the text, so a value holding a quote or SQL
    only changes which rows match. Table names from settings can be bound too, with
    ``IDENTIFIER(:name)``.
    """
    return spark.sql(sql, args=dict(params), **frames)
