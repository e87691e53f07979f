"""One verdict over checks of different kinds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def all_passed(checks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Whether all checks of a key passed, and since when.

    ``checks`` has one row per check with ``passed_at``, NULL if it did not pass. ``go`` is
    true if none failed; ``start_at`` is then the latest passing time, else NULL.
    """
    passed = F.count("passed_at")
    return checks.groupBy(*keys).agg(
        F.count("*").alias("checks"), passed.alias("passed"),
        (passed == F.count("*")).alias("go"),
        F.when(passed == F.count("*"), F.max("passed_at")).alias("start_at"))
