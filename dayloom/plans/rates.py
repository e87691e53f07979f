"""Jobs over exchange-rate sensor responses (``rate_responses``)."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.operators import rates as R
from dayloom.operators.runs import missing_dates
from dayloom.operators.tables import write_day_partitions
from dayloom.sources.catalog import scan_table
from dayloom.sources.workspace import new_work_dir

WINDOW_START = _dt.date(2025, 1, 1)
WINDOW_END = _dt.date(2025, 4, 30)


def _responses(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "rate_responses")


def check_responses(spark: SparkSession, root: str) -> DataFrame:
    """Whether the HTTP sensor accepts each response."""
    return R.check_responses(_responses(spark, root))


def explode_rates(spark: SparkSession, root: str) -> DataFrame:
    """One row per currency rate in every response body."""
    return R.explode_rates(_responses(spark, root))


def write_curated(entries: DataFrame, path: str) -> None:
    """Store curated rates partitioned by ``requested_dt``; only the days present
    are replaced, so a rerun replaces days instead of adding rows."""
    curated = R.curate_rates(entries).drop("fetched_at")
    write_day_partitions(curated, path, "requested_dt")


def build_rates_table(spark: SparkSession, responses: DataFrame, path: str,
                      quarantine_path: str) -> DataFrame:
    """Validate, parse and curate responses into the daily table at ``path``;
    rejected responses go to ``quarantine_path``, where a rerun replaces them day by day.
    Returns the stored table."""
    entries, quarantine = R.split_usable(responses)
    write_day_partitions(quarantine, quarantine_path, "requested_dt")
    write_curated(entries, path)
    return read_curated(spark, path)


def read_curated(spark: SparkSession, path: str) -> DataFrame:
    """The curated table with its declared column order and types."""
    return spark.read.parquet(path).select(
        F.col("requested_dt").cast("date"), "base", "currency",
        F.col("rate").cast(R.RATE_TYPE), "rate_date", "fetch_id",
    )


def rates_daily_table(spark: SparkSession, root: str) -> DataFrame:
    """Curated daily exchange rates: the last good rate per day, base and currency."""
    work = new_work_dir(spark, "rates")
    return build_rates_table(spark, _responses(spark, root), f"{work}/curated",
                             f"{work}/quarantine")


def rates_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Days and usual payload currencies without a curated US-dollar rate."""
    entries, _ = R.split_usable(_responses(spark, root))
    return R.rate_gaps(R.curate_rates(entries), WINDOW_START, WINDOW_END)


def rates_sensor_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether each day's exchange-rate sensor succeeds within 600 s, and when."""
    return R.sensor_windows(_responses(spark, root), timeout_s=600)


def missing_partitions(spark: SparkSession, root: str, start: _dt.date = WINDOW_START,
                       end: _dt.date = WINDOW_END, latest_only: bool = False) -> DataFrame:
    """Logical dates in ``[start, end]`` without any response at all.

    With ``latest_only`` only the last date of the range is tested.
    """
    dates = _responses(spark, root).select(F.col("requested_dt").alias("dt"))
    return missing_dates(dates, "dt", start, end, latest_only)


# Reference SQL (DuckDB, tables as views under their names).
CHECK_RESPONSES_SQL = """
    SELECT fetch_id, coalesce(status BETWEEN 200 AND 399 AND contains(body, 'rates'), FALSE) AS passes
    FROM rate_responses
"""

MISSING_PARTITIONS_SQL = """
    SELECT CAST(d AS DATE) AS dt
    FROM generate_series(DATE '2025-01-01', DATE '2025-04-30', INTERVAL 1 DAY) AS g(d)
    WHERE CAST(d AS DATE) NOT IN (SELECT requested_dt FROM rate_responses)
"""

RATES_SENSOR_CHECK_SQL = """
    WITH s AS (SELECT requested_dt, endpoint, min(fetched_at) AS started_at
               FROM rate_responses GROUP BY 1, 2),
    w AS (SELECT r.*, s.started_at,
                 coalesce(r.status BETWEEN 200 AND 399 AND contains(r.body, 'rates'), FALSE) AS ok
          FROM rate_responses r JOIN s USING (requested_dt, endpoint)
          WHERE r.fetched_at <= s.started_at + INTERVAL 600 SECOND)
    SELECT requested_dt, endpoint, started_at, CAST(count(*) AS BIGINT) AS pokes,
           bool_or(ok) AS ready, min(CASE WHEN ok THEN fetched_at END) AS ready_at
    FROM w GROUP BY 1, 2, 3
"""

_ENTRIES_SQL = """
    WITH b AS (
        SELECT fetch_id, requested_dt, fetched_at, status, body FROM rate_responses
        WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.rates') = 'OBJECT'),
    k AS (SELECT *, unnest(json_keys(body, '$.rates')) AS currency FROM b)
    SELECT fetch_id, requested_dt, fetched_at, status, body,
           json_extract_string(body, '$.base') AS base,
           CASE WHEN regexp_matches(json_extract_string(body, '$.date'), '^\\d{4}-\\d{2}-\\d{2}$')
                THEN TRY_CAST(json_extract_string(body, '$.date') AS DATE) END AS rate_date,
           currency,
           CASE WHEN json_type(json_extract(body, '$.rates') -> currency)
                     IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                THEN TRY_CAST(json_extract_string(json_extract(body, '$.rates') -> currency, '$')
                              AS DECIMAL(18, 6)) END AS rate
    FROM k
"""

EXPLODE_RATES_SQL = f"""
    SELECT fetch_id, requested_dt, base, rate_date, currency, rate FROM ({_ENTRIES_SQL})
"""

RATES_DAILY_TABLE_SQL = f"""
    SELECT requested_dt, base, currency, rate, rate_date, fetch_id FROM (
        SELECT *, row_number() OVER (PARTITION BY requested_dt, base, currency
                                     ORDER BY fetched_at DESC, fetch_id DESC) AS rn
        FROM ({_ENTRIES_SQL})
        WHERE status BETWEEN 200 AND 399 AND contains(body, 'rates')
          AND rate IS NOT NULL AND base IS NOT NULL)
    WHERE rn = 1
"""

RATES_GAP_REPORT_SQL = f"""
    WITH cur AS ({RATES_DAILY_TABLE_SQL}),
    spine AS (
        SELECT CAST(d AS DATE) AS dt, c AS currency
        FROM generate_series(DATE '2025-01-01', DATE '2025-04-30', INTERVAL 1 DAY) AS g(d),
             unnest(['CAD', 'HKD', 'ISK', 'PHP', 'DKK', 'GBP', 'JPY', 'CHF', 'EUR', 'NZD', 'USD',
                     'SGD', 'AUD']) AS u(c))
    SELECT dt, currency FROM spine
    WHERE (dt, currency) NOT IN (SELECT requested_dt, currency FROM cur WHERE base = 'USD')
"""
