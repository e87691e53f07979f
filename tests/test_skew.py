"""Hot keys: one key holds a large share of the rows. Results stay whole and exact,
and aggregation happens map-side before the shuffle."""

from __future__ import annotations

import datetime as dt

from dayloom.operators import objects, runs, stats
from dayloom.operators import tables as TB
from dayloom.sources.catalog import TASK_RUNS

T0 = dt.datetime(2025, 1, 1)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_source_key_is_reported_on_every_line(spark):
    hot = [(i, dt.date(2025, 1, 1), 7) for i in range(4000)]
    rest = [(4000 + i, dt.date(2025, 1, 1), 100 + i) for i in range(2000)]
    df = spark.createDataFrame(hot + rest, "line_id long, batch_dt date, src_key long").repartition(8)
    v = TB.key_violations(df, "src_key", "batch_dt", None, "line_id")
    got = v.groupBy("reason").count().collect()
    assert {r.reason: r["count"] for r in got} == {"repeated_in_batch": 4000}


def test_hot_uri_costs_one_row_per_uri(spark):
    uri_rows = [(i, "s3", "b", "hot.csv", "created", T0 + dt.timedelta(minutes=i)) for i in range(3000)]
    uri_rows += [(5000, "s3", "b", "cold.csv", "removed", T0)]
    landed = spark.createDataFrame(
        uri_rows, "event_id long, store string, bucket string, object_key string, event_type string, "
                  "landed_at timestamp_ntz")
    expected = spark.createDataFrame(
        [(k, "s3://b/hot.csv", T0 + dt.timedelta(minutes=10 * k), 30) for k in range(200)]
        + [(900, "s3://b/cold.csv", T0, 30), (901, "s3://b/HOT.csv", T0, 30)],
        "expect_id long, uri string, expected_at timestamp_ntz, timeout_s int")
    got = {r.expect_id: r.arrived_at for r in objects.arrived_within(expected, landed).collect()}
    assert all(got[k] == T0 for k in range(200))
    assert got[900] is None and got[901] is None
    plan = _plan(objects.arrived_within(expected, landed))
    assert "partial_min" in plan


def test_hot_task_instance_is_pre_reduced(spark):
    rows = [(i, "hot", dt.date(2025, 1, 1), "r", "t", 1 + i % 6, "failed" if i % 2 else "success",
             None, None, None, None, "p", T0) for i in range(5000)]
    rows += [(10_000 + i, "cold", dt.date(2025, 1, 1), f"r{i}", "t", 1, "running", None, None, None,
              None, "p", T0) for i in range(100)]
    log = spark.createDataFrame(rows, TASK_RUNS).repartition(8)
    cur = {(r.dag_id, r.run_id): (r.seq, r.state) for r in runs.latest_state(log).collect()}
    assert cur[("hot", "r")] == (4999, "failed") and len(cur) == 101
    assert "partial_max" in _plan(runs.latest_state(log))


def test_hot_pool_peak_is_exact(spark):
    base = dt.datetime(2025, 1, 1, 10)
    intervals = [("hot", base + dt.timedelta(seconds=i), base + dt.timedelta(seconds=i + 90))
                 for i in range(3000)]
    intervals += [("cold", base, base + dt.timedelta(hours=1))]
    df = spark.createDataFrame(intervals, "pool string, start_ts timestamp_ntz, end_ts timestamp_ntz")
    got = {r.pool: r.peak for r in stats.concurrency_peaks(df).collect()}
    # Each second a new 90-second interval opens: at most 90 are open at once.
    assert got == {"hot": 90, "cold": 1}
