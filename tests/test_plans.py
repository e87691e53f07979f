"""Plan shape: filters and column selections reach the scan; no whole-table
single-partition step."""

from __future__ import annotations

from dayloom.plans import objects, rates, roster, runlog


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_interval_filter_reaches_the_scan(spark, sf001):
    plan = _plan(runlog.slice_interval(spark, sf001))
    assert "PushedFilters: [IsNotNull(logged_at), GreaterThanOrEqual(logged_at" in plan


def test_date_filter_reaches_the_scan(spark, sf001):
    plan = _plan(runlog.recent_window_runs(spark, sf001))
    assert "PushedFilters: [IsNotNull(dt), GreaterThanOrEqual(dt" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(runlog.run_durations(spark, sf001))
    assert "ReadSchema: struct<dag_id:string,run_id:string,start_ts:timestamp_ntz,end_ts:timestamp_ntz>" in plan
    plan = _plan(objects.arrived_within(spark, sf001))
    assert "size_bytes" not in plan


def test_latest_state_is_a_partial_aggregate_not_a_global_sort(spark, sf001):
    plan = _plan(runlog.latest_state(spark, sf001))
    assert "partial_max" in plan
    assert "SinglePartition" not in plan and "Window" not in plan


def test_no_single_partition_exchange_in_key_jobs(spark, sf001):
    for job in (runlog.status_rules, runlog.trigger_rule_readiness, runlog.pool_concurrency_peak,
                objects.input_readiness_report, rates.rates_sensor_check, roster.key_violations):
        assert "SinglePartition" not in _plan(job(spark, sf001)), job.__name__
