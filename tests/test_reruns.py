"""Rerunning a load with the same input leaves the stored result unchanged."""

from __future__ import annotations

from dayloom.operators import outputs as X
from dayloom.plans import outputs, rates
from dayloom.sources.workspace import new_work_dir


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_rates_table_rerun_replaces_days(spark, sf001):
    responses = spark.read.parquet(f"{sf001}/rate_responses.parquet")
    work = new_work_dir(spark, "t-rates-rerun")
    once = _rows(rates.build_rates_table(spark, responses, f"{work}/c", f"{work}/q"))
    twice = _rows(rates.build_rates_table(spark, responses, f"{work}/c", f"{work}/q"))
    assert once == twice
    # A later run holding only some days replaces just those days.
    feb = responses.where("requested_dt >= DATE'2025-02-01' AND requested_dt < DATE'2025-03-01'")
    assert _rows(rates.build_rates_table(spark, feb, f"{work}/c", f"{work}/q")) == once


def test_output_store_rerun_is_stable(spark, sf001):
    current = X.current_outputs(spark.read.parquet(f"{sf001}/task_outputs.parquet"))
    path = new_work_dir(spark, "t-outputs-rerun")
    outputs.store_current(current, path)
    once = _rows(outputs.read_current(spark, path))
    outputs.store_current(current, path)
    assert _rows(outputs.read_current(spark, path)) == once
