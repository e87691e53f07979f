"""Streams equal their batch forms across several micro-batches and a restart."""

from __future__ import annotations

import datetime as _dt
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dayloom.operators import rates as R
from dayloom.operators.runs import latest_state
from dayloom.plans import streams as S
from dayloom.sources.catalog import TASK_RUNS
from dayloom.sources.workspace import new_work_dir
from dayloom.streaming import messages
from dayloom.streaming.ingest import read_stream
from dayloom.streaming.joins import arrival_outcomes
from dayloom.streaming.upsert import run_to_end


def _land(df, folder, parts, order):
    """Write ``df`` as ``parts`` sub-folders, split by rank of ``order``."""
    ranked = df.withColumn("_k", F.ntile(parts).over(Window.orderBy(order)))
    return [ranked.where(F.col("_k") == i).drop("_k") for i in range(1, parts + 1)]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_ingest_restart_holds_each_event_once(spark, sf001):
    landed = spark.read.parquet(f"{sf001}/landed_objects.parquet")
    work = new_work_dir(spark, "t-ingest")
    pieces = _land(landed, f"{work}/in", 3, "event_id")
    pieces[0].write.parquet(f"{work}/in/p=1")
    S.ingest_landed(spark, f"{work}/in", f"{work}/table", f"{work}/ck")
    for i, p in enumerate(pieces[1:], start=2):
        p.write.parquet(f"{work}/in/p={i}")
    # Replay the first part under a new name: the table must not change.
    pieces[0].write.parquet(f"{work}/in/p=9")
    got = S.ingest_landed(spark, f"{work}/in", f"{work}/table", f"{work}/ck")
    assert _rows(got) == _rows(landed.distinct())


def test_state_stream_ignores_late_smaller_seq(spark, sf001):
    log = spark.read.parquet(f"{sf001}/task_runs.parquet")
    work = new_work_dir(spark, "t-state")
    newest_first = _land(log, f"{work}/in", 3, F.col("seq").desc())
    newest_first[0].write.parquet(f"{work}/in/p=1")
    S.track_states(spark, f"{work}/in", f"{work}/table", f"{work}/ck")
    newest_first[1].write.parquet(f"{work}/in/p=2")
    newest_first[2].write.parquet(f"{work}/in/p=3")
    got = S.track_states(spark, f"{work}/in", f"{work}/table", f"{work}/ck")
    assert _rows(got) == _rows(latest_state(log).select(*S.STATE_COLUMNS))


def test_rates_stream_equals_batch(spark, sf001):
    responses = spark.read.parquet(f"{sf001}/rate_responses.parquet")
    work = new_work_dir(spark, "t-rates")
    parts = _land(responses, f"{work}/in", 4, F.col("fetch_id").desc())
    parts[0].write.parquet(f"{work}/in/p=1")
    S.curate_stream(spark, f"{work}/in", work)
    for i, p in enumerate(parts[1:], start=2):
        p.write.parquet(f"{work}/in/p={i}")
    got = S.curate_stream(spark, f"{work}/in", work)
    entries, _ = R.split_usable(responses)
    assert _rows(got) == _rows(R.curate_rates(entries).select(*R.CURATED_COLUMNS))


def test_messages_round_trip_keeps_microseconds(spark, sf001):
    log = spark.read.parquet(f"{sf001}/task_runs.parquet")
    encoded = messages.encode_messages(log, ["dag_id"])
    with_start = encoded.where(F.col("value").contains('"start_ts"')).first().value
    assert re.search(r'"start_ts":"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}"', with_start)
    decoded = messages.decode_messages(encoded, TASK_RUNS)
    assert _rows(decoded.select(*log.columns)) == _rows(log)
    nulls = encoded.where(F.col("value").contains('"state":null')).count()
    assert nulls == 0


def test_alerts_are_written_once(spark):
    def report(seq, run, state, number=1):
        return (seq, "d", run, "t", number, state)

    first = "scheduled__2025-01-01T00:00:00+00:00"
    owners = spark.createDataFrame([("d", "team")], "dag_id string, owner string")
    work = new_work_dir(spark, "t-alerts")
    parts = [
        [report(1, first, " Failed"), report(1, first, " Failed"), report(2, first, "success")],
        [report(3, first, "failed"), report(4, "odd run", "up_for_retry"), report(5, first, None)],
        [report(1, first, "failed"), report(6, first, "up_for_retry"), report(7, first, "FAILED", 2)]]
    seen = []
    for number, rows in enumerate(parts):
        spark.createDataFrame(rows, "seq long, dag_id string, run_id string, task_id string, "
                                    "try_number int, state string").write.parquet(f"{work}/in/p={number}")
        table = S.alert_failures(spark, f"{work}/in", owners, f"{work}/table", f"{work}/ck")
        seen.append(_rows(table))
    assert seen[0] == [("d", first, "t", 1, "failure", "team")]
    assert seen[1] == sorted([*seen[0], ("d", "odd run", "t", 1, "retry", "team")])
    assert seen[2] == sorted([*seen[1], ("d", first, "t", 1, "retry", "team"),
                              ("d", first, "t", 2, "failure", "team")])
    # A replay from the start, as after a lost checkpoint, adds nothing.
    again = S.alert_failures(spark, f"{work}/in", owners, f"{work}/table", f"{work}/other-ck")
    assert _rows(again) == seen[2]


def test_an_instance_reported_under_two_days_keeps_one_row(spark):
    run = "scheduled__2025-01-01T00:00:00+00:00"
    work = new_work_dir(spark, "t-two-days")
    for seq, day in ((5, 1), (9, 2), (7, 3)):
        when = _dt.datetime(2025, 1, day)
        spark.createDataFrame([(seq, "d", when.date(), run, "t", 1, "running", when)],
                              "seq long, dag_id string, dt date, run_id string, task_id string, "
                              "try_number int, state string, logged_at timestamp_ntz"
                              ).write.parquet(f"{work}/in/p={seq}")
        states = S.track_states(spark, f"{work}/in", f"{work}/table", f"{work}/ck")
    assert [(r.seq, r.dt.day) for r in states.collect()] == [(9, 2)]


def test_objects_are_reported_at_their_own_deadline(spark):
    start = _dt.datetime(2025, 1, 1, 12)
    after = lambda s: start + _dt.timedelta(seconds=s)
    work = new_work_dir(spark, "t-deadlines")
    awaited = "expect_id long, uri string, expected_at timestamp_ntz, timeout_s int"
    landed = ("store string, bucket string, object_key string, event_type string, "
              "landed_at timestamp_ntz")

    def run(number, objects, landings):
        spark.createDataFrame(objects, awaited).write.parquet(f"{work}/e/p={number}")
        spark.createDataFrame(
            [("s3", "b", key, kind, at) for key, kind, at in landings], landed
        ).write.parquet(f"{work}/l/p={number}")
        outcomes = arrival_outcomes(read_stream(spark, f"{work}/e", _schema(awaited)),
                                    read_stream(spark, f"{work}/l", _schema(landed)), delay="1 minute")
        run_to_end(outcomes.writeStream.format("parquet").option("path", f"{work}/out")
                   .option("checkpointLocation", f"{work}/ck"))
        return {r.expect_id: r.arrived_at for r in spark.read.parquet(f"{work}/out").collect()}

    found = run(1, [(1, "s3://b/never", start, 30), (2, "s3://b/late", start, 21_600),
                    (3, "s3://b/early", start, 30), (4, "s3://b/edge", start, 30)],
                [("early", "created", after(-86_400)), ("early", "created", after(-86_401)),
                 ("edge", "removed", start), ("edge", "created", after(30)), ("never", "created", after(31))])
    assert found == {3: after(-86_400)} or found == {}
    found = run(2, [(5, "s3://b/x", after(300), 30)], [("x", "created", after(300))])
    # Five minutes on, the short timeout is over; the one of six hours is still open.
    assert found == {1: None, 3: after(-86_400), 4: after(30)}
    found = run(3, [(6, "s3://b/y", after(90_000), 30)],
                [("late", "created", after(21_600)), ("y", "created", after(90_000))])
    assert found == {1: None, 2: after(21_600), 3: after(-86_400), 4: after(30), 5: after(300)}


def test_rows_dropped_in_early_batches_are_an_error(spark):
    work = new_work_dir(spark, "t-late")
    times = [_dt.datetime(2025, 1, 8), _dt.datetime(2025, 1, 9), _dt.datetime(2025, 1, 1)]
    times += [_dt.datetime(2025, 1, 10) + _dt.timedelta(minutes=i) for i in range(4)]
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "2")
    try:
        for number, at in enumerate(times):
            spark.createDataFrame([(at,)], "at timestamp").coalesce(1).write.parquet(f"{work}/in/p={number}")
        stream = read_stream(spark, f"{work}/in", _schema("at timestamp"), files_per_batch=1)
        counts = stream.withWatermark("at", "1 hour").groupBy(F.window("at", "1 hour")).count()
        with pytest.raises(RuntimeError, match="later than the watermark"):
            run_to_end(counts.select("count").writeStream.format("parquet").option("path", f"{work}/out")
                       .option("checkpointLocation", f"{work}/ck"))
    finally:
        spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")


def _schema(ddl):
    return StructType.fromDDL(ddl)
