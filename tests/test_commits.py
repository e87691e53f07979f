"""Publishing, loading and upserting stay whole when a job stops between its steps."""

from __future__ import annotations

import datetime as _dt

import pytest
from pyspark.sql.types import LongType, StringType, StructType

from dayloom.plans.roster import upsert_into
from dayloom.sources import commits, files, storage
from dayloom.sources.workspace import new_work_dir

ROW = StructType().add("id", LongType()).add("name", StringType())


class Stopped(Exception):
    pass


def stop(*_):
    raise Stopped


def _ids(df):
    return sorted(r.id for r in df.collect())


def _land(spark, folder, ids):
    spark.createDataFrame([(i, f"n{i}") for i in ids], ROW).coalesce(1).write.mode("append").parquet(folder)


def test_a_stopped_publish_leaves_the_earlier_copy(spark, monkeypatch):
    work = new_work_dir(spark, "t-publish")
    _land(spark, f"{work}/a", [1, 2])
    _land(spark, f"{work}/b", [3])
    files.publish_dataset(spark, f"{work}/a", f"{work}/out")
    for step in ("create_small_text", "list_names"):
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            patch.setattr(storage, step, stop)
            files.publish_dataset(spark, f"{work}/b", f"{work}/out")
        assert _ids(commits.read_committed(spark, f"{work}/out")) == [1, 2]
    files.publish_dataset(spark, f"{work}/b", f"{work}/out")
    assert _ids(commits.read_committed(spark, f"{work}/out")) == [3]


def test_an_entry_cut_off_while_written_does_not_count(spark):
    work = new_work_dir(spark, "t-cut")
    _land(spark, f"{work}/a", [1])
    files.publish_dataset(spark, f"{work}/a", f"{work}/out")
    storage.write_small_text(spark, f"{work}/out/log/{2:012d}", "replace 0123")
    assert _ids(commits.read_committed(spark, f"{work}/out")) == [1]
    files.publish_dataset(spark, f"{work}/a", f"{work}/out")
    assert commits.last_commit(spark, f"{work}/out") == 3


def test_files_are_loaded_once_whatever_stops(spark, monkeypatch):
    work = new_work_dir(spark, "t-load")
    source, table = f"{work}/in coming", f"{work}/table"
    _land(spark, source, [1, 2])
    assert files.load_files(spark, source, "parquet", ROW, table) >= 1
    _land(spark, source, [3])
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(commits, "commit", stop)
        files.load_files(spark, source, "parquet", ROW, table)
    assert _ids(files.loaded_rows(spark, table, ROW)) == [1, 2]
    assert files.load_files(spark, source, "parquet", ROW, table) == 1
    assert files.load_files(spark, source, "parquet", ROW, table) == 0
    assert _ids(files.loaded_rows(spark, table, ROW)) == [1, 2, 3]


def test_the_later_of_two_writers_has_to_start_again(spark):
    work = new_work_dir(spark, "t-conflict")
    _land(spark, f"{work}/a", [1])
    version = files.publish_dataset(spark, f"{work}/a", f"{work}/out")
    with pytest.raises(commits.Conflict):
        commits.commit(spark, f"{work}/out", version, commits.APPEND, after=0)
    assert _ids(commits.read_committed(spark, f"{work}/out")) == [1]


def test_refused_roster_lines_are_kept_once(spark):
    dataset = new_work_dir(spark, "t-refused")
    day = _dt.date(2025, 1, 1)
    when = _dt.datetime(2025, 1, 1)
    lines = spark.createDataFrame(
        [(1, day, 7, "Ann", "here", "30", when), (2, day, 8, "B" * 31, "there", "40", when)],
        "line_id long, batch_dt date, src_key long, name string, location string, age string, "
        "received_at timestamp_ntz")
    for _ in range(2):
        stored = upsert_into(spark, dataset, lines)
    assert [r.name for r in stored.collect()] == ["Ann"]
    assert commits.read_committed(spark, dataset, part="quarantine").count() == 1
