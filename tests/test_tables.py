"""Table loading and maintenance on small rows built here."""

from __future__ import annotations

import datetime as dt
import gzip
import uuid
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayloom.operators import tables as TB
from dayloom.sources import files
from dayloom.sources.workspace import new_work_dir

D1, D2, D3 = dt.date(2025, 2, 13), dt.date(2025, 2, 14), dt.date(2025, 2, 15)

LOG = T.StructType([T.StructField("seq", T.LongType()), T.StructField("dag_id", T.StringType()),
                    T.StructField("dt", T.DateType())])


def _table(spark, schema, part=None):
    name = "t_" + uuid.uuid4().hex[:10]
    TB.create_table(spark, name, TB.TableSpec(schema=schema, partition_by=part),
                    new_work_dir(spark, name))
    return name


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(keys=st.sets(st.integers(-10**12, 10**12), min_size=0, max_size=60),
       parts=st.integers(1, 7), start=st.integers(0, 1000))
def test_assign_serial_is_gapless_and_partition_independent(spark, keys, parts, start):
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(parts)
    got = dict((r.k, r.id) for r in TB.assign_serial(df, "k", start, partitions=3).collect())
    assert got == {k: start + i + 1 for i, k in enumerate(sorted(keys))}


def test_create_table_twice_keeps_rows(spark):
    schema = T.StructType([T.StructField("id", T.LongType())])
    name = "t_" + uuid.uuid4().hex[:10]
    loc = new_work_dir(spark, name)
    spec = TB.TableSpec(schema=schema)
    TB.create_table(spark, name, spec, loc)
    TB.insert_rows(spark.createDataFrame([(1,), (2,)], "id long"), name)
    TB.create_table(spark, name, spec, loc)
    assert sorted(r.id for r in spark.table(name).collect()) == [1, 2]


def test_length_violations_count_code_points_without_trailing_spaces(spark):
    rows = [(1, "a" * 30), (2, "a" * 31), (3, "a" * 30 + "   "), (4, " " + "a" * 30), (5, "é" * 31),
            (6, None), (7, "")]
    df = spark.createDataFrame(rows, "id int, name string")
    got = sorted((r.id, r.length) for r in TB.length_violations(df, {"name": 30}, ["id"]).collect())
    assert got == [(2, 31), (4, 31), (5, 31)]


def test_key_violations_reasons(spark):
    batches = spark.createDataFrame(
        [(1, D1, None), (2, D1, 5), (3, D1, 5), (4, D2, 5), (5, D2, 9), (6, D2, 7)],
        "line_id int, batch_dt date, src_key long")
    stored = spark.createDataFrame([(9,), (None,)], "src_key long")
    got = sorted(tuple(r) for r in TB.key_violations(batches, "src_key", "batch_dt", stored,
                                                     "line_id").select("line_id", "reason").collect())
    assert got == [(1, "null_key"), (2, "repeated_in_batch"), (3, "repeated_in_batch"),
                   (5, "already_stored")]


def test_append_rejects_whole_batch(spark):
    schema = T.StructType([T.StructField("line_id", T.LongType()), T.StructField("batch_dt", T.DateType()),
                           T.StructField("name", T.StringType()), T.StructField("age", T.IntegerType())])
    spec = TB.TableSpec(schema=schema, max_lengths={"name": 5})
    table = _table(spark, schema)
    rows = spark.createDataFrame(
        [(1, D1, "ok", " 7 "), (2, D1, "toolong", "8"), (3, D2, "fine", None), (4, D2, "x", "+2"),
         (5, D3, "y", "20.5")], "line_id long, batch_dt date, name string, age string")
    report = TB.append_rows(rows.select("age", "name", "batch_dt", "line_id"), table, spec, "batch_dt",
                            int_text=["age"], cast={"age": F.regexp_extract("age", r"[+-]?\d+", 0).try_cast("int")})
    stored = sorted(tuple(r) for r in spark.table(table).collect())
    assert stored == [(3, D2, "fine", None), (4, D2, "x", 2)]
    assert sorted(r.line_id for r in report.collect()) == [2, 5]


def test_many_rejected_batches_are_joined_instead_of_broadcast(spark, monkeypatch):
    spec = TB.TableSpec(schema=LOG, max_lengths={"dag_id": 1})
    rows = spark.createDataFrame([(1, "a", D1), (2, "bb", D1), (3, "cc", D2), (4, "d", D3), (5, "e", None)], LOG)
    for limit in (2, 1):
        monkeypatch.setattr(TB, "MAX_BROADCAST_BATCHES", limit)
        accepted, report = TB.split_batches(rows, spec, "dt")
        assert [r.seq for r in accepted.collect()] == [4]
        assert sorted((r.seq, r.violations) for r in report.collect()) == [
            (2, ["dag_id_too_long"]), (3, ["dag_id_too_long"])]


def _log_table(spark):
    table = _table(spark, LOG, "dt")
    rows = [(1, "a", D1), (2, "b", D1), (3, "a", D2), (4, None, D2), (5, "a", D3), (6, "b", D3), (6, "b", D3)]
    TB.insert_rows(spark.createDataFrame(rows, LOG), table)
    return table, rows


def test_delete_where_keeps_unknown_and_empties_days(spark):
    table, rows = _log_table(spark)
    cond = (F.col("dag_id") == "a") & (F.col("dt") <= F.lit(D2))
    days = TB.delete_where(spark, table, cond, "dt")
    assert days == [D1, D2]
    got = sorted(tuple(r) for r in spark.table(table).select("seq", "dag_id", "dt").collect())
    assert got == sorted([(2, "b", D1), (4, None, D2), (5, "a", D3), (6, "b", D3), (6, "b", D3)],
                         key=lambda r: (r[0], r[1] or ""))
    TB.delete_where(spark, table, F.col("dt") == F.lit(D1), "dt")
    assert spark.table(table).where(F.col("dt") == F.lit(D1)).count() == 0


def test_failed_rewrite_leaves_table_as_it_was(spark):
    table, _ = _log_table(spark)
    before = sorted(tuple(r) for r in spark.table(table).collect())
    boom = F.raise_error(F.lit("transform failed"))
    with pytest.raises(Exception):
        TB.delete_where(spark, table, (F.col("dt") == F.lit(D1)) & (boom.isNull()), "dt")
    assert sorted(tuple(r) for r in spark.table(table).collect()) == before


def test_replace_by_key_once_equals_twice(spark):
    table = _table(spark, LOG, "dt")
    TB.insert_rows(spark.createDataFrame([(1, "a", D1), (2, "b", D1), (3, "a", D2)], LOG), table)
    new = spark.createDataFrame([(10, "a", D1), (11, "c", D1)], LOG)
    TB.replace_by_key(spark, new, table, ["dt", "dag_id"], "dt")
    once = sorted(tuple(r) for r in spark.table(table).collect())
    TB.replace_by_key(spark, new, table, ["dt", "dag_id"], "dt")
    assert sorted(tuple(r) for r in spark.table(table).collect()) == once
    assert once == [(2, "b", D1), (3, "a", D2), (10, "a", D1), (11, "c", D1)]


def test_replace_by_key_finds_keys_stored_under_other_days(spark):
    table = _table(spark, LOG, "dt")
    TB.insert_rows(spark.createDataFrame([(1, "a", D1), (2, "b", D2), (3, "c", D2)], LOG), table)
    new = spark.createDataFrame([(1, "moved", D3), (2, "moved", D3), (4, "new", D3)], LOG)
    assert TB.replace_by_key(spark, new, table, ["seq"], "dt") == [D1, D2, D3]
    assert TB.replace_by_key(spark, new, table, ["seq"], "dt") == [D3]
    assert sorted(tuple(r) for r in spark.table(table).collect()) == [
        (1, "moved", D3), (2, "moved", D3), (3, "c", D2), (4, "new", D3)]


def test_backfill_touches_only_the_range(spark):
    schema = T.StructType([T.StructField("dag_id", T.StringType()), T.StructField("n", T.LongType()),
                           T.StructField("dt", T.DateType())])
    table = _table(spark, schema, "dt")
    TB.insert_rows(spark.createDataFrame([("a", 0, D1), ("a", 0, D2), ("a", 0, D3)], schema), table)
    source = spark.createDataFrame([(1, "a", D1), (2, "a", D1), (3, "a", D3)], LOG)

    def report(df):
        return df.groupBy("dt", "dag_id").agg(F.count(F.lit(1)).alias("n"))

    TB.backfill(spark, source, table, D1, D2, report, "dt", "dt")
    once = sorted(tuple(r) for r in spark.table(table).select("dt", "dag_id", "n").collect())
    TB.backfill(spark, source, table, D1, D2, report, "dt", "dt")
    twice = sorted(tuple(r) for r in spark.table(table).select("dt", "dag_id", "n").collect())
    assert once == twice == [(D1, "a", 2), (D3, "a", 0)]


def test_csv_round_trip_keeps_edge_values(spark):
    # Values made up for the test: NULL, empty, outer spaces, delimiters, quotes,
    # backslashes, line breaks and non-ASCII text.
    values = [None, "", " ", "  padded  ", "a,b", 'say "hi"', "back\\slash", "two\nlines",
              "crlf\r\nend", "ünïcødé 日本", "\\N", '"', ","]
    schema = T.StructType([T.StructField("i", T.IntegerType()), T.StructField("s", T.StringType()),
                           T.StructField("ts", T.TimestampNTZType())])
    ts = dt.datetime(2025, 1, 2, 3, 4, 5, 678901)
    rows = [(i, v, ts if i % 2 else None) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, schema).repartition(3)
    path = new_work_dir(spark, "csv")
    files.export_csv(df, path)
    back = sorted(tuple(r) for r in files.read_csv(spark, path, schema).collect())
    assert back == sorted(rows)
    empty = new_work_dir(spark, "csv-empty")
    files.export_csv(spark.createDataFrame([], schema), empty)
    assert files.read_csv(spark, empty, schema).count() == 0


def test_query_csv_uses_crlf_and_a_header(spark):
    import glob
    import os

    path = new_work_dir(spark, "crlf")
    files.export_query_csv(spark.createDataFrame([(1, "a b"), (2, None)], "n int, s string")
                           .coalesce(1), path)
    local = path[len("file:"):] if path.startswith("file:") else path
    (part,) = glob.glob(os.path.join(local, "part-*"))
    assert open(part, "rb").read() == b'n,s\r\n1,a b\r\n2,\r\n'


def test_interval_slices_do_not_overlap(spark):
    from dayloom.functions import dates as D

    ts = [dt.datetime(2025, 3, 1, 23, 59, 59, 999999), dt.datetime(2025, 3, 2), dt.datetime(2025, 3, 1)]
    df = spark.createDataFrame([(t,) for t in ts], "t timestamp_ntz")
    day1 = D.slice_interval(df, "t", dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 2)).count()
    day2 = D.slice_interval(df, "t", dt.datetime(2025, 3, 2), dt.datetime(2025, 3, 3)).count()
    assert (day1, day2) == (2, 1)
    weekdays = D.weekdays_only(spark.createDataFrame(
        [(dt.date(2025, 1, 3),), (dt.date(2025, 1, 4),), (dt.date(2025, 1, 5),), (dt.date(2025, 1, 6),)],
        "d date"), "d").count()
    assert weekdays == 2


def test_bound_sql_values_never_change_the_query(spark):
    from dayloom.operators.sql import run_bound_sql

    df = spark.createDataFrame([("a'b",), ("x",)], "name string")
    sql = "SELECT count(*) AS n FROM {t} WHERE name = :v"
    assert run_bound_sql(spark, sql, {"v": "a'b"}, t=df).first().n == 1
    assert run_bound_sql(spark, sql, {"v": "x' OR '1'='1"}, t=df).first().n == 0


def test_many_small_payload_files_share_tasks(spark, tmp_path):
    for i in range(5000):
        (tmp_path / f"{i}.json").write_text('{"base": "USD"}', encoding="utf-8")
    with gzip.open(tmp_path / "5000.json.gz", "wt", encoding="utf-8") as packed:
        packed.write('{"base": "EUR",\r\n "rates": {"é": 1.5}}')
    rates = files.read_rates(spark, str(tmp_path))
    assert rates.rdd.getNumPartitions() <= 32 * spark.sparkContext.defaultParallelism
    assert rates.where("base = 'USD'").select("fetch_id").distinct().count() == 5000
    assert [tuple(r) for r in rates.where("base = 'EUR'").select("fetch_id", "rates").collect()] == [
        (5000, {"é": Decimal("1.5")})]


def test_large_csv_exports_are_cut_into_files(spark):
    rows = spark.range(250_001).selectExpr("id", "concat('line\\n', id) AS s").coalesce(1)
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("s", T.StringType())])
    for write, read in ((files.export_csv, files.read_csv),
                        (files.export_query_csv, files.read_query_csv)):
        path = new_work_dir(spark, "csv-large")
        write(rows, path)
        back = read(spark, path, schema)
        sizes = [r["count"] for r in back.groupBy(F.input_file_name()).count().collect()]
        assert sorted(sizes) == [50_001, 100_000, 100_000]
        assert back.exceptAll(rows).isEmpty() and back.count() == 250_001
