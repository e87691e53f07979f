"""Keyed inserts and query exports on small rows made up for the tests."""

from __future__ import annotations

from pyspark.sql import types as T

from dayloom.operators.tables import TableSpec, insert_records
from dayloom.plans.tasklog import new_table
from dayloom.sources import files
from dayloom.sources.workspace import new_work_dir


def test_primary_key_rejects_repeats_and_nulls(spark):
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    spec = TableSpec(schema=schema, primary_key=("k",))
    table = new_table(spark, "keyed", spec)

    def insert(*rows):
        judged = insert_records(spark.createDataFrame(list(rows), schema), table, spec, ["v"])
        return {(r.k, r.v): r.stored for r in judged.collect()}

    assert insert(("a", 2), ("a", 1), ("b", 3), (None, 4)) == {
        ("a", 2): False, ("a", 1): True, ("b", 3): True, (None, 4): False}
    assert insert(("a", 0), ("A", 5)) == {("a", 0): False, ("A", 5): True}
    assert sorted(map(tuple, spark.table(table).collect())) == [("A", 5), ("a", 1), ("b", 3)]


def test_query_export_keeps_every_text(spark):
    texts = ["\\N", "a\nb", "a\rb", "a\r\nb", ' "x", ', "back\\slash", "ü 日本", " ", "", None, "#1", '"']
    rows = [(str(i), t) for i, t in enumerate(texts)]
    path = new_work_dir(spark, "query-csv")
    files.export_query_csv(spark.createDataFrame(rows, "id string, `a,b` string").repartition(3), path)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ("id", "a,b")])
    back = files.read_query_csv(spark, path, schema).fillna("")
    assert sorted(map(tuple, back.collect())) == sorted((i, t or "") for i, t in rows)


def test_query_export_without_rows_writes_the_header(spark):
    path = new_work_dir(spark, "empty-csv")
    files.export_query_csv(spark.createDataFrame([], "id string, name string"), path)
    assert [r.value for r in files.read_text(spark, path, whole=True).collect()] == ["id,name\r\n"]
