"""Object existence checks on a local folder built here."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from dayloom.sources.objects import check_objects
from dayloom.sources.workspace import new_work_dir


def test_check_objects_edge_cases(spark):
    root = new_work_dir(spark, "store")
    local = root[len("file:"):] if root.startswith("file:") else root
    os.makedirs(os.path.join(local, "day=1", "sub"))
    open(os.path.join(local, "day=1", "empty.csv"), "wb").close()
    open(os.path.join(local, "day=1", "_SUCCESS"), "wb").close()
    with open(os.path.join(local, "day=1", "data file ü.csv"), "wb") as fh:
        fh.write(b"x" * 42)
    paths = {
        1: f"{local}/day=1/empty.csv", 2: f"{local}/day=1/_SUCCESS",
        3: f"{local}/day=1/data file ü.csv", 4: f"{local}/day=1/missing.csv",
        5: f"{local}/day=2/missing.csv", 6: f"{local}/day=1/sub", 7: f"{local}/day=1/DATA FILE Ü.csv",
        8: None,
    }
    manifest = spark.createDataFrame(list(paths.items()), "id int, p string")
    got = {r.id: (r.exists, r.size_bytes, r.error) for r in
           check_objects(manifest, F.col("p"), ["id"]).collect()}
    assert got == {
        1: (True, 0, None), 2: (True, 0, None), 3: (True, 42, None), 4: (False, None, None),
        5: (False, None, None), 6: (False, None, None), 7: (False, None, None),
        8: (None, None, "no path"),
    }


def test_check_objects_takes_uris_with_any_characters(spark):
    root = new_work_dir(spark, "odd store ü")
    folder = f"{root}/a b#?%20"
    os.makedirs(folder[len("file:"):])
    with open(f"{folder[len('file:'):]}/é 1.csv", "wb") as fh:
        fh.write(b"abc")
    manifest = spark.createDataFrame(
        [(1, f"{folder}/é 1.csv"), (2, f"{folder}/é%201.csv"), (3, folder)], "id int, p string")
    got = {r.id: (r.exists, r.size_bytes, r.error) for r in
           check_objects(manifest, F.col("p"), ["id"]).collect()}
    assert got == {1: (True, 3, None), 2: (False, None, None), 3: (False, None, None)}


def test_failed_checks_are_told_from_absent_objects(spark):
    folder = new_work_dir(spark, "spellings")
    os.makedirs(folder[len("file:"):])
    open(f"{folder[len('file:'):]}/a", "wb").close()
    manifest = spark.createDataFrame(
        [(1, f"{folder}/a"), (2, f"{folder}//a"), (3, f"{folder}/./a"), (4, f"{folder}/a/"),
         (5, "unknown://bucket/a"), (6, f"{folder}/a")], "id int, p string")
    got = {r.id: (r.exists, r.error) for r in check_objects(manifest, F.col("p"), ["id"]).collect()}
    assert "unknown" in got.pop(5)[1]
    assert got == {1: (True, None), 2: (False, None), 3: (False, None), 4: (False, None), 6: (True, None)}


def test_offloaded_values_read_back_byte_for_byte(spark):
    from dayloom.sources.objects import offload_values

    # Values made up for the test: small, exactly at the limit, over it with
    # multi-byte text and outer spaces, and NULL.
    big = "  ü" + "x" * 70_000 + "日本  "
    rows = [(1, "small"), (2, "y" * 65_536), (3, big), (4, None), (5, big)]
    df = spark.createDataFrame(rows, "k int, value string")
    root = new_work_dir(spark, "offload")
    got = {r.k: (r.value, r.offloaded) for r in offload_values(df, "value", root, 65_536).collect()}
    assert got[1] == ("small", False)
    assert got[2] == ("y" * 65_536, False)
    assert got[4] == (None, False)
    assert got[3][1] and got[3][0] == got[5][0]
    assert got[3][0].startswith("file:")
    back = spark.read.text(got[3][0], wholetext=True).first()[0]
    assert back == big
