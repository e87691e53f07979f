"""Edge cases of text and payload parsing, on values made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from dayloom.functions import values
from dayloom.operators import rates


def test_only_bodies_of_one_object_give_rates(spark):
    one = '{"rates": {"EUR": 1.5}, "base": "USD", "date": "2025-01-02"}'
    bodies = [one, f" {one}\n", f"{one} {one}", f"{one},{one}", one + "}", f"[{one}]", "{}", None]
    df = spark.createDataFrame([(i, None, b) for i, b in enumerate(bodies)],
                               "fetch_id int, requested_dt date, body string")
    assert sorted(r.fetch_id for r in rates.explode_rates(df).collect()) == [0, 1]


def test_numbers_out_of_range_are_numbers_but_have_no_value(spark):
    df = spark.createDataFrame([("99999999999",), (" 20 ",), ("20.5",), ("",), (None,)], "t string")
    got = [tuple(r) for r in df.select(values.is_bad_int("t"), values.to_int("t")).collect()]
    assert got == [(False, None), (False, 20), (True, None), (True, None), (False, None)]


def test_sums_beyond_the_type_are_null(spark):
    df = spark.createDataFrame([(2147483647,), (1,), (None,)], "a int")
    assert [r[0] for r in df.select(values.add_to_column("a", 1)).collect()] == [None, 2, None]


def test_states_lose_all_outer_white_space(spark):
    df = spark.createDataFrame([("\tFailed \n",), (" up for retry ",), (None,)], "s string")
    assert [r[0] for r in df.select(values.normalize_state(F.col("s"))).collect()] == [
        "failed", "up for retry", None]
