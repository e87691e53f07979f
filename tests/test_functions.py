"""Column expressions on small rows built here, edge cases included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from dayloom.functions import dates as D
from dayloom.functions.values import normalize_state, object_uri, replace_text, to_int
from dayloom.operators import rates as R


def test_to_int_strict(spark):
    texts = ["20", " 20 ", "+30", "-3", "007", "20.5", "20.0", "1e1", "x", "n/a", "", "  ",
             None, "2147483647", "2147483648", "-2147483648", "１２", "\t5\n"]
    want = [20, 20, 30, -3, 7, None, None, None, None, None, None, None, None, 2147483647,
            None, -2147483648, None, 5]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = dict(df.select("i", to_int("t").alias("n")).collect())
    assert [got[i] for i in range(len(texts))] == want


def test_replace_text_is_literal_and_case_sensitive(spark):
    rows = ["age", "Age", "manager age", "ageage", "a.e", None, "agé age"]
    df = spark.createDataFrame([(r,) for r in rows], "s string")
    got = [r[0] for r in df.select(replace_text("s", "age", "age+5")).collect()]
    assert got == [s.replace("age", "age+5") if s is not None else None for s in rows]
    dots = [r[0] for r in df.select(replace_text("s", "a.e", "X")).collect()]
    assert dots == [s.replace("a.e", "X") if s is not None else None for s in rows]


def test_normalize_state(spark):
    df = spark.createDataFrame([(" Failed",), ("SUCCESS",), ("up_for_retry ",), (None,)], "s string")
    assert [r[0] for r in df.select(normalize_state("s")).collect()] == [
        "failed", "success", "up_for_retry", None]


def test_object_uri(spark):
    rows = [("s3", "b", "k/a b.csv"), ("gs", "b", "x/ü"), ("file", None, "/data/x"), ("s3", None, "k")]
    df = spark.createDataFrame(rows, "store string, bucket string, key string")
    got = [r[0] for r in df.select(object_uri("store", "bucket", "key")).collect()]
    assert got == ["s3://b/k/a b.csv", "gs://b/x/ü", "file:///data/x", None]


def test_run_id_parsing(spark):
    ids = ["scheduled__2025-01-04T02:00:00+00:00", "manual__2024-02-29T23:30:00+02:00",
           "backfill__2025-12-31T00:00:00Z", "manual__garbage", "scheduled__2025-13-01T00:00:00+00:00",
           None]
    df = spark.createDataFrame([(i,) for i in ids], "r string")
    got = [r[0] for r in df.select(D.logical_ts_from_run_id("r")).collect()]
    assert got == [dt.datetime(2025, 1, 4, 2), dt.datetime(2024, 2, 29, 21, 30),
                   dt.datetime(2025, 12, 31), None, None, None]


def test_adjacent_dates_follow_the_calendar(spark):
    ts = [dt.datetime(2024, 2, 29), dt.datetime(2024, 12, 31, 23), dt.datetime(2025, 3, 1),
          dt.datetime(2025, 1, 1)]
    df = spark.createDataFrame([(t,) for t in ts], "t timestamp_ntz")
    prev_ds, next_ds = D.adjacent_ds(F.col("t"))
    got = [tuple(r) for r in df.select(prev_ds, next_ds).collect()]
    assert got == [("2024-02-28", "2024-03-01"), ("2024-12-30", "2025-01-01"),
                   ("2025-02-28", "2025-03-02"), ("2024-12-31", "2025-01-02")]
    hour_prev, hour_next = D.adjacent_ds(F.col("t"), D.one_hour())
    got = [tuple(r) for r in df.select(hour_prev, hour_next).collect()]
    assert got[1] == ("2024-12-31", "2025-01-01")


def test_templates(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 6, 19, 1, 2, 3),)], "t timestamp_ntz")
    row = df.select(D.ds("t"), D.ds_nodash("t"), D.ts_iso("t"), D.ts_nodash("t"),
                    D.ds_format(D.ts_nodash("t"), "yyyyMMdd'T'HHmmss", "yyyy-MM-dd-HH-mm")).first()
    assert tuple(row) == ("2024-06-19", "20240619", "2024-06-19T01:02:03+00:00", "20240619T010203",
                          "2024-06-19-01-02")


def test_date_spine_guards_reversed_bounds(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 30), dt.date(2025, 2, 2)),
                                (dt.date(2025, 2, 2), dt.date(2025, 1, 30))], "s date, e date")
    got = [len(r[0]) for r in df.select(D.date_spine(F.col("s"), F.col("e"))).collect()]
    assert got == [4, 0]


def test_date_spine_takes_other_steps(spark):
    start, end = dt.datetime(2025, 1, 31), dt.datetime(2025, 3, 31)
    month = F.make_ym_interval(F.lit(0), F.lit(1))
    got = spark.range(1).select(
        D.date_spine(start.date(), end.date(), month).alias("months"),
        D.date_spine(start.date(), end.date(), dt.timedelta(days=30)).alias("days"),
        F.size(D.date_spine(D.ntz(start), D.ntz(end), dt.timedelta(hours=6))).alias("n")).first()
    assert got.months == [dt.date(2025, 1, 31), dt.date(2025, 2, 28), dt.date(2025, 3, 31)]
    assert got.days == [dt.date(2025, 1, 31), dt.date(2025, 3, 2)]
    assert got.n == 59 * 4 + 1


def test_response_check_nulls_and_errors(spark):
    rows = [(200, '{"rates":{}}'), (503, '{"error":"no rates"}'), (None, "rates"), (200, None),
            (399, "<html>rates</html>"), (200, "RATES"), (400, "rates")]
    df = spark.createDataFrame(rows, "status int, body string")
    got = [r[0] for r in df.select(R.response_passes(F.col("status"), F.col("body"))).collect()]
    assert got == [True, False, False, False, True, False, False]


def test_rate_parsing_edge_bodies(spark):
    # Bodies invented for the test: valid, spread over lines, null rate, text rate,
    # rounding, empty map, HTML, truncated, array, trailing text, null.
    bodies = [
        '{"rates":{"CAD":1.3,"usd":1},"base":"USD","date":"2025-01-03"}',
        '{\n "base": "EUR",\n "rates": {\n  "JPY": 107.1234565\n }\n}',
        '{"rates":{"CHF":null,"GBP":"0.7"},"base":"USD","date":"2025-02-30"}',
        '{"rates":{}}', "<html>rates</html>", '{"rates":{"A":1', '[{"rates":{"A":1}}]',
        '{"rates":{"A":1}} trailing', None,
    ]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "fetch_id long, body string") \
        .withColumn("requested_dt", F.lit(dt.date(2025, 1, 3)))
    got = sorted((r.fetch_id, r.currency, r.rate, r.base, r.rate_date)
                 for r in R.explode_rates(df).collect())
    assert got == [
        (0, "CAD", Decimal("1.300000"), "USD", dt.date(2025, 1, 3)),
        (0, "usd", Decimal("1.000000"), "USD", dt.date(2025, 1, 3)),
        (1, "JPY", Decimal("107.123457"), "EUR", None),
        (2, "CHF", None, "USD", None),
        (2, "GBP", None, "USD", None),
    ]
