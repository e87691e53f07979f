"""Critical paths, versions and moving medians against plain versions on random rows."""

from __future__ import annotations

import datetime as _dt
import random
import time
from statistics import median

import pytest

from dayloom.operators.critical_path import critical_paths
from dayloom.operators.medians import moving_medians

NAN, INF = float("nan"), float("inf")


def test_critical_paths_on_random_graphs(spark):
    rnd = random.Random(4)
    tasks, log, want = [], [], {}
    for g in range(40):
        names = [f"t{i}" for i in range(rnd.randint(1, 9))]
        rnd.shuffle(names)
        ups = {t: [u for u in names[:i] if rnd.random() < 0.35] for i, t in enumerate(names)}
        tasks += [(f"d{g}", t, [*ups[t], "unknown"]) for t in names]
        for run in ("r1", "r2"):
            time = dict.fromkeys(names, 0.0)
            seq = rnd.randint(0, 10**6)
            log.append((f"d{g}", run, "not-listed", 1, seq, 1e9))
            for t in names:
                for number in range(rnd.randint(0, 2)):
                    last = rnd.choice([None, 0.0, -5.0, NAN, INF, 1.5, 20.0, 300.25])
                    log.append((f"d{g}", run, t, number, seq + 1, 77.0 if last is not None else None))
                    log += [(f"d{g}", run, t, number, seq + 2, last)] * 2
                    log.append((f"d{g}", run, t, number, seq + 3, None))
                    time[t] += last if last is not None and 0 <= last < INF else 0.0
            best = {}
            for t in names:
                best[t] = time[t] + max((best[u] for u in ups[t]), default=0.0)
            want[f"d{g}", run] = max(best.values()), sum(time.values()), time, ups
    log.append(("without-tasks", "r", "t", 1, 1, 5.0))
    log = spark.createDataFrame(log, "dag_id string, run_id string, task_id string, try_number int, "
                                     "seq long, duration_s double")
    tasks = spark.createDataFrame(tasks, "dag_id string, task_id string, upstream_task_ids array<string>")
    found = critical_paths(log, tasks).collect()
    assert {(r.dag_id, r.run_id) for r in found} == set(want) and len(found) == len(want)
    for r in found:
        path_s, total, time, ups = want[r.dag_id, r.run_id]
        assert (r.path_s, r.total_s) == pytest.approx((path_s, total))
        assert sum(time[t] for t in r.path) == pytest.approx(path_s)
        assert r.path and all(a in ups[b] for a, b in zip(r.path, r.path[1:]))


def test_moving_medians_equal_plain_medians(spark):
    rnd = random.Random(8)
    start = _dt.date(2025, 1, 1)
    rows = [(k, start + _dt.timedelta(rnd.randint(0, 40)), value)
            for k, n in (("busy", 900), ("idle", 12), ("same", 60)) for _ in range(n)
            for value in [2.5 if k == "same" else rnd.choice([-3.0, 0.0, rnd.gauss(100, 1), rnd.random()])]]
    df = spark.createDataFrame(rows, "k string, day date, v double")
    found = {(r.k, r.day): r[2:] for r in moving_medians(df, ["k"], "day", "v", 7).collect()}
    assert set(found) == {(k, d) for k, d, _ in rows}
    for (k, d), (samples, own, baseline) in found.items():
        today = [v for key, day, v in rows if key == k and day == d]
        before = [v for key, day, v in rows if key == k and 1 <= (d - day).days <= 7]
        assert (samples, own) == (len(today), pytest.approx(median(today)))
        assert baseline == (pytest.approx(median(before)) if before else None)


def test_moving_medians_of_many_different_values(spark):
    """The middle of a window is found in one pass, so widely spread values stay cheap."""
    days, each = 45, 200
    df = spark.range(days * each).selectExpr(
        "'k' AS k", f"date_add(DATE '2025-01-01', CAST(id div {each} AS INT)) AS day",
        f"exp(id % {each} / 20.0D) + id div {each} AS v")
    values = {}
    for row in df.collect():
        values.setdefault(row.day, []).append(row.v)
    begun = time.monotonic()
    found = {r.day: r for r in moving_medians(df, ["k"], "day", "v", 28).collect()}
    assert time.monotonic() - begun < 60
    last = max(values)
    before = [v for d, own in values.items() if 1 <= (last - d).days <= 28 for v in own]
    assert len(found) == days and found[last].samples == each
    assert found[last].median == pytest.approx(median(values[last]))
    assert found[last].baseline == pytest.approx(median(before))
