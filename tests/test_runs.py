"""Task-log state, trigger rules, graphs and statistics against brute-force Python."""

from __future__ import annotations

import datetime as dt
import math
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dayloom.operators import graph, objects, runs, stats
from dayloom.sources.catalog import TASK_RUNS

T0 = dt.datetime(2025, 1, 1)


def _log(spark, rows):
    full = []
    for seq, dag, run, task, state in rows:
        full.append((seq, dag, dt.date(2025, 1, 1), run, task, 1, state, None, None, None, None,
                     "default_pool", T0 + dt.timedelta(seconds=seq)))
    return spark.createDataFrame(full, TASK_RUNS)


def test_latest_state_retry_and_normalisation(spark):
    log = _log(spark, [
        (1, "p", "r1", "load", "failed"), (2, "p", "r1", "load", " SUCCESS"),
        (3, "p", "r1", "check", "running"), (4, "p", "r1", "check", None),
        (5, "p", "r1", "skip", "Skipped"), (5, "p", "r1", "skip", "Skipped"),
        (6, "p", "r2", "only_null", None),
    ])
    got = {r.task_id: (r.seq, r.state) for r in runs.latest_state(log).collect()}
    assert got == {"load": (2, "success"), "check": (3, "running"), "skip": (5, "skipped")}
    rules = runs.status_rules(runs.latest_state(log)).collect()
    assert len(rules) == 1
    r = rules[0]
    assert (r.all_success, r.all_done, r.one_success, r.none_failed, r.none_skipped, r.dummy) == (
        False, False, True, True, False, True)
    summary = {x.task_id: (x.tries, x.reports, x.final_state, x.recovered)
               for x in runs.retry_summary(log).collect()}
    assert summary["load"] == (1, 2, "success", True)
    assert summary["only_null"] == (1, 1, None, False)


def test_trigger_rules_treat_missing_upstream_as_none(spark):
    tasks = spark.createDataFrame(
        [("p", "a", [], "all_success"), ("p", "b", ["a"], "all_success"),
         ("p", "c", ["a", "b"], "one_success"), ("p", "d", ["b"], "none_failed"),
         ("p", "e", ["a", "b"], "all_done"), ("p", "f", ["zz"], "dummy")],
        "dag_id string, task_id string, upstream_task_ids array<string>, trigger_rule string")
    log = _log(spark, [(1, "p", "r", "a", "success")])
    cur = runs.latest_state(log)
    got = {r.task_id: r.satisfied for r in
           runs.trigger_rule_readiness(log.select("dag_id", "run_id"), tasks, cur).collect()}
    assert got == {"b": True, "c": True, "d": True, "e": False, "f": True}


def _python_reach(edges):
    out = {}
    nodes = {u for u, _ in edges} | {v for _, v in edges}
    nxt = {}
    for u, v in edges:
        nxt.setdefault(u, set()).add(v)
    for s in nodes:
        seen, frontier, hops = {}, [s], 0
        while frontier:
            hops += 1
            new = []
            for x in frontier:
                for y in nxt.get(x, ()):
                    if y not in seen:
                        seen[y] = hops
                        new.append(y)
            frontier = new
        for d, h in seen.items():
            out[(s, d)] = h
    return out


def _python_levels(nodes, edges):
    ups = {n: [u for u, v in edges if v == n] for n in nodes}
    memo = {}

    def level(n):
        if n not in memo:
            memo[n] = 0 if not ups[n] else 1 + max(level(u) for u in ups[n])
        return memo[n]

    return {n: level(n) for n in nodes}


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(n=st.integers(2, 9), seed=st.integers(0, 10_000))
def test_graph_matches_brute_force(spark, n, seed):
    rnd = random.Random(seed)
    nodes = [f"t{i}" for i in range(n)]
    edges = sorted({(nodes[i], nodes[j]) for j in range(n) for i in range(j) if rnd.random() < 0.4})
    rows = [("p", t, [u for u, v in edges if v == t] + (["ghost"] if t == "t1" else []), "all_success")
            for t in nodes]
    tasks = spark.createDataFrame(rows, "dag_id string, task_id string, upstream_task_ids array<string>, "
                                        "trigger_rule string")
    reach = {(r.src, r.dst): r.hops for r in graph.reachability(graph.task_edges(tasks)).collect()}
    assert reach == _python_reach(edges)
    depth = {r.task_id: (r.level, r.ancestors) for r in graph.depth_levels(tasks).collect()}
    lv = _python_levels(nodes, edges)
    anc = {t: sum(1 for (s, d) in _python_reach(edges) if d == t) for t in nodes}
    assert depth == {t: (lv[t], anc[t]) for t in nodes}


def test_previous_success_first_day_is_null(spark):
    rows = []
    for day, state in [(1, "success"), (2, "failed"), (3, "success"), (4, "running")]:
        rows.append((day, "p", dt.date(2025, 1, day), f"r{day}", "t", 1, state, None, None, None, None,
                     "default_pool", T0))
    log = spark.createDataFrame(rows, TASK_RUNS)
    got = sorted(tuple(r) for r in runs.previous_success(runs.day_task_states(log)).collect())
    assert got == [("p", dt.date(2025, 1, 1), True, None),
                   ("p", dt.date(2025, 1, 2), False, dt.date(2025, 1, 1)),
                   ("p", dt.date(2025, 1, 3), True, dt.date(2025, 1, 1)),
                   ("p", dt.date(2025, 1, 4), False, dt.date(2025, 1, 3))]


def _brute_peaks(intervals):
    """Peak per (pool, day): the open count is largest at some start inside the day
    or at the day's midnight, so only those instants are counted."""
    out = {}
    for pool, s, e in intervals:
        d = s.date()
        while dt.datetime.combine(d, dt.time()) < e:
            midnight = dt.datetime.combine(d, dt.time())
            instants = [midnight] + [s2 for p2, s2, _ in intervals
                                     if p2 == pool and s2.date() == d]
            mine = [(a, b) for p2, a, b in intervals if p2 == pool]
            best = max(sum(1 for a, b in mine if a <= t < b) for t in instants)
            out[(pool, d)] = best
            d += dt.timedelta(days=1)
    return out


def test_concurrency_peak_matches_brute_force(spark):
    rnd = random.Random(7)
    base = dt.datetime(2025, 3, 1, 22)
    intervals = []
    for _ in range(300):
        s = base + dt.timedelta(seconds=rnd.randrange(0, 6 * 3600))
        e = s + dt.timedelta(seconds=rnd.choice([1, 30, 600, 4000, 90000]))
        intervals.append((rnd.choice(["p1", "p2"]), s, e))
    # Touching intervals: one ends exactly when the next starts.
    intervals += [("p3", base, base + dt.timedelta(minutes=5)),
                  ("p3", base + dt.timedelta(minutes=5), base + dt.timedelta(minutes=9))]
    df = spark.createDataFrame(intervals, "pool string, start_ts timestamp_ntz, end_ts timestamp_ntz")
    got = {(r.pool, r.day): r.peak for r in stats.concurrency_peaks(df).collect()}
    assert got == _brute_peaks(intervals)
    assert got[("p3", base.date())] == 1


def test_duration_quantiles_within_rank_error(spark, sf001):
    log = spark.read.parquet(f"{sf001}/task_runs.parquet")
    est = {(r.dag_id, r.task_id): r for r in stats.duration_quantiles(log).collect()}
    samples = {}
    for r in log.where("duration_s IS NOT NULL").select("dag_id", "task_id", "seq", "duration_s") \
            .distinct().collect():
        samples.setdefault((r.dag_id, r.task_id), []).append(r.duration_s)
    assert set(est) == set(samples)
    for k, xs in samples.items():
        xs.sort()
        n = len(xs)
        assert est[k].n == n
        slack = max(1, math.ceil(0.01 * n))
        for q, v in ((0.5, est[k].p50), (0.95, est[k].p95)):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(r - exact) for r in ranks) <= slack, (k, q)


def test_distinct_objects_estimate_bounds(spark, sf001):
    landed = spark.read.parquet(f"{sf001}/landed_objects.parquet")
    est = {(r.store, r.bucket, r.day): r.objects_est
           for r in objects.distinct_objects_estimate(landed).collect()}
    exact = {(r.store, r.bucket, r.day): r.n for r in landed.where("event_type = 'created'")
             .groupBy("store", "bucket", F.to_date("landed_at").alias("day"))
             .agg(F.count_distinct("object_key").alias("n")).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert est[k] == n if n <= 100 else abs(est[k] - n) <= 0.05 * n


def test_slot_waits_match_brute_force(spark, sf001):
    log = spark.read.parquet(f"{sf001}/task_runs.parquet")
    got = {(r.pool, r.day): (r.tries, round(r.avg_wait_s, 6), round(r.max_wait_s, 6))
           for r in stats.slot_waits(log).collect()}
    pdf = log.toPandas()
    pdf["st"] = pdf["state"].str.strip().str.lower()
    want = {}
    for _, g in pdf.groupby(["dag_id", "run_id", "task_id", "try_number"]):
        queued = g.loc[g["st"] == "queued", "logged_at"]
        started = g["start_ts"].dropna()
        if queued.empty or started.empty or started.min() < queued.min():
            continue
        pool = g.sort_values("seq").iloc[-1]["pool"]
        wait = (started.min() - queued.min()).total_seconds()
        want.setdefault((pool, queued.min().date()), []).append(wait)
    want = {k: (len(v), round(sum(v) / len(v), 6), round(max(v), 6)) for k, v in want.items()}
    assert got == want
