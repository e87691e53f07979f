"""Schedule expansion against a plain-Python cron matcher."""

from __future__ import annotations

import datetime as dt
import random

from dayloom.plans.schedules import expand_schedules

START, END = dt.date(2025, 1, 1), dt.date(2025, 3, 31)

NAMES = {"jan": 1, "feb": 2, "mar": 3, "apr": 4, "may": 5, "jun": 6, "jul": 7, "aug": 8,
         "sep": 9, "oct": 10, "nov": 11, "dec": 12,
         "sun": 0, "mon": 1, "tue": 2, "wed": 3, "thu": 4, "fri": 5, "sat": 6}
PRESETS = {"@daily": "0 0 * * *", "@midnight": "0 0 * * *", "@hourly": "0 * * * *",
           "@weekly": "0 0 * * 0", "@monthly": "0 0 1 * *", "@yearly": "0 0 1 1 *",
           "@annually": "0 0 1 1 *"}


def _field(text, lo, hi):
    out = set()
    for term in text.split(","):
        base, _, step = term.partition("/")
        step = int(step) if step else 1
        if base == "*":
            a, b = lo, hi
        elif "-" in base:
            a, b = (int(NAMES.get(x.lower(), x)) for x in base.split("-"))
        else:
            a = int(NAMES.get(base.lower(), base))
            b = hi if term.count("/") else a
        if not (lo <= a <= b <= hi) or step <= 0:
            return None
        out.update(range(a, b + 1, step))
    return out


def _python_spine(schedule, first, last):
    text = PRESETS.get(schedule.strip().lower(), schedule.strip())
    parts = text.split()
    if len(parts) != 5:
        return set()
    mi, ho, dm, mo, dw = (_field(parts[0], 0, 59), _field(parts[1], 0, 23), _field(parts[2], 1, 31),
                          _field(parts[3], 1, 12), _field(parts[4], 0, 7))
    if None in (mi, ho, dm, mo, dw):
        return set()
    dw = {d % 7 for d in dw}
    out = set()
    day = first
    while day <= last:
        by_dom, by_dow = day.day in dm, (day.isoweekday() % 7) in dw
        dom_any, dow_any = parts[2].startswith("*"), parts[4].startswith("*")
        if dom_any and dow_any:
            ok = True
        elif dom_any:
            ok = by_dow
        elif dow_any:
            ok = by_dom
        else:
            ok = by_dom or by_dow
        if ok and day.month in mo:
            out.update(dt.datetime(day.year, day.month, day.day, h, m) for h in ho for m in mi)
        day += dt.timedelta(days=1)
    return out


def _random_field(rnd, lo, hi, names=()):
    kind = rnd.choice(["*", "n", "range", "step", "list", "star_step", "name"])
    a = rnd.randint(lo, hi)
    b = rnd.randint(a, hi)
    if kind == "*":
        return "*"
    if kind == "n":
        return str(a)
    if kind == "range":
        return f"{a}-{b}"
    if kind == "step":
        return f"{a}-{b}/{rnd.randint(1, 5)}"
    if kind == "star_step":
        return f"*/{rnd.randint(1, 7)}"
    if kind == "name" and names:
        return rnd.choice(names)
    return ",".join(str(rnd.randint(lo, hi)) for _ in range(rnd.randint(2, 3)))


def test_cron_expansion_matches_python(spark):
    rnd = random.Random(11)
    schedules = list(PRESETS) + ["0 6 * * *", "30 2 * * 1-5", "bad", "61 * * * *", "* * * *",
                                 "0 0 31 2 *", "15 10 1,15 * MON", "0 12 * JAN-FEB SUN"]
    for _ in range(25):
        schedules.append(" ".join([
            _random_field(rnd, 0, 59), _random_field(rnd, 0, 23), _random_field(rnd, 1, 31),
            _random_field(rnd, 1, 12, ("JAN", "MAR")), _random_field(rnd, 0, 7, ("MON", "sat")),
        ]))
    rows = [(f"p{i}", s, dt.date(2025, 1, 1 + i % 20), None if i % 3 else dt.date(2025, 3, 10))
            for i, s in enumerate(schedules)]
    registry = spark.createDataFrame(rows, "dag_id string, schedule string, start_date date, end_date date")
    got = {}
    for r in expand_schedules(registry, START, END).collect():
        got.setdefault(r.dag_id, set()).add(r.logical_ts)
    for dag, schedule, first, last in rows:
        last = min(last or END, END)
        want = _python_spine(schedule, max(first, START), last)
        assert got.get(dag, set()) == want, schedule


def test_fixed_steps_run_from_the_start_date(spark):
    registry = spark.createDataFrame(
        [("a", "1 day", dt.date(2024, 12, 30), None), ("b", "6 hours", dt.date(2025, 1, 1), None),
         ("c", "2 days", dt.date(2025, 1, 2), dt.date(2025, 1, 7))],
        "dag_id string, schedule string, start_date date, end_date date")
    got = {}
    for r in expand_schedules(registry, dt.date(2025, 1, 1), dt.date(2025, 1, 8)).collect():
        got.setdefault(r.dag_id, []).append(r.logical_ts)
    assert len(got["a"]) == 8
    assert sorted(got["b"])[:3] == [dt.datetime(2025, 1, 1, h) for h in (0, 6, 12)]
    assert sorted(got["c"]) == [dt.datetime(2025, 1, d) for d in (2, 4, 6)]
