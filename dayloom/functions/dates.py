"""Date and time expressions for logical dates, schedules and run templates.

A run's logical timestamp ``t`` is the moment its data interval starts. All values
are naive timestamps taken as UTC (``TIMESTAMP_NTZ``), so results never depend on
the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str



def one_day() -> Column:
    """A one-day interval."""
    return F.expr("INTERVAL '1' DAY")


def one_hour() -> Column:
    """A one-hour interval."""
    return F.expr("INTERVAL '1' HOUR")

# run_id is '<kind>__<ISO-8601 timestamp>', e.g. scheduled__2025-01-04T02:00:00+00:00.
_RUN_ID_TS = (
    r"__(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)"
    r"(Z|[+-]\d{2}:\d{2})?$"
)


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lit_ntz(value: _dt.datetime | _dt.date | str) -> Column:
    if isinstance(value, str):
        return F.lit(value).cast("timestamp_ntz")
    if not isinstance(value, _dt.datetime):
        value = _dt.datetime(value.year, value.month, value.day)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def ntz(value: _dt.datetime | _dt.date | str) -> Column:
    """A ``TIMESTAMP_NTZ`` literal."""
    return _lit_ntz(value)


def logical_ts_from_run_id(run_id: ColumnOrName) -> Column:
    """The logical timestamp in a run id, converted to naive UTC; NULL if unparsable.

    The offset after the time (``+00:00``, ``Z`` or any other) is applied, so
    ``manual__2025-01-01T02:00:00+02:00`` gives 2025-01-01 00:00:00.
    """
    r = _col(run_id)
    day = F.regexp_extract(r, _RUN_ID_TS, 1)
    clock = F.regexp_extract(r, _RUN_ID_TS, 2)
    zone = F.regexp_extract(r, _RUN_ID_TS, 3)
    local = F.when(day != "", F.concat_ws(" ", day, clock)).try_cast("timestamp_ntz")
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hours = F.substring(zone, 2, 2).try_cast("int")
    minutes = F.substring(zone, 5, 2).try_cast("int")
    offset_s = F.when(
        (zone == "") | (zone == "Z"), F.lit(0)
    ).otherwise(sign * (hours * 3600 + minutes * 60))
    return local - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), offset_s)


def run_day(run_id: ColumnOrName) -> Column:
    """The logical day in a run id as text, ``none`` if it has none. As it follows from the
    run id alone, it can partition tables whose key holds the run id."""
    return F.coalesce(F.to_date(logical_ts_from_run_id(run_id)).cast("string"), F.lit("none"))


def schedule_step(schedule: ColumnOrName) -> Column:
    """Step between runs: one hour for ``@hourly`` schedules, one day otherwise."""
    return F.when(_col(schedule) == "@hourly", one_hour()).otherwise(one_day())


def ds(t: ColumnOrName) -> Column:
    """``{{ ds }}``: the date as ``YYYY-MM-DD``."""
    return F.date_format(_col(t), "yyyy-MM-dd")


def ds_nodash(t: ColumnOrName) -> Column:
    """``{{ ds_nodash }}``: the date as ``YYYYMMDD``."""
    return F.date_format(_col(t), "yyyyMMdd")


def ts_iso(t: ColumnOrName) -> Column:
    """``{{ ts }}``: ISO 8601 in UTC, ``YYYY-MM-DDTHH:MM:SS+00:00``."""
    return F.concat(F.date_format(_col(t), "yyyy-MM-dd'T'HH:mm:ss"), F.lit("+00:00"))


def ts_nodash(t: ColumnOrName) -> Column:
    """``{{ ts_nodash }}``: ``YYYYMMDDTHHMMSS``."""
    return F.date_format(_col(t), "yyyyMMdd'T'HHmmss")


def ds_format(c: ColumnOrName, in_fmt: str, out_fmt: str) -> Column:
    """Parse text with one Spark datetime pattern and write it with another.

    Text that does not match ``in_fmt`` gives NULL.
    """
    parsed = F.try_to_timestamp(_col(c), F.lit(in_fmt))
    return F.date_format(parsed.cast("timestamp_ntz"), out_fmt)


def adjacent_ds(t: ColumnOrName, step: Column | None = None) -> tuple[Column, Column]:
    """``{{ prev_ds }}`` and ``{{ next_ds }}``: dates one step before and after ``t``
    (one day by default)."""
    step = one_day() if step is None else step
    return ds(_col(t) - step), ds(_col(t) + step)


def data_interval(t: ColumnOrName, step: Column | None = None) -> tuple[Column, Column]:
    """Half-open data interval ``[t, t + step)`` of a run (one day by default)."""
    step = one_day() if step is None else step
    return _col(t), _col(t) + step


def anchored_interval(t: ColumnOrName, anchor: ColumnOrName,
                      step: _dt.timedelta) -> tuple[Column, Column]:
    """The half-open interval that holds ``t`` on a grid of ``step`` counted from ``anchor``."""
    micros = step // _dt.timedelta(microseconds=1)
    past = F.pmod(F.timestamp_diff("MICROSECOND", _col(anchor), _col(t)), F.lit(micros))
    zero = F.lit(0)
    start = _col(t) - F.make_dt_interval(zero, zero, zero, past / F.lit(1_000_000).cast("decimal(7,0)"))
    return start, start + F.lit(step)


def days_ago(as_of: ColumnOrName | _dt.date, n: int) -> Column:
    """The date ``n`` days before an explicit as-of date (never the wall clock)."""
    base = F.lit(as_of) if isinstance(as_of, _dt.date) else _col(as_of)
    return F.date_sub(base, n)


def date_spine(start: ColumnOrName | _dt.date, end: ColumnOrName | _dt.date,
               step: _dt.timedelta | Column = _dt.timedelta(days=1)) -> Column:
    """Array of every date from ``start`` to ``end`` inclusive; empty when start > end.

    Explode it per row of a bounds table to get one row per logical date. ``step`` is a
    duration, or an interval column for calendar steps such as months. Bounds may be
    timestamps, which steps under a day need.
    """
    s = F.lit(start) if isinstance(start, _dt.date) else _col(start)
    e = F.lit(end) if isinstance(end, _dt.date) else _col(end)
    return F.when(s <= e, F.sequence(s, e, F.lit(step))).otherwise(F.array())


def day_start(d: ColumnOrName) -> Column:
    """Midnight at the start of a date, as ``TIMESTAMP_NTZ``."""
    return _col(d).cast("timestamp_ntz")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Seconds from ``start`` to ``end`` with microsecond precision, as a double."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(1_000_000.0)


def is_weekday(d: ColumnOrName) -> Column:
    """True from Monday to Friday (of the date in the column, never the wall clock)."""
    return F.weekday(_col(d)) < 5


def weekdays_only(df, col: str):
    """Rows whose ``col`` falls on Monday to Friday."""
    return df.where(is_weekday(col))


def in_interval(ts: ColumnOrName, start, end) -> Column:
    """``start <= ts < end``: half-open, so adjacent intervals never share a row.

    Literal bounds are compared with the raw column, so the filter reaches the scan.
    """
    s = start if isinstance(start, Column) else ntz(start)
    e = end if isinstance(end, Column) else ntz(end)
    return (_col(ts) >= s) & (_col(ts) < e)


def slice_interval(df, ts_col: str, start, end):
    """Rows of ``df`` whose ``ts_col`` lies in ``[start, end)``."""
    return df.where(in_interval(ts_col, start, end))
