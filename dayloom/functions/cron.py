"""Cron schedules as Spark expressions.

A five-field cron expression (minute, hour, day of month, month, day of week) or
a preset is turned into arrays of allowed values with Spark's array functions, so
expanding schedules into logical timestamps is a per-row ``explode`` with no
Python and no driver loop. Supported terms: ``*``, numbers, ranges ``a-b``, steps
``*/n`` and ``a-b/n`` and ``a/n``, lists of these, month and weekday names
(``JAN``-``DEC``, ``SUN``-``SAT``), and weekday 7 as Sunday. As in cron, when both
day of month and day of week are restricted a day matches either of them.
Fixed-step schedules such as ``1 day`` or ``6 hours`` run from the start date at
midnight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Presets and the cron expression each stands for.
PRESETS = {
    "@yearly": "0 0 1 1 *",
    "@annually": "0 0 1 1 *",
    "@monthly": "0 0 1 * *",
    "@weekly": "0 0 * * 0",
    "@daily": "0 0 * * *",
    "@midnight": "0 0 * * *",
    "@hourly": "0 * * * *",
}

# Month and weekday names accepted in cron fields, with their numbers.
MONTH_NAMES = ("JAN", "FEB", "MAR", "APR", "MAY", "JUN",
               "JUL", "AUG", "SEP", "OCT", "NOV", "DEC")
WEEKDAY_NAMES = ("SUN", "MON", "TUE", "WED", "THU", "FRI", "SAT")

_TERM = r"^(\*|\d+|\d+-\d+)(/\d+)?$"


def _names_to_numbers(field: Column, names: tuple[str, ...], first: int) -> Column:
    out = F.upper(field)
    for i, name in enumerate(names):
        out = F.replace(out, F.lit(name), F.lit(str(first + i)))
    return out


def field_values(field: Column, lo: int, hi: int) -> Column:
    """Sorted distinct values allowed by one cron field within ``[lo, hi]``; NULL
    when any term of the field is malformed or out of range."""
    terms = F.split(field, ",")

    def expand(term: Column) -> Column:
        base = F.get(F.split(term, "/"), 0)
        step_text = F.get(F.split(term, "/"), 1)
        step = F.coalesce(step_text.try_cast("int"), F.lit(1))
        is_star = base == "*"
        has_range = base.contains("-")
        start = F.when(is_star, F.lit(lo)).otherwise(F.get(F.split(base, "-"), 0).try_cast("int"))
        end = (
            F.when(is_star, F.lit(hi))
            .when(has_range, F.get(F.split(base, "-"), 1).try_cast("int"))
            .when(step_text.isNotNull(), F.lit(hi))
            .otherwise(start)
        )
        ok = term.rlike(_TERM) & (step > 0) & (start >= lo) & (end <= hi) & (start <= end)
        return F.when(ok, F.sequence(start, end, step))

    parts = F.transform(terms, expand)
    valid = F.forall(parts, lambda p: p.isNotNull())
    return F.when(valid, F.array_sort(F.array_distinct(F.flatten(parts))))


def with_parsed_cron(df: DataFrame, schedule: str, out: str = "cron") -> DataFrame:
    """Add ``out``: ``struct<minutes, hours, doms, months, dows, dom_any, dow_any>``
    of the cron expression or preset in column ``schedule``; NULL when it is not a
    valid five-field expression.

    The parse runs in stages of plain columns, so each piece of text is split once
    per row rather than once per use.
    """
    presets = F.create_map(*[F.lit(x) for kv in PRESETS.items() for x in kv])
    staged = df.withColumn("_cron_t", F.trim(F.col(schedule)))
    text = F.coalesce(F.element_at(presets, F.lower(F.col("_cron_t"))), F.col("_cron_t"))
    staged = staged.withColumn("_cron_f", F.split(F.regexp_replace(text, r"\s+", " "), " "))
    staged = staged.withColumns({
        "_cron_n": F.size("_cron_f"),
        "_cron_mi": F.get(F.col("_cron_f"), 0),
        "_cron_h": F.get(F.col("_cron_f"), 1),
        "_cron_dom": F.get(F.col("_cron_f"), 2),
        "_cron_mo": _names_to_numbers(F.get(F.col("_cron_f"), 3), MONTH_NAMES, 1),
        "_cron_dow": _names_to_numbers(F.get(F.col("_cron_f"), 4), WEEKDAY_NAMES, 0),
    })
    staged = staged.withColumns({
        "_cron_minutes": field_values(F.col("_cron_mi"), 0, 59),
        "_cron_hours": field_values(F.col("_cron_h"), 0, 23),
        "_cron_doms": field_values(F.col("_cron_dom"), 1, 31),
        "_cron_months": field_values(F.col("_cron_mo"), 1, 12),
        "_cron_dows7": field_values(F.col("_cron_dow"), 0, 7),
    })
    dows = F.array_distinct(F.transform("_cron_dows7", lambda d: d % 7))
    parts = ["_cron_minutes", "_cron_hours", "_cron_doms", "_cron_months", "_cron_dows7"]
    valid = (F.col("_cron_n") == 5)
    for c in parts:
        valid = valid & F.col(c).isNotNull()
    parsed = F.struct(
        F.col("_cron_minutes").alias("minutes"), F.col("_cron_hours").alias("hours"),
        F.col("_cron_doms").alias("doms"), F.col("_cron_months").alias("months"),
        dows.alias("dows"), F.col("_cron_dom").startswith("*").alias("dom_any"),
        F.col("_cron_dow").startswith("*").alias("dow_any"),
    )
    helper = ["_cron_t", "_cron_f", "_cron_n", "_cron_mi", "_cron_h", "_cron_dom", "_cron_mo", "_cron_dow", *parts]
    return staged.withColumn(out, F.when(valid, parsed)).drop(*helper)


def day_matches(cron: Column, day: Column) -> Column:
    """Whether a date is a run day of a parsed cron schedule."""
    in_month = F.array_contains(cron["months"], F.month(day))
    by_dom = F.array_contains(cron["doms"], F.dayofmonth(day))
    by_dow = F.array_contains(cron["dows"], F.dayofweek(day) - 1)
    either = F.when(cron["dom_any"] & cron["dow_any"], F.lit(True)) \
        .when(cron["dom_any"], by_dow).when(cron["dow_any"], by_dom) \
        .otherwise(by_dom | by_dow)
    return in_month & either


def fixed_step_seconds(schedule: Column) -> Column:
    """Seconds of a fixed-step schedule such as ``1 day`` or ``6 hours``; else NULL."""
    m = r"^\s*(\d+)\s*(day|days|hour|hours|minute|minutes)\s*$"
    n = F.regexp_extract(F.lower(schedule), m, 1)
    unit = F.regexp_extract(F.lower(schedule), m, 2)
    per = (
        F.when(unit.startswith("day"), 86_400)
        .when(unit.startswith("hour"), 3_600)
        .when(unit.startswith("minute"), 60)
    )
    return F.when(n != "", n.try_cast("long") * per)
