"""Exact medians of each key's values per day and over the days before.

Values are first counted in narrow value ranges, and the counts of the days of a window
tell in which range its middle values lie. Only the values of those ranges are then joined
with the windows that need them, so a value is not copied into each window that covers it,
and the values of a busy key are spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Value ranges per factor of e; each is about 1.6 % wide.
RANGES = 64


def value_range(value: Column) -> Column:
    """The number of the narrow range that holds ``value``; it never falls as values rise."""
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * RANGES)


def moving_medians(samples: DataFrame, keys: Sequence[str], day: str, value: str,
                   days: int) -> DataFrame:
    """Per key and day with samples: ``samples``, ``median`` and ``baseline``.

    ``baseline`` is the median of all samples from ``days`` days before to the day before,
    NULL if there are none. For an even number of samples a median is the mean of the two
    middle ones. Samples have to be finite.
    """
    by_day = [*keys, day]
    counts = samples.groupBy(*by_day, F.col(value).alias("_value")).agg(
        F.count("*").alias("_n")).withColumn("_range", value_range(F.col("_value")))
    ranges = counts.groupBy(*by_day, "_range").agg(F.sum("_n").alias("_n"))
    daily = ranges.groupBy(*by_day).agg(F.collect_list(F.struct("_range", "_n")).alias("_own"))
    number = F.unix_date(F.col(day))
    before = Window.partitionBy(*keys).orderBy("_day").rangeBetween(-days, -1)
    daily = daily.withColumn("_day", number).withColumn(
        "_before", F.flatten(F.collect_list("_own").over(before)))

    def size(counted: Column) -> Column:
        return F.aggregate(counted, F.lit(0).cast("long"), lambda total, r: total + r["_n"])

    def window(name: str, counted: str, first: Column, last: Column) -> Column:
        return F.struct(F.lit(name).alias("_window"), F.sort_array(counted).alias("_counted"),
                        first.alias("_first"), last.alias("_last"))

    windows = daily.select(*by_day, size(F.col("_own")).alias("samples"), F.explode(F.array(
        window("median", "_own", F.col("_day"), F.col("_day")),
        window("baseline", "_before", F.col("_day") - days, F.col("_day") - 1))).alias("_w"),
    ).select(*by_day, "samples", "_w.*").withColumn("_size", size(F.col("_counted")))
    middle = F.array_distinct(F.array(F.expr("(_size + 1) div 2"), F.expr("(_size + 2) div 2")))

    def place_of(rank: Column) -> Column:
        """The range that holds the value of this rank, and the value's rank inside of it."""
        def reach(found: Column, r: Column) -> Column:
            # Several days can count values of one range; "lower" are those of lower ranges.
            lower = F.when(r["_range"] == found["at"], found["lower"]).otherwise(found["seen"])
            return F.when(found["seen"] < rank, F.struct(
                (found["seen"] + r["_n"]).alias("seen"), lower.alias("lower"),
                r["_range"].alias("at"))).otherwise(found)

        none = F.lit(0).cast("long")
        start = F.struct(none.alias("seen"), none.alias("lower"), none.alias("at"))
        return F.aggregate("_counted", start, reach, lambda found: F.struct(
            rank.alias("_rank"), (rank - found["lower"]).alias("_rest"), found["at"].alias("_range")))

    # One pass over the counts for each rank, inside the generator: as a plain column, the
    # search would be repeated wherever the optimizer puts a condition on its result.
    span = F.sequence(F.floor(F.col("_first") / days), F.floor(F.col("_last") / days))
    wanted = windows.where("_size > 0").select(
        *by_day, "samples", "_window", "_first", "_last", F.inline(F.transform(middle, place_of)),
    ).withColumn("_span", F.explode(span))

    values = counts.select(*keys, "_range", "_value", "_n", number.alias("_of"),
                           F.floor(number / days).alias("_span"))
    place = [*by_day, "samples", "_window", "_rank", "_rest"]
    found = wanted.join(values, [*keys, "_range", "_span"]).where(
        F.col("_of").between(F.col("_first"), F.col("_last"))).groupBy(*place, "_value").agg(
        F.sum("_n").alias("_n"))
    upto = F.sum("_n").over(Window.partitionBy(*place).orderBy("_value"))
    found = found.withColumn("_upto", upto).where("_upto >= _rest and _upto - _n < _rest")
    return found.groupBy(*by_day, "samples").agg(*(
        F.avg(F.when(F.col("_window") == name, F.col("_value"))).alias(name)
        for name in ("median", "baseline")))
