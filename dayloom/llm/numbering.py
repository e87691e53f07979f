"""Gapless numbers within groups, without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_within(df: DataFrame, group: list[str], column: str) -> DataFrame:
    """Add ``column``: numbers from 0 without gaps within each ``group``.

    Rows are spread over hash buckets of all their columns, numbered per bucket, and
    shifted by the sizes of the buckets before. Equal rows are counted before the
    shuffle and written out again at the end, so neither a large group nor a row that
    repeats very often gathers in one task. The order within a group is that of the
    hashes; equal rows get numbers next to each other. Needs a ``df`` that gives the
    same rows when it is computed twice, and columns that can be grouped by.
    """
    buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = df.columns
    hashed = F.xxhash64(*columns)
    rows = (df.groupBy(*columns).agg(F.count("*").alias("_copies"))
            .withColumns({"_hash": hashed, "_bucket": F.pmod(hashed, F.lit(buckets)).cast("int")}))
    sizes = (df.select(*group, F.pmod(hashed, F.lit(buckets)).cast("int").alias("_bucket"))
             .groupBy(*group, "_bucket").agg(F.count("*").alias("_size")))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    shifts = sizes.select(
        *[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)],
        F.col("_bucket").alias("_b"),
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_shift"))
    within = Window.partitionBy(*group, "_bucket").orderBy("_hash", *columns).rowsBetween(
        Window.unboundedPreceding, -1)
    numbered = rows.withColumn("_before", F.coalesce(F.sum("_copies").over(within), F.lit(0)))
    same = F.col("_bucket") == F.col("_b")
    for i, g in enumerate(group):
        same = same & F.col(g).eqNullSafe(F.col(f"_g{i}"))
    first = F.col("_shift") + F.col("_before")
    return numbered.join(shifts, same).select(
        *columns, F.explode(F.sequence(first, first + F.col("_copies") - 1)).alias(column))
