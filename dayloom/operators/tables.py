"""Loading and maintaining stored tables: create, validate, append, number, stamp,
delete, upsert and backfill.

Tables are Parquet tables in the session catalog with an explicit location,
optionally partitioned by a logical date. Every change is computed in full and
written to a staging folder before the table is touched, so a failing transform
or a rejected batch leaves the table as it was. Partitioned tables are rewritten
only in the partitions a change affects (dynamic partition overwrite), and
partitions that a change empties are cleared explicitly.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayloom.functions.dates import ds
from dayloom.functions.values import char_length_trailing_trimmed, is_bad_int
from dayloom.sources import storage
from dayloom.sources.workspace import new_work_dir

#: Rejected batches are broadcast up to this number, of one date or short key each.
MAX_BROADCAST_BATCHES = 100_000


@dataclass(frozen=True)
class TableSpec:
    """Declared shape of a stored table.

    ``max_lengths`` holds VARCHAR limits in code points (trailing spaces not
    counted), ``primary_key`` the columns that ``insert_records`` keeps unique, and
    ``partition_by`` the date column the table is partitioned by, if any.
    """

    schema: T.StructType
    primary_key: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    partition_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def ddl(self) -> str:
        parts = []
        for f in self.schema.fields:
            parts.append(f"`{f.name}` {f.dataType.simpleString().upper()}")
        return ", ".join(parts)


def create_table(spark: SparkSession, name: str, spec: TableSpec, location: str) -> None:
    """``CREATE TABLE IF NOT EXISTS``: a second call changes nothing."""
    part = f" PARTITIONED BY (`{spec.partition_by}`)" if spec.partition_by else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({spec.ddl()}) USING parquet{part} "
        f"LOCATION '{location}'"
    )


def length_violations(df: DataFrame, max_lengths: Mapping[str, int],
                      id_cols: Sequence[str]) -> DataFrame:
    """One row per row and column over its limit: ``id_cols, column_name, length,
    max_length``. NULL never violates."""
    stacked = df.select(
        *id_cols,
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"),
                     char_length_trailing_trimmed(c).cast("int").alias("length"),
                     F.lit(n).alias("max_length"))
            for c, n in max_lengths.items()
        ])).alias("_v"),
    )
    return stacked.select(*id_cols, "_v.*").where(F.col("length") > F.col("max_length"))


def key_violations(df: DataFrame, key: str, batch: str, existing: DataFrame | None,
                   id_col: str) -> DataFrame:
    """Rows that would break a key: ``null_key``, ``repeated_in_batch`` (every row
    sharing a non-null key inside one batch) and ``already_stored``.

    Repeats are found with an aggregate per (batch, key) joined back, so a hot key
    is partially counted map-side and adaptive execution can split its join.
    """
    base = df.select(id_col, batch, key)
    nulls = base.where(F.col(key).isNull()).withColumn("reason", F.lit("null_key"))
    repeated_keys = base.where(F.col(key).isNotNull()).groupBy(batch, key).count() \
        .where(F.col("count") > 1).select(batch, key)
    repeated = base.join(repeated_keys, [batch, key], "left_semi") \
        .withColumn("reason", F.lit("repeated_in_batch"))
    parts = [nulls, repeated]
    if existing is not None:
        stored = existing.select(key).where(F.col(key).isNotNull()).distinct()
        parts.append(base.join(stored, key, "left_semi").withColumn("reason", F.lit("already_stored")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_violations(df: DataFrame, spec: TableSpec, int_text: Sequence[str] = ()) -> Column:
    """Array of violation names for a row against ``spec`` (empty when it fits)."""
    checks = [
        F.when(char_length_trailing_trimmed(c) > n, F.lit(f"{c}_too_long"))
        for c, n in spec.max_lengths.items()
    ] + [F.when(is_bad_int(c), F.lit(f"{c}_not_integer")) for c in int_text]
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def split_batches(df: DataFrame, spec: TableSpec, batch: str,
                  int_text: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Split rows into accepted batches and a report of rejected ones.

    A batch with any violating row is rejected whole; rows without a batch are left out.
    Returns ``(accepted_rows, rejected_report)``; the report has one row per violating
    row with its violations. The rejected batches are looked up first. Up to
    ``MAX_BROADCAST_BATCHES`` of them are broadcast, so the rows are not shuffled.
    """
    batched = df.where(F.col(batch).isNotNull())
    report = batched.withColumn("violations", row_violations(df, spec, int_text)) \
        .where(F.size("violations") > 0)
    rejected = report.select(batch).distinct()
    few = rejected.limit(MAX_BROADCAST_BATCHES + 1).collect()
    if len(few) <= MAX_BROADCAST_BATCHES:
        rejected = F.broadcast(df.sparkSession.createDataFrame(few, rejected.schema))
    return batched.join(rejected, batch, "left_anti"), report


@contextmanager
def _dynamic_partition_overwrite(spark: SparkSession):
    """Scope ``partitionOverwriteMode=dynamic`` to one insert; catalog inserts read
    the session setting, not the writer option."""
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def insert_rows(df: DataFrame, table: str, overwrite: bool = False) -> None:
    """Insert into a catalog table, matching columns by name rather than position.

    With ``overwrite`` only the partitions present in ``df`` are replaced.
    """
    spark = df.sparkSession
    cols = spark.table(table).columns
    parts = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
    rows = df.select(*cols)
    if parts:
        # Each task writes a contiguous run of partitions: few files per day, and a
        # large day spreads over several tasks.
        n = int(spark.conf.get("spark.sql.shuffle.partitions"))
        rows = rows.repartitionByRange(n, *parts, F.xxhash64(*cols))
    writer = rows.write
    if not overwrite:
        writer.insertInto(table)
        return
    with _dynamic_partition_overwrite(spark):
        writer.insertInto(table, overwrite=True)


def append_rows(df: DataFrame, table: str, spec: TableSpec, batch: str,
                int_text: Sequence[str] = (),
                cast: Mapping[str, Column] | None = None) -> DataFrame:
    """Validate whole batches, then append all accepted rows in one insert.

    ``cast`` maps table columns to expressions over ``df`` (for example a strict
    integer parse of an age text). Returns the report of rejected batches; nothing
    of a rejected batch is written.
    """
    accepted, report = split_batches(df, spec, batch, int_text)
    if cast:
        accepted = accepted.withColumns(dict(cast))
    insert_rows(accepted, table)
    return report


def insert_records(df: DataFrame, table: str, spec: TableSpec,
                   order: Sequence[str]) -> DataFrame:
    """Insert rows one after another, in ``order``, under the table's primary key.

    A row is rejected if its key holds a NULL, is stored already or belongs to an earlier
    row; stored rows are never replaced. ``order`` must tell rows with one key apart.
    Returns ``df`` with ``stored``. The decisions are written before the table changes,
    and each key's first row is found by an aggregate, so no key gathers in one task.
    """
    spark = df.sparkSession
    key = list(spec.primary_key)
    first = df.dropna(subset=key).groupBy(*key).agg(F.min(F.struct(*order)).alias("_first"))
    free = first.join(spark.table(table).select(*key).distinct(), key, "left_anti")
    path = new_work_dir(spark, "insert")
    df.join(free, key, "left").select(
        *df.columns, F.struct(*order).eqNullSafe(F.col("_first")).alias("stored")
    ).write.parquet(path)
    judged = spark.read.parquet(path)
    insert_rows(judged.where("stored"), table)
    return judged


def assign_serial(df: DataFrame, order_by: str, start: int, id_col: str = "id",
                  partitions: int | None = None) -> DataFrame:
    """Number rows ``start + 1, start + 2, ...`` in ``order_by`` order, distributed.

    ``order_by`` must be unique. Rows are range-partitioned on it and sorted within
    each range; the ranges are fixed once by a checkpoint in the session's shared
    checkpoint folder. Each range counts its rows; the running totals of the counts
    (one number per range, a size bounded by the partition count) are broadcast as
    offsets. The ids do not depend on how ``df`` was partitioned.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, order_by).sortWithinPartitions(order_by)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id()
                    - F.col("_pid").cast("long") * F.lit(1 << 33))
        .checkpoint()
    )
    counts = sorted((r["_pid"], r["count"]) for r in ranged.groupBy("_pid").count().collect())
    offsets, total = [], 0
    for pid, cnt in counts:
        offsets.append((pid, total))
        total += cnt
    off = spark.createDataFrame(offsets or [(0, 0)], "_pid int, _off long")
    return ranged.join(F.broadcast(off), "_pid").withColumn(
        id_col, F.lit(start) + F.col("_off") + F.col("_pos") + F.lit(1)
    ).drop("_pid", "_pos", "_off")


def stamp_run(df: DataFrame, logical_date: Column, dag_id: str) -> DataFrame:
    """Add the run's ``ds`` (from its logical date) and ``dag_id`` to every row."""
    return df.withColumns({"ds": ds(logical_date), "dag_id": F.lit(dag_id)})


def _clear_partitions(spark: SparkSession, table: str, part_col: str,
                      days: Sequence[_dt.date]) -> None:
    if not days:
        return
    schema = spark.table(table).drop(part_col).schema
    empty = spark.createDataFrame([], schema)
    view = f"_dayloom_empty_{abs(hash(table))}"
    empty.createOrReplaceTempView(view)
    for d in days:
        spark.sql(
            f"INSERT OVERWRITE TABLE {table} PARTITION (`{part_col}` = DATE'{d.isoformat()}') "
            f"SELECT * FROM {view}"
        )
    spark.catalog.dropTempView(view)


def overwrite_days(spark: SparkSession, rows: DataFrame, table: str, part_col: str,
                   days: Sequence[_dt.date]) -> None:
    """Make ``rows`` the whole content of the partitions ``days``.

    ``rows`` is staged first; then the partitions it holds are replaced (dynamic
    overwrite) and the listed days it does not hold are cleared. The staged copy is
    removed after success; after a failure it stays.
    """
    path = new_work_dir(spark, "stage")
    rows.write.parquet(path)
    staged = spark.read.parquet(path)
    present = {r[0] for r in staged.select(part_col).distinct().collect()}
    insert_rows(staged, table, overwrite=True)
    _clear_partitions(spark, table, part_col, [d for d in days if d not in present])
    spark.catalog.refreshTable(table)
    storage.delete_own(spark, path)


def delete_where(spark: SparkSession, table: str, cond: Column, part_col: str) -> list[_dt.date]:
    """``DELETE FROM table WHERE cond``, rewriting only the partitions that hold
    matching rows. Rows where ``cond`` is NULL are kept. Returns the rewritten days."""
    t = spark.table(table)
    hit = F.coalesce(cond, F.lit(False))
    days = sorted(r[0] for r in t.where(hit).select(part_col).distinct().collect())
    if not days:
        return []
    keep = t.where(F.col(part_col).isin(days) & ~hit)
    overwrite_days(spark, keep, table, part_col, days)
    return days


def replace_by_key(spark: SparkSession, rows: DataFrame, table: str, keys: Sequence[str],
                   part_col: str) -> list[_dt.date]:
    """Upsert: each key's stored row is removed, then the new row inserted.

    Only the days present in ``rows`` are rewritten. If ``keys`` lack the partition
    column, a key may be stored under another day; those days are found by a scan of the
    stored keys alone, and rewritten as well. Returns the rewritten days. Rerunning with
    the same rows changes nothing further.
    """
    new = rows.select(*spark.table(table).columns).dropDuplicates(list(keys))
    touched = new.select(part_col)
    if part_col not in keys:
        stored = spark.table(table).select(part_col, *keys)
        touched = touched.union(stored.join(new.select(*keys), list(keys), "left_semi").select(part_col))
    days = sorted(r[0] for r in touched.distinct().collect())
    if not days:
        return []
    old = spark.table(table).where(F.col(part_col).isin(days))
    merged = old.join(new.select(*keys), list(keys), "left_anti").unionByName(new)
    overwrite_days(spark, merged, table, part_col, days)
    return days


def backfill(spark: SparkSession, source: DataFrame, table: str, start: _dt.date,
             end: _dt.date, transform: Callable[[DataFrame], DataFrame], date_col: str,
             part_col: str) -> list[_dt.date]:
    """Recompute ``[start, end]`` from ``source`` and replace exactly those days.

    ``source`` is filtered on ``date_col`` before ``transform`` (the filter reaches
    the scan); days of the range that the recomputation leaves without rows end
    empty; days outside the range are never written.
    """
    rows = transform(source.where(F.col(date_col).between(F.lit(start), F.lit(end))))
    rows = rows.where(F.col(part_col).between(F.lit(start), F.lit(end)))
    days = [start + _dt.timedelta(days=i) for i in range((end - start).days + 1)]
    overwrite_days(spark, rows, table, part_col, days)
    return days


def write_day_partitions(df: DataFrame, path: str, part_col: str) -> None:
    """Write ``df`` to a folder partitioned by ``part_col``, replacing only the days
    it holds. Rows are range-partitioned on the day so a large day is split over
    several tasks and files instead of one."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df.repartitionByRange(n, part_col, F.xxhash64(*df.columns)) \
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy(part_col).parquet(path)
