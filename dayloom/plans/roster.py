"""Jobs that load the roster table from its daily batches (``roster``,
``roster_batches``): parsing, validation, serial ids, upserts, routing and export."""

from __future__ import annotations

import re
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayloom.functions.dates import ds
from dayloom.functions.values import char_length_trailing_trimmed, replace_text as _replace
from dayloom.functions.values import add_to_column, to_int
from dayloom.operators import routing
from dayloom.operators import tables as TB
from dayloom.operators.runs import latest_by
from dayloom.sources import commits, files, storage
from dayloom.sources.catalog import ROSTER, ROSTER_BATCHES, scan_table, table_path
from dayloom.sources.workspace import new_work_dir

ROSTER_SPEC = TB.TableSpec(
    schema=ROSTER, primary_key=("id",), max_lengths={"name": 30, "location": 100},
)

BATCH_TABLE = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("batch_dt", T.DateType()),
    T.StructField("src_key", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("age", T.IntegerType()),
])
BATCH_SPEC = TB.TableSpec(schema=BATCH_TABLE, primary_key=("line_id",),
                          max_lengths={"name": 30, "location": 100})

BANDS = (routing.BELOW, routing.MIDDLE, routing.ABOVE, routing.INVALID)


def _batches(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "roster_batches")


def _roster(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "roster")


def _max_id(df: DataFrame) -> int:
    return df.agg(F.max("id")).first()[0] or 0


def parse_ages(spark: SparkSession, root: str) -> DataFrame:
    """Raw age text and its strict integer value (NULL for bad text)."""
    return _batches(spark, root).select(
        "line_id", F.col("age").alias("age_text"), to_int("age").alias("age")
    )


def route_by_range(spark: SparkSession, root: str) -> DataFrame:
    """Branch of each stored roster row by age band (18 and 60 in the middle)."""
    return _roster(spark, root).select(
        "id", "age", routing.route_by_range(F.col("age")).alias("band")
    )


_INT_TEXT = re.compile(r"^[ \t\n\r\f\v]*([+-]?[0-9]+)[ \t\n\r\f\v]*$")


def age_rule(ages: pd.Series) -> pd.Series:
    """The branch rule as a user would write it in Python, over raw age text.

    Below 18, above 60, otherwise the middle band; text that is not a plain 32-bit
    integer gives ``invalid`` instead of an error.
    """
    def one(text: Any) -> str:
        if text is None or (isinstance(text, float) and pd.isna(text)):
            return routing.INVALID
        m = _INT_TEXT.match(text)
        if not m:
            return routing.INVALID
        n = int(m.group(1))
        if not -(2**31) <= n < 2**31:
            return routing.INVALID
        if n < 18:
            return routing.BELOW
        if n > 60:
            return routing.ABOVE
        return routing.MIDDLE

    return ages.map(one)


def route_with(spark: SparkSession, root: str) -> DataFrame:
    """Branch name returned by a user-supplied routing function for each line."""
    return routing.route_with(_batches(spark, root), age_rule, ["age"]) \
        .select("line_id", "branch")


def add_delta(batch: pd.DataFrame, delta: int, context: dict) -> pd.DataFrame:
    """User callable: parsed age plus ``delta``, with the run's ``ds``. A sum outside
    the 32-bit range of the output column is NULL."""
    parsed = batch["age"].map(
        lambda t: None if t is None or not isinstance(t, str) or not _INT_TEXT.match(t)
        else int(_INT_TEXT.match(t).group(1))
    )
    parsed = parsed.map(lambda n: n if n is not None and -(2**31) <= n < 2**31 else None)
    sums = [None if n is None else n + delta for n in parsed]
    age = pd.array([s if s is not None and -(2**31) <= s < 2**31 else None for s in sums],
                   dtype="Int64")
    return pd.DataFrame({"line_id": batch["line_id"], "age": age, "ds": context["ds"]})


def apply_callable(spark: SparkSession, root: str) -> DataFrame:
    """A user function run on every line with ``delta = 5`` and the run's context."""
    return routing.apply_callable(
        _batches(spark, root), add_delta, "line_id bigint, age int, ds string",
        args=(5,), context={"ds": ds("batch_dt")}, columns=["line_id", "age"],
    )


def replace_text(spark: SparkSession, root: str, old: str = "age", new: str = "age+5") -> DataFrame:
    """Every literal occurrence of ``old`` in ``location`` replaced by ``new``."""
    return _batches(spark, root).select("line_id", _replace("location", old, new).alias("location"))


def stamp_run(spark: SparkSession, root: str, dag_id: str = "roster_daily_load") -> DataFrame:
    """Each line stamped with its run's logical date and pipeline id."""
    return TB.stamp_run(_batches(spark, root), F.col("batch_dt"), dag_id) \
        .select("line_id", "ds", "dag_id")


def key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Lines that would break the source key: NULL, repeated in batch, or stored."""
    return TB.key_violations(_batches(spark, root), "src_key", "batch_dt", _roster(spark, root),
                             "line_id").select("line_id", "batch_dt", "src_key", "reason")


def length_violations(spark: SparkSession, root: str) -> DataFrame:
    """Values longer than their declared column length (name 30, location 100)."""
    return TB.length_violations(_batches(spark, root), ROSTER_SPEC.max_lengths, ["line_id"])


def assign_serial(spark: SparkSession, root: str) -> DataFrame:
    """Serial ids for incoming lines, continuing the stored roster's ids."""
    start = _max_id(_roster(spark, root))
    return TB.assign_serial(_batches(spark, root).select("line_id"), "line_id", start) \
        .select("line_id", "id")


def _new_table(spark: SparkSession, label: str, spec: TB.TableSpec) -> str:
    location = new_work_dir(spark, label)
    name = "dayloom_" + location.rsplit("/", 1)[-1].replace("-", "_")
    TB.create_table(spark, name, spec, location)
    return name


def append_rows(spark: SparkSession, root: str) -> DataFrame:
    """Each day's batch appended as one all-or-nothing, validated insert."""
    table = _new_table(spark, "batches", BATCH_SPEC)
    rejected = TB.append_rows(
        _batches(spark, root).drop("received_at"), table, BATCH_SPEC, "batch_dt",
        int_text=["age"], cast={"age": to_int("age")},
    )
    rejected.write.parquet(new_work_dir(spark, "rejected-batches"))
    return spark.table(table)


def create_table(spark: SparkSession, root: str) -> DataFrame:
    """Create the roster table if absent, load it, and create it again."""
    location = new_work_dir(spark, "roster-table")
    name = "dayloom_" + location.rsplit("/", 1)[-1].replace("-", "_")
    TB.create_table(spark, name, ROSTER_SPEC, location)
    TB.insert_rows(_roster(spark, root), name)
    TB.create_table(spark, name, ROSTER_SPEC, location)
    return spark.table(name)


def applicable_lines(batches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lines into applicable ones and a quarantine with a ``reason``: a NULL
    source key, or a name or location longer than the roster's column lengths."""
    limits = ROSTER_SPEC.max_lengths
    reason = (
        F.when(F.col("src_key").isNull(), "null_key")
        .when(char_length_trailing_trimmed("name") > limits["name"], "name_too_long")
        .when(char_length_trailing_trimmed("location") > limits["location"], "location_too_long")
    )
    tagged = batches.withColumn("reason", reason)
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def upsert_roster(stored: DataFrame, batches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New roster content after upserting lines by ``src_key``, and the quarantine.

    Per key the applicable line with the greatest ``(received_at, line_id)`` wins.
    Stored rows with a winning key keep their id and take the winner's values; other
    winners get new ids after the largest stored id, in ``line_id`` order.
    """
    good, quarantine = applicable_lines(batches)
    winners = latest_by(good, ["src_key"], ["received_at", "line_id"],
                        ["name", "location", "age", "batch_dt"])
    stored_keys = stored.where(F.col("src_key").isNotNull()).select("src_key").distinct()
    unchanged = stored.join(winners.select("src_key"), "src_key", "left_anti")
    updated = stored.select("id", "src_key").join(winners, "src_key").select(
        "id", "src_key", "name", "location", to_int("age").alias("age"),
        F.col("batch_dt").alias("loaded_dt"),
    )
    fresh = winners.join(stored_keys, "src_key", "left_anti")
    numbered = TB.assign_serial(fresh, "line_id", _max_id(stored)).select(
        "id", "src_key", "name", "location", to_int("age").alias("age"),
        F.col("batch_dt").alias("loaded_dt"),
    )
    cols = ROSTER_SPEC.columns
    return unchanged.select(*cols).unionByName(updated.select(*cols)).unionByName(
        numbered.select(*cols)), quarantine


def upsert_into(spark: SparkSession, dataset: str, batches: DataFrame) -> DataFrame:
    """Upsert ``batches`` into the roster kept in ``dataset`` (see ``sources.commits``).

    The new content and the lines that were refused form one version, which counts once
    both are complete. A rerun replaces the refused lines instead of adding them again.
    """
    after, version = commits.last_commit(spark, dataset), commits.new_version(dataset)
    stored = commits.read_committed(spark, dataset, ROSTER, part="rows")
    content, quarantine = upsert_roster(stored, batches)
    content.write.parquet(f"{version}/rows")
    quarantine.write.parquet(f"{version}/quarantine")
    commits.commit(spark, dataset, version, commits.REPLACE, after)
    return commits.read_committed(spark, dataset, ROSTER, part="rows")


def replace_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Upsert incoming lines into the stored roster by source key; a rerun with the
    same batches changes nothing further."""
    dataset = new_work_dir(spark, "roster")
    version = commits.new_version(dataset)
    _roster(spark, root).write.parquet(f"{version}/rows")
    commits.commit(spark, dataset, version, commits.REPLACE, after=0)
    batches = _batches(spark, root)
    upsert_into(spark, dataset, batches)
    return upsert_into(spark, dataset, batches).select(*ROSTER_SPEC.columns)


def age_band_branching(spark: SparkSession, root: str) -> DataFrame:
    """Route lines to their age-band branch, write each branch apart, then merge."""
    out = new_work_dir(spark, "branches")
    lines = _batches(spark, root).select(
        "line_id", to_int("age").alias("age")
    ).withColumn("band", routing.route_by_range(F.col("age")))
    lines.write.partitionBy("band").parquet(out)
    present = [n.split("=", 1)[1] for n in storage.list_names(spark, out) if n.startswith("band=")]
    if not present:
        raise RuntimeError("no branch produced rows; the final step does not run")
    parts = [
        spark.read.parquet(f"{out}/band={b}").withColumn("band", F.lit(b))
        for b in BANDS if b in present
    ]
    return routing.merge_branches(parts).select("line_id", "age", "band")


def export_csv(spark: SparkSession, root: str) -> DataFrame:
    """Incoming lines exported as CSV with a header and read back unchanged."""
    path = new_work_dir(spark, "batches-csv")
    files.export_csv(_batches(spark, root), path)
    return files.read_csv(spark, path, ROSTER_BATCHES)


def publish_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Incoming lines published to an object-store location (twice, replacing)."""
    dest = new_work_dir(spark, "published") + "/roster_batches"
    src = table_path(root, "roster_batches")
    files.publish_dataset(spark, src, dest)
    files.publish_dataset(spark, src, dest)
    return commits.read_committed(spark, dest)


def load_and_publish(spark: SparkSession, batches: DataFrame, table: str, work: str,
                     publish_uri: str) -> DataFrame:
    """Validate lines, load them with serial ids, export CSV, add five to age,
    publish the changed copy, confirm it landed, and label each row's age band."""
    accepted, quarantine = applicable_lines(batches)
    quarantine.write.parquet(f"{work}/quarantine")
    start = _max_id(spark.table(table))
    loaded = TB.assign_serial(accepted, "line_id", start).select(
        "id", "src_key", "name", "location", to_int("age").alias("age"),
        F.col("batch_dt").alias("loaded_dt"),
    )
    staged = f"{work}/loaded"
    loaded.write.parquet(staged)
    loaded = spark.read.parquet(staged)
    TB.insert_rows(loaded, table)
    files.export_csv(loaded, f"{work}/export")
    exported = files.read_csv(spark, f"{work}/export", ROSTER)
    files.export_csv(exported.withColumn("age", add_to_column("age", 5)), f"{work}/changed")
    copy = files.publish_dataset(
        spark, f"{work}/changed", publish_uri, fmt="csv", schema=ROSTER,
        read_options=files.CSV_READ_OPTIONS, write_options=files.CSV_OPTIONS)
    if not any(n.startswith("part-") for n in storage.list_names(spark, copy)):
        raise RuntimeError(f"published copy not found at {copy}")
    published = files.read_csv(spark, copy, ROSTER)
    return published.select(
        "id", "src_key", "name", "location", "age",
        routing.route_by_range(F.col("age")).alias("band"),
    )


def roster_load_publish(spark: SparkSession, root: str) -> DataFrame:
    """The daily roster load: validate, number, load, export, change, publish, check."""
    work = new_work_dir(spark, "roster-load")
    location = f"{work}/table"
    name = "dayloom_" + work.rsplit("/", 1)[-1].replace("-", "_")
    TB.create_table(spark, name, ROSTER_SPEC, location)
    if spark.table(name).isEmpty():
        TB.insert_rows(_roster(spark, root), name)
    return load_and_publish(spark, _batches(spark, root), name, work, f"{work}/published/roster")


# Reference SQL (DuckDB, tables as views under their names).
def _age_sql(c: str) -> str:
    return (f"(CASE WHEN regexp_matches({c}, '^\\s*[+-]?[0-9]+\\s*$') THEN "
            f"TRY_CAST(trim(regexp_extract({c}, '^\\s*([+-]?[0-9]+)\\s*$', 1)) AS INTEGER) END)")


_AGE_SQL = _age_sql("age")


def _band_sql(a: str) -> str:
    return (f"(CASE WHEN {a} IS NULL THEN 'invalid' WHEN {a} < 18 THEN 'task_for_below_18' "
            f"WHEN {a} > 60 THEN 'task_for_above_60' ELSE 'task_for_between_18_and_60' END)")


PARSE_AGES_SQL = f"SELECT line_id, age AS age_text, {_AGE_SQL} AS age FROM roster_batches"

ROUTE_BY_RANGE_SQL = f"SELECT id, age, {_band_sql('age')} AS band FROM roster"

ROUTE_WITH_SQL = f"SELECT line_id, {_band_sql(_AGE_SQL)} AS branch FROM roster_batches"

AGE_BAND_BRANCHING_SQL = (
    f"SELECT line_id, {_AGE_SQL} AS age, {_band_sql(_AGE_SQL)} AS band FROM roster_batches"
)

APPLY_CALLABLE_SQL = (
    f"SELECT line_id, {_AGE_SQL} + 5 AS age, strftime(batch_dt, '%Y-%m-%d') AS ds FROM roster_batches"
)

REPLACE_TEXT_SQL = "SELECT line_id, replace(location, 'age', 'age+5') AS location FROM roster_batches"

STAMP_RUN_SQL = """
    SELECT line_id, strftime(batch_dt, '%Y-%m-%d') AS ds, 'roster_daily_load' AS dag_id
    FROM roster_batches
"""

KEY_VIOLATIONS_SQL = """
    SELECT line_id, batch_dt, src_key, 'null_key' AS reason FROM roster_batches WHERE src_key IS NULL
    UNION ALL
    SELECT line_id, batch_dt, src_key, 'repeated_in_batch' FROM roster_batches b
    WHERE src_key IS NOT NULL AND (SELECT count(*) FROM roster_batches c
                                   WHERE c.batch_dt = b.batch_dt AND c.src_key = b.src_key) > 1
    UNION ALL
    SELECT line_id, batch_dt, src_key, 'already_stored' FROM roster_batches
    WHERE src_key IN (SELECT src_key FROM roster WHERE src_key IS NOT NULL)
"""

LENGTH_VIOLATIONS_SQL = """
    SELECT line_id, 'name' AS column_name, CAST(length(rtrim(name)) AS INTEGER) AS length,
           30 AS max_length FROM roster_batches WHERE length(rtrim(name)) > 30
    UNION ALL
    SELECT line_id, 'location', CAST(length(rtrim(location)) AS INTEGER), 100
    FROM roster_batches WHERE length(rtrim(location)) > 100
"""

ASSIGN_SERIAL_SQL = """
    SELECT line_id, (SELECT coalesce(max(id), 0) FROM roster)
                    + row_number() OVER (ORDER BY line_id) AS id
    FROM roster_batches
"""

EXPORT_CSV_SQL = "SELECT * FROM roster_batches"
PUBLISH_DATASET_SQL = "SELECT * FROM roster_batches"
CREATE_TABLE_SQL = "SELECT * FROM roster"

APPEND_ROWS_SQL = f"""
    WITH v AS (
        SELECT *, (length(rtrim(name)) > 30 OR length(rtrim(location)) > 100
                   OR (age IS NOT NULL AND NOT regexp_matches(age, '^\\s*[+-]?[0-9]+\\s*$'))) AS bad
        FROM roster_batches),
    rejected AS (SELECT batch_dt FROM v GROUP BY batch_dt HAVING bool_or(coalesce(bad, FALSE)))
    SELECT line_id, batch_dt, src_key, name, location, {_AGE_SQL} AS age FROM roster_batches
    WHERE batch_dt NOT IN (SELECT batch_dt FROM rejected)
"""

REPLACE_BY_KEY_SQL = f"""
    WITH ok AS (
        SELECT * FROM roster_batches
        WHERE src_key IS NOT NULL AND coalesce(length(rtrim(name)) <= 30, TRUE)
          AND coalesce(length(rtrim(location)) <= 100, TRUE)),
    w AS (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY src_key ORDER BY received_at DESC, line_id DESC) AS rn
        FROM ok) WHERE rn = 1),
    mx AS (SELECT coalesce(max(id), 0) AS m FROM roster)
    SELECT r.id, r.src_key, r.name, r.location, r.age, r.loaded_dt FROM roster r
    WHERE r.src_key IS NULL OR r.src_key NOT IN (SELECT src_key FROM w)
    UNION ALL
    SELECT r.id, r.src_key, w.name, w.location, {_age_sql('w.age')},
           w.batch_dt
    FROM roster r JOIN w ON r.src_key = w.src_key
    UNION ALL
    SELECT (SELECT m FROM mx) + row_number() OVER (ORDER BY line_id), src_key, name, location,
           {_AGE_SQL}, batch_dt
    FROM w WHERE src_key NOT IN (SELECT src_key FROM roster WHERE src_key IS NOT NULL)
"""

ROSTER_LOAD_PUBLISH_SQL = f"""
    WITH ok AS (
        SELECT * FROM roster_batches
        WHERE src_key IS NOT NULL AND coalesce(length(rtrim(name)) <= 30, TRUE)
          AND coalesce(length(rtrim(location)) <= 100, TRUE)),
    n AS (SELECT (SELECT coalesce(max(id), 0) FROM roster) + row_number() OVER (ORDER BY line_id) AS id,
                 src_key, name, location, {_AGE_SQL} + 5 AS age FROM ok)
    SELECT id, src_key, name, location, age, {_band_sql('age')} AS band FROM n
"""
