"""Statistics over the task log: pool concurrency peaks and duration quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dayloom.functions.dates import day_start, one_day
from dayloom.functions.values import normalize_state
from dayloom.operators.runs import latest_by

TRY = ("dag_id", "run_id", "task_id", "try_number")


def try_intervals(log: DataFrame) -> DataFrame:
    """``(pool, start_ts, end_ts)`` per task try, from its largest-``seq`` report
    that has both times; empty or reversed intervals are dropped."""
    timed = log.where(F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull())
    last = latest_by(timed, TRY, ["seq"], ["pool", "start_ts", "end_ts"])
    return last.where(F.col("end_ts") > F.col("start_ts")).select("pool", "start_ts", "end_ts")


def concurrency_peaks(intervals: DataFrame, bucket: str = "1 minute") -> DataFrame:
    """Largest number of half-open intervals of a pool open at one instant, per day.

    Each interval is cut at midnight into one piece per day it touches. A sweep
    over +1/-1 events gives the open count; at equal times ends sort before starts
    since intervals are half-open. The sweep runs as a two-level prefix sum so no
    single task holds a whole pool-day: events are grouped into time buckets, each
    bucket yields its net change and its best running total, and a window over the
    bucket summaries (one row per bucket) adds the offsets.
    """
    days = F.sequence(
        F.to_date("start_ts"),
        F.to_date(F.col("end_ts") - F.expr("INTERVAL '0.000001' SECOND")),
        F.expr("INTERVAL '1' DAY"),
    )
    pieces = intervals.select("pool", "start_ts", "end_ts", F.explode(days).alias("day")) \
        .select(
            "pool", "day",
            F.greatest(F.col("start_ts"), day_start("day")).alias("s"),
            F.least(F.col("end_ts"), day_start("day") + one_day()).alias("e"),
        )
    events = pieces.select(
        "pool", "day",
        F.explode(F.array(
            F.struct(F.col("s").alias("ts"), F.lit(1).alias("delta")),
            F.struct(F.col("e").alias("ts"), F.lit(-1).alias("delta")),
        )).alias("_ev"),
    ).select("pool", "day", "_ev.ts", "_ev.delta") \
        .withColumn("b", F.date_trunc("minute", "ts") if bucket == "1 minute"
                    else F.window("ts", bucket).start.cast("timestamp_ntz"))
    # Net change per instant first, so ends and starts at one instant net out before the
    # running total is read. Events are summed before they are sent, so a task of the sweep
    # gets at most one row per instant of its bucket, however busy the pool is.
    per_ts = events.groupBy("pool", "day", "b", "ts").agg(
        F.sum("delta").alias("net"),
    )
    in_bucket = Window.partitionBy("pool", "day", "b").orderBy("ts").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = per_ts.select(
        "pool", "day", "b", "net",
        # Open count just after the instant, relative to the bucket start. Ends at
        # the instant are applied before its starts, so the net total is correct.
        F.sum("net").over(in_bucket).alias("run"),
    )
    buckets = local.groupBy("pool", "day", "b").agg(
        F.sum("net").alias("bnet"), F.max("run").alias("bmax")
    )
    before = Window.partitionBy("pool", "day").orderBy("b").rowsBetween(
        Window.unboundedPreceding, -1
    )
    with_offset = buckets.select(
        "pool", "day",
        (F.coalesce(F.sum("bnet").over(before), F.lit(0)) + F.col("bmax")).alias("_peak"),
    )
    return with_offset.groupBy("pool", "day").agg(F.max("_peak").cast("bigint").alias("peak"))


def duration_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per ``(dag_id, task_id)``: exact sample count and approximate p50 and p95 of
    ``duration_s`` over distinct reports.

    ``percentile_approx`` keeps a mergeable summary per group, so the estimate's
    rank error is at most n / accuracy and no group is sorted in one task.
    """
    samples = log.where(F.col("duration_s").isNotNull()) \
        .select("dag_id", "task_id", "seq", "duration_s").distinct()
    q = F.percentile_approx("duration_s", [0.5, 0.95], accuracy)
    return samples.groupBy("dag_id", "task_id").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    ).select("dag_id", "task_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def sensor_overruns(log: DataFrame, tasks: DataFrame) -> DataFrame:
    """Tries of sensor tasks (tasks with a ``timeout_s``) that ran longer than it.

    A try's run time is the ``duration_s`` of its largest-``seq`` report that has one.
    The task list is small and fixed per deployment; adaptive execution broadcasts it
    when its measured size allows.
    """
    sensors = tasks.where(F.col("timeout_s").isNotNull()).select("dag_id", "task_id", "timeout_s") \
        .dropDuplicates(["dag_id", "task_id"])
    timed = log.where(F.col("duration_s").isNotNull()).join(sensors, ["dag_id", "task_id"], "left_semi")
    last = latest_by(timed, TRY, ["seq"], ["dt", "duration_s"])
    return last.join(sensors, ["dag_id", "task_id"]).where(
        F.col("duration_s") > F.col("timeout_s")
    ).select(*TRY, "dt", "duration_s", "timeout_s",
             (F.col("duration_s") - F.col("timeout_s")).alias("overrun_s"))


def slot_waits(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per pool and day: how long tries waited queued before they started.

    A try's wait runs from its first ``queued`` report to its earliest ``start_ts``;
    tries never queued or never started are left out. The day is the day the try
    was first queued.
    """
    from dayloom.functions.dates import seconds_between
    from dayloom.functions.values import normalize_state

    per_try = log.groupBy(*TRY).agg(
        F.min(F.when(normalize_state("state") == "queued", F.col("logged_at"))).alias("queued_at"),
        F.min("start_ts").alias("started_at"),
        F.max(F.struct("seq", "pool")).alias("_p"),
    ).where(F.col("queued_at").isNotNull() & F.col("started_at").isNotNull()
            & (F.col("started_at") >= F.col("queued_at")))
    waits = per_try.select(
        F.col("_p.pool").alias("pool"), F.to_date("queued_at").alias("day"),
        seconds_between("queued_at", "started_at").alias("wait_s"),
    )
    return waits.groupBy("pool", "day").agg(
        F.count(F.lit(1)).alias("tries"),
        F.avg("wait_s").alias("avg_wait_s"),
        F.percentile_approx("wait_s", 0.95, accuracy).alias("p95_wait_s"),
        F.max("wait_s").alias("max_wait_s"),
    )


def run_intervals(log: DataFrame) -> DataFrame:
    """``(dag_id, start_ts, end_ts)`` per run: its first start to its last finish."""
    agg = log.groupBy("dag_id", "run_id").agg(
        F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts")
    )
    return agg.where(F.col("end_ts") > F.col("start_ts")).select("dag_id", "start_ts", "end_ts")


def worker_time(log: DataFrame, owners: DataFrame) -> DataFrame:
    """Seconds of worker time per owner, pool and calendar month (UTC).

    Tries count with their interval (see ``try_intervals``), each month with the part inside
    it. ``failed_s`` is the time of tries whose latest report says that they failed or went
    for retry. ``owners`` has ``dag_id`` and ``owner``; pipelines it lacks belong to NULL.
    Sums are taken in whole microseconds, so they add up exactly.
    """
    timed = F.when(F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull(),
                   F.struct("seq", "pool", "start_ts", "end_ts"))
    said = F.when(F.col("state").isNotNull(), F.struct("seq", normalize_state("state").alias("state")))
    tries = log.groupBy(*TRY).agg(F.max(timed).alias("t"), F.max(said)["state"].alias("state"))
    tries = tries.where("t.end_ts > t.start_ts").select(
        "dag_id", "t.pool", "t.start_ts", "t.end_ts",
        F.coalesce(F.col("state").isin("failed", "up_for_retry"), F.lit(False)).alias("failed"))
    month = F.explode(F.sequence(
        F.trunc("start_ts", "month"),
        F.trunc(F.col("end_ts") - F.expr("INTERVAL '0.000001' SECOND"), "month"),
        F.expr("INTERVAL 1 MONTH")))
    micros = lambda at: F.unix_micros(at.cast("timestamp"))
    inside = (micros(F.least("end_ts", day_start(F.add_months("month", 1))))
              - micros(F.greatest("start_ts", day_start("month"))))
    parts = tries.withColumn("month", month).groupBy("dag_id", "pool", "month").agg(
        F.sum(inside).alias("used"), F.sum(F.when(F.col("failed"), inside).otherwise(0)).alias("lost"))
    owners = owners.select("dag_id", "owner").dropDuplicates(["dag_id"])
    return parts.join(owners, "dag_id", "left").groupBy("owner", "pool", "month").agg(
        (F.sum("used") / 1_000_000).alias("worker_s"), (F.sum("lost") / 1_000_000).alias("failed_s"))
