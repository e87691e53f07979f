"""Keyed upserts of micro-batches into day-partitioned Parquet folders.

``foreachBatch`` may replay a micro-batch after a failure, so every write here is
idempotent: a batch is merged with the stored rows of the days it touches, one row
is kept per key (the greatest by an ordering), and only those days are replaced.
The merged days are staged first, because a folder being read cannot be
overwritten in the same job.
"""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from dayloom.operators.runs import latest_by
from dayloom.sources import storage
from dayloom.sources.workspace import new_work_dir


BUCKET = "key_bucket"


BUCKETS = 4


def _buckets_for(spark: SparkSession, path: str, wanted: int) -> int:
    """Hash buckets per day of the table at ``path``.

    Set to ``wanted`` when the table is first written, whatever the size of the batch,
    and kept in a ``_buckets`` file in the table folder, which Parquet readers skip.
    """
    marker = f"{path.rstrip('/')}/_buckets"
    stored = storage.read_small_text(spark, marker)
    if stored:
        return int(stored)
    storage.write_small_text(spark, marker, str(wanted))
    return wanted


def merge_into(spark: SparkSession, updates: DataFrame, path: str, keys: Sequence[str],
               order: Sequence[str], part_col: str, buckets: int = BUCKETS) -> None:
    """Merge ``updates`` into the folder at ``path`` partitioned by ``part_col``.

    Per key the row with the greatest ``order`` wins, stored or new; with an empty
    ``order`` rows are exact repeats and one copy is kept. ``part_col`` must be a
    function of the key, so every key lives in one partition. Each day is further
    split into ``buckets`` sub-partitions by a hash of the key, so a late row
    rewrites one bucket of its day, not the whole day. The count is fixed when the table
    is created: choose it by the size that a day is to reach. Staged copies are removed
    once the batch is merged.
    """
    staged_updates = new_work_dir(spark, "batch")
    updates.write.parquet(staged_updates)
    copies = [staged_updates]
    exists = storage.exists(spark, path)
    buckets = _buckets_for(spark, path, buckets)
    bucket = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")
    updates = spark.read.parquet(staged_updates).withColumn(BUCKET, bucket)
    touched = sorted((r[0], r[1]) for r in updates.select(part_col, BUCKET).distinct().collect())
    if not touched:
        return
    merged = updates
    if exists:
        by_day: dict = {}
        for day, b in touched:
            by_day.setdefault(day, []).append(b)
        hit = None
        for day, bs in by_day.items():
            term = (F.col(part_col) == F.lit(day)) & F.col(BUCKET).isin(bs)
            hit = term if hit is None else hit | term
        stored = spark.read.schema(updates.schema).parquet(path).where(hit)
        merged = stored.unionByName(updates)
    values = [c for c in updates.columns if c not in keys and c not in order]
    if order:
        merged = latest_by(merged, keys, order, values).select(*updates.columns)
    else:
        merged = merged.dropDuplicates(list(keys))
    if exists:
        # The table is read above, so the merged rows are staged before it is written.
        staged = new_work_dir(spark, "merge")
        merged.write.parquet(staged)
        merged = spark.read.parquet(staged)
        copies.append(staged)
    # Range-partition on (day, bucket, key hash): each task writes a contiguous run of
    # partitions, so files stay few and a large day-bucket spreads over several tasks.
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    merged.repartitionByRange(n, part_col, BUCKET, F.xxhash64(*[F.col(k) for k in keys])) \
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy(part_col, BUCKET).parquet(path)
    for copy in copies:
        storage.delete_own(spark, copy)


class LateRows(StreamingQueryListener):
    """Adds up the rows that a session's queries dropped as too late, over all batches."""

    def __init__(self) -> None:
        self.dropped: Counter = Counter()
        self.ended: set = set()
        self.news = threading.Condition()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        late = sum(s.numRowsDroppedByWatermark for s in event.progress.stateOperators)
        self.dropped[str(event.progress.runId)] += late

    def onQueryTerminated(self, event) -> None:
        with self.news:
            self.ended.add(str(event.runId))
            self.news.notify_all()

    def of(self, run_id: str, wait_s: int = 60) -> int:
        """Rows dropped by a query that has ended, once all its events have come in."""
        with self.news:
            if not self.news.wait_for(lambda: run_id in self.ended, wait_s):
                raise RuntimeError("the end of the streaming query was not reported")
        return self.dropped[run_id]


def run_to_end(writer) -> None:
    """Start a streaming write with an ``availableNow`` trigger and wait until all
    input available at start has been processed.

    Raises an error if rows came later than a watermark allows and were left out.
    """
    late = LateRows()
    streams = SparkSession.active().streams
    streams.addListener(late)
    try:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        dropped = late.of(str(query.runId))
    finally:
        streams.removeListener(late)
    if dropped:
        raise RuntimeError(f"{dropped} rows came later than the watermark; allow a longer delay")
