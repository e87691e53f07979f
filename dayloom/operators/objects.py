"""Stored objects: current state from notifications, arrival checks and counts.

Arrival checks never pair each awaited object with each landing of its URI. A
sensor without a lower time bound is satisfied by the earliest landing of its URI
if that landing is within the deadline, so landings are first reduced to one row per
URI (first and last landing) with a partial aggregate. A URI that is re-uploaded
very often therefore costs one row, not one row per upload and sensor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayloom.functions.values import object_uri

OBJECT_KEY = ("store", "bucket", "object_key")


def distinct_events(landed: DataFrame) -> DataFrame:
    """Notifications with exact repeats (same ``event_id``) collapsed."""
    return landed.dropDuplicates(["event_id"])


def event_uris(landed: DataFrame) -> DataFrame:
    """``(event_id, uri)`` per distinct notification."""
    return landed.select(
        "event_id", object_uri("store", "bucket", "object_key").alias("uri")
    ).distinct()


def current_objects(landed: DataFrame) -> DataFrame:
    """Current state of every object from its notifications.

    ``exists`` when the event with the largest ``event_id`` is a creation;
    ``versions`` counts distinct created events; size, etag and time come from the
    latest created event. A NULL bucket groups with NULL buckets.
    """
    created = F.col("event_type") == "created"
    agg = landed.groupBy(*OBJECT_KEY).agg(
        F.max(F.struct("event_id", "event_type")).alias("_last"),
        F.count_distinct(F.when(created, F.col("event_id"))).alias("versions"),
        F.max(F.when(created, F.struct("event_id", "size_bytes", "etag", "landed_at")))
        .alias("_c"),
    )
    return agg.select(
        *OBJECT_KEY, (F.col("_last.event_type") == "created").alias("exists"),
        F.col("versions").cast("bigint").alias("versions"),
        F.col("_c.size_bytes").alias("size_bytes"), F.col("_c.etag").alias("etag"),
        F.col("_c.landed_at").alias("landed_at"),
    )


def landing_span(landed: DataFrame) -> DataFrame:
    """``(uri, first_landed, last_landed)`` over created events only."""
    created = landed.where(F.col("event_type") == "created")
    return created.groupBy(object_uri("store", "bucket", "object_key").alias("uri")).agg(
        F.min("landed_at").alias("first_landed"), F.max("landed_at").alias("last_landed")
    )


def deadline(expected_at: Column, timeout_s: Column) -> Column:
    """``expected_at + timeout_s`` seconds."""
    return expected_at + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), timeout_s)


def arrived_within(expected: DataFrame, landed: DataFrame,
                   keep: Sequence[str] = ()) -> DataFrame:
    """Per awaited object: the earliest created landing of its exact URI at or
    before ``expected_at + timeout_s`` (no lower bound), and whether there is one.
    Columns of ``expected`` named in ``keep`` are returned too."""
    span = landing_span(landed)
    d = deadline(F.col("expected_at"), F.col("timeout_s"))
    j = expected.join(span, "uri", "left")
    arrived_at = F.when(F.col("first_landed") <= d, F.col("first_landed"))
    return j.select(
        "expect_id", *keep, arrived_at.alias("arrived_at"), arrived_at.isNotNull().alias("arrived")
    )


def readiness_report(expected: DataFrame, landed: DataFrame) -> DataFrame:
    """Per pipeline day: awaited inputs that arrived in time, late, or never."""
    span = landing_span(landed)
    d = deadline(F.col("expected_at"), F.col("timeout_s"))
    j = expected.join(span, "uri", "left")
    ready = F.coalesce(F.col("first_landed") <= d, F.lit(False))
    late = ~ready & F.coalesce(F.col("last_landed") > d, F.lit(False))
    return j.groupBy("dag_id", "dt").agg(
        F.count(F.lit(1)).alias("expected"),
        F.count_if(ready).alias("ready"),
        F.count_if(late).alias("late"),
        F.count_if(~ready & ~late).alias("missing"),
    )


def distinct_objects_estimate(landed: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """Estimated distinct object keys per ``(store, bucket, day)`` of created events.

    Uses a theta sketch with 2^lg_nom_entries nominal entries: the count is exact up
    to that many keys and has a relative standard error of about
    1/sqrt(2^lg_nom_entries) beyond (0.8% at the default). Sketches merge map-side,
    so a hot bucket-day never gathers its keys in one task.
    """
    created = landed.where(F.col("event_type") == "created")
    return created.groupBy(
        "store", "bucket", F.to_date("landed_at").alias("day")
    ).agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("object_key", lg_nom_entries))
        .cast("bigint").alias("objects_est")
    )


def unclaimed_objects(current: DataFrame, awaited: DataFrame, pointers: DataFrame) -> DataFrame:
    """The objects of ``current`` that no sensor waits for and no pointer leads to.

    ``awaited`` and ``pointers`` have a column ``uri``. A pointer leads to the object with
    that URI and to all below it, if it names a folder. So that no object is compared with
    every pointer, an object looks up its own URI and the folders that it lies in.
    """
    parts = F.split("uri", "/", -1)
    folders = F.transform(F.sequence(F.lit(1), F.size(parts) - 1), lambda n: F.struct(
        F.lit("folder").alias("kind"), F.array_join(F.slice(parts, 1, n), "/").alias("name")))
    own = F.array(F.struct(F.lit("object").alias("kind"), F.col("uri").alias("name")))
    objects = current.withColumn("uri", object_uri("store", "bucket", "object_key"))
    looked_up = objects.where("uri is not null").select("uri", F.explode(
        F.when(F.size(parts) > 1, F.concat(own, folders)).otherwise(own)).alias("at")).select("uri", "at.*")
    claims = awaited.select(F.lit("object").alias("kind"), F.col("uri").alias("name")).unionAll(
        pointers.select(F.explode(F.array(
            F.struct(F.lit("object").alias("kind"), F.col("uri").alias("name")),
            F.struct(F.lit("folder").alias("kind"), F.regexp_replace("uri", "/$", "").alias("name")),
        )).alias("c")).select("c.*")).distinct()
    claimed = looked_up.join(claims, ["kind", "name"], "left_semi").select("uri").distinct()
    return objects.join(claimed, "uri", "left_anti").drop("uri")
