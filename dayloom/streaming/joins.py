"""Streams of awaited objects and of landings brought together, each object with its own
deadline."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from dayloom.functions.values import object_uri
from dayloom.sources.workspace import ship_package

NEVER = np.iinfo(np.int64).max
GROUPS = 256
OUTCOME = "expect_id long, arrived_us long"
STATE = "waiting binary, landed binary"

#: Two hashes stand for a URI. Times are in microseconds.
_LANDED = np.dtype([("uri", "i8"), ("uri2", "i8"), ("first", "i8")])
_WAITING = np.dtype([*_LANDED.descr, ("last", "i8"), ("id", "i8")])


def earliest_landings(waiting: np.ndarray, landed: np.ndarray) -> np.ndarray:
    """For each awaited object, the first landing of its URI in its period, else ``NEVER``."""
    both = np.concatenate([waiting[[*_LANDED.names]].astype(_LANDED), landed])
    is_landing = np.arange(len(both)) >= len(waiting)
    order = np.lexsort((is_landing, both["first"], both["uri2"], both["uri"]))
    place = np.where(is_landing[order], np.arange(len(both)), len(both))
    following = np.minimum.accumulate(place[::-1])[::-1]
    found = np.full(len(both), NEVER)
    asks = np.flatnonzero(~is_landing[order] & (following < len(both)))
    asked, landing = both[order[asks]], both[order[following[asks]]]
    same = (asked["uri"] == landing["uri"]) & (asked["uri2"] == landing["uri2"])
    found[order[asks[same]]] = landing["first"][same]
    found = found[:len(waiting)]
    return np.where(found <= waiting["last"], found, NEVER)


def arrival_outcomes(expected: DataFrame, landed: DataFrame, lookback_hours: int = 24,
                     delay: str = "1 hour", groups: int = GROUPS) -> DataFrame:
    """Per awaited object one row, its ``arrived_at`` or that it ``timed_out``.

    A landing qualifies when its URI equals the awaited one and ``expected_at - lookback <=
    landed_at <= expected_at + timeout_s``. A row comes as soon as event time, which trails
    the newest rows by ``delay``, has passed the landing or the object's own deadline.
    Landings are dropped once no object can ask for them.

    URIs are dealt into ``groups``, each with its own state and event-time timer, so a
    micro-batch is worked through in few large steps. The number has to stay the same as long
    as the checkpoint is used. Run with the session time zone set to UTC.
    """
    ship_package(expected.sparkSession)
    lookback = lookback_hours * 3_600_000_000
    unused = F.lit(0).cast("long")

    def rows(df: DataFrame, uri: Column, at: str, first: Column, last: Column, id_: Column,
             asks: bool) -> DataFrame:
        return df.select(
            F.pmod(F.xxhash64(uri), F.lit(groups)).alias("group"), F.xxhash64(uri).alias("uri"),
            F.xxhash64(F.lit(1), uri).alias("uri2"), F.col(at).cast("timestamp").alias("at"),
            first.alias("first"), last.alias("last"), id_.alias("id"), F.lit(asks).alias("asks")
        ).withWatermark("at", delay)

    since = F.unix_micros(F.col("expected_at").cast("timestamp"))
    awaited = rows(expected, F.col("uri"), "expected_at", since - lookback,
                   since + F.col("timeout_s").cast("long") * 1_000_000, F.col("expect_id"), True)
    created = rows(landed.where("event_type = 'created' and landed_at is not null"),
                   object_uri("store", "bucket", "object_key"), "landed_at",
                   F.unix_micros(F.col("landed_at").cast("timestamp")), unused, unused, False)

    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        held = state.get if state.exists else (b"", b"")
        waiting, landed = [np.frombuffer(held[0], _WAITING)], [np.frombuffer(held[1], _LANDED)]
        for batch in batches:
            asks = batch["asks"].to_numpy(bool)
            waiting.append(_records(batch[asks], _WAITING))
            landed.append(np.unique(_records(batch[~asks], _LANDED)))
        waiting, landed = np.concatenate(waiting), np.concatenate(landed)
        now = state.getCurrentWatermarkMs() * 1000
        found = earliest_landings(waiting, landed)
        certain = np.minimum(found, waiting["last"])
        done = certain < now
        ids, arrived = waiting["id"][done], pd.array(found[done], "Int64")
        arrived[found[done] == NEVER] = pd.NA
        waiting, certain = waiting[~done], certain[~done]
        # Objects still to come are awaited from ``now`` on at the earliest.
        landed = landed[landed["first"] >= min(now - lookback, waiting["first"].min(initial=NEVER))]
        if len(waiting) or len(landed):
            state.update((waiting.tobytes(), landed.tobytes()))
            next_us = int(min(certain.min(initial=NEVER),
                              landed["first"].min(initial=NEVER - lookback) + lookback))
            state.setTimeoutTimestamp(max(next_us, now) // 1000 + 1)
        elif state.exists:
            state.remove()
        if len(ids):
            yield pd.DataFrame({"expect_id": ids, "arrived_us": arrived})

    outcomes = awaited.unionByName(created).groupBy("group").applyInPandasWithState(
        follow, OUTCOME, STATE, "append", GroupStateTimeout.EventTimeTimeout)
    arrived_at = F.timestamp_micros("arrived_us").cast("timestamp_ntz")
    return outcomes.select("expect_id", arrived_at.alias("arrived_at"),
                           F.col("arrived_us").isNull().alias("timed_out"))


def _records(rows: pd.DataFrame, kind: np.dtype) -> np.ndarray:
    out = np.zeros(len(rows), kind)
    for name in kind.names:
        out[name] = rows[name]
    return out
