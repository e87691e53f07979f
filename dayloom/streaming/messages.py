"""Keyed JSON messages for message topics, with microsecond timestamps.

``to_json`` cuts timestamps to milliseconds by default; the formats below keep
all six fraction digits both ways. Works on any stream or batch of ``(key, value)``
rows, such as a Kafka source or sink opened by the caller.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "ignoreNullFields": "true",
}


def encode_messages(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """``(key, value)``: ``key`` is the key column as text (several are joined with
    ``|``); ``value`` is a JSON object with one field per non-null column."""
    if len(key_cols) == 1:
        key = F.col(key_cols[0]).cast("string")
    else:
        key = F.concat_ws("|", *[F.col(c).cast("string") for c in key_cols])
    value = F.to_json(F.struct(*[F.col(c) for c in df.columns]), JSON_OPTIONS)
    return df.select(key.alias("key"), value.alias("value"))


def decode_messages(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Typed rows from the JSON ``value`` of ``(key, value)`` messages; absent fields
    are NULL. ``value`` may be binary (as from Kafka) or text."""
    text = F.col("value").cast("string")
    parsed = F.from_json(text, schema, JSON_OPTIONS)
    return df.select(parsed.alias("_m")).select("_m.*")
