"""Marked character ranges of a text, as an array column.

A span is ``struct<kind, start, end, base>``: positions count code points, the end is
exclusive, and ``base`` marks spans that follow from a fixed pattern alone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind: string, start: int, end: int, base: boolean>>"


def in_order(spans: Column, kinds: list[str]) -> Column:
    """Spans by start, then by the place of their kind in ``kinds``, then by end."""
    rank = F.array(*map(F.lit, kinds))
    keyed = F.transform(spans, lambda s: F.struct(
        s.start.alias("start"), F.array_position(rank, s.kind).alias("rank"),
        s.end.alias("end"), s.kind.alias("kind"), s.base.alias("base")))
    return F.array_sort(keyed)


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def digest_columns(spans: Column, base_kinds: list[str], more_kinds: list[str]) -> list[Column]:
    """Count of each base kind, a SHA-256 of the base spans, and all spans as text."""
    ordered = in_order(spans, base_kinds + more_kinds)
    base = F.filter(ordered, lambda s: s.base)

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s.kind == kind)).cast("long")

    return [*(count(kind).alias(f"n_{kind}") for kind in base_kinds),
            F.sha2(listed(base), 256).alias("base_sha256"),
            listed(ordered).alias("spans")]
