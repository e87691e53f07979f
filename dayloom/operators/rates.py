"""Exchange-rate responses: sensor checks, payload parsing and the curated table.

A response body is usually ``{"rates": {CCY: number, ...}, "base": "USD",
"date": "YYYY-MM-DD"}``. Bodies are parsed JVM-side into ``VARIANT`` with
``try_parse_json``, so HTML, truncated JSON and other junk become NULL instead of
failing the job, and every rate keeps the exact decimal text it was written with.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayloom.functions.dates import date_spine
from dayloom.operators.runs import latest_by

# Currencies of the rate service's usual payload: thirteen rates of one day, the base included.
PAYLOAD_CURRENCIES = (
    "CAD", "HKD", "ISK", "PHP", "DKK", "GBP", "JPY", "CHF", "EUR", "NZD", "USD", "SGD", "AUD",
)

RATE_TYPE = "decimal(18,6)"

# A body counts as one JSON object only if nothing but white space surrounds it.
_ONE_OBJECT = r"^\s*\{[\s\S]*\}\s*$"


def response_passes(status: Column, body: Column, needle: str = "rates") -> Column:
    """What an HTTP sensor accepts: status 200-399 and ``needle`` in the body.

    Case-sensitive substring test anywhere in the body, HTML included. NULL status
    or body gives false, never NULL.
    """
    ok = status.between(200, 399) & body.contains(needle)
    return F.coalesce(ok, F.lit(False))


def check_responses(responses: DataFrame, needle: str = "rates") -> DataFrame:
    """``(fetch_id, passes)`` for every response."""
    return responses.select(
        "fetch_id", response_passes(F.col("status"), F.col("body"), needle).alias("passes")
    )


def _parsed(body: Column) -> Column:
    # As the only element of a list, a body with more than one document does not pass.
    listed = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    one = F.size(F.try_variant_get(listed, "$", "array<variant>")) == 1
    return F.when(body.rlike(_ONE_OBJECT) & one, F.try_variant_get(listed, "$[0]", "variant"))


def rate_entries(body: Column) -> dict[str, Column]:
    """Parsed parts of a body: ``is_object`` (the body is one JSON object), ``base``,
    ``rate_date`` and ``entries``, an array of ``struct<currency, rate>``; ``entries``
    is NULL unless the body is one JSON object whose ``rates`` is an object."""
    return rate_parts(_parsed(body))


def with_parsed_body(df: DataFrame, body: str = "body", out: str = "_parsed") -> DataFrame:
    """Add the body parsed as ``VARIANT`` in its own column, so each body is parsed
    once however many parts are read from it."""
    return df.withColumn(out, _parsed(F.col(body)))


def rate_parts(v: Column) -> dict[str, Column]:
    """Parts of an already parsed body; see ``rate_entries``."""
    rates = F.try_variant_get(v, "$.rates", "map<string,variant>")
    date_text = F.try_variant_get(v, "$.date", "string")
    rate_date = F.when(
        date_text.rlike(r"^\d{4}-\d{2}-\d{2}$"), date_text.try_cast("date")
    )

    def entry(k: Column, val: Column) -> Column:
        kind = F.schema_of_variant(val)
        numeric = kind.startswith("DECIMAL") | kind.isin("BIGINT", "INT", "SMALLINT",
                                                           "TINYINT", "DOUBLE", "FLOAT")
        rate = F.when(numeric, F.to_json(val).try_cast(RATE_TYPE))
        return F.struct(k.alias("currency"), rate.alias("rate"))

    entries = F.transform(
        F.map_entries(rates), lambda e: entry(e["key"], e["value"])
    )
    return {
        "is_object": F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False)),
        "base": F.try_variant_get(v, "$.base", "string"),
        "rate_date": rate_date,
        "entries": entries,
    }


def explode_rates(responses: DataFrame) -> DataFrame:
    """One row per rate entry of every response body, whatever its status.

    Columns: fetch_id, requested_dt, base, rate_date, currency, rate. Rates that are
    JSON null or not a number are NULL; numbers round half up to six decimals.
    """
    p = rate_parts(F.col("_parsed"))
    return with_parsed_body(responses).select(
        "fetch_id", "requested_dt", p["base"].alias("base"),
        p["rate_date"].alias("rate_date"), F.explode(p["entries"]).alias("_e"),
    ).select("fetch_id", "requested_dt", "base", "rate_date",
             F.col("_e.currency").alias("currency"), F.col("_e.rate").alias("rate"))


def split_usable(responses: DataFrame, needle: str = "rates") -> tuple[DataFrame, DataFrame]:
    """Usable entries and quarantined responses.

    A response is usable when it passes the sensor check and its body parses as a
    rates object with at least one entry. Returns ``(entries, quarantine)``, the
    latter with a ``reason`` column (``check_failed`` or ``unparsable``).
    """
    p = rate_parts(F.col("_parsed"))
    tagged = with_parsed_body(responses).select(
        *responses.columns,
        response_passes(F.col("status"), F.col("body"), needle).alias("_passes"),
        p["base"].alias("base"), p["rate_date"].alias("rate_date"),
        p["entries"].alias("_entries"),
    )
    has_entries = F.coalesce(F.size("_entries") > 0, F.lit(False))
    quarantine = tagged.where(~F.col("_passes") | ~has_entries).select(
        *responses.columns,
        F.when(~F.col("_passes"), "check_failed").otherwise("unparsable").alias("reason"),
    )
    entries = tagged.where(F.col("_passes") & has_entries).select(
        "fetch_id", "requested_dt", "fetched_at", "base", "rate_date",
        F.explode("_entries").alias("_e"),
    ).select("fetch_id", "requested_dt", "fetched_at", "base", "rate_date",
             F.col("_e.currency").alias("currency"), F.col("_e.rate").alias("rate"))
    return entries, quarantine


CURATED_KEY = ("requested_dt", "base", "currency")
CURATED_COLUMNS = ("requested_dt", "base", "currency", "rate", "rate_date", "fetch_id")


def curate_rates(entries: DataFrame) -> DataFrame:
    """Last good rate per ``(requested_dt, base, currency)``.

    Entries with a NULL rate or base are dropped; the entry of the response with the
    greatest ``(fetched_at, fetch_id)`` wins. Pass rows that already carry those
    columns to merge a new batch into stored rows the same way.
    """
    good = entries.where(F.col("rate").isNotNull() & F.col("base").isNotNull())
    return latest_by(good, CURATED_KEY, ["fetched_at", "fetch_id"], ["rate", "rate_date"]) \
        .select(*CURATED_COLUMNS, "fetched_at")


def rate_gaps(curated: DataFrame, start: _dt.date, end: _dt.date,
              currencies=PAYLOAD_CURRENCIES, base: str = "USD") -> DataFrame:
    """``(dt, currency)`` pairs in the date range with no curated ``base`` rate."""
    spine = curated.sparkSession.range(1).select(
        F.explode(date_spine(start, end)).alias("dt")
    ).select("dt", F.explode(F.array(*[F.lit(c) for c in currencies])).alias("currency"))
    have = curated.where(F.col("base") == base).select(
        F.col("requested_dt").alias("dt"), "currency"
    )
    return spine.join(have, ["dt", "currency"], "left_anti")


def sensor_windows(responses: DataFrame, timeout_s: int = 600, needle: str = "rates") -> DataFrame:
    """Per ``(requested_dt, endpoint)`` sensor: start, pokes within the timeout, and
    whether and when a passing response came.

    The sensor starts at its first fetch and gives up ``timeout_s`` seconds later,
    inclusive. The start is found with one aggregate and joined back on the sensor key.
    Bodies are tested before the join, so they are not shuffled.
    """
    key = ["requested_dt", "endpoint"]
    passes = F.col("passes")
    responses = responses.select(
        *key, "fetched_at",
        response_passes(F.col("status"), F.col("body"), needle).alias("passes"))
    starts = responses.groupBy(*key).agg(F.min("fetched_at").alias("started_at"))
    deadline = F.col("started_at") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), F.lit(timeout_s)
    )
    inside = responses.join(starts, key).where(F.col("fetched_at") <= deadline)
    return inside.groupBy(*key, "started_at").agg(
        F.count(F.lit(1)).alias("pokes"),
        F.bool_or(passes).alias("ready"),
        F.min(F.when(passes, F.col("fetched_at"))).alias("ready_at"),
    ).select(*key, "started_at", "pokes", "ready", "ready_at")
