"""Judge URLs by host and path rules, then by a list of unwanted URLs.

URLs are brought to one spelling and looked up in a blocked Bloom filter of the list.
Only possible hits go on to a join with the list itself, which removes the filter's
false positives, so most URLs are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayloom.llm import bloom
from dayloom.llm.batches import prepare_workers
from dayloom.sources.workspace import new_work_dir

ALLOW, BLOCK = "allow", "block"

#: Verdict and rule: a host, which stands for its subdomains too, and the start of a path.
RULES = [
    (ALLOW, "org/"), (BLOCK, "example.org/es/"), (BLOCK, "example.org/en/1"),
    (ALLOW, "com/fr/"), (BLOCK, "com/de/"),
]

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
#: Parameters that say where a visitor came from, not which page it is.
TRACKING = r"^(utm_\w*|ref|source|fbclid|gclid|msclkid|mc_\w*|sessionid|$)(=|$)"


def host_of(url: Column) -> Column:
    """The host in lower case; empty without ``://`` or for null."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), PARTS, 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """The path, without query and fragment; empty without ``://`` or for null."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), PARTS, 2)


def canonical(url: Column) -> Column:
    """One spelling for URLs of the same page; null for what is not a URL.

    Drops scheme, ``www.``, default ports, fragments, tracking parameters, the order of
    parameters, final slashes and index pages.
    """
    host = F.regexp_replace(host_of(url), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(path_of(url), r"(/index\.html?)?/*$", "")
    asked = F.array_sort(F.filter(
        F.split(F.regexp_extract(url, PARTS, 3), "&"), lambda p: ~p.rlike(TRACKING)))
    query = F.when(F.size(asked) > 0, F.concat(F.lit("?"), F.array_join(asked, "&")))
    return F.when(host != "", F.concat(host, path, F.coalesce(query, F.lit(""))))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as ``struct<rule, verdict>``; null if none does."""
    chosen = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        chosen = F.when(fits, F.struct(
            F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def judge_urls(pages: DataFrame, listed: DataFrame,
               rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Per page: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    The longest fitting rule decides. Without one, a page is blocked if ``listed``
    (column ``url``) holds its URL in any spelling, else allowed. Null URLs and text
    without ``://`` have an empty host and path and are allowed. Repeated rows stay.
    """
    prepare_workers(pages.sparkSession)
    url = F.col("url")
    names = listed.select(canonical(url).alias("name")).where("name is not null").distinct()
    filter_ = bloom.build(names.select(F.xxhash64("name")))
    rows = pages.select("page_id", "url", host_of(url).alias("host"), path_of(url).alias("path"))
    rows = rows.withColumn("by_rule", longest_rule(F.col("host"), F.col("path"), rules))
    open_ = rows.where("by_rule is null").withColumn("name", canonical(url))
    open_ = open_.withColumn("maybe", bloom.maybe_in(filter_, F.xxhash64("name")))

    # Of the list, only URLs that pages have are kept for the join. They lie in a table of
    # their own, so Spark knows its size, and can split the pages of one very common URL.
    hits = open_.where("maybe")
    stored = new_work_dir(pages.sparkSession, "listed-pages")
    names.join(hits.select("name").distinct(), "name", "left_semi").select(
        F.col("name").alias("listed_name")).write.parquet(stored)
    listed_pages = pages.sparkSession.read.parquet(stored)
    checked = hits.join(listed_pages, F.col("name") == F.col("listed_name"), "left")

    def out(df: DataFrame, rule: Column, verdict: Column) -> DataFrame:
        return df.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"))

    none = F.lit(None).cast("string")
    return (
        out(rows.where("by_rule is not null"), F.col("by_rule.rule"), F.col("by_rule.verdict"))
        .unionAll(out(open_.where("not maybe"), none, F.lit(ALLOW)))
        .unionAll(out(checked, none, F.when(
            F.col("listed_name").isNotNull(), BLOCK).otherwise(ALLOW))))
