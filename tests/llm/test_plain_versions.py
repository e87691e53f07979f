"""Scans and shard plans against plain versions of their rules, on made-up texts and URLs.

None of the credentials is real; they are random or typed for the tests.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

from dayloom.llm import credentials, licenses, personal_data, sharding, urls

rng = np.random.default_rng(23)
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
PIECES = ["under", "the", "MIT", "license", "Apache", "version", "2", "cc", "BY", "nc", "é", "x1", "2.0"]
SECRETS = ["password", "Secret", "api_key", "TOKEN", "=", ":", " ", '"', "AKIA", "Q7Z2", "0123456789abcdef",
           "beef", "longvalue99", "/", "-", "\n", "漢"]
TEXTS = [None, "", " \n", "Under the MIT license. under_the mit-license", "cc by nc cc by nc by nc",
         "apache license version 20 Apache License, Version 2", "word " * 150_000 + "cc by nc"]
TEXTS += [" ".join(rng.choice(PIECES, 60)) for _ in range(60)]
TEXTS += ["".join(rng.choice(SECRETS, 25)) for _ in range(300)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("texts"))
    rows = [*enumerate(TEXTS), (None, "no id"), (3, TEXTS[3])]
    spark.createDataFrame([(i, t, "l") for i, t in rows], "doc_id long, text string, shard string"
                          ).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{path}/empty/documents.parquet")
    return path


def plain_licence(text: str | None) -> tuple:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    found = []
    for phrase, label in PHRASES.items():
        own = phrase.split()
        found += [(i, label) for i in range(len(words)) if words[i:i + len(own)] == own]
    starts = [i for i, _ in found]
    return (len(words), len(found), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in found})))


def test_licence_phrases(spark, folder):
    rows = licenses.license_scan(spark, folder).collect()
    assert len(rows) == len(TEXTS) + 2
    for r in rows:
        want = plain_licence(TEXTS[r.doc_id] if r.doc_id is not None else "no id")
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == want
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert licenses.license_scan(spark, f"{folder}/empty").collect() == []


def plain_secrets(text: str | None) -> tuple[str, int]:
    patterns = {
        "assign": r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        "access": "AKIA[A-Z0-9]+", "hex": "[0-9a-f]+"}
    long_enough = {"assign": lambda m: len(m[2]) >= 8, "access": lambda m: len(m[0]) >= 16,
                   "hex": lambda m: len(m[0]) >= 32}
    spans = sorted((m.start(), n, m.end(), kind) for n, (kind, p) in enumerate(patterns.items())
                   for m in re.finditer(p, text or "") if long_enough[kind](m))
    return hashlib.sha256(",".join(f"{k}:{a}:{b}" for a, _, b, k in spans).encode()).hexdigest(), len(spans)


def test_secret_patterns(spark, folder):
    rows = credentials.secret_scan(spark, folder).collect()
    assert len(rows) == len(TEXTS) + 2
    for r in rows:
        text = TEXTS[r.doc_id] if r.doc_id is not None else "no id"
        assert (r.base_sha256, r.n_assign + r.n_access + r.n_hex) == plain_secrets(text), text
    assert sum(r.n_assign for r in rows) > 20 and sum(r.n_hex for r in rows) > 0
    assert credentials.secret_scan(spark, f"{folder}/empty").collect() == []


def test_shard_plan(spark, folder):
    rows = sharding.shard_plan(spark, folder).collect()
    assert len(rows) == len(TEXTS) + 2
    slots, homes = defaultdict(list), defaultdict(set)
    for r in rows:
        data = ((TEXTS[r.doc_id] if r.doc_id is not None else "no id") or "").encode()
        assert (r.size, r.text_crc32, r.law) == (len(data) + 16, zlib.crc32(data), "key")
        assert 0 <= r.shard < 40 and r.grown_shard in (r.shard, 40)
        slots[r.shard].append(r.slot)
        homes[r.doc_id].add(r.shard)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert all(len(shards) == 1 for shards in homes.values())
    assert sharding.shard_plan(spark, f"{folder}/empty").collect() == []


def test_written_shards_hold_all_rows(spark, folder, tmp_path):
    documents = spark.read.parquet(f"{folder}/documents.parquet").drop("shard")
    sharding.write_shards(documents, f"{tmp_path}/out", shards=5)
    written = spark.read.parquet(f"{tmp_path}/out")
    assert written.select("shard").distinct().count() <= 5
    assert written.drop("shard").exceptAll(documents).isEmpty() and written.count() == documents.count()


def plain_rule(url: str | None) -> tuple:
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(rule), rule, verdict) for verdict, rule in urls.RULES
            if (host == rule.split("/")[0] or host.endswith("." + rule.split("/")[0]))
            and path.startswith(rule[rule.index("/"):])]
    return (host, path, *(max(fits)[1:] if fits else (None, None)))


def test_url_rules(spark):
    parts = ["http", "://", "example", ".", "org", "com", "/", "es", "en", "de", "fr", "1", "?", "#", "A", "É"]
    made = [None, "", "://", "a://org/", "http://ORG/x"]
    made += ["https://" * (i % 9 > 0) + "".join(rng.choice(parts, 9)) for i in range(300)]
    made += [f"https://{h}/{p}" for h in ("example.org", "a.Example.org", "x.com", "com", "xcom")
             for p in ("", "es/", "es", "en/1", "en/2", "de/x", "fr/?q")]
    pages = spark.createDataFrame(list(enumerate(made)), "page_id long, url string")
    nothing = pages.limit(0).select("url")
    rows = urls.judge_urls(pages, nothing).collect()
    assert len(rows) == len(made)
    for r in rows:
        host, path, rule, verdict = plain_rule(made[r.page_id])
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdict or "allow"), made[r.page_id]
    assert urls.judge_urls(pages.limit(0), nothing).collect() == []


def with_check_digits(country: str, account: str) -> str:
    """A made-up account number with the check digits that belong to it."""
    number = int("".join(str(int(c, 36)) for c in account + country + "00"))
    return f"{country}{98 - number % 97:02d}{account}"


def test_account_numbers_need_their_check_digits(spark):
    # Two published examples of the number's format; the others are made up.
    right = ["GB82 WEST 1234 5698 7654 32", "DE89370400440532013000", with_check_digits("NO", "12345678901"),
             with_check_digits("MT", "ABCD12345" + "0A" * 9)]
    wrong = ["GB83 WEST 1234 5698 7654 32", "DE89370400440532013001", with_check_digits("DE", "1234567890"),
             with_check_digits("ZZ", "123456789012345678")]
    df = spark.createDataFrame([(t,) for t in right + wrong], "t string")
    assert [r[0] for r in df.select(personal_data.is_iban(df.t)).collect()] == [True] * 4 + [False] * 4


def test_added_personal_data(spark):
    """The classifier takes what all labelers speak for, and leaves order numbers alone."""
    texts = []
    for i in range(120):
        digits = rng.integers(0, 10, 24)
        number = "".join(map(str, digits))
        account = with_check_digits("DE", number[:18])
        texts += [f"Please pay to my account, IBAN {' '.join(account[i:i + 4] for i in range(0, 22, 4))}",
                  f"signed Mr. John {['Smith', 'Miller', 'Baker'][i % 3]} on Monday",
                  f"see invoice no. {number[:3]}-{number[3:5]}-{number[5:9]}", f"order {number[:14]} was sent"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal_data.find_personal_data(df).selectExpr("doc_id % 4 as sort", "explode(personal_data) as s")
    added = [r.sort for r in found.where("not s.base").collect()]
    assert added.count(0) > 100 and added.count(1) > 100
    assert added.count(2) < 20 and added.count(3) < 20
