"""Similarity hashes against plain versions, on texts made up for the tests."""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dayloom.llm import families, simhash
from dayloom.llm.components import connected

rng = np.random.default_rng(11)
WORDS = ["alpha", "Beta", "gämma", "delta,", "漢字", "É", "Theta", "iota", "mu"]


def plain_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    runs = [words[i:i + 3] for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(" ".join(run).encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64)
               if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("piece", [5, 64, 1 << 18])
def test_fingerprints_of_odd_texts(monkeypatch, piece):
    monkeypatch.setattr(simhash, "PIECE_BYTES", piece)
    texts = ["", " \n", "one", " One\ttwo ", "a b c", "a b c a b c a b c", "x" * 300, "\x1c a\x1fb \xa0"]
    texts += [" ".join(rng.choice(WORDS, n)) for n in (4, 40, 500)]
    for text in texts:
        assert simhash.fingerprint(text.encode()) == plain_fingerprint(text), text


def groups(values: list[int], most: int) -> list[int]:
    group = list(range(len(values)))
    for a, b in combinations(range(len(values)), 2):
        if group[a] != group[b] and (values[a] ^ values[b]).bit_count() <= most:
            group = [group[a] if g == group[b] else g for g in group]
    return group


def test_documents_are_grouped_as_by_all_pairs(spark):
    base = " ".join(f"w{i}" for i in range(400))
    rows = [(1, None), (2, ""), (3, "One"), (3, "one"), (None, base), (None, "alone here")]
    for i in range(60):
        words = base.split()
        words[int(rng.integers(400))] = f"new{i}"
        rows.append((100 + i, " ".join(words)))
    rows += [(200 + i, " ".join(rng.choice(WORDS, 30))) for i in range(30)] + rows[-2:]
    prints = [plain_fingerprint(t) for _, t in rows]
    group = groups(prints, 3)
    name = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None)
            for g in group}
    df = spark.createDataFrame([(i, t, "f") for i, t in rows], "doc_id long, text string, key string")
    found = [tuple(r) for r in simhash.similar_texts(df.repartition(3)).collect()]
    assert sorted(found, key=repr) == sorted(
        ((r[0], f"{p:016x}", name[g]) for r, p, g in zip(rows, prints, group)), key=repr)
    assert simhash.similar_texts(df.limit(0)).collect() == []


@pytest.mark.parametrize("block", [4, 1000])
def test_groups_over_several_blocks(spark, block):
    """A dense family, a chain and lone members, all in one group."""
    dense = [int(sum(1 << int(b) for b in rng.integers(0, 12, 4))) for _ in range(80)]
    chain = [(1 << 40) | sum(1 << 20 + j for j in range(0, i)) for i in range(0, 18, 3)]
    values = sorted({*dense, *chain, *(int(v) for v in rng.integers(1 << 41, 1 << 62, 20))})
    members = spark.createDataFrame([(7, v, 1) for v in values], "group long, key long, weight long")
    links = families.links_within(members, lambda rows: rows, simhash.by_bytes, block)
    found = dict(map(tuple, connected(links).collect()))
    group = groups(values, 3)
    root = {g: min(v for v, h in zip(values, group) if h == g) for g in group}
    assert {v: found.get(v, v) for v in values} == {v: root[g] for v, g in zip(values, group)}


def test_what_is_sent_grows_with_the_family(spark):
    sent = {}
    for size in (1000, 4000):
        values = rng.choice(8192, size, replace=False).tolist()  # close to each other
        keys = spark.createDataFrame([(v,) for v in values], "key long")
        rows = []

        def count(df):
            rows.append(df.count())
            return df

        families.links_within(keys.select(F.lit(1).alias("group"), "key", F.lit(1).alias("weight")),
                              count, simhash.by_bytes, 250).count()
        sent[size] = sum(rows)
    assert sent[4000] <= 5 * sent[1000]
