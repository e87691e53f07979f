"""Training-text operators against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from dayloom.llm import (
    bloom,
    credentials,
    decontamination,
    hyperminhash,
    licenses,
    near_duplicates,
    packing,
    personal_data,
    quality,
    sharding,
    token_counts,
    token_ids,
    urls,
)
from dayloom.llm.boosting import fit_forest
from dayloom.llm.components import connected
from dayloom.llm.spans import digest_columns

SCHEMA = "doc_id long, text string, lang string, quality string, maybe string"
rng = np.random.default_rng(5)
WORDS = ["alpha", "Beta", "gämma", "delta,", "漢字", "zeta", "eta", "Theta", "iota", "kappa.", "mu"]


def prose(n: int, seed: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


#: Null, empty, blank and very long texts, repeated rows, and texts that repeat themselves.
ODD = [
    (1, None), (2, ""), (3, "  \n\t "), (4, "one"), (4, "one"), (5, "One"), (None, "two words"),
    (6, prose(30_000, 1)), (7, prose(40, 2)), (8, prose(12, 3) + "\n" + prose(12, 3)),
    (9, "same line here\n" * 30), (10, "a<|endoftext|>b  c\n\nd  e"), (11, "# * $ | < >"),
    (12, "x" * 5_000), (13, "tab\tand\x0bfeed\x0c\r\n end"),
]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, "en", "q", "m") for i, t in ODD], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def plain_stats(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    again = {i + k for i in range(len(words) - 7) for k in range(8)
             if windows[tuple(words[i:i + 8])] > 1}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(again))


def test_quality_counts_and_columns(spark, documents):
    forest = fit_forest(np.zeros((0, 10)), np.zeros(0), np.zeros(10))
    judged = quality.judge(documents, forest, "verdict")
    assert judged.columns == [*documents.columns, "verdict"]
    got = rows(judged, "doc_id", *(f"verdict.{c}" for c in quality.COUNTS[:5]))
    assert got == sorted(((i, *plain_stats(t)) for i, t in ODD), key=repr)
    failed = {r[0] for r in judged.where("verdict.base_failed").select("doc_id").collect()}
    assert {1, 2, 3, 4, 5, 9} <= failed and 7 not in failed
    assert quality.judge(documents.limit(0), forest).count() == 0


def test_forest_learns_and_obeys_directions():
    x = rng.random((4000, 3))
    chance = 1 / (1 + np.exp(-(6 * x[:, 0] - 5 * x[:, 1])))
    y = (rng.random(4000) < chance).astype(float)
    forest = fit_forest(x[:2000], y[:2000], np.array([1, -1, 0]))
    right = ((forest.probability(x[2000:]) > 0.5) == y[2000:]).mean()
    assert right > 0.97 * ((chance[2000:] > 0.5) == y[2000:]).mean()
    for column, sign in ((0, 1), (1, -1)):
        line = np.repeat(rng.random((50, 1, 3)), 40, 1)
        line[:, :, column] = np.linspace(0, 1, 40)
        score = forest.margin(line.reshape(-1, 3)).reshape(50, 40)
        assert (np.diff(score, axis=1) * sign >= -1e-9).all()


def test_quality_training_handles_missing_labels(spark, documents):
    labels = spark.createDataFrame([(None, 1), (7, None), (99, 0)], "doc_id long, quality int")
    forest = quality.fit_quality(documents, labels)
    assert len(set(forest.probability(rng.random((5, 10))))) == 1


def test_token_counts_equal_the_library(documents, tokenizer):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer)
    want = [(i, len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in ODD]
    counted = token_counts.count_tokens(documents, tokenizer, column="lang_tokens")
    assert rows(counted, "doc_id", "lang_tokens") == sorted(want, key=repr)


def test_other_vocabularies_are_refused():
    with pytest.raises(ValueError, match="merges"):
        token_counts.MergeCounter('{"model": {"type": "WordLevel", "vocab": {}}}')


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_equal_the_library(vocabulary, tokenizer):
    from tokenizers import Tokenizer

    path = os.path.join(os.path.dirname(tokenizer), vocabulary)
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        encode = token_ids.TokenIds(file.read())
    assert (encode.ranked is None) == vocabulary.startswith("word")
    spaces = "a" + " " * 1_500_000 + "b"  # more than the faster way can split
    others = ["I'LL it's", "\x1c\x1d\x85\xa0 a", "١٢ 漢字\u3000x", " <|endoftext|> ", spaces]
    for text in [t or "" for _, t in ODD] + others:
        want = library.encode(text, add_special_tokens=False).ids
        assert encode(text).tolist() == want


def test_packing_round_trip(documents, tokenizer):
    import zlib

    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer)
    want = Counter()
    for i, t in ODD:
        ids = library.encode(t or "", add_special_tokens=False).ids + [0]
        for piece, (a, b) in enumerate(packing.cut_tokens(len(ids), 512)):
            want[i, piece, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())] += 1
    packed = packing.pack_documents(documents, tokenizer, 512).collect()
    assert Counter(tuple(r)[:5] for r in packed) == want
    ends = Counter()
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 512
    assert packing.pack_documents(documents.limit(0), tokenizer).count() == 0


@pytest.mark.parametrize("n", [0, 1, 7, 400, 30_000])
def test_packing_plan_is_close_to_the_bound(n):
    lengths = np.clip(np.exp(rng.normal(5.5, 1.2, n)).astype(int) + 1, 1, 1024)
    counts = np.bincount(lengths, minlength=1025)
    plan = packing.plan_sequences(counts)
    placed = (plan["last"] - plan["first"] + 1).groupby(plan["size"]).sum()
    assert placed.to_dict() == {i: c for i, c in enumerate(counts.tolist()) if c}
    used = int((plan["sequence"] + plan["last"] - plan["first"]).max()) + 1 if n else 0
    assert used <= 1.01 * lengths.sum() / 1024 + 1


def test_jump_hash_moves_rows_only_into_the_new_shard(spark):
    ids = spark.range(20_000)
    placed = ids.select(*(sharding.shard_of(F.col("id"), n).alias(f"s{n}") for n in (1, 9, 10)))
    sizes, moved = Counter(), 0
    for one, nine, ten in placed.collect():
        assert one == 0 and ten in (nine, 9)
        moved += ten != nine
        sizes[ten] += 1
    assert 0.08 < moved / 20_000 < 0.12 and max(sizes.values()) < 1.15 * 2000
    with pytest.raises(ValueError):
        sharding.shard_of(F.col("id"), 0)


def test_numbers_have_no_gaps_and_repeated_rows_spread(spark):
    from dayloom.llm.numbering import number_within

    df = spark.createDataFrame([(None, 1)] * 3 + [("a", 1)] * 50 + [("a", i) for i in range(20)],
                               "g string, x int")
    found: dict = {}
    for g, _, n in number_within(df, ["g"], "n").collect():
        found.setdefault(g, []).append(n)
    assert {g: sorted(v) for g, v in found.items()} == {None: [0, 1, 2], "a": list(range(70))}


def test_licences(spark):
    texts = [
        (1, "Released under the MIT License."), (2, "Licensed under CC BY-NC-SA 4.0!"),
        (3, "SPDX-License-Identifier: GPL-2.0-or-later"), (4, None), (5, "nach mit dem Zug"),
        (6, "GNU General Public License, version 3. cc by nc cc BY nc"), (7, ""),
    ]
    found = {r.doc_id: r for r in licenses.find_licenses(
        spark.createDataFrame(texts, "doc_id long, text string"), column="lic").collect()}
    labels = {i: [d.label for d in r.lic.detections] for i, r in found.items()}
    assert labels[1] == ["mit", "mit"] and labels[3] == ["gpl-2"]
    assert set(labels[2]) == {"cc-by-nc-sa", "cc-by-nc"}
    assert [labels[i] for i in (4, 5, 7)] == [[], [], []]
    base = [(d.label, d.first_word) for d in found[6].lic.detections if d.base]
    assert base == [("cc-by-nc", 6), ("cc-by-nc", 9)] and found[6].lic.n_words == 12


HEADINGS = {
    "Apache License 2.0": "apache-2", "Apache License\nVersion 2.0, January 2004": "apache-2",
    "The Apache Software License, Version 1.1": "apache-1.1",
    "GNU AFFERO GENERAL PUBLIC LICENSE Version 3": "agpl-3",
    "GNU Lesser General Public License v2.1": "lgpl-2.1",
    "GNU Library General Public License v2.0": "lgpl-2",
    "GNU Lesser General Public License, version 3": "lgpl-3",
    "GNU General Public License, version 1": "gpl-1", "GNU General Public License v2.0": "gpl-2",
    "GNU General Public License version 3": "gpl-3", "GNU General Public License": "gpl",
    "GNU GPL version 3 license": "gpl-3", "GNU Free Documentation License 1.3": "gfdl",
    "Mozilla Public License 1.1": "mpl-1.1", "Mozilla Public License Version 2.0": "mpl-2",
    "Eclipse Public License - v 1.0": "epl-1", "Eclipse Public License - v 2.0": "epl-2",
    "Eclipse Distribution License - v 1.0": "edl-1",
    "COMMON DEVELOPMENT AND DISTRIBUTION LICENSE (CDDL) Version 1.0": "cddl-1",
    "Common Development and Distribution License 1.1": "cddl-1.1",
    "Common Public License Version 1.0": "cpl-1", "IBM Public License Version 1.0": "ipl-1",
    "Common Public Attribution License Version 1.0": "cpal-1",
    "European Union Public Licence v. 1.1": "eupl-1.1",
    "European Union Public Licence v1.2": "eupl-1.2",
    "Artistic License 1.0": "artistic-1", "The Artistic License 2.0": "artistic-2",
    "Boost Software License - Version 1.0": "boost-1", "The PHP License, version 3.01": "php-3",
    "Python Software Foundation License Version 2": "python-2",
    'Open Software License ("OSL") v. 3.0': "osl-3", 'Academic Free License ("AFL") v. 3.0': "afl-3",
    "Educational Community License, Version 2.0": "ecl-2", "Q Public License Version 1.0": "qpl-1",
    "SIL Open Font License Version 1.1": "ofl-1.1", "Open Database License v1.0": "odbl-1",
    "Server Side Public License VERSION 1": "sspl-1", "Business Source License 1.1": "busl-1.1",
    "Elastic License 2.0": "elastic-2",
    "Creative Commons Attribution-ShareAlike 4.0 International Public License": "cc-by-sa",
    "Creative Commons Attribution 3.0 Unported License": "cc-by",
}


def test_licence_headings_without_a_grant():
    scanner = licenses.Scanner(licenses.rules())
    keywords = set(scanner.keywords)
    assert {h: {d[0] for d in scanner.detections(h.encode(), keywords)} for h in HEADINGS} == {
        h: {label} for h, label in HEADINGS.items()}
    notice = b"This file is subject to the terms of the Mozilla Public License, v. 2.0."
    assert [(d[0], d[3]) for d in scanner.detections(notice, keywords)] == [("mpl-2", 0.9)]


def test_benchmark_items_in_long_documents(spark):
    items = [(i, prose(n, 50 + i) + f" end{i}") for i, n in enumerate((6, 20, 45, 200))]
    items += [(8, None), (None, "a b c d e f"), (9, "only three words"), (10, " ?"), (11, "Unique")]
    long = prose(3000, 9)
    loud = re.sub("[a-z]", lambda m: m[0].upper(), items[1][1]).replace(" ", "!\n")
    docs = [(1, long), (2, None), (3, f"{long} {loud} {long}"),
            (4, items[3][1]), (4, items[3][1]), (None, items[0][1]), (5, items[2][1][:90]),
            (6, f"{long} ONLY three\nwords. {long}"), (7, "three words only"), (8, "so unique")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    table = spark.createDataFrame(docs, "doc_id long, text string")

    def words(text):
        return re.findall(r"(?:[0-9a-z]|[^\x00-\x7f])+", re.sub("[A-Z]", lambda m: m[0].lower(), text))

    def holds(text, item):
        n = min(5, len(words(item)))
        own, runs = ({tuple(w[i:i + n]) for i in range(len(w) - n + 1)}
                     for w in (words(text), words(item)))
        return n and len(own & runs) >= 0.8 * len(runs)

    want = sorted((d, i) for d, t in docs for i, item in items
                  if d is not None and i is not None and t and item and holds(t, item))
    assert {(3, 1), (4, 3), (6, 9), (8, 11)} <= set(want) and (7, 9) not in want
    for size in (10**7, 300):  # one block, and several
        assert rows(decontamination.find_leaks(table, benchmark, block_bytes=size),
                    "doc_id", "item_id") == want
    clean = (None, long), (4, long)  # without an id, and with that of a document that leaks
    table = table.unionAll(spark.createDataFrame(clean, table.schema))
    for size in (10**7, 300):
        kept = decontamination.drop_leaks(table, benchmark, block_bytes=size)
        assert Counter(map(tuple, kept.collect())) == Counter(
            [docs[0], docs[1], docs[6], docs[8], *clean])
    assert decontamination.find_leaks(table, benchmark.limit(0)).count() == 0


def test_the_benchmark_index_stays_small():
    """A worker holds each index; 2 MB of items may add little more than their text."""
    words = [f"{w:x}" for w in np.random.default_rng(3).integers(0, 2**31, 230_000)]
    items = [(i, " ".join(words[i:i + 50])) for i in range(0, len(words), 50)]
    index = decontamination.ItemIndex(items, 5, 0.8)
    arrays = (index.ids, index.length, index.values, index.start, index.holders)
    size = sum(a.nbytes for a in arrays) + sum(map(len, index.texts))
    assert size < 2 * sum(len(t) for _, t in items)


def test_benchmark_items_that_share_an_id(spark):
    items = [(1, prose(30, 70)), (1, prose(12, 71)), (1, prose(12, 71)), (2, prose(12, 72))]
    docs = [(i, f"{prose(50, 80 + i)} {text}") for i, (_, text) in enumerate(items)]
    docs.append((9, f"{items[0][1]} | {items[1][1]}"))
    table = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for size in (10**7, 100):
        assert rows(decontamination.find_leaks(table, benchmark, block_bytes=size),
                    "doc_id", "item_id") == [(0, 1), (1, 1), (2, 1), (3, 2), (9, 1), (9, 1)]


# Made-up keys; none of them opens anything.
SECRET_TEXTS = [
    (1, None), (2, 'é token = "0123456789abcdef0123456789abcdef01234567" x'),
    (3, "AKIA" + "Q7" * 8 + " Api-Key: no, apikey:shorty, PASSWD='longer_value'"),
    (4, "key zQ8rT2mX9vL4kB7nW3pY6sD1fG5hJ0c and 123e4567-e89b-12d3-a456-426614174000"),
    (5, "see https://example.org/zQ8rT2mX9vL4kB7nW3pY6sD1 or antidisestablishmentarianism"),
]


def test_secrets_are_found_and_masked(spark):
    table = spark.createDataFrame(SECRET_TEXTS, "doc_id long, text string").withColumn(
        "n_chars", F.length("text").cast("long"))
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets]
             for r in credentials.find_secrets(table).collect()}
    text = dict(SECRET_TEXTS)
    assert found[1] == [] and found[5] == []
    assert found[2] == [("assign", 2, 51), ("hex", 11, 51)]
    assert [k for k, *_ in found[3]] == ["assign", "access"]
    assert found[4] and all(k == "entropy" and text[4][a:b] in text[4][4:35] for k, a, b in found[4])
    masked = {r.doc_id: r for r in credentials.mask_secrets(table).collect()}
    assert masked[2].text == 'é [secret]" x' and masked[2].n_chars == len(masked[2].text)
    assert masked[1].text is None and masked[5].text == text[5]


# Made-up keys, passwords and addresses: text before the secret, the secret, text after it.
HIDDEN_SECRETS = [
    ("AUTH=", "9F3A61C07BE2D8459F1C3A7E60B2D84C", " x"),
    ("AUTH=", "1122334455667788AABBCCDDEE0F1F2F", ""),
    ("2024-05-01_", "zQ8rT2mX9vL4kB7nW3pY6sD1fG5hJ0c", ""),
    ("2024-05-01_", "zQ8rT2mX9vL4k/B7nW3pY6sD/1fG5hJ0c", ""),
    ("sample-key=", "zQ8rT2mX9vL4kB7nW3pY6sD1fG5hJ0c", ""),
    ("example_", "zQ8rT2mX9vL4kB7nW3pY6sD1fG5hJ0c", "."),
    ("git clone https://ann:", "hunter2!", "@git.test/team/project.git"),
    ("postgres://ann:", "p@ss1", "@db.test:5432/sales"),
    ("https://", "zQ8rT2mX9vL4kB7nW3pY6sD1fG5hJ0c", "@git.test/team"),
    ("https://files.test/a/b.pdf?expires=1714521600&sig=", "zQ8rT2mX9vL4kB7%2BnW3pY6sD1fG5h%3D", ""),
    ("https://hooks.slack.com/services/", "T0MADEUP1/B0MADEUP2/zQ8rT2mX9vL4kB7nW3pY6sD1", " x"),
    ("https://discord.com/api/webhooks/", "123456789012345678/zQ8rT2mX9vL4kB7nW3pY6", ""),
    ('{"url":"https://a.test/b","k":"', "zQ8rT2mX9vL4kB7nW3pY6sD1fG5hJ0c", '"}'),
]
NO_SECRETS = [
    "https://my-long-host-name-12345.test/2024/zQ8rT2mX9vL4kB7nW3pY6sD1/AUTH-9F3A61C07BE2D845",
    "https://user:password@host.test/a and https://ann:${PASSWORD}@host.test and http://a.test:80/@b",
    "https://hooks.slack.com/services/T00000000/B00000000/XXXXXXXXXXXXXXXXXXXXXXXX",
    "2024-05-01_monthly-report-of-the-team-7", "123e4567-e89b-12d3-a456-426614174000",
    'integrity="sha384-zQ8rT2mX9vL4kB7nW3pY6sD1fG5hJ0c"', "wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY",
]


def test_secrets_behind_names_dates_and_in_links(spark):
    texts = ["".join(parts) for parts in HIDDEN_SECRETS] + NO_SECRETS
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = [t for _, t in sorted(map(tuple, credentials.mask_secrets(table).collect()))]
    for (before, secret, after), text in zip(HIDDEN_SECRETS, masked):
        assert "[secret]" in text and not any(
            secret[i:i + 6] in text for i in range(max(1, len(secret) - 5))), (before, text)
    assert masked[len(HIDDEN_SECRETS):] == NO_SECRETS


def test_window_entropy_equals_a_recount():
    text = "".join(rng.choice(list("abcdef0123456789"), 80)) + "a" * 40
    covered = {i for a, b in credentials.random_ranges(text, 3.0) for i in range(a, b)}
    want = set()
    for i in range(len(text) - 19):
        shares = np.array(list(Counter(text[i:i + 20]).values())) / 20
        if -(shares * np.log2(shares)).sum() >= 3.0:
            want |= set(range(i, i + 20))
    assert covered == want


def luhn(digits):
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(digits[::-1])) % 10 == 0


def plain_personal(text):
    """The base rules, written plainly."""
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(?:\.[0-9]+){3}", "card": r"[0-9](?:[ -]?[0-9])+",
        "phone": r"\+[0-9][ ().0-9-]+[0-9]"}
    checks = {
        "email": lambda v, d: True, "ip": lambda v, d: all(int(p) < 256 for p in v.split(".")),
        "card": lambda v, d: 12 <= len(d) <= 19 and luhn(d), "phone": lambda v, d: 9 <= len(d) <= 15}
    found = sorted((m.start(), n, m.end(), kind) for n, (kind, p) in enumerate(patterns.items())
                   for m in re.finditer(p, text or "") if checks[kind](m[0], re.sub(r"\D", "", m[0])))
    return hashlib.sha256(",".join(f"{k}:{a}:{b}" for a, _, b, k in found).encode()).hexdigest()


def test_personal_data_base_spans(spark):
    # Made-up addresses and numbers.
    texts = [None, "", "漢 a.b@c.de, x@y", "a@b.com_c@d.org@e.f", "1.2.3.4.5 256.1.1.1 001.02.3.255",
             "4111 1111 1111 1111 and 4111-1111-1111-1112", "+49 (30) 1234-567 +1 2", "@" * 50,
             "1 2 3 4 5 6 7 8 9 " * 20, "Mr. John Smith, account 4929348385146306", "9" * 3000]
    for _ in range(60):
        texts.append("".join(rng.choice(list("0123456789.@+- ab("), 60)))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal_data.find_personal_data(df)
    got = {r.doc_id: r for r in found.select("doc_id", *digest_columns(
        F.col("personal_data"), personal_data.KINDS, personal_data.MORE_KINDS)).collect()}
    assert {i: r.base_sha256 for i, r in got.items()} == {
        i: plain_personal(t) for i, t in enumerate(texts)}
    assert personal_data.find_personal_data(df.limit(0)).count() == 0


def test_labeler_reliabilities_are_recovered():
    truth = rng.random(20_000) < 0.3
    right = np.array([0.95, 0.9, 0.8, 0.7])
    says = np.where(rng.random((20_000, 4)) < right, truth[:, None], ~truth[:, None]) * 2 - 1
    chance = personal_data.reliabilities(
        [("k", *v, n) for v, n in Counter(map(tuple, says.tolist())).items()])
    guess = np.array([chance["k", tuple(v)] > 0.5 for v in says.tolist()])
    assert (guess == truth).mean() > 0.95


def test_url_rules_and_list(spark):
    pages = [
        (1, "https://WWW.Example.org/es/1?x"), (2, "http://example.org/en/19"), (3, None),
        (4, "no url"), (5, "http://notexample.net/a/?utm_source=z&b=2&a=1#top"),
        (6, "http://a.com/fr/"), (7, "http://org"), (8, "http://x.net/fine"), (8, "http://x.net/fine"),
    ]
    table = spark.createDataFrame(pages, "page_id long, url string")
    listed = spark.createDataFrame([("https://www.notexample.net/a?a=1&b=2",), (None,)], "url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(table, listed).collect()}
    assert got == {
        1: ("www.example.org", "/es/1", "example.org/es/", "block"),
        2: ("example.org", "/en/19", "example.org/en/1", "block"), 3: ("", "", None, "allow"),
        4: ("", "", None, "allow"), 5: ("notexample.net", "/a/", None, "block"),
        6: ("a.com", "/fr/", "com/fr/", "allow"), 7: ("org", "", None, "allow"),
        8: ("x.net", "/fine", None, "allow")}
    assert urls.judge_urls(table, listed.limit(0)).where("verdict = 'block'").count() == 2


def test_bloom_filter_keeps_its_keys_at_any_size(spark):
    keys = spark.range(5000).select(F.xxhash64("id").alias("k"))
    others = spark.range(10_000, 20_000).select(F.xxhash64("id").alias("k"))
    for most, false in ((10**6, 0.03), (640, 1.0)):
        filter_ = bloom.build(keys, most)
        assert keys.where(bloom.maybe_in(filter_, F.col("k"))).count() == 5000
        assert others.where(bloom.maybe_in(filter_, F.col("k"))).count() <= false * 10_000


def test_sketch_similarity_is_unbiased():
    for size in (3, 40, 3000):
        got = []
        for _ in range(60):
            both = rng.integers(0, 2**63, size * 5, dtype=np.uint64) * np.uint64(2)
            sets = [np.sort(both[:size * 4]), np.sort(both[size:])]
            a, b = hyperminhash.registers(np.array([hyperminhash.smallest(s) for s in sets]))
            n = np.array([size * 4])
            got.append(hyperminhash.similarity(a[None], b[None], n, n)[0])
        assert abs(np.mean(got) - 0.6) < 0.05


def test_components(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 199)]
    got = dict(map(tuple, connected(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, 199: 199, 200: 199}


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", 8)  # so that a family spans blocks
    texts = list(ODD)
    for group in range(6):
        words = prose(80, 100 + group).split() + [f"w{group}x{i}" for i in range(120)]
        for copy in range(12):
            own = list(words)
            for k in np.random.default_rng(copy).integers(0, 200, copy):
                own[k] = f"new{k}"
            texts.append((1000 + 100 * group + copy, " ".join(own)))
    texts += texts[-3:]
    copy = texts[-1][1].split()
    copy[50] = "changed"
    texts += [(None, " ".join(copy)), (None, " ".join(copy))]  # reached only through its text

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words)} - {()} if len(words) < 2 else set(zip(words, words[1:]))

    sets, group = [shingles(t) for _, t in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
            group = [group[a] if g == group[b] else g for g in group]
    name = {g: min((texts[i][0] for i in range(len(texts)) if group[i] == g
                    and texts[i][0] is not None), default=None) for g in set(group)}
    want = sorted(((texts[i][0], len(sets[i]), name[group[i]]) for i in range(len(texts))), key=repr)
    table = spark.createDataFrame(texts, "doc_id long, text string").repartition(4)
    assert rows(near_duplicates.near_duplicate_groups(table, 2),
                "doc_id", "n_shingles", "component_id") == want


def test_dropping_near_duplicates_keeps_one_of_each(spark):
    text = prose(60, 4)
    table = spark.createDataFrame(
        [(5, text, "a"), (3, text, "b"), (3, text, "b"), (9, "other text", None), (1, None, "n"),
         (None, text, "c"), (2, "", "e")], "doc_id long, text string, stays string")
    kept = near_duplicates.drop_near_duplicates(table)
    assert kept.columns == table.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([3, 9, 1, None, 2])
