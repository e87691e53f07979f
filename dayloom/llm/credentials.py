"""Find credentials in texts: fixed patterns, then sliding-window entropy.

Strings made of key characters are searched with a window that moves one character at
a time and keeps its letter counts, so the Shannon entropy of every window costs one
removal and one addition. Windows above the limit of their character class become
spans, unless an allow-list explains the string. Parts of a string are judged on their
own as well, so a name, date or path before a key does not hide it. In links only the host
and a plain path are public: passwords and the paths of known webhooks are always spans.
"""

from __future__ import annotations

import re
from collections import Counter
from math import log2

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.llm.batches import prepare_workers
from dayloom.llm.spans import SPANS, digest_columns
from dayloom.sources.catalog import scan_table

ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
    r"([A-Za-z0-9+/_.=-]+)", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ["assign", "access", "hex"]
ENTROPY = "entropy"

WINDOW = 20
#: Character classes from narrow to wide, with the entropy (bits per character) that a
#: window of their random strings nearly always exceeds.
CLASSES = [
    (re.compile(r"[0-9a-f]+|[0-9A-F]+"), 2.9),
    (re.compile(r"[A-Za-z0-9]+"), 3.5),
    (re.compile(r"[A-Za-z0-9+/_=%-]+"), 3.6),
]
#: Key characters; "+", "/" and "=" may be percent-encoded, as in the values of links.
CANDIDATE = re.compile(r"(?:[A-Za-z0-9+/_=-]|%%(?:2[BFbf]|3[Dd])){%d,}" % WINDOW)
VALUE = re.compile(r"[^=]+=*")
PART = re.compile(r"[A-Za-z0-9+]{%d,}" % WINDOW)
#: Words and numbers before a key, as in "2024-05-01_sample_".
LABELS = re.compile(r"(?:(?:[0-9]+|[A-Za-z]+)[/_-]+)+")
MIXED = re.compile(r"(?=.*[a-z])(?=.*[A-Z]).*[0-9]")

#: The host and path of a link, after the user's name and password.
LINK = re.compile(r"""https?:(?://[^\s/?#"'<>]*@)?([^\s?#"'<>`\\{}|^,;&]*)""", re.I)
PASSWORD = re.compile(r"""://[^\s/?#:@"'<>]*:([^\s/?#"'<>]+)@""")
#: Webhooks whose path is the key to them.
WEBHOOK = re.compile(
    r"//(?:hooks\.slack(?:-gov)?\.com/(?:services|workflows|triggers)"
    r"|(?:[a-z]+\.)?discord(?:app)?\.com/api/(?:v[0-9]+/)?webhooks"
    r"|(?:[a-z0-9-]+\.)?webhook\.office\.com/webhookb2|outlook\.office(?:365)?\.com/webhook"
    r"|hooks\.zapier\.com/hooks/catch|maker\.ifttt\.com/trigger/[^\s/?#]+(?:/json)?/with/key"
    r"|hook\.(?:[a-z0-9]+\.)?(?:make|integromat)\.com|api\.telegram\.org(?=/bot[0-9]))"
    r"""/([^\s?#"'<>()\[\]{},;]+)""", re.I)
#: What stands for a password or key in instructions.
STAND_IN = re.compile(
    r"(?:my|your)?[-_]?(?:pass(?:word|wd)?|pwd|pw|secret|token|key)$|[*.x]+$|[{\[]|\$[{(]|%[s(]|(?-i:\$[A-Z_]+$)"
    r"|.*(?:example|placeholder|changeme|your[-_]|xxxx|\.\.\.)", re.I)

#: Texts without any of these hold neither a fixed pattern nor a candidate string.
GATE = (r"(?i)password|passwd|secret|token|api_?key|AKIA|://[^\s/?#]*:[^\s/?#]*@|hook|telegram"
        r"|(?:[a-z0-9+/_=-]|%%2[bf]|%%3d){%d}" % WINDOW)

#: Strings that look random but are public: identifiers, digests, placeholders, dates.
ALLOWED = re.compile(
    r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"
    r"|\d{4}-\d\d-\d\d|.*(?:example|sample|placeholder|changeme|your[-_]|xxxx|0123456|abcdef)"
    r"|[0-9_=+/-]+$|[A-Za-z_=+/-]+$", re.I)
#: Text before a string that says it is public: checksums, embedded media.
ALLOWED_BEFORE = re.compile(
    r"(?:\b(?:sha\d*|md5|integrity|checksum|digest|commit|uuid|isbn|doi)\W{0,3}"
    r"|;base64,)$", re.I)
BEFORE = 20

_C_LOG_C = [0.0] + [c * log2(c) for c in range(1, WINDOW + 1)]


def random_ranges(string: str, limit: float, window: int = WINDOW) -> list[tuple[int, int]]:
    """Ranges covered by windows of ``string`` with at least ``limit`` bits a character."""
    counts: Counter[str] = Counter()
    total, found = 0.0, []
    for i, char in enumerate(string):
        if i >= window:
            gone = string[i - window]
            n = counts[gone]
            total += _C_LOG_C[n - 1] - _C_LOG_C[n]
            counts[gone] = n - 1
        n = counts[char]
        total += _C_LOG_C[n + 1] - _C_LOG_C[n]
        counts[char] = n + 1
        if i >= window - 1 and log2(window) - total / window >= limit:
            start = i - window + 1
            if found and start <= found[-1][1]:
                found[-1][1] = i + 1
            else:
                found.append([start, i + 1])
    return [(a, b) for a, b in found]


def _key_ranges(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """Ranges of ``text`` that look random in its string of key characters from ``start``
    to ``end``: in the whole string, in each value after a "=", in what follows the labels
    of an allowed value, and in each part between separators."""
    found = []

    def judge(a: int, b: int) -> bool:
        """Whether the string from ``a`` to ``b`` is not on the allow-list."""
        if b - a < WINDOW or ALLOWED_BEFORE.search(text, max(0, a - BEFORE), a):
            return True
        string = text[a:b]
        if ALLOWED.match(string):
            return False
        limit = next(limit for chars, limit in CLASSES if chars.fullmatch(string))
        found.extend((a + i, a + j) for i, j in random_ranges(string, limit))
        return True

    if ALLOWED_BEFORE.search(text, max(0, start - BEFORE), start):
        return []
    judge(start, end)
    for value in VALUE.finditer(text, start, end):
        a, b = value.span()
        if not judge(a, b) and (labels := LABELS.match(text, a, b)) and MIXED.match(
                text, labels.end(), b):
            judge(labels.end(), b)
    for part in PART.finditer(text, start, end):
        judge(*part.span())
    out: list[tuple[int, int]] = []
    for a, b in sorted(found):
        if out and a <= out[-1][1]:
            out[-1] = out[-1][0], max(b, out[-1][1])
        else:
            out.append((a, b))
    return out


def secret_spans(text: str) -> list[tuple[str, int, int, bool]]:
    """All spans of one text as (kind, start, end, base)."""
    spans = [("assign", *m.span(), True) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    spans += [("access", *m.span(), True) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    spans += [("hex", *m.span(), True) for m in HEX.finditer(text)]
    public: list[tuple[int, int]] = []
    if "://" in text:
        public = [m.span(1) for m in LINK.finditer(text)]
        spans += [(ENTROPY, *m.span(1), False) for pattern in (PASSWORD, WEBHOOK)
                  for m in pattern.finditer(text) if not STAND_IN.match(m[1])]
    covered = sorted([(a, b) for _, a, b, _ in spans] + public)
    at, reach = 0, 0
    for m in CANDIDATE.finditer(text):
        while at < len(covered) and covered[at][0] <= m.start():
            reach = max(reach, covered[at][1])
            at += 1
        if reach < m.end():
            spans += [(ENTROPY, a, b, False) for a, b in _key_ranges(text, *m.span())]
    return spans


def find_secrets(documents: DataFrame, text: str = "text", column: str = "secrets") -> DataFrame:
    """Add ``column``, the array of secret spans of each text (see ``spans``).

    All rows and other columns stay. A null or empty text has an empty array. Strings
    inside a span of a fixed pattern are not reported again.
    """
    prepare_workers(documents.sparkSession)

    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        maybe = pc.match_substring_regex(texts, GATE)
        found = [[] for _ in range(len(texts))]
        for row in pc.indices_nonzero(maybe).to_pylist():
            found[row] = [dict(zip(("kind", "start", "end", "base"), s))
                          for s in secret_spans(texts[row].as_py())]
        return pa.array(found, pa.list_(pa.struct([
            ("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
            ("base", pa.bool_())])))

    return documents.withColumn(column, spans.asNondeterministic()(text))


def mask_secrets(documents: DataFrame, mask: str = "[secret]") -> DataFrame:
    """Replace every secret in ``text`` by ``mask`` and recount ``n_chars``.

    No row is lost. Texts without secrets, null ones included, stay as they are.
    """
    prepare_workers(documents.sparkSession)

    @F.arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        maybe = pc.match_substring_regex(texts, GATE).fill_null(False)
        changed, rows = [], []
        for row in pc.indices_nonzero(maybe).to_pylist():
            text = texts[row].as_py()
            out, at = [], 0
            for start, end in sorted(s[1:3] for s in secret_spans(text)):
                if start >= at:
                    out += [text[at:start], mask]
                at = max(at, end)
            if out:
                changed.append("".join(out) + text[at:])
                rows.append(row)
        keep = pa.array([False] * len(texts)).to_numpy(zero_copy_only=False).copy()
        keep[rows] = True
        return pc.replace_with_mask(texts, pa.array(keep), pa.array(changed, texts.type))

    columns = documents.columns
    cleaned = documents.withColumn("text", masked.asNondeterministic()("text"))
    if "n_chars" in columns:
        cleaned = cleaned.withColumn("n_chars", F.when(
            F.col("text").isNull(), F.col("n_chars")
        ).otherwise(F.char_length("text").cast(documents.schema["n_chars"].dataType)))
    return cleaned


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many secrets of each fixed pattern it holds, and all spans."""
    found = find_secrets(scan_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "secrets").select(
        "doc_id", *digest_columns(F.col("secrets"), KINDS, [ENTROPY]))
