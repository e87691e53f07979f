"""Count the tokens of texts by byte-pair merging, without producing identifiers.

A word starts as one symbol per byte. The adjacent pair of lowest rank merges first,
again and again, until no pair has a rank; each merge takes one symbol away. A heap
finds the next pair and a linked list finds its neighbours, so a word of ``n`` bytes
takes ``n log n`` steps, however long it is.
"""

from __future__ import annotations

import json
import os
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.llm.batches import prepare_workers
from dayloom.llm.pieces import PieceCache
from dayloom.sources.catalog import scan_table

#: The split pattern of byte-level vocabularies.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: ``\s`` as Unicode defines white space, without the separators 1C to 1F.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LIMIT = 1024


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: the byte's own
    character if it is printable, else the next free one from U+0100."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(free)) for b in range(256)]


class MergeCounter:
    """Token counts under the merges of a byte-level ``tokenizer.json``."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        if model.get("model", {}).get("merges") is None:
            raise ValueError("tokens are counted for byte-level vocabularies with merges (type BPE)")
        letters = byte_letters()
        number = {letter: i for i, letter in enumerate(letters)}
        self.merged: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(model["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            whole = number.setdefault(left + right, len(number))
            self.merged.setdefault((number[left], number[right]), (rank, whole))
        special = sorted((t["content"] for t in model.get("added_tokens", [])), key=len)[::-1]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.split = regex.compile(
            SPLIT.replace(r"[^\s", f"[^{SPACE}").replace(r"\s", f"[{SPACE}]")
            .replace(r"\S", f"[^{SPACE}]"))

    def merges(self, symbols: bytes) -> int:
        """How many merges the bytes of one word undergo."""
        symbol: list[int | None] = list(symbols)
        n = len(symbol)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        merged = self.merged
        heap = [(*found, i) for i in range(n - 1)
                if (found := merged.get((symbol[i], symbol[i + 1])))]
        heapify(heap)
        # Entries order by rank, then (one rank has one result) by place: leftmost first.
        done = 0
        while heap:
            _, whole, i = heappop(heap)
            j = after[i]
            if symbol[i] is None or j == n or merged.get(
                    (symbol[i], symbol[j]), (0, -1))[1] != whole:
                continue  # a neighbour merged meanwhile
            symbol[i], symbol[j] = whole, None
            after[i] = after[j]
            if after[j] < n:
                before[after[j]] = i
                if found := merged.get((whole, symbol[after[j]])):
                    heappush(heap, (*found, i))
            if before[i] >= 0 and (found := merged.get((symbol[before[i]], whole))):
                heappush(heap, (*found, before[i]))
            done += 1
        return done

    def count(self, text: str) -> int:
        """Tokens of ``text``; a special token's own string counts as one."""
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1 + sum(
            len(data := word.encode()) - (self.merges(data) if len(data) > 1 else 0)
            for part in parts for word in self.split.findall(part))


def count_tokens(documents: DataFrame, tokenizer: str, text: str = "text",
                 column: str = "n_tokens") -> DataFrame:
    """Add ``column``: the number of tokens of each text under the vocabulary in the
    file ``tokenizer``.

    All rows and other columns stay. Null and empty texts have no tokens. Each distinct
    piece of a batch is merged once, and its count is reused.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    with open(tokenizer, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        out = np.zeros(len(texts), np.int64)
        for part, values, index, first in _cache(definition).rows(texts):
            total = np.zeros(len(index) + 1, np.int64)
            np.cumsum(np.array(values, np.int64)[index] if values else [], out=total[1:])
            rows = slice(part.first_row, part.first_row + len(first) - 1)
            out[rows] = total[first[1:]] - total[first[:-1]]
        return pa.array(out)

    return documents.withColumn(column, counted.asNondeterministic()(text))


_caches: dict[int, PieceCache] = {}


def _cache(definition) -> PieceCache:
    """This worker's cache for a broadcast vocabulary; one vocabulary is kept at a time."""
    key = hash(definition.value)
    if key not in _caches:
        _caches.clear()
        counter = MergeCounter(definition.value)
        _caches[key] = PieceCache(lambda pieces: [counter.count(p) for p in pieces])
    return _caches[key]


def token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None,
                 limit: int = LIMIT) -> DataFrame:
    """Per document: bytes, tokens, and whether it exceeds ``limit`` tokens."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    documents = scan_table(spark, folder, "documents").select(
        "doc_id", "text",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"))
    return count_tokens(documents, tokenizer).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
