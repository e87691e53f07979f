"""Token identifiers of texts under a ``tokenizer.json``.

A plain byte-level vocabulary is also a list of ranks, which ``tiktoken`` applies several
times as fast as ``tokenizers`` does. Both give the same identifiers if every entry's own
text comes out as that entry alone, which is checked. All other vocabularies, and the few
texts with more white space in a row than ``tiktoken`` can split, go to ``tokenizers``.
"""

from __future__ import annotations

import json
import os

import numpy as np
import tiktoken

from dayloom.llm.token_counts import SPLIT, byte_letters


class TokenIds:
    """Turns a text into the identifiers of its tokens, without added special tokens."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.ranked = self._ranks(json.loads(definition))

    def _ranks(self, parts: dict) -> tiktoken.Encoding | None:
        """The vocabulary as ranks, or None if ranks could give other identifiers."""
        model, split = parts["model"], parts.get("pre_tokenizer") or {}
        added = parts.get("added_tokens") or []
        plain = (model.get("type") == "BPE" and split.get("type") == "ByteLevel"
                 and split.get("use_regex", True) and not split.get("add_prefix_space")
                 and not parts.get("normalizer") and not model.get("dropout")
                 and not any(t[how] for t in added
                             for how in ("single_word", "lstrip", "rstrip", "normalized")))
        if not plain:
            return None
        special = {t["content"]: t["id"] for t in added}
        words = {word: i for word, i in model["vocab"].items() if word not in special}
        merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        order = [words.get(left + right, -1) for left, right in merges]
        byte = {letter: bytes([i]) for i, letter in enumerate(byte_letters())}
        if (order != sorted(order) or not byte.keys() <= words.keys()
                or any(letter not in byte for word in words for letter in word)
                or any([t.id for t in self.tokenizer.model.tokenize(word)] != [i]
                       for word, i in words.items())):
            return None
        return tiktoken.Encoding(
            "ranks", pat_str=SPLIT, special_tokens=special,
            mergeable_ranks={b"".join(map(byte.get, word)): i for word, i in words.items()})

    def __call__(self, text: str) -> np.ndarray:
        if self.ranked:
            try:
                return self.ranked.encode_to_numpy(text, allowed_special="all")
            except ValueError:  # about a million white-space characters in a row
                pass
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
