"""Byte-level BPE tokenizers, read from a tokenizer.json file on each executor."""

from __future__ import annotations

import json
import os
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How byte-level BPE cuts a text into pre-tokens before merging.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Pre-tokens whose piece counts a worker remembers; beyond that it starts anew.
REMEMBERED = 500_000


def default_tokenizer(name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Tokenizer:
    """Ids exactly as the tokenizers library gives them, special strings in a text included."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        if spec["model"]["type"] != "BPE" or (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel" or spec["normalizer"]:
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self.path = path
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        letters = byte_letters()
        ranks = {bytes(letters[c] for c in w): i for w, i in spec["model"]["vocab"].items() if w not in self.special}
        self.fast = tiktoken.Encoding("byte-level", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens=self.special)
        self.pre_token = regex.compile(PRE_TOKEN)
        self.between = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.pieces: dict[str, int] = {}

    @cache
    def _plain(self):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer as Plain

        return Plain.from_file(self.path)

    def ids(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # a run of about a million spaces is too much for its pattern matcher
            return np.array(self._plain().encode(text, add_special_tokens=False).ids, np.uint32)

    def count(self, text: str) -> int:
        """Number of ids, from how often each distinct pre-token occurs and its count of pieces."""
        total, parts = 0, [text]
        if self.special and self.between.search(text):
            parts = self.between.split(text)
            total = len(parts) - 1
        times = Counter()
        for part in parts:
            times.update(self.pre_token.findall(part))
        if len(self.pieces) > REMEMBERED:
            self.pieces.clear()
        for word in [w for w in times if w not in self.pieces]:
            self.pieces[word] = len(self.fast.encode_ordinary(word)) if len(word) < 100_000 else len(self.ids(word))
        return total + sum(n * self.pieces[word] for word, n in times.items())


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else the next from U+0100."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


@cache
def load(path: str) -> Tokenizer:
    return Tokenizer(path)


def token_count(path: str, text: str = "text") -> Column:
    """Tokens of a whole text, without added special tokens. NULL has none.

    Each worker counts the pieces of a pre-token once and joins the counts to the pre-token
    frequencies of every text it reads. No ids are kept and nothing is shuffled: a join over the
    cluster would move a row for every distinct word of every text, more than the texts themselves.
    """

    def count(texts: pa.Array) -> pa.Array:
        tokenizer = load(path)
        return pa.array([tokenizer.count(t.as_py() or "") for t in texts], pa.int64())

    return F.arrow_udf(count, "long")(F.col(text))
