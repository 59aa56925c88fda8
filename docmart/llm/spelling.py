"""Spelling variants: words that one inserted, deleted or replaced letter turns into each other.

A pair of such words is found through rare bigrams. Each word has a prefix, its three rarest bigrams,
and two pivots, the rarest pair of its prefix that does not overlap. One change leaves at least one
pivot of the word with the rarer prefix whole, and the other word has it in its own prefix. Pivots are
therefore looked up among prefixes, at the places where one change can have moved them:

* if the change lies behind the first pivot, both words begin alike up to that pivot's end;
* otherwise they end alike from the second pivot on, which is the same thing for the reversed words;
* of what follows, the first or the second half is the same in both as well.

These three make one key of an equality join, so frequent bigrams do not bring all words together.
The few pairs found are then verified.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Latin letters up to U+00FF, once A-Z are in lower case.
WORD = re.compile("[a-zÀ-ÿ]+")
PREFIX, PIVOTS = 3, 2
_HELD_WORDS = 200_000


def count_words(docs: DataFrame, least_length: int = 1) -> DataFrame:
    """Rows (word, n) over all whole texts of docs; words are counted in each task before they move."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def counted() -> pa.RecordBatch:
            words = [w for w in seen if len(w) >= least_length]
            return pa.RecordBatch.from_arrays(
                [pa.array(words, pa.string()), pa.array([seen[w] for w in words], pa.int64())], ["word", "n"]
            )

        for batch in batches:
            for text in batch.column(0):
                seen.update(WORD.findall((text.as_py() or "").encode().lower().decode()))
                if len(seen) > _HELD_WORDS:
                    yield counted()
                    seen.clear()
        yield counted()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def choose_pivots(places: list[int], cost: dict[int, int], pivots: int = PIVOTS) -> list[int]:
    """The cheapest bigrams, by dynamic programming, of which no two overlap. places: rising."""
    best: list[tuple[float, list[int]]] = [(0, [])] + [(math.inf, [])] * pivots
    earlier = [best]  # earlier[i]: the best choices among the first i places
    for i, at in enumerate(places):
        free = next(k for k in range(i, -1, -1) if k == 0 or places[k - 1] <= at - 2)
        best = [earlier[i][0]] + [
            min(earlier[i][k], (earlier[free][k - 1][0] + cost[at], [*earlier[free][k - 1][1], at]), key=lambda x: x[0])
            for k in range(1, pivots + 1)
        ]
        earlier.append(best)
    return best[pivots][1]


def _keys(side: str, word: str, end: int, length: int) -> Iterator[str]:
    """What a word shares with its neighbours of some length that begin alike up to `end`."""
    half = end + (length - end) // 2
    yield f"{side}1 {end} {length} {word[:half]}"
    if length - half <= len(word) - end:
        yield f"{side}2 {end} {length} {word[:end]} {word[len(word) - (length - half):]}"


def word_keys(word: str, rarity: dict[str, int]) -> tuple[list[str], list[str]]:
    """Keys under which a word is found, from its prefix, and keys that it looks for, from its pivots."""
    size, back = len(word), word[::-1]
    rank = {i: (rarity[word[i : i + 2]], word[i : i + 2]) for i in range(size - 1)}
    last = sorted(rank.values())[PREFIX - 1]
    places = [i for i in rank if rank[i] <= last]  # equal bigrams stay together
    first, *_, second = choose_pivots(places, {i: rank[i][0] for i in places})
    held = {k for i in places for k in (*_keys("<", word, i + 2, size), *_keys(">", back, size - i, size))}
    asked = {
        k
        for length in (size - 1, size, size + 1)
        for side, text, end in (("<", word, first + 2), (">", back, size - second))
        if length >= end
        for k in _keys(side, text, end, length)
    }
    return sorted(held), sorted(asked)


def near_words(words: DataFrame, scratch: str) -> DataFrame:
    """Rows (word, n, near, near_n), both ways round, for all pairs of words (word, n) one change apart.

    Words need at least four letters. The bigrams of Latin letters are some thousands at most, so their
    counts go to every task.
    """
    spark = words.sparkSession
    grams = F.transform(F.sequence(F.lit(1), F.char_length("word") - 1), lambda i: F.substring("word", i, F.lit(2)))
    rarity = {r["gram"]: r["count"] for r in words.select(F.explode(grams).alias("gram")).groupBy("gram").count().collect()}

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = lambda key: int.from_bytes(hashlib.blake2b(key.encode(), digest_size=8).digest(), "little", signed=True)
        for batch in batches:
            keys = [word_keys(w, rarity) for w in batch.column(0).to_pylist()]
            both = [pa.array([[number(k) for k in pair[side]] for pair in keys], pa.list_(pa.int64())) for side in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *both], ["word", "n", "held", "asked"])

    words.select("word", "n").mapInArrow(keyed, "word string, n long, held array<long>, asked array<long>").write.parquet(scratch)
    stored = spark.read.parquet(scratch)
    held = stored.select("word", "n", F.explode("held").alias("key"))
    asked = stored.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.explode("asked").alias("key"))
    pairs = held.join(asked, "key").filter((F.col("word") != F.col("near")) & (F.levenshtein("word", "near", 1) == 1))
    pairs = pairs.select("word", "n", "near", "near_n")
    return pairs.union(pairs.select("near", "near_n", "word", "n")).distinct()


def spelling_variants(
    spark: SparkSession, docs: DataFrame, scratch: str, least_length: int = 6, least_count: int = 5, factor: int = 5
) -> DataFrame:
    """Group the words of all texts (column text; NULL has none) by the spelling they are variants of.

    Words have at least `least_length` letters and `least_count` occurrences. Returns per word: form, its most
    frequent near word (ties: the first in code-point order) if that is at least `factor` times as frequent,
    else NULL; root, where following the forms ends; n, n_near and form_n, the counts of the word, its near
    words and its form. Other columns of docs are ignored. scratch: a new folder.
    """
    counted = count_words(docs, least_length).filter(F.col("n") >= least_count)
    counted.write.parquet(f"{scratch}/words")
    words = spark.read.parquet(f"{scratch}/words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(words, f"{scratch}/keys").groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    taken = -F.col("best.less") >= factor * F.col("n")
    words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(taken, F.col("best.form")).alias("form"), F.when(taken, -F.col("best.less")).alias("form_n"),
    ).write.parquet(f"{scratch}/forms")
    forms = spark.read.parquet(f"{scratch}/forms")

    # Each step doubles how far a word sees. Counts rise by the factor from form to form, which bounds the steps.
    most = words.agg(F.max("n")).first()[0] or 1
    steps = math.ceil(math.log2(max(1, math.log(most / least_count, factor) + 1))) if most > least_count else 0
    roots = forms.filter("form is not null").select("word", F.col("form").alias("root"))
    for step in range(steps):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")).write.parquet(f"{scratch}/roots{step}")
        roots = spark.read.parquet(f"{scratch}/roots{step}")
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
