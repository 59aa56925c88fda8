"""Language of a text from its words, with character n-grams for words never seen.

A known word speaks for each language by its log frequency there. A word that is not among the
frequent ones is judged by its longest known character n-grams: five bytes first, then four, down to one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmart.llm.words import NON_LETTERS, WordBlock, word_blocks

UNDETERMINED = "und"
ORDERS = (5, 4, 3, 2, 1)
#: So many words decide fully; the rest of a long text only confirms them.
EVIDENCE = 12
#: Words, and n-grams of each size, that every language brings into the model.
MOST_FREQUENT = 50_000
#: Occurrences that count for a hash never seen in a language.
UNSEEN = 0.05
#: Counts that a task gathers before it passes them on.
HELD_COUNTS = 2_000_000


@dataclass
class Frequencies:
    """Log frequency of each known hash in each language, relative to the mean of the languages.

    Only the languages in which a hash occurs are stored, so the size grows with what the languages bring in,
    not with its product with their number.
    """

    hashes: np.ndarray
    first: np.ndarray  # per hash, where its languages begin, and the end
    language: np.ndarray
    gain: np.ndarray  # what its occurrences add to the log frequency of an unseen hash
    spread: np.ndarray  # per hash, UNSEEN over its mean frequency
    total: np.ndarray  # occurrences of all hashes, per language

    def find(self, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each hash is known, and its row."""
        if not len(self.hashes):
            return np.zeros(len(h), bool), np.zeros(len(h), int)
        at = np.minimum(np.searchsorted(self.hashes, h), len(self.hashes) - 1)
        return self.hashes[at] == h, at

    def logs(self, at: np.ndarray) -> np.ndarray:
        """The log frequencies of rows: a row each, a column per language."""
        rows, same = np.unique(at, return_inverse=True)
        value = -np.log(self.total + self.spread[rows, None])
        n = self.first[rows + 1] - self.first[rows]
        own = np.repeat(np.arange(len(rows)), n)
        places = self.first[rows][own] + np.arange(len(own)) - np.repeat(np.cumsum(n) - n, n)
        value[own, self.language[places]] += self.gain[places]
        return (value - value.mean(1, keepdims=True)).astype(np.float32)[same]

    @staticmethod
    def of(hashes: np.ndarray, language: np.ndarray, n: np.ndarray, total: np.ndarray, least: int) -> Frequencies:
        """From one count per hash and language; hashes that occur fewer than least times count as unseen.

        total: all occurrences in each language. A language with too little text to tell how often a
        hash occurs gets its mean frequency.
        """
        total = np.maximum(total, 1).astype(np.float32)
        order = np.argsort(hashes, kind="stable")
        hashes, language, n = hashes[order], language[order], n[order]
        known, at = np.unique(hashes, return_inverse=True)
        kept = np.bincount(at, n, len(known)) >= least
        mean = np.bincount(at, n / total[language], len(known))[kept] / len(total)
        counted = kept[at]
        first = np.concatenate(([0], np.cumsum(np.bincount(at, minlength=len(known))[kept]))).astype(int)
        gain = np.log(n[counted] / UNSEEN + 1).astype(np.float32)
        return Frequencies(known[kept], first, language[counted].astype(np.int32), gain, (UNSEEN / mean).astype(np.float32), total)


def ngrams(block: WordBlock, words: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams inside the chosen words, and the position in words of each one's word."""
    start, places = block.start[words], np.maximum(block.end[words] - block.start[words] - order + 1, 0)
    own = np.repeat(np.arange(len(words)), places)
    first = start[own] + np.arange(len(own)) - np.repeat(np.cumsum(places) - places, places)
    return block.span_hash(first, first + order), own


@dataclass
class LanguageModel:
    languages: list[str]
    words: Frequencies
    grams: dict[int, Frequencies]

    def evidence(self, block: WordBlock) -> np.ndarray:
        """Summed log frequencies: a row per text, a column per language."""
        h, n = block.hash, len(self.languages)
        known, at = self.words.find(h)
        value = np.zeros((len(h), n), np.float32)
        value[known] = self.words.logs(at[known])
        rest = np.flatnonzero(~known)
        _, first, same = np.unique(h[rest], return_index=True, return_inverse=True)
        words = rest[first]
        judged, open_ = np.zeros((len(words), n), np.float32), np.arange(len(words))
        for order in ORDERS:
            gram, own = ngrams(block, words[open_], order)
            known, at = self.grams[order].find(gram)
            found = np.bincount(own[known], minlength=len(open_))
            logs = self.grams[order].logs(at[known])
            total = np.column_stack([np.bincount(own[known], logs[:, k], len(open_)) for k in range(n)])
            judged[open_] = total / np.maximum(found, 1)[:, None]
            open_ = open_[found == 0]
        value[rest] = judged[same]
        return np.column_stack([np.bincount(block.row, value[:, k], block.rows) for k in range(n)])

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Position of the likeliest language and its share of the belief, per text."""
        best, share = [np.zeros(0, int)], [np.zeros(0)]
        for block in word_blocks(texts, NON_LETTERS):
            x = self.evidence(block)
            x = x * np.minimum(1, EVIDENCE / np.maximum(block.counts, 1))[:, None]
            p = np.exp(x - x.max(1, keepdims=True))
            best.append(np.argmax(x, 1))
            share.append(1 / p.sum(1))
        return np.concatenate(best), np.concatenate(share)


def summed(h: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct hash and the sum of its n."""
    order = np.argsort(h)
    h, n = h[order], n[order]
    first = np.flatnonzero(np.concatenate(([True], h[1:] != h[:-1]))) if len(h) else np.zeros(0, int)
    return h[first], np.add.reduceat(n, first) if len(h) else n


def occurrences(known: DataFrame, languages: list[str]) -> DataFrame:
    """Rows (size, hash, language, n) of all words (size 0) and n-grams (size: their bytes) of all texts."""
    code = {name: k for k, name in enumerate(languages)}

    def flush(held: dict[tuple[int, int], list]) -> Iterator[pa.RecordBatch]:
        for (size, language), parts in held.items():
            h, n = summed(*map(np.concatenate, zip(*parts)))
            for at in range(0, len(h), 100_000):
                part = h[at : at + 100_000].view(np.int64)
                columns = np.full(len(part), size), part, np.full(len(part), language), n[at : at + 100_000]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["size", "hash", "language", "n"])
        held.clear()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting = defaultdict(list), 0
        for batch in batches:
            own = np.array([code[x] for x in batch.column(1).to_pylist()], int)
            for block in word_blocks(batch.column(0), NON_LETTERS):
                spoken, h = own[block.row + block.first_row], block.hash
                for language in np.unique(spoken):
                    at = np.flatnonzero(spoken == language)
                    _, first, same = np.unique(h[at], return_index=True, return_inverse=True)
                    words, times = at[first], np.bincount(same)
                    held[0, language].append((h[words], times))
                    for size in ORDERS:
                        gram, word = ngrams(block, words, size)
                        held[size, language].append(summed(gram, times[word]))
                    waiting += sum(len(held[size, language][-1][0]) for size in (0, *ORDERS))
                if waiting > HELD_COUNTS:
                    yield from flush(held)
                    waiting = 0
        yield from flush(held)

    rows = known.select("text", "lang").mapInArrow(count, "size long, hash long, language long, n long")
    return rows.groupBy("size", "hash", "language").agg(F.sum("n").alias("n"))


def train_language(known: DataFrame) -> LanguageModel:
    """Count the words and n-grams of all rows (text, lang); rows without a language or text are left out.

    Only those most frequent in some language reach the model, as many for a rare language as for others.
    """
    known = known.filter("lang is not null and text is not null")
    languages = sorted(r["lang"] for r in known.select("lang").distinct().collect())
    if not languages:
        none = np.zeros(0, int)
        return LanguageModel([], Frequencies.of(none.view(np.uint64), none, none, none, 1), {})
    counts = occurrences(known, languages).persist(StorageLevel.DISK_ONLY)
    step = F.floor(F.log2("n") * 8)
    steps = counts.groupBy("size", "language", step.alias("step")).agg(F.count("*").alias("hashes"), F.sum("n").alias("n")).collect()
    total = np.zeros((1 + max(ORDERS), len(languages)))
    room, share = defaultdict(lambda: MOST_FREQUENT), []
    for r in sorted(steps, key=lambda r: -r["step"]):
        kind = r["size"], r["language"]
        total[kind] += r["n"]
        share.append((*kind, r["step"], min(1.0, room[kind] / r["hashes"])))
        room[kind] = max(0, room[kind] - r["hashes"])
    shares = known.sparkSession.createDataFrame(share, "size long, language long, step long, share double")
    frequent = counts.withColumn("step", step).join(F.broadcast(shares), ["size", "language", "step"])
    frequent = frequent.filter(F.pmod("hash", F.lit(1 << 20)) < F.col("share") * (1 << 20)).select("size", "hash").distinct()
    got = counts.join(frequent, ["size", "hash"]).select("size", "hash", "language", "n").toArrow()
    counts.unpersist()
    size, h, language, n = (got[name].to_numpy() for name in got.column_names)

    def frequencies(of: int, least: int) -> Frequencies:
        own = size == of
        return Frequencies.of(h[own].view(np.uint64), language[own], n[own], total[of], least)

    return LanguageModel(languages, frequencies(0, 2), {k: frequencies(k, 3) for k in ORDERS})


def predicted_language(model: LanguageModel, text: str = "text") -> Column:
    """A struct (lang_pred, score) for a whole text; NULL and texts without a letter are undetermined."""
    names = pa.array([*model.languages, UNDETERMINED])

    def predict(t: pa.Array) -> pa.Array:
        if not model.languages:
            best, share = np.zeros(len(t), int), np.zeros(len(t))
        else:
            best, share = model.predict(t)
        return pa.StructArray.from_arrays([names.take(pa.array(best)), pa.array(share, pa.float64())], ["lang_pred", "score"])

    none = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    guess = F.arrow_udf(predict, "lang_pred string, score double")(F.col(text))
    return F.when(F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)), guess).otherwise(none)
