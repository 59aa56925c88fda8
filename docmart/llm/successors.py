"""What follows the last one or two words: hashed contexts that guess the next token of a text.

Every context of a training corpus has a cell in a table of fixed size. A cell keeps the context whose
most frequent successor was seen most often, that successor, and both counts. A token is first coded as
up to two bits: is it the word expected after the last two words, and if not, the one expected after the
last word? Each bit mixes three predictors: how reliable the asking context is, what the other context
says, and how many guesses in a row were just right in this text. The last one also picks the weights,
so that they adapt while a text is read: a passage the corpus knows soon costs next to nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmart.llm.words import WordBlock, mix, released, word_blocks

CELL_BITS, CHECK_BITS, WORD_BITS = 19, 15, 30  # a key: cell and check of the context, then the successor
CELLS = 1 << CELL_BITS
CHUNK = 1 << 19  # tokens counted at a time
END = np.uint64(0x9DDFEA08EB382D69)  # stands for the end of a text, and for what is before its first word
TRUST = 20  # classes of a context's counts
OTHERS = TRUST + 2  # no other guess, the same guess by class, a different one
RUNS = 4  # right guesses in a row: 0 to 3 or more
STATES = 2 * TRUST * OTHERS * RUNS


def tokens(block: WordBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens in order, each text closed by an end; the places of the words, and of the ends."""
    word_at = np.arange(len(block.row)) + block.row
    end_at = np.cumsum(block.counts) + np.arange(block.rows)
    h = np.full(len(word_at) + block.rows, END)
    h[word_at] = block.hash
    return h, word_at, end_at


def keys(h: np.ndarray, end_at: np.ndarray) -> list[np.ndarray]:
    """Keys of each token after its last word, and after its last two."""
    one = np.concatenate(([END], h))[: len(h)]
    two = np.concatenate(([END, END], h))[: len(h)]
    two[end_at[:-1] + 1] = END
    low = np.uint64((1 << WORD_BITS) - 1)
    return [mix(context) & ~low | h & low for context in (one + np.uint64(1), one * np.uint64(0x9E3779B97F4A7C15) + two)]


def strongest(key: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One key for each used cell, how often it occurs, and how often its context does."""
    key = np.sort(key)
    first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
    key, hits = key[first], np.diff(np.append(first, len(key)))
    context = key >> np.uint64(WORD_BITS)
    begin = np.flatnonzero(np.concatenate(([True], context[1:] != context[:-1])))
    total = np.repeat(np.add.reduceat(hits, begin), np.diff(np.append(begin, len(key))))
    cell = key >> np.uint64(64 - CELL_BITS)
    begin = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1])))
    rank = hits * len(key) - np.arange(len(key)) + len(key) - 1  # most hits first, then the smallest key
    best = np.maximum.reduceat(rank, begin)
    best = len(key) - 1 - best % len(key)
    return key[best], hits[best], total[best]


class Successors:
    """A table of contexts for one length. Tables that are only asked keep their counts in half the space."""

    def __init__(self, kind: type = np.int64):
        self.key = np.zeros(CELLS, np.uint64)
        self.hits, self.total = np.zeros(CELLS, kind), np.zeros(CELLS, kind)

    def add(self, key: np.ndarray) -> None:
        """Count more keys. A context or successor seen more often than a cell's own takes its place."""
        key, hits, total = strongest(key)
        cell = (key >> np.uint64(64 - CELL_BITS)).astype(np.int64)
        same = (self.key[cell] ^ key) >> np.uint64(WORD_BITS) == 0
        total = total + np.where(same, self.total[cell], 0)
        hits = hits + np.where(self.key[cell] == key, self.hits[cell], 0)
        self.total[cell[same]] = total[same]
        won = hits > self.hits[cell]
        cell = cell[won]
        self.key[cell], self.hits[cell], self.total[cell] = key[won], hits[won], total[won]

    def ask(self, key: np.ndarray, counted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each key: the expected successor, whether it came true, and the class of its counts (-1: no guess).

        counted: which keys are themselves in the table; they are judged by the counts of all others.
        """
        cell = (key >> np.uint64(64 - CELL_BITS)).astype(np.int64)
        own, hits, total = self.key[cell], self.hits[cell], self.total[cell]
        right = own == key
        hits, total = hits - (right & counted), total - counted
        guess = ((own ^ key) >> np.uint64(WORD_BITS) == 0) & (hits > 0)
        share = hits / np.maximum(total, 1)
        trust = np.digitize(hits, [2, 4, 16]) * 5 + np.digitize(share, [0.1, 0.3, 0.6, 0.95])
        return own & np.uint64((1 << WORD_BITS) - 1), right & guess, np.where(guess, trust, -1)


def count_successors(texts: DataFrame) -> list[Successors]:
    """Tables for one and two words, from all of texts (text). A task sends one row for each used cell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, waiting, size = [Successors(), Successors()], [], 0

        @released
        def add(found: list) -> None:
            for table, parts in zip(tables, zip(*found)):
                table.add(np.concatenate(parts))

        for batch in batches:
            for block in word_blocks(batch.column(0)):
                h, _, end_at = tokens(block)
                waiting.append(keys(h, end_at))
                size += len(h)
                if size >= CHUNK:
                    add(waiting)
                    waiting, size = [], 0
        if waiting:
            add(waiting)
        for words, table in enumerate(tables):
            used = np.flatnonzero(table.hits)
            for at in range(0, len(used), 100_000):
                part = used[at : at + 100_000]
                columns = [part * 2 + words, table.key[part].view(np.int64), table.hits[part], table.total[part]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["cell", "key", "hits", "total"])

    found = texts.mapInArrow(run, "cell long, key long, hits long, total long").repartition("cell")
    found = found.groupBy("cell", "key").agg(F.sum("hits").alias("hits"), F.sum("total").alias("total"))
    best = F.max(F.struct("hits", "key")).alias("best")
    found = found.groupBy("cell", F.shiftrightunsigned("key", WORD_BITS).alias("context")).agg(best, F.sum("total").alias("total"))
    found = found.groupBy("cell").agg(F.max(F.struct("best.hits", "best.key", "total")).alias("s")).select("cell", "s.*").toArrow()
    cell, tables = found["cell"].to_numpy(), [Successors(np.float32), Successors(np.float32)]
    for words, table in enumerate(tables):
        own = cell % 2 == words
        table.key[cell[own] // 2] = found["key"].to_numpy()[own].view(np.uint64)
        table.hits[cell[own] // 2], table.total[cell[own] // 2] = found["hits"].to_numpy()[own], found["total"].to_numpy()[own]
    return tables


def questions(block: WordBlock, tables: list[Successors], counted: np.ndarray) -> tuple[np.ndarray, ...]:
    """The state of both bits of each token (-1: not asked), whether each is set, and the places of words and ends.

    counted: which texts the tables were made from.
    """
    h, word_at, end_at = tokens(block)
    counted = np.repeat(counted, block.counts + 1)
    (last, right1, trust1), (both, right2, trust2) = (t.ask(k, counted) for t, k in zip(tables, keys(h, end_at)))
    right = np.concatenate(([False], right1 | right2))[: len(h)]  # of the token before
    right[end_at[:-1] + 1] = False
    run = right.astype(np.int64)
    for _ in range(RUNS - 2):
        run = np.where(right, 1 + np.concatenate(([0], run))[: len(h)], 0)
    agree = last == both
    other = np.where(trust1 < 0, 0, np.where(agree, trust1 + 1, OTHERS - 1))
    first = np.where(trust2 < 0, -1, (trust2 * OTHERS + other) * RUNS + run)
    other = np.where(trust2 < 0, 0, OTHERS - 1)
    asked = (trust1 >= 0) & ~right2 & ((trust2 < 0) | ~agree)
    second = np.where(asked, ((TRUST + trust1) * OTHERS + other) * RUNS + run, -1)
    return np.stack([first, second]), np.stack([right2, right1 & asked]), word_at, end_at
