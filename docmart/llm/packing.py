"""Packing documents into training sequences of a fixed length.

Which lengths share a sequence depends only on how many pieces there are of each length, at most
one number per length. From these counts the plan fills one sequence after another (best two fit):
it takes the longest piece left and then the longest that still fits, and at the end trades the
smallest piece for two others if those fill the gap better. The same mix repeats as often as its
lengths last. Pieces then find their place by their rank among all pieces of their length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docmart.llm.tokens import Tokenizer, load

#: Pieces of one length that are ranked in one group, at most about.
RANKED_TOGETHER = 100_000
#: Tokens that a worker holds before it passes their pieces on.
TOKENS_HELD = 1 << 18


def cut(tokens: int, capacity: int) -> list[int]:
    """Lengths of a document's pieces: all full but the first."""
    first = (tokens - 1) % capacity + 1
    return [first] + [capacity] * ((tokens - first) // capacity)


def pieces(path: str, capacity: int, text: str = "text", end_id: int = 0, with_ids: bool = False) -> Column:
    """Array of a text's pieces: piece, start, length, ids_crc32 and, if wanted, ids."""
    kind = "piece:int,start:long,length:long,ids_crc32:long" + ",ids:array<int>" * with_ids

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return cut_texts(batches, load(path), capacity, end_id, with_ids)

    return F.arrow_udf(run, f"array<struct<{kind}>>")(F.col(text))


def cut_texts(batches: Iterator[pa.Array], tokenizer: Tokenizer, capacity: int, end_id: int, with_ids: bool) -> Iterator[pa.Array]:
    """The pieces of each text. They are passed on after some TOKENS_HELD tokens, however many texts a batch has."""
    for texts in batches:
        held, size = [], 0
        for t in texts:
            held.append(np.append(tokenizer.ids(t.as_py() or ""), end_id).astype("<u4"))
            size += len(held[-1])
            if size >= TOKENS_HELD:
                yield piece_lists(held, capacity, with_ids)
                held, size = [], 0
        if held:
            yield piece_lists(held, capacity, with_ids)


def piece_lists(texts: list[np.ndarray], capacity: int, with_ids: bool) -> pa.Array:
    """The pieces of texts given by their ids."""
    rows, ends = [], [0]
    for ids in texts:
        start = 0
        for k, n in enumerate(cut(len(ids), capacity)):
            rows.append((k, start, n, zlib.crc32(ids[start : start + n])))
            start += n
        ends.append(len(rows))
    piece, start, length, crc = np.array(rows, np.int64).T
    columns = {"piece": pa.array(piece.astype(np.int32)), "start": pa.array(start), "length": pa.array(length), "ids_crc32": pa.array(crc)}
    if with_ids:
        bounds = np.append(0, np.cumsum(length)).astype(np.int32)
        columns["ids"] = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(texts).astype(np.int32)))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(list(columns.values()), list(columns)))


def best_two_fit(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Mixes of lengths and how many sequences hold each; counts[n]: pieces of length n, up to the capacity."""
    left, capacity, mixes = counts.astype(np.int64).copy(), len(counts) - 1, []
    lengths = np.arange(capacity + 1)

    def longest() -> np.ndarray:
        """For each size, the longest length left that is no longer; 0 if none."""
        return np.maximum.accumulate(np.where(left > 0, lengths, 0))

    while (n := longest()[capacity]) > 0:
        mix, gap = [], capacity
        while n > 0:
            mix.append(int(n))
            left[n] -= 1
            gap -= n
            n = longest()[gap]
        if gap and len(mix) > 1:
            room, fits = gap + mix[-1], longest()
            one = lengths[1 : room + 1][left[1 : room + 1] > 0]
            other = fits[room - one]
            other = np.where((other == one) & (left[one] < 2), fits[one - 1], other)
            total = np.where(other > 0, one + other, 0)
            if len(total) and total.max() > mix[-1]:
                k = int(np.argmax(total))
                left[mix.pop()] += 1
                mix += [int(one[k]), int(other[k])]
                left[mix[-2]] -= 1
                left[mix[-1]] -= 1
        again = min(int(left[n]) // uses for n, uses in Counter(mix).items())
        for n in mix:
            left[n] -= again
        mixes.append((mix, again + 1))
    return mixes


def places(counts: np.ndarray) -> dict[str, np.ndarray]:
    """Runs of ranks that lie in consecutive sequences at one offset, by length and first rank."""
    rows, used, sequence = [], np.zeros(len(counts), np.int64), 0
    for mix, times in best_two_fit(counts):
        offset = 0
        for n in mix:
            rows.append((n, used[n], sequence, offset))
            used[n] += times
            offset += n
        sequence += times
    runs = np.array(sorted(rows), np.int64).reshape(-1, 4).T
    return dict(zip(("length", "rank", "sequence", "offset"), runs))


def pack(cut_pieces: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset to a stored table of pieces (column length, 1 to capacity).

    Sequences are numbered from 0 and filled from offset 0 without gaps. Equal rows are packed as
    often as they occur. The table is read twice and must not change between the reads.
    """
    sizes = cut_pieces.groupBy("length").count().collect()
    counts = np.zeros(capacity + 1, np.int64)
    for row in sizes:
        counts[row["length"]] = row["count"]
    plan = places(counts)
    key = plan["length"] << 44 | plan["rank"]

    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        n, r = length.to_numpy(zero_copy_only=False), rank.to_numpy(zero_copy_only=False)
        at = np.searchsorted(key, n << 44 | r, "right") - 1
        found = [plan["sequence"][at] + r - plan["rank"][at], plan["offset"][at]]
        return pa.StructArray.from_arrays(list(map(pa.array, found)), ["sequence_id", "offset"])

    parts = max(1, int(counts.max()) // RANKED_TOGETHER)
    others = [c for c in cut_pieces.columns if c not in ("part", "sequence_id", "offset")]
    own = [c for c in ("doc_id", "piece", "ids_crc32") if c in others]
    rows = cut_pieces.select(*others, F.pmod(F.xxhash64(*own), F.lit(parts)).alias("part"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begin = rows.groupBy("length", "part").count().select(
        "length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("begin")
    )
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy(*own))
    ranked = rows.withColumn("within", within).join(begin, ["length", "part"])
    rank = (F.col("begin") + F.col("within") - 1).alias("rank")
    located = ranked.select(*others, rank).withColumn(
        "at", F.arrow_udf(place, "sequence_id long, offset long")("length", "rank")
    )
    return located.select(*others, "at.*")
