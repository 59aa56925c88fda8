"""Importance resampling: draw the documents that look most like a target collection.

Runs of words are hashed into buckets. A bucket's gain says how much likelier the target is to use it
than the documents are; a document's weight is the sum of the gains of its features. Gumbel noise on
the weights turns the highest scores into a random draw without replacement.

The lowest score drawn is found exactly without sorting all documents: each partition names the
median of its remaining scores, the median of these, weighted by how many scores are left, discards
a guaranteed share of them, and so on until that score is hit. Only the winners are sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.llm.words import byte_class, word_blocks

#: Words are runs of ASCII letters and digits and of all other characters beyond ASCII.
NO_WORD = byte_class(bytes(b for b in range(128) if not chr(b).isalnum()))
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
#: The effect of each byte value on a CRC-32, taken from the CRC-32 of single bytes.
_STEP = np.array([zlib.crc32(bytes([b ^ 255])) ^ 0xFF000000 for b in range(256)], np.uint32)
_LONG = 64  # bytes; words beyond it are rare and hashed one by one


def _add_bytes(state: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 states after the bytes of each span."""
    state, size = state.copy(), end - start
    for i in np.flatnonzero(size > _LONG):
        state[i] = zlib.crc32(data[start[i] : end[i]].tobytes(), int(state[i]) ^ 0xFFFFFFFF) ^ 0xFFFFFFFF
    left = np.flatnonzero((size > 0) & (size <= _LONG))
    for k in range(_LONG):
        left = left[size[left] > k]
        if not len(left):
            break
        state[left] = _STEP[(state[left] ^ data[start[left] + k]) & 255] ^ (state[left] >> np.uint32(8))
    return state


def feature_buckets(texts: pa.Array, buckets: int, longest: int = 1) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Per block of texts: its first row, its rows, the words of each row, and row and bucket of each feature.

    Features are all runs of 1 to `longest` words of the lower-cased text (A-Z only), joined by one space.
    """
    for block in word_blocks(texts, NO_WORD):
        data, n = _LOWER[block.data], len(block.start)
        state, rows, found = np.full(n, 0xFFFFFFFF, np.uint32), [], []
        for length in range(1, longest + 1):
            last = np.arange(length - 1, n)
            first = last - (length - 1)
            if length > 1:
                state = _STEP[(state[: len(first)] ^ 32) & 255] ^ (state[: len(first)] >> np.uint32(8))
            state = _add_bytes(state, data, block.start[last], block.end[last])
            whole = block.row[first] == block.row[last]
            rows.append(block.row[first][whole])
            found.append((~state[whole]).astype(np.int64) % buckets)
        yield block.first_row, block.rows, block.counts, np.concatenate(rows), np.concatenate(found)


def bucket_counts(texts: DataFrame, buckets: int, longest: int = 1) -> np.ndarray:
    """How many features of a whole table (column text) fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for *_, found in feature_buckets(batch.column(0), buckets, longest):
                total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    result = np.zeros(buckets, np.int64)
    for r in counted.collect():  # one row per bucket at most
        result[r["bucket"]] = r["n"]
    return result


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in target and documents, rounded down."""
    buckets, n_docs, n_target = len(documents), int(documents.sum()), int(target.sum())
    ratio = lambda s, t: float((t + 1) * (n_docs + buckets)) / float((s + 1) * (n_target + buckets))
    return np.array([math.floor(1000 * math.log(ratio(int(s), int(t)))) for s, t in zip(documents, target)], np.int64)


def weighed(gain: np.ndarray, longest: int = 1, text: str = "text") -> Column:
    """Words, features and weight of a whole text; NULL has none."""

    def weigh(texts: pa.Array) -> pa.Array:
        n_words, n_features, weight = (np.zeros(len(texts), np.int64) for _ in range(3))
        for first, rows, words, row, found in feature_buckets(texts, len(gain), longest):
            own = slice(first, first + rows)
            n_words[own], n_features[own] = words, np.bincount(row, minlength=rows)
            np.add.at(weight[own], row, gain[found])
        return pa.StructArray.from_arrays([pa.array(x) for x in (n_words, n_features, weight)], ["n_words", "n_features", "weight"])

    return F.arrow_udf(weigh, "n_words long, n_features long, weight long")(F.col(text))


def noise(seed: int) -> Column:
    """Thousandths of Gumbel noise, rounded down: always the same for a seed and a doc_id."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def kth_key(keys: DataFrame, k: int) -> tuple[int, int]:
    """The k-th smallest (from 1) of the pairs (a, b), two columns of whole numbers without NULLs.

    Every round is one pass over the pairs that are left. The driver sees at most three rows per partition.
    """
    pivot, bounds = None, F.lit(True)
    pair, at_least = F.struct("a", "b"), lambda p: F.struct(F.lit(p[0]).cast("long").alias("a"), F.lit(p[1]).cast("long").alias("b"))
    while True:

        def split(batches: Iterator[pa.RecordBatch], pivot: tuple[int, int] | None = pivot) -> Iterator[pa.RecordBatch]:
            parts = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
            if parts:
                a, b = (np.concatenate(x) for x in zip(*parts))
                order = np.lexsort((b, a))
                a, b = a[order], b[order]
                below = (a < pivot[0]) | ((a == pivot[0]) & (b < pivot[1])) if pivot else np.zeros(len(a), bool)
                same = (a == pivot[0]) & (b == pivot[1]) if pivot else below
                i, j = int(below.sum()), int((below | same).sum())
                sides = [(s, to - at, int(a[(at + to - 1) // 2]), int(b[(at + to - 1) // 2]))
                         for s, at, to in ((0, 0, i), (1, i, j), (2, j, len(a))) if to > at]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*sides)], ["side", "n", "a", "b"])

        medians = keys.filter(bounds).select("a", "b").mapInArrow(split, "side long, n long, a long, b long").collect()
        size = [sum(r["n"] for r in medians if r["side"] == side) for side in range(3)]
        if pivot and size[0] < k <= size[0] + size[1]:
            return pivot
        side = 0 if k <= size[0] else 2
        if side == 2:
            k -= size[0] + size[1]
        if pivot:
            inside = pair < at_least(pivot) if side == 0 else pair > at_least(pivot)
            # The plain condition on a lets Parquet skip row groups.
            bounds = bounds & inside & (F.col("a") <= pivot[0] if side == 0 else F.col("a") >= pivot[0])
        left, seen = sorted((r["a"], r["b"], r["n"]) for r in medians if r["side"] == side), 0
        for a, b, n in left:
            seen += n
            if 2 * seen >= size[side]:
                pivot = (a, b)
                break


def resample(
    spark: SparkSession, docs: DataFrame, target: DataFrame, scratch: str,
    percent: int = 10, least_words: int = 20, buckets: int = 10_000, longest: int = 1, seed: int = 0,
) -> DataFrame:
    """Score all rows of docs (doc_id, text) and rank the drawn ones: 1, 2, 3 ... by falling score.

    Drawn are `percent` of the documents with at least `least_words` words, ties to the smaller doc_id, NULL
    last. Returns doc_id, n_words, n_features, weight, score and rank (NULL: not drawn), one row per row of
    docs; other columns are left out. Repeated rows are scored each by itself and share no rank. With an
    empty target every text is drawn by how rare its words are among the documents. scratch: a new folder.
    """
    gain = gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))
    scored = docs.select("doc_id", weighed(gain, longest).alias("w")).select("doc_id", "w.*")
    scored = scored.withColumn("score", F.col("weight") + noise(seed))
    # Falling score, then rising doc_id; sorted within partitions so that later passes can skip.
    scored = scored.withColumns({"a": -F.col("score"), "b": F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))})
    scored.sortWithinPartitions("a").write.parquet(f"{scratch}/scored")
    scored = spark.read.parquet(f"{scratch}/scored")
    able = scored.filter(F.col("n_words") >= least_words)
    drawn = able.count() * percent // 100
    columns = ["doc_id", "n_words", "n_features", "weight", "score"]
    if not drawn:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    a, b = kth_key(able, drawn)
    wins = (F.col("n_words") >= least_words) & ((F.col("a") < a) | ((F.col("a") == a) & (F.col("b") <= b)))
    ordered = scored.filter(wins).orderBy("a", "b").select(*columns, F.monotonically_increasing_id().alias("place"))
    ordered.write.parquet(f"{scratch}/drawn")
    ordered = spark.read.parquet(f"{scratch}/drawn")
    # The upper bits of a place number the sorted partitions, the lower 33 the rows within one.
    part, before, starts = F.shiftright("place", 33), 0, []
    for r in ordered.groupBy(part.alias("part")).count().orderBy("part").collect():
        starts.append((r["part"], before))
        before += r["count"]
    ranked = ordered.withColumn("part", part).join(F.broadcast(spark.createDataFrame(starts, "part long, before long")), "part")
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    ranked = ranked.select(*columns, F.when(rank <= drawn, rank).alias("rank"))
    return ranked.unionByName(scored.filter(~wins).select(*columns, F.lit(None).cast("long").alias("rank")))
