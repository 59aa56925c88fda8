"""Removing benchmark passages from training documents, with DataFrame functions only.

Both sides are cut into windows of ten words. The benchmark's distinct windows form a hash set that
every executor holds; each document's words are scanned for them, and a hit counts only if the words
themselves agree. A benchmark too large for one hash set is taken in several blocks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 10
#: Windows in one broadcast hash set: about 200 MB at 100 bytes of words and ids each.
BLOCK_WINDOWS = 1_000_000
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: str = "text") -> Column:
    """Digits, small letters and everything beyond ASCII, after lower-casing A-Z; NULL has no words."""
    lower = F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lower, BETWEEN_WORDS), "")


def run_hash(own: Column, begin: Column, size: int) -> Column:
    """Hash of size words from a place on."""
    return F.xxhash64(*[F.get(own, begin + k) for k in range(size)])


def located(places: Column, size: int) -> Column:
    """Structs (place, hash) of the windows of size words at places."""
    return F.transform(places, lambda i: F.struct(i.alias("place"), run_hash(F.col("own"), i, size).alias("hash")))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows (hash, size, run, items) of the benchmark's texts.

    An item of fewer words than a window is one window; one without words has none. Items with a
    NULL id have windows but are not listed.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words().alias("own"))
    size = F.least(F.size("own"), F.lit(window))
    runs = F.transform(F.sequence(F.lit(1), F.size("own") - size + 1), lambda i: F.slice("own", i, size))
    runs = items.filter(F.size("own") > 0).select("item", F.explode(runs).alias("run"))
    hashed = F.lit(None).cast("bigint")
    for n in range(1, window + 1):
        hashed = F.when(F.size("run") == n, run_hash(F.col("run"), F.lit(0), n)).otherwise(hashed)
    return runs.groupBy("run").agg(F.collect_set("item").alias("items")).select(
        hashed.alias("hash"), F.size("run").alias("size"), "run", "items"
    )


def hits(docs: DataFrame, windows: DataFrame, sizes: list[int]) -> DataFrame:
    """Places (doc_id, text_hash, place, size, items) where a window of one of the sizes occurs.

    Any window of 2 g - 1 words or more covers one of the runs of g words that begin at a multiple of g.
    So a document is first searched for those runs only; around each one found, all windows are.
    """
    g = (sizes[0] + 1) // 2
    inner = F.transform(F.sequence(F.lit(0), F.size("run") - g), lambda i: run_hash(F.col("run"), i, g))
    anchors = windows.select(F.explode(inner).alias("anchor")).distinct()
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words().alias("own"))
    count = F.floor(F.size("own") / g).cast("int")
    runs = F.transform(F.sequence(F.lit(0), count - 1), lambda i: run_hash(F.col("own"), i * g, g))
    runs = F.when(count > 0, runs).otherwise(F.array().cast("array<bigint>"))
    found = rows.select("*", F.posexplode(runs).alias("at", "anchor")).join(F.broadcast(anchors), "anchor", "left_semi")
    around = []
    for n in sizes:
        first, last = F.greatest(F.col("at") * g - (n - g), F.lit(0)), F.least(F.col("at") * g, F.size("own") - n)
        around.append(F.when(last >= first, located(F.sequence(first, last), n)).otherwise(located(F.array().cast("array<int>"), n)))
    found = found.select("doc_id", "text_hash", "own", F.inline(F.concat(*around))).join(F.broadcast(windows), "hash")
    found = found.filter(F.slice("own", F.col("place") + 1, F.col("size")) == F.col("run"))
    return found.select("doc_id", "text_hash", "place", "size", "items")


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """For each text with a hit: doc_id, text_hash, the word places that are hit, and the items.

    Repeated rows of docs give one row. Join it to documents by id and hash, NULL equal to NULL.
    """
    windows = benchmark_windows(benchmark, window)
    by_size = {r["size"]: r["count"] for r in windows.groupBy("size").count().collect()}
    blocks = -(-sum(by_size.values()) // BLOCK_WINDOWS) or 1
    sizes = sorted(by_size) or [window]
    parts = [windows.filter(F.pmod("hash", F.lit(blocks)) == b) if blocks > 1 else windows for b in range(blocks)]
    found = reduce(DataFrame.unionByName, [hits(docs, part, sizes) for part in parts])
    each = F.flatten(F.transform("spans", lambda s: F.sequence(s["place"], s["place"] + s["size"] - 1)))
    spans = F.collect_set(F.struct("place", "size")).alias("spans")
    return found.groupBy("doc_id", "text_hash").agg(spans, F.collect_set("items").alias("lists")).select(
        "doc_id", "text_hash", F.array_distinct(each).alias("places"), F.array_distinct(F.flatten("lists")).alias("items")
    )


def with_contamination(docs: DataFrame, found: DataFrame) -> DataFrame:
    """All rows of docs with the columns places and items of find_contamination(), NULL where clean."""
    found = found.withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"})
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    return docs.drop("places", "items").join(found, same, "left").drop("_id", "_hash")


def without_hits(text: str = "text") -> Column:
    """The text without the words at places, each with the separators after it."""
    chunks = F.regexp_extract_all(F.col(text), F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"), F.lit(0))
    kept = F.filter(chunks, lambda _, i: ~F.array_contains("places", i))
    return F.when(F.col("places").isNull(), F.col(text)).otherwise(F.array_join(kept, ""))
