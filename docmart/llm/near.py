"""Near-copies: an exact join of documents whose word shingles overlap by at least 80 percent.

1. Documents with the same set of shingles form one class; from here on classes stand for documents.
2. A class can only be similar to another if at least that share of its shingles occurs elsewhere.
   Shingles are compared in buckets, packed, and most classes end here.
3. The remaining classes are put into groups by their most widespread shingle, which copies of one
   text share. The token-group matrix holds, for every group, the union of its members' rarest
   shingles. A class that has too few of them in a group's column cannot be similar to any member.
4. Only the groups that qualify are opened, in blocks of bounded size. A block reports how its
   classes are connected, not every pair.
5. Connected classes are labelled by the smallest doc_id they reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docmart.llm.components import connected
from docmart.llm.words import WordBlock, mix, release, released, word_blocks

SHINGLE = 5
#: Similar: SIMILAR * size of the union <= 100 * size of the intersection.
SIMILAR = 80
#: Text per shingle bucket, and about how many classes and shingles a side of an opened block has.
BUCKET_BYTES, BLOCK_CLASSES, BLOCK_SHINGLES = 8 << 20, 500, 1 << 19
#: What Spark hands to Python at a time.
_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m", "spark.sql.execution.arrow.maxRecordsPerBatch": "2000"}
_PACKED_BYTES = 1 << 20
#: Bits in the table of wanted texts: half a megabyte on each executor.
HASH_CELLS = 1 << 22


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Within it, executors copy texts to Python a few megabytes at a time; then the old settings return."""
    before = {name: spark.conf.get(name) for name in _BATCHES}
    try:
        for name, value in _BATCHES.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def shingles(block: WordBlock) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text and their text's row, ordered by row, then shingle.

    A text of fewer words is one shingle; a text without words has none.
    """
    h, counts = block.hash, block.counts
    rest = np.arange(len(h)) - np.repeat(np.cumsum(counts) - counts, counts)
    rest = np.repeat(counts, counts) - rest  # words from here to the text's end
    value = np.zeros(len(h), np.uint64)
    for j in range(SHINGLE):
        here = np.flatnonzero(rest > j)
        value[here] = value[here] * np.uint64(0x9E3779B97F4A7C15) + h[here + j]
    first = (rest >= SHINGLE) | (rest == np.repeat(counts, counts))
    value, row = mix(value[first]), block.row[first]
    order = np.lexsort((value, row))
    value, row = value[order], row[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (row[1:] != row[:-1])
    return value[new], row[new]


def set_keys(value: np.ndarray, row: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each text's set of shingles, and the set's size."""
    sizes = np.bincount(row, minlength=rows)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(value ^ np.uint64(0x5DEECE66D)), dtype=np.uint64)))
    ends = np.cumsum(sizes)
    return mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)) | np.uint64(1), sizes


def class_key(text: str = "text") -> Column:
    """Struct (set_key, n_shingles) of a whole text."""

    def keys(texts: pa.Array) -> pa.Array:
        found = [set_keys(*shingles(b), b.rows) for b in word_blocks(texts)]
        key = np.concatenate([k for k, _ in found] or [np.zeros(0, np.uint64)]).view(np.int64)
        size = np.concatenate([n for _, n in found] or [np.zeros(0, int)])
        return pa.StructArray.from_arrays([pa.array(key), pa.array(size)], ["set_key", "n_shingles"])

    return F.arrow_udf(released(keys), "set_key long, n_shingles long")(F.col(text))


def packed(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Shingles of many texts by bucket: for each class its key and how many 32-bit remainders follow.

    A shingle that several classes of a block have is sent once, under key 0; how many such shingles a
    class has goes along as a record without shingles. So a widespread shingle stays small.
    """
    for batch in batches:
        for block in word_blocks(batch.column(0), block_bytes=_PACKED_BYTES):
            value, row = shingles(block)
            key, _ = set_keys(value, row, block.rows)
            _, first = np.unique(key, return_index=True)  # copies of a set count once
            one = np.isin(row, first)
            order = np.argsort(value[one], kind="stable")
            value, own = value[one][order], key[row[one][order]]
            new = np.ones(len(value), bool)
            new[1:] = value[1:] != value[:-1]
            times = np.diff(np.append(np.flatnonzero(new), len(value)))
            shared = np.repeat(times > 1, times)
            known, counts = np.unique(own[shared], return_counts=True)
            value, own = value[new], np.where(shared[new], np.uint64(0), own[new])
            bucket = (value >> np.uint64(32)) % np.uint64(buckets)
            order = np.lexsort((own, bucket))
            value, own, bucket = value[order].astype(np.uint32), own[order], bucket[order]
            edge = np.flatnonzero(np.concatenate(([True], (own[1:] != own[:-1]) | (bucket[1:] != bucket[:-1]), [True]))) if len(own) else np.zeros(1, int)
            at, size = edge[:-1], np.diff(edge).astype(np.uint32)
            rows = {"bucket": [int(known[0] % np.uint64(buckets))] if len(known) else [], "keys": [], "sizes": [], "values": []}
            if len(known):
                rows |= {"keys": [known.tobytes()], "sizes": [counts.astype(np.uint32).tobytes()], "values": [None]}
            starts = np.searchsorted(bucket[at], np.arange(buckets + 1, dtype=np.uint64))
            for b in np.flatnonzero(np.diff(starts)):
                lo, hi = starts[b], starts[b + 1]
                rows["bucket"].append(int(b))
                rows["keys"].append(own[at[lo:hi]].tobytes())
                rows["sizes"].append(size[lo:hi].tobytes())
                rows["values"].append(value[edge[lo] : edge[hi]].tobytes())
            yield pa.RecordBatch.from_pydict(rows, schema=_PACKED)
        release()


_PACKED = pa.schema([("bucket", pa.int32()), ("keys", pa.binary()), ("sizes", pa.binary()), ("values", pa.binary())])


def shared_in_bucket(table: pa.Table, buckets: int) -> pa.Table:
    """How many shingles of each class other classes have, within one bucket: a record per bucket of classes."""
    keys, times, names, sizes, values = [], [], [], [], []
    for k, n, v in zip(*(table[c].to_pylist() for c in ("keys", "sizes", "values"))):
        counted = v is None
        (keys if counted else names).append(np.frombuffer(k, np.uint64))
        (times if counted else sizes).append(np.frombuffer(n, np.uint32))
        if not counted:
            values.append(np.frombuffer(v, np.uint32))
    if values:
        name, place = np.unique(np.concatenate(names), return_inverse=True)
        half = np.uint64(32)
        pair = np.concatenate(values, dtype=np.uint64)  # a shingle, then the place of its class in name
        pair <<= half
        pair |= np.repeat(place.astype(np.uint64), np.concatenate(sizes))
        pair.sort()
        edge = np.flatnonzero(np.concatenate(([True], (pair[1:] ^ pair[:-1]) >> half > 0, [True])))
        several = pair[edge[:-1]] != pair[edge[1:] - 1]
        found = pair[np.repeat(several, np.diff(edge))].astype(np.uint32)
        n = np.bincount(found, minlength=len(name))
        used = (n > 0) & (name != 0)
        keys.append(name[used])
        times.append(n[used])
    key, n = np.concatenate(keys), np.concatenate(times).astype(np.uint32)
    to = (key >> np.uint64(8)) % np.uint64(buckets)
    order = np.argsort(to, kind="stable")
    key, n, edge = key[order], n[order], np.searchsorted(to[order], np.arange(buckets + 1, dtype=np.uint64))
    used = np.flatnonzero(np.diff(edge))
    parts = [(int(b), key[edge[b] : edge[b + 1]].tobytes(), n[edge[b] : edge[b + 1]].tobytes()) for b in used]
    columns = list(zip(*parts)) or [(), (), ()]
    return pa.table(dict(zip(("bucket", "keys", "sizes"), columns)), schema=pa.schema(list(_PACKED)[:3]))


def summed(table: pa.Table) -> pa.Table:
    """Shared shingles of each class of a bucket, over all buckets of shingles."""
    read = lambda column, kind: np.concatenate([np.frombuffer(x, kind) for x in table[column].to_pylist()])
    key, at = np.unique(read("keys", np.uint64), return_inverse=True)
    return pa.table({"set_key": key.view(np.int64), "shared": np.bincount(at, read("sizes", np.uint32)).astype(np.int64)})


def possible_classes(texts: DataFrame, classes: DataFrame) -> DataFrame:
    """The classes of which at least the needed share of shingles occurs in other classes."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, -(-size // BUCKET_BYTES))
    kind = "bucket int, keys binary, sizes binary"
    rows = texts.select("text").mapInArrow(lambda b: packed(b, buckets), f"{kind}, values binary")
    replies = rows.groupBy("bucket").applyInArrow(released(lambda t: shared_in_bucket(t, buckets)), kind)
    shared = replies.groupBy("bucket").applyInArrow(released(summed), "set_key long, shared long")
    # A class in several blocks was counted once in each, so the sum only ever errs upwards.
    return classes.join(shared, "set_key").filter(100 * F.col("shared") >= SIMILAR * F.col("n_shingles"))


def shingle_lists(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows (set_key, n_shingles, shingle list) of the wanted texts, given by text_hash.

    Executors hold a table of bits for the hashes wanted, so that nearly all other texts are passed
    over where they are read and only lists of shingles move. The table has a fixed size; the more
    hashes there are, the more texts pass it in vain, and the join drops those.
    """
    cells = wanted.select(F.pmod("text_hash", F.lit(HASH_CELLS)).alias("cell")).distinct().toArrow()["cell"].to_numpy()
    bits = np.zeros(HASH_CELLS, bool)
    bits[cells] = True
    bits = np.packbits(bits)

    def lists(texts: pa.Array, hashes: pa.Array) -> pa.Array:
        h = hashes.to_numpy()
        cell = np.mod(h, HASH_CELLS)
        once = np.zeros(len(h), bool)
        once[np.unique(h, return_index=True)[1]] = True  # equal texts of a batch need one list
        chosen = np.flatnonzero(once & (bits[cell >> 3] >> (7 - (cell & 7)) & 1 > 0))
        values, sizes = [np.zeros(0, np.int64)], np.zeros(len(h), np.int64)
        for block in word_blocks(texts.take(pa.array(chosen))):
            value, row = shingles(block)
            values.append(value.view(np.int64))
            sizes[chosen[block.first_row : block.first_row + block.rows]] = np.bincount(row, minlength=block.rows)
        ends = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
        release()
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(values)))

    rows = texts.select(F.xxhash64("text").alias("text_hash"), "text")
    rows = rows.select("text_hash", F.arrow_udf(lists, "array<long>")("text", "text_hash").alias("shingles"))
    return rows.filter(F.size("shingles") > 0).join(wanted, "text_hash").select("set_key", "n_shingles", "shingles")


def needed(size: Column) -> Column:
    """Fewest shingles that a set of this size shares with any similar set."""
    return F.ceil(SIMILAR * size / 100)


def grouped(lists: DataFrame) -> DataFrame:
    """Classes with their group, their rarest shingles and all shingles that other classes have.

    In an order that all classes share, rarest first, two similar sets have a common shingle among
    the first n - needed(n) + 1 of each. Shingles of one class alone come first and need no entry.
    """
    rows = lists.select("set_key", "n_shingles", F.explode("shingles").alias("shingle"))
    spread = rows.groupBy("shingle").agg(F.count("*").alias("classes")).filter("classes > 1")
    own = F.array_sort(F.collect_list(F.struct("classes", "shingle")))
    sets = rows.join(spread, "shingle").groupBy("set_key", "n_shingles").agg(own.alias("own"))
    first = F.size("own") - needed(F.col("n_shingles")) + 1
    return sets.filter(first > 0).select(
        "set_key",
        "n_shingles",
        F.element_at("own", -1)["shingle"].alias("group"),
        F.slice("own", F.lit(1), first.cast("int"))["shingle"].alias("rarest"),
        F.col("own")["shingle"].alias("shingles"),
    )


def qualifying(sets: DataFrame) -> DataFrame:
    """Pairs of a class and a group that may hold a similar member, by the token-group matrix."""
    entries = sets.select("set_key", "n_shingles", "group", F.explode("rarest").alias("shingle"))
    matrix = entries.groupBy("shingle", "group").agg(F.count("*").alias("members"))
    matrix = matrix.withColumnRenamed("group", "open")
    extent = sets.groupBy(F.col("group").alias("open")).agg(F.min("n_shingles").alias("low"), F.max("n_shingles").alias("high"))
    met = entries.join(matrix, "shingle").filter("group != open or members > 1")
    met = met.groupBy("set_key", "n_shingles", "open").agg(F.count("*").alias("common")).join(extent, "open")
    n = F.col("n_shingles")
    low, high = F.greatest("low", needed(n)), F.least("high", F.floor(100 * n / SIMILAR))
    # Beyond their rarest shingles, sets of n and m have at most needed - 1 of the larger in common.
    least = lambda m: F.ceil(SIMILAR * (n + m) / (100 + SIMILAR)) - F.greatest(needed(n), needed(m)) + 1
    return met.filter((low <= high) & (F.col("common") >= F.least(least(low), least(high)))).select("set_key", "n_shingles", "open")


def links_in_block(table: pa.Table) -> pa.Table:
    """How the classes of one opened block are connected: each class and the first of its component."""
    key, size = table["set_key"].to_numpy(), table["n_shingles"].to_numpy()
    member = table["member"].to_numpy(zero_copy_only=False)
    lists = table["shingles"].combine_chunks()
    flat, ends = lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())
    _, column, times = np.unique(flat, return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(key)), ends)
    queries, members = np.flatnonzero(~member), np.flatnonzero(member)
    place = np.full(len(key), -1)
    place[queries], place[members] = np.arange(len(queries)), np.arange(len(members))
    common = np.zeros((len(queries), len(members)), np.float32)
    useful = np.cumsum(times > 1) - 1
    keep = times[column] > 1
    column, row = useful[column[keep]], row[keep]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    width = 4096
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        lo, hi = np.searchsorted(column, [begin, begin + width])
        r, c = row[lo:hi], column[lo:hi] - begin
        left, right = np.zeros((len(queries), width), np.float32), np.zeros((len(members), width), np.float32)
        left[place[r[~member[r]]], c[~member[r]]] = 1
        right[place[r[member[r]]], c[member[r]]] = 1
        common += left @ right.T
    union = size[queries][:, None] + size[members][None, :] - common
    a, b = np.nonzero((100 * common >= SIMILAR * union) & (key[queries][:, None] != key[members][None, :]))
    names, at = np.unique(key, return_inverse=True)
    parent = np.arange(len(names))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for x, y in zip(at[queries[a]].tolist(), at[members[b]].tolist()):
        x, y = root(x), root(y)
        parent[max(x, y)] = min(x, y)
    top = np.array([root(x) for x in range(len(names))], int)
    moved = top != np.arange(len(names))
    return pa.table({"a": names[moved], "b": names[top[moved]]})


def links(sets: DataFrame, opened: DataFrame) -> DataFrame:
    """Edges (a, b) that connect all similar classes, found by opening groups block by block."""
    size = F.greatest(F.count("*") / BLOCK_CLASSES, F.sum("n_shingles") / BLOCK_SHINGLES)
    count = lambda rows, name: rows.groupBy("open").agg(F.ceil(size).cast("int").alias(name))
    groups = count(opened, "q_blocks").join(count(sets.withColumnRenamed("group", "open"), "m_blocks"), "open")
    spot = lambda n: F.pmod(F.xxhash64("set_key", F.lit("block")), F.col(n))
    others = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    content = ["set_key", "n_shingles", "shingles"]
    members = sets.withColumnRenamed("group", "open").join(groups, "open")
    members = members.select("open", others("q_blocks").alias("q"), spot("m_blocks").alias("m"), F.lit(True).alias("member"), *content)
    queries = opened.drop("n_shingles").join(sets.select(*content), "set_key").join(groups, "open")
    queries = queries.select("open", spot("q_blocks").alias("q"), others("m_blocks").alias("m"), F.lit(False).alias("member"), *content)
    return members.unionByName(queries).groupBy("open", "q", "m").applyInArrow(released(links_in_block), "a long, b long")


def near_copies(spark: SparkSession, docs: DataFrame, scratch: str) -> DataFrame:
    """For each row of docs: doc_id, text_hash, n_shingles, component and component_id.

    component_id is the smallest doc_id reachable by links, the row's own included. A NULL id counts
    only where a component has no other. Rows without words have no links and no component. scratch:
    a new folder for intermediate tables.
    """

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{scratch}/{name}")
        return spark.read.parquet(f"{scratch}/{name}")

    with small_batches(spark):
        keyed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), class_key().alias("class"))
        keyed = stored(keyed.select("doc_id", "text_hash", "class.*"), "keyed")
        filled = keyed.filter("n_shingles > 0")
        classes = stored(
            filled.groupBy("set_key", "n_shingles").agg(F.min("doc_id").alias("first_id"), F.min("text_hash").alias("text_hash")), "classes"
        )
        possible = stored(possible_classes(docs, classes), "possible").select("set_key", "n_shingles", "text_hash")
        lists = stored(shingle_lists(docs, possible).dropDuplicates(["set_key"]), "lists")
        sets = stored(grouped(lists), "sets")
        opened = stored(qualifying(sets), "opened")
        labels = connected(spark, stored(links(sets, opened), "links"), f"{scratch}/components")
    joined = classes.join(labels, classes.set_key == labels.node, "left")
    joined = joined.select("set_key", "first_id", F.coalesce("component", "set_key").alias("component"))
    smallest = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = joined.join(smallest, "component").select("set_key", "component", "component_id")
    result = filled.join(named, "set_key").select("doc_id", "text_hash", "n_shingles", "component", "component_id")
    alone = [F.lit(None).cast("long").alias("component"), F.col("doc_id").alias("component_id")]
    return result.unionByName(keyed.filter("n_shingles = 0").select("doc_id", "text_hash", "n_shingles", *alone))


def drop_near_copies(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The rows of docs that stay by near_copies(): the smallest id of each component, all columns kept.

    Rows without words stay. Rows equal in id and text count as one document and stay or go together.
    """
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    best = found.filter("component is not null").groupBy("component").agg(F.min(order).alias("best"))
    stays = best.select("best.*").unionByName(found.filter("component is null").select("doc_id", "text_hash"), True)
    stays = stays.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    return docs.join(stays, same, "left_semi")
