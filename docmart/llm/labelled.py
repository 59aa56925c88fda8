"""Yes-or-no labels brought to the texts of a corpus, so that the texts need not move."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Places that ids are hashed to. Each takes two bits in the driver and in every task.
SLOTS = 1 << 25
#: Places in one of Spark's bitmaps.
BITMAP = 1 << 15
NO, YES, SEVERAL = 1, 2, 3


def label_bits(docs: DataFrame, labels: DataFrame, slots: int) -> np.ndarray:
    """Two bitmaps over the slots: labelled no, labelled yes. A slot with several ids or label rows is in both."""
    ids = docs.select("doc_id", F.lit(None).cast("boolean").alias("label")).union(labels.select("doc_id", "label"))
    at = ids.filter("doc_id is not null").select("doc_id", "label", slot(ids, slots).alias("slot"))
    several = (F.count("label") > 1) | (F.min("doc_id") != F.max("doc_id"))
    held = at.groupBy("slot").agg(F.max("label").alias("label"), several.alias("several")).filter("label is not null")
    place = F.bitmap_bit_position("slot")
    bitmaps = held.repartition(F.bitmap_bucket_number("slot")).groupBy(F.bitmap_bucket_number("slot").alias("number")).agg(
        F.bitmap_construct_agg(F.when(F.col("several") | ~F.col("label"), place)).alias("no"),
        F.bitmap_construct_agg(F.when(F.col("several") | F.col("label"), place)).alias("yes"),
    )
    bits = np.zeros((2, -(-slots // BITMAP), BITMAP // 8), np.uint8)
    for row in bitmaps.collect():
        bits[:, row["number"] - 1] = [np.frombuffer(row[kind], np.uint8) for kind in ("no", "yes")]
    return bits.reshape(2, -1)


def slot(ids: DataFrame, slots: int) -> Column:
    """Where an id of the type that ids has is hashed to, from 1."""
    return F.pmod(F.xxhash64(F.col("doc_id").cast(ids.schema["doc_id"].dataType)), F.lit(slots)) + 1


def with_labels(docs: DataFrame, labels: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Text and label of the rows that docs (doc_id, text) and labels (doc_id, label boolean, not NULL) have in common.

    The rows are those of a join by doc_id. Only ids are shuffled: the labels go to the tasks that read the texts, as
    bitmaps of a fixed size. Texts whose id shares its slot with another, or has several labels, take an ordinary join.
    """
    bits, ids = label_bits(docs, labels, slots), docs.select("doc_id").union(labels.select("doc_id"))

    def found(at: pa.Array) -> pa.Array:
        place = at.to_numpy(zero_copy_only=False) - 1
        no, yes = bits[:, place >> 3] >> (place & 7).astype(np.uint8) & 1
        return pa.array((no * NO + yes * YES).astype(np.int32))

    marked = docs.filter("doc_id is not null").withColumn("found", F.arrow_udf(found, "int")(slot(ids, slots)))
    alone = marked.filter(F.col("found").isin(NO, YES)).select("text", (F.col("found") == YES).alias("label"))
    if not (bits[0] & bits[1]).any():
        return alone
    return alone.union(marked.filter(F.col("found") == SEVERAL).join(labels, "doc_id").select("text", "label"))
