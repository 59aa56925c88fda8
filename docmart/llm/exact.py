"""Exact de-duplication against a persistent index of text digests.

The index is a table of the digests of all texts kept so far, bucketed and sorted by digest. A new
batch is reduced to one row per digest, joined against the index to find what is new, and the new
digests are appended. Both sides of that join meet bucket by bucket, so the index is not shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"


def digest(text: str = "text") -> Column:
    """SHA-256 in lowercase hex of the text without white space; NULL counts as empty."""
    return F.sha2(F.translate(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE, ""), 256)


class DigestIndex:
    """A bucketed table (text_sha256, keep_id) in a folder that all executors reach.

    The folder keeps the index between sessions; opening it again finds the digests it holds.
    """

    def __init__(self, spark: SparkSession, name: str, folder: str, buckets: int = 64):
        self.spark, self.name, self.buckets = spark, name, buckets
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} (text_sha256 STRING, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {buckets} BUCKETS LOCATION '{folder}'"
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def append(self, winners: DataFrame) -> None:
        """Add the digests that the index lacks."""
        new = winners.select("text_sha256", "keep_id").join(self.read().hint("merge"), "text_sha256", "left_anti")
        new.repartition(self.buckets, "text_sha256").sortWithinPartitions("text_sha256").write.insertInto(self.name)


def winners(texts: DataFrame) -> DataFrame:
    """One row per digest of (doc_id, text_sha256, n_points): the id that stays and the rows it stands for.

    The row with the most code points of original text stays, then the smallest doc_id; NULL ids
    come last. Copies are counted before the shuffle, so a text that fills a third of the table
    moves as one row per task.
    """
    best = F.min_by("doc_id", F.struct(-F.col("n_points"), F.col("doc_id").isNull(), "doc_id"))
    return texts.groupBy("text_sha256").agg(best.alias("keep_id"), F.count("*").alias("group_size"))


def load_batch(docs: DataFrame, index: DigestIndex, scratch: str) -> DataFrame:
    """Load a batch into the index and say for each of its rows which document holds its text.

    Columns doc_id, keep_id, group_size (rows of the batch with this text), kept, text_sha256. A text
    that an earlier batch brought keeps that batch's document. Repeated rows of the id that stays are
    all marked kept. scratch: a new folder for the digests, so that texts are read once.
    """
    points = F.char_length(F.coalesce(F.col("text"), F.lit("")))
    docs.select("doc_id", digest().alias("text_sha256"), points.alias("n_points")).write.parquet(scratch)
    texts = index.spark.read.parquet(scratch)
    found = winners(texts)
    index.append(found)
    held = found.drop("keep_id").join(index.read(), "text_sha256")
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return texts.join(held, "text_sha256").select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, loaded: DataFrame) -> DataFrame:
    """The rows of docs that stay by load_batch()'s decisions, one for each text, all columns kept.

    An id on one row needs no second look at its text. Only ids that several rows carry, NULL among
    them, are told apart by their digests.
    """
    stays = loaded.filter("kept").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_digest")).distinct()
    several = docs.groupBy(F.col("doc_id").alias("_id")).count().filter("count > 1").select("_id")
    same = F.col("doc_id").eqNullSafe(F.col("_id"))
    single = docs.join(several, same, "left_anti").join(stays, same, "left_semi")
    repeated = docs.join(several, same, "left_semi").withColumn("_text", digest())
    repeated = repeated.join(stays, same & (F.col("_text") == F.col("_digest")), "left_semi")
    return single.unionByName(repeated.dropDuplicates(["_text"]).drop("_text"))
