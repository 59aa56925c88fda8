"""Stages of the corpus pipeline: functions of (spark, docs, folder) that return the documents kept."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.llm import decontamination, exact, near, packing
from docmart.llm.tokens import default_tokenizer
from docmart.llm.toxicity import CUT, toxicity_score, train_toxicity
from docmart.session import run_dir
from docmart.sources.tables import read_table

SEQUENCE_TOKENS = 2048


def kept_rows(docs: DataFrame, choose: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of docs that choose() keeps. It sees all columns but doc_id and text as one, so no name can clash."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    packed = F.struct(F.lit(None).alias("none"), *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others)])
    kept = choose(docs.select("doc_id", "text", packed.alias("other_columns")))
    return kept.select(*[F.col(f"other_columns.c{others.index(c)}").alias(c) if c in others else c for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that a classifier fitted on the labelled ones scores as toxic."""
    model = train_toxicity(docs, read_table(spark, folder, "labels"))
    return docs.filter(toxicity_score(model) < CUT)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text, white space aside."""
    run = run_dir(spark, "exact-copies")
    index = exact.DigestIndex(spark, f"digests_{uuid.uuid4().hex}", f"{run}/index")
    loaded = exact.load_batch(docs.select("doc_id", "text"), index, f"{run}/texts")
    return kept_rows(docs, lambda rows: exact.drop_copies(rows, loaded))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that word shingles link."""
    groups = near.near_copies(spark, docs.select("doc_id", "text"), run_dir(spark, "near-copies"))
    return kept_rows(docs, lambda rows: near.drop_near_copies(rows, groups))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    found = decontamination.find_contamination(docs.select("doc_id", "text"), read_table(spark, folder, "benchmark"))
    return kept_rows(docs, lambda rows: decontamination.with_contamination(rows, found).filter("places is null"))


def pack_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the documents into token pieces and place each in a training sequence, ids included."""
    run = run_dir(spark, "packed")
    cut = packing.pieces(default_tokenizer(), SEQUENCE_TOKENS, with_ids=True)
    with near.small_batches(spark):
        docs.select("doc_id", F.inline(cut)).write.parquet(run)
    return packing.pack(spark.read.parquet(run), SEQUENCE_TOKENS)
