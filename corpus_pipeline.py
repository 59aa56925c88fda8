"""Prepare a document corpus for training: each stage works on what the one before kept.

A stage takes (spark, docs, folder), where folder holds the tables documents, labels and benchmark,
and returns a DataFrame. All but the last return documents with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docmart.llm import stages
from docmart.llm.near import small_batches
from docmart.session import run_dir
from docmart.sources.tables import read_table

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("exact dedup", stages.drop_exact_copies),
    ("n-gram Jaccard join", stages.drop_near_copies),
    ("benchmark decontamination", stages.drop_benchmark_passages),
    ("best-fit packing", stages.pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of the folder; each result is stored before the next begins."""
    out, docs = run_dir(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        kept = stage(spark, docs, sf_dir)
        with small_batches(spark):
            kept.write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
