"""Corpus jobs of (spark, folder): each applies one operator to a whole table of the folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.llm import decontamination, exact, importance, mixing, near, packing, rules
from docmart.llm.language import predicted_language, train_language
from docmart.llm.main_text import extracted_text
from docmart.llm.quality import CUT, quality_score, train_quality
from docmart.llm.samples import remainder
from docmart.llm.tokens import default_tokenizer, token_count
from docmart.llm.toxicity import toxicity_score, train_toxicity
from docmart.session import run_dir
from docmart.sources.tables import read_table

SEQUENCE_TOKENS = 2048
TOKEN_LIMIT = 512


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones outside the held-out fifth."""
    docs = read_table(spark, folder, "documents")
    held_out = remainder(F.col("doc_id"), 5) == 0
    model = train_quality(docs.filter(~held_out), read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= CUT).cast("int"))


def detect_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the texts outside the held-out fifth."""
    docs = read_table(spark, folder, "documents")
    held_out = remainder(F.col("doc_id"), 5) == 0
    model = train_language(docs.filter(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), predicted_language(model).alias("guess")).select(
        "doc_id", "held_out", "guess.*"
    )


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stand in a benchmark passage, and of which items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_contamination(docs, read_table(spark, folder, "benchmark"))
    rows = decontamination.with_contamination(docs.withColumn("n_words", F.size(decontamination.words()).cast("long")), found)
    hit = F.coalesce(F.size("places"), F.lit(0)).cast("long")
    items = F.coalesce("items", F.array().cast("array<string>"))
    return rows.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(items), ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the token limit."""
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    counted = read_table(spark, folder, "documents").select(
        "doc_id", n_bytes.alias("n_bytes"), token_count(default_tokenizer()).alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def deduplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Load all documents into a new digest index and say which document stays for each text."""
    run = run_dir(spark, "exact-dedup")
    index = exact.DigestIndex(spark, f"digests_{uuid.uuid4().hex}", f"{run}/index")
    return exact.load_batch(read_table(spark, folder, "documents"), index, f"{run}/texts")


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Cut all documents into token pieces and give each its place in a training sequence."""
    run = run_dir(spark, "packing")
    cut = packing.pieces(default_tokenizer(), SEQUENCE_TOKENS)
    read_table(spark, folder, "documents").select("doc_id", F.inline(cut)).write.parquet(run)
    return packing.pack(spark.read.parquet(run), SEQUENCE_TOKENS)


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside the held-out quarter."""
    docs = read_table(spark, folder, "documents")
    held_out = remainder(F.col("doc_id"), 4) == 2
    model = train_toxicity(docs.filter(~held_out), read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= CUT).cast("int"))


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Article text of every web page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", extracted_text().alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def find_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count of every document and the smallest id among the documents it is linked with."""
    found = near.near_copies(spark, read_table(spark, folder, "documents"), run_dir(spark, "near-copies"))
    return found.select("doc_id", "n_shingles", "component_id")


def score_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model of the documents outside the held-out fifth."""
    held_out = remainder(F.col("doc_id"), 5) == 1
    docs = read_table(spark, folder, "documents").select("doc_id", "text", (~held_out).alias("training"))
    scored = mixing.score_texts(spark, docs, run_dir(spark, "text-probability"))
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), *scored.columns[2:])


def draw_target_like(spark: SparkSession, folder: str, seed: int = 2024) -> DataFrame:
    """Weight of every document towards the benchmark, and the rank of the tenth drawn by it."""
    docs, target = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    drawn = importance.resample(spark, docs, target, run_dir(spark, "importance"), seed=seed)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document and whether it passes the quality rules."""
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return rules.judged(read_table(spark, folder, "documents")).select("doc_id", *counts, "base_failed", "kept")
