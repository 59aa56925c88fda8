"""Each stage of the corpus pipeline on rows whose other columns are named like the operators' own."""

import os

import numpy as np
import pytest

from docmart.llm import stages

WORDS = "stone river cloud garden window paper mountain signal copper velvet harbor lantern meadow thunder winter market".split()
OTHERS = ("_id", "_hash", "_text", "places", "items", "score", "component_id", "a b.c")


def sentence(seed, n):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [sentence(i, 60) for i in range(40)]
    rows = [(i, t) for i, t in enumerate(texts)]
    rows += [(50, texts[1]), (51, texts[2] + "  "), (52, texts[3] + " more"), (4, texts[4]), (None, texts[5]), (53, None), (54, "")]
    rows = [(i, t, *[f"{i}-{k}" for k in range(len(OTHERS))]) for i, t in rows]
    names = ", ".join(f"`{c}` string" for c in OTHERS)
    return spark.createDataFrame(rows, f"doc_id long, text string, {names}").cache()


@pytest.fixture(scope="module")
def folder(spark, docs, tmp_path_factory):
    # Labels are made up: every third document counts as toxic and holds the word "grrr".
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(0, 40)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    passage = " ".join(docs.filter("doc_id = 7").first().text.split()[20:35])
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def check(before, after, gone):
    """Rows stay as they were, and exactly the expected ids are missing."""
    assert after.columns == before.columns
    rows, kept = before.collect(), after.collect()
    assert set(kept) <= set(rows)
    assert {r.doc_id for r in rows} - {r.doc_id for r in kept} == gone
    return kept


def test_drop_exact_copies(spark, docs, folder):
    kept = check(docs, stages.drop_exact_copies(spark, docs, folder), {50, 2, 54, None})
    assert len(kept) == 42 and sum(r.doc_id == 4 for r in kept) == 1


def test_drop_near_copies(spark, docs, folder):
    check(docs, stages.drop_near_copies(spark, docs, folder), {50, 51, 52, None})


def test_drop_benchmark_passages(spark, docs, folder):
    check(docs, stages.drop_benchmark_passages(spark, docs, folder), {7})


def test_drop_toxic(spark, docs, folder):
    from pyspark.sql import functions as F

    marked = docs.withColumn("text", F.when(F.col("doc_id") % 3 == 0, F.concat("text", F.lit(" grrr grrr"))).otherwise(F.col("text")))
    gone = {i for i in range(60) if i % 3 == 0} & {r.doc_id for r in docs.collect()}
    check(marked, stages.drop_toxic(spark, marked, folder), gone)


def test_pack_documents(spark, docs, folder):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    packed = stages.pack_documents(spark, docs, folder).collect()
    assert len(packed) == docs.count() and sum(r.length for r in packed) == sum(len(r.ids) for r in packed)
    assert stages.pack_documents(spark, docs.limit(0), folder).count() == 0
