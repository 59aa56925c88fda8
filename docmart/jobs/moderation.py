"""Moderation outcome prediction for pending reviews."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.entities import REVIEWS
from docmart.jobs.common import read_table
from docmart.operators import moderation
from docmart.operators.inbox import kept_rows
from docmart.session import run_dir


def held_out_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """First versions of inbox reviews unknown to the store whose normalised status is decided."""
    docs = kept_rows(REVIEWS, read_table(spark, folder, REVIEWS.inbox))
    store_ids = read_table(spark, folder, REVIEWS.store).select("review_id")
    unseen = docs.join(store_ids, "review_id", "left_anti")
    truth = F.lower(F.trim("moderation_status"))
    return unseen.withColumn("truth", truth).where(F.col("truth").isin(*moderation.DECIDED))


def moderation_status_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train on decided stored reviews, score held-out inbox reviews, predict pending ones.

    The model and its held-out balanced accuracy are saved in the run folder.
    """
    store = read_table(spark, folder, REVIEWS.store)
    model = moderation.train(moderation.labelled(store))
    run = run_dir(spark, "moderation-model")
    model.write().overwrite().save(f"{run}/model")
    held_out = held_out_reviews(spark, folder)
    scored = moderation.predict(model, held_out).join(held_out.select("review_id", "truth"), "review_id")
    accuracy = moderation.balanced_accuracy(scored)
    spark.createDataFrame([(json.dumps({"balanced_accuracy": accuracy}),)], "metrics string").write.text(f"{run}/metrics")
    pending = store.where(F.col("moderation_status") == "pending")
    return moderation.predict(model, pending)
