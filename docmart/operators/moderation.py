"""Predicting moderation outcomes from review text, rating and flags with Spark ML.

The model is a multinomial naive Bayes over which hashed text terms a review contains, its
rating (one indicator per value) and its flags, with classes weighted to equal total weight so
the rarer rejected class is not drowned out. Term hashing needs no vocabulary pass and keeps
the feature width fixed, and naive Bayes trains in a single distributed aggregation, so the
cost is one pass over the decided reviews whatever their number.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DECIDED = ("approved", "rejected")
FLAG_VALUES = ("spam", "profanity", "contains_images")
TEXT_FEATURES = 1 << 14
RATINGS = (1, 2, 3, 4, 5)


def _equals(value: str):
    return lambda x: x == F.lit(value)


def review_features(reviews: DataFrame) -> DataFrame:
    """Numeric inputs next to the text: rating (0 when missing), a missing-rating mark, flag counts."""
    flags = F.coalesce(F.col("flags"), F.array().cast("array<string>"))
    cols = [
        F.coalesce(F.col("rating").cast("double"), F.lit(0.0)).alias("f_rating"),
        F.col("rating").isNull().cast("double").alias("f_no_rating"),
        F.coalesce(F.col("review_text"), F.lit("")).alias("f_text"),
    ]
    cols += [F.size(F.filter(flags, _equals(v))).cast("double").alias(f"f_{v}") for v in FLAG_VALUES]
    cols += [F.coalesce(F.col("rating") == F.lit(r), F.lit(False)).cast("double").alias(f"f_rating_{r}") for r in RATINGS]
    return reviews.select("*", *cols)


def _pipeline() -> Pipeline:
    tokens = RegexTokenizer(inputCol="f_text", outputCol="f_tokens", pattern=r"[^\p{L}\p{N}]+", toLowercase=True)
    tf = HashingTF(inputCol="f_tokens", outputCol="f_terms", numFeatures=TEXT_FEATURES, binary=True)
    numeric = [f"f_rating_{r}" for r in RATINGS] + ["f_no_rating"] + [f"f_{v}" for v in FLAG_VALUES]
    assemble = VectorAssembler(inputCols=["f_terms", *numeric], outputCol="features")
    nb = NaiveBayes(featuresCol="features", labelCol="label", weightCol="weight", modelType="multinomial", smoothing=1.0)
    return Pipeline(stages=[tokens, tf, assemble, nb])


def labelled(reviews: DataFrame, status_col: str = "moderation_status") -> DataFrame:
    """Reviews with a decided status, labelled 1.0 for rejected."""
    return reviews.where(F.col(status_col).isin(*DECIDED)).withColumn(
        "label", (F.col(status_col) == "rejected").cast("double")
    )


def balanced_weights(decided: DataFrame) -> DataFrame:
    """Weight each row so both classes carry half of the total weight."""
    counts = decided.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("pos")).first()
    n, pos = counts["n"], counts["pos"] or 0
    if pos == 0 or pos == n:
        return decided.withColumn("weight", F.lit(1.0))
    return decided.withColumn(
        "weight", F.when(F.col("label") == 1.0, F.lit(n / (2.0 * pos))).otherwise(F.lit(n / (2.0 * (n - pos))))
    )


def train(decided: DataFrame) -> PipelineModel:
    return _pipeline().fit(balanced_weights(review_features(decided)))


def predict(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """review_id, predicted_status and p_rejected; rejected exactly when p_rejected >= 0.5."""
    scored = model.transform(review_features(reviews))
    p = vector_to_array("probability")[1]
    return scored.select(
        "review_id",
        F.when(p >= 0.5, F.lit("rejected")).otherwise(F.lit("approved")).alias("predicted_status"),
        p.alias("p_rejected"),
    )


def balanced_accuracy(predictions: DataFrame, truth_col: str = "truth") -> float:
    """Mean of the recall on rejected and on approved reviews."""
    row = predictions.agg(
        F.count(F.when((F.col(truth_col) == "rejected") & (F.col("predicted_status") == "rejected"), 1)).alias("tp"),
        F.count(F.when(F.col(truth_col) == "rejected", 1)).alias("pos"),
        F.count(F.when((F.col(truth_col) == "approved") & (F.col("predicted_status") == "approved"), 1)).alias("tn"),
        F.count(F.when(F.col(truth_col) == "approved", 1)).alias("neg"),
    ).first()
    recalls = [row["tp"] / row["pos"] if row["pos"] else None, row["tn"] / row["neg"] if row["neg"] else None]
    present = [r for r in recalls if r is not None]
    return sum(present) / len(present) if present else float("nan")
