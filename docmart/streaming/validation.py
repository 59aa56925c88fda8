"""Running validation counts of raw inbox documents as they arrive.

One streaming aggregation keeps, per collection, the documents seen and how many are good or
bad; its state is one row per collection. A second query appends every bad document, with its
seq and reasons, to a report folder. Both checkpoint their progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docmart.operators.conform import document_reasons
from docmart.plans.warehouse import TableDef, Warehouse
from docmart.types import struct_of

RAW_SCHEMA = struct_of(
    [("seq", "bigint"), ("batch_id", "int"), ("arrived_at", "timestamp_ntz"), ("collection", "string"), ("body", "string")]
)

VALIDATION_COUNTS = TableDef(
    "reports",
    "inbox_validation",
    struct_of([("collection", "string"), ("documents", "bigint"), ("good", "bigint"), ("bad", "bigint")]),
)


def validation_counts(reasons: DataFrame) -> DataFrame:
    bad = F.coalesce(F.size("reasons") > 0, F.lit(False))
    return reasons.groupBy("collection").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count(F.when(~bad, 1)).alias("good"),
        F.count(F.when(bad, 1)).alias("bad"),
    )


def start_inbox_validation(
    spark: SparkSession, landing: str, wh: Warehouse, checkpoint: str, bad_documents: str, available_now: bool = True
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the counting query (published to the warehouse) and the bad-document report."""
    wh.define(VALIDATION_COUNTS)
    reasons = document_reasons(spark.readStream.schema(RAW_SCHEMA).parquet(landing))
    counts = (
        validation_counts(reasons)
        .writeStream.outputMode("complete")
        .foreachBatch(lambda df, bid: wh.publish(VALIDATION_COUNTS.layer, VALIDATION_COUNTS.name, df))
        .option("checkpointLocation", f"{checkpoint}/counts")
    )
    bad = (
        reasons.where(F.size("reasons") > 0)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", bad_documents)
        .option("checkpointLocation", f"{checkpoint}/bad")
    )
    if available_now:
        counts = counts.trigger(availableNow=True)
        bad = bad.trigger(availableNow=True)
    return counts.start(), bad.start()
