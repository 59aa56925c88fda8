"""Event counts per clock hour and event type, kept current as event documents stream in.

The first arrival of each event_id is kept in a warehouse table that each micro-batch merges
into (smallest seq wins), so a late or repeated document never counts twice and late events
count in their own hour however late they arrive: there is no watermark. After the merge, only
the hour windows of the versions that changed are recounted, and the count table is
republished with those windows replaced. The windows are stored before the merge is published, so a
micro-batch that is repeated after a stop between the two publishes still recounts them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docmart.entities import EVENTS
from docmart.operators.dedupe import first_per_key
from docmart.plans.warehouse import TableDef, Warehouse
from docmart.types import struct_of

STATE_LAYER = "state"
REPORT_LAYER = "reports"

FIRST_EVENTS = TableDef(
    STATE_LAYER,
    "first_events",
    struct_of([("event_id", "string"), ("seq", "bigint"), ("timestamp", "timestamp_ntz"), ("event_type", "string")]),
)
HOURLY_COUNTS = TableDef(
    REPORT_LAYER,
    "hourly_event_counts",
    struct_of([("window_start", "timestamp_ntz"), ("window_end", "timestamp_ntz"), ("event_type", "string"), ("events", "bigint")]),
)


def hour_start(col: str):
    """Start of the whole hour holding a time, computed the same way as the count windows."""
    return F.window(col, "1 hour")["start"].cast("timestamp_ntz")


def hour_counts(events: DataFrame) -> DataFrame:
    """Distinct events per whole-hour window and raw event type."""
    w = F.window("timestamp", "1 hour")
    return events.groupBy(w.alias("w"), "event_type").agg(F.count_distinct("event_id").alias("events")).select(
        F.col("w.start").cast("timestamp_ntz").alias("window_start"),
        F.col("w.end").cast("timestamp_ntz").alias("window_end"),
        "event_type",
        "events",
    )


def merge_first_versions(before: DataFrame, changed: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Merge one micro-batch's first versions into the stored ones; smallest seq wins.

    Returns (merged state, stored versions beaten by an arrival, arrivals that won). Every
    join has the micro-batch on its small side, so the stored state is filtered in place
    rather than shuffled.
    """
    c = changed.select(F.col("event_id").alias("_k"), F.col("seq").alias("_s"))
    beaten = before.join(c, (before["event_id"] == c["_k"]) & (c["_s"] < before["seq"]), "left_semi")
    held = before.join(c, (before["event_id"] == c["_k"]) & (before["seq"] <= c["_s"]), "left_semi")
    winners = changed.join(held.select("event_id"), "event_id", "left_anti")
    merged = before.join(beaten.select("event_id"), "event_id", "left_anti").unionByName(winners)
    return merged, beaten, winners


def apply_events(wh: Warehouse, batch: DataFrame, windows: str) -> None:
    """Merge one micro-batch and recount its windows; windows: a folder of this micro-batch alone."""
    rows = batch.where(F.col("event_id").isNotNull() & F.col("timestamp").isNotNull()).select(
        "event_id", "seq", "timestamp", "event_type"
    )
    if rows.isEmpty():
        return
    before = wh.read(STATE_LAYER, FIRST_EVENTS.name)
    merged, beaten, winners = merge_first_versions(before, first_per_key(rows, "event_id"))
    # Windows whose count changes: those of the versions that lost and of those that won.
    changed = (
        beaten.unionByName(winners)
        .select(hour_start("timestamp").alias("t_start"), F.col("event_type").alias("t_type"))
        .distinct()
    )
    changed.write.mode("append").parquet(windows)
    touched = wh.spark.read.parquet(windows).distinct()
    wh.publish(STATE_LAYER, FIRST_EVENTS.name, merged)
    after = wh.read(STATE_LAYER, FIRST_EVENTS.name)

    def same_window(start, event_type):
        return (start == touched["t_start"]) & event_type.eqNullSafe(touched["t_type"])

    hours = after.withColumn("_hour", hour_start("timestamp"))
    in_touched = hours.join(touched, same_window(hours["_hour"], hours["event_type"]), "left_semi").drop("_hour")
    recounted = hour_counts(in_touched)
    counts = wh.read(REPORT_LAYER, HOURLY_COUNTS.name)
    kept = counts.join(touched, same_window(counts["window_start"], counts["event_type"]), "left_anti")
    wh.publish(REPORT_LAYER, HOURLY_COUNTS.name, kept.unionByName(recounted))


def start_hourly_event_counts(spark: SparkSession, landing: str, wh: Warehouse, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    wh.define(FIRST_EVENTS)
    wh.define(HOURLY_COUNTS)
    writer = (
        spark.readStream.schema(EVENTS.inbox_schema()).parquet(landing)
        .writeStream.foreachBatch(lambda df, bid: apply_events(wh, df, f"{checkpoint}-windows/{bid}"))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
