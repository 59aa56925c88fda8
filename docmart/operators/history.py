"""Histories of keyed documents: when a value was taken up and when it was left."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_stretches(
    stored: DataFrame, docs: DataFrame, key: str, value: str, order_col: str = "seq", time_col: str = "arrived_at"
) -> DataFrame:
    """The unbroken stretches of versions of a key that share a value.

    A key's versions are its stored row, if any, then its documents in order_col. NULL is a value of its own;
    rows without a key are left out. Columns: key, stretch_no from 1, the value, versions in the stretch,
    valid_from (time_col of its first version, NULL for the stored row) and valid_to (where the next begins).
    Only a version that changes the value opens a stretch, so one that returns later opens a new one.
    """
    first = stored.select(key, value, F.lit(None).cast("bigint").alias("_order"), F.lit(None).cast("timestamp_ntz").alias("_at"))
    later = docs.select(key, value, F.col(order_col).alias("_order"), F.col(time_col).alias("_at"))
    in_order = Window.partitionBy(key).orderBy(F.col("_order").asc_nulls_first())
    versions = first.unionByName(later).where(F.col(key).isNotNull()).select(
        "*",
        F.row_number().over(in_order).alias("_no"),
        F.count(F.lit(1)).over(Window.partitionBy(key)).alias("_all"),
        F.lag(F.struct(value)).over(in_order).alias("_before"),
    )
    opens = F.col("_before").isNull() | ~F.col(f"_before.{value}").eqNullSafe(F.col(value))
    starts = versions.where(opens)
    next_no = F.coalesce(F.lead("_no").over(in_order), F.col("_all") + 1)
    return starts.select(
        key,
        F.row_number().over(in_order).alias("stretch_no"),
        value,
        (next_no - F.col("_no")).cast("bigint").alias("versions"),
        F.col("_at").alias("valid_from"),
        F.lead("_at").over(in_order).alias("valid_to"),
    )


def counts_by_day(
    stored: DataFrame, docs: DataFrame, key: str, values: list[str], order_col: str = "seq", time_col: str = "arrived_at"
) -> DataFrame:
    """Keys per combination of values at the end of every day, from the first to the last day with arrivals.

    A key counts under its version with the largest order_col of those that have arrived; its stored row counts
    until the first arrives. Rows without a key are left out; NULL is a value of its own. Columns: day, the
    values, keys, and changed: how many of these keys took up the counted version on that day.

    A key is cut to one row per day before it is ordered. Days without changes are filled in from the counts,
    never from the keys.
    """
    day = F.to_date(time_col)
    span = docs.agg(F.min(day).alias("first_day"), F.max(day).alias("last_day")).first()
    first_day, last_day = F.lit(span["first_day"]).cast("date"), F.lit(span["last_day"]).cast("date")
    version = F.struct(F.col(order_col).alias("place"), F.struct(*values).alias("values"))
    arrived = docs.where(F.col(key).isNotNull() & F.col(time_col).isNotNull()).groupBy(key, day.alias("day")).agg(F.max(version).alias("best"))
    start = stored.where(F.col(key).isNotNull()).groupBy(key).agg(
        first_day.alias("day"), F.struct(F.lit(None).cast("bigint").alias("place"), F.min(F.struct(*values)).alias("values")).alias("best")
    )
    versions = start.withColumn("arrived", F.lit(0)).unionByName(arrived.withColumn("arrived", F.lit(1)))
    in_order = Window.partitionBy(key).orderBy("day", "arrived")
    best_before = F.max("best").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    counted = versions.withColumn("before", best_before).where("before IS NULL OR best > before")
    counted = counted.withColumn("until", F.lead("day").over(in_order))
    taken = F.struct("day", F.lit(1).alias("step"), F.col("arrived").alias("changed"))
    left = F.struct(F.col("until").alias("day"), F.lit(-1).alias("step"), F.lit(0).alias("changed"))
    steps = counted.select("best.values.*", F.inline(F.array(taken, left))).where("day IS NOT NULL")
    steps = steps.groupBy("day", *values).agg(F.sum("step").alias("step"), F.sum("changed").alias("changed"))
    by_value = Window.partitionBy(*values).orderBy("day")
    steps = steps.withColumn("keys", F.sum("step").over(by_value)).withColumn("until", F.coalesce(F.date_sub(F.lead("day").over(by_value), 1), last_day))
    days = steps.where("keys > 0").withColumn("on", F.explode(F.sequence("day", "until")))
    changed = F.when(F.col("on") == F.col("day"), F.col("changed")).otherwise(0).cast("bigint")
    return days.select(F.col("on").alias("day"), *values, "keys", changed.alias("changed"))
