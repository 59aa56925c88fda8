"""When users are active: sessions open at once, and how many users come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def peak_concurrent_sessions(sessions: DataFrame) -> DataFrame:
    """Per date with an open session: the most sessions open at one moment, and the first such moment.

    A session is open from start_time up to, but not at, end_time; others are ignored. Every start counts +1
    and every end -1. The running sum is taken over days first, then over the minutes of a day, then inside
    each minute, so no task sorts more than one minute of sessions, however long the sessions are.
    """
    open_ = sessions.where(F.col("start_time") < F.col("end_time"))
    turns = F.inline(F.array(*[F.struct(F.col(c).alias("at"), F.lit(n).alias("step")) for c, n in (("start_time", 1), ("end_time", -1))]))
    dates = open_.agg(F.to_date(F.min("start_time")).alias("a"), F.to_date(F.max("end_time")).alias("b")).where("a IS NOT NULL")
    midnights = dates.select(F.explode(F.sequence("a", "b")).alias("at")).select(F.col("at").cast("timestamp_ntz"), F.lit(0).alias("step"))
    moments = open_.select(turns).unionByName(midnights).groupBy("at").agg(F.sum("step").alias("step"))
    day, minute = F.to_date("at").alias("activity_date"), (F.hour("at") * 60 + F.minute("at")).alias("minute")
    moments = moments.select("at", "step", day, minute)

    def before(order: str, *group: str):
        return F.coalesce(F.sum("step").over(Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    minutes = moments.groupBy("activity_date", "minute").agg(F.sum("step").alias("step"))
    days = minutes.groupBy("activity_date").agg(F.sum("step").alias("step")).select("activity_date", before("activity_date").alias("carried"))
    minutes = minutes.select("activity_date", "minute", before("minute", "activity_date").alias("earlier")).join(days, "activity_date")
    inside = F.sum("step").over(Window.partitionBy("activity_date", "minute").orderBy("at"))
    counted = moments.withColumn("inside", inside).join(minutes, ["activity_date", "minute"])
    counted = counted.select("activity_date", "at", (F.col("inside") + F.col("earlier") + F.col("carried")).alias("open"))
    peaks = counted.groupBy("activity_date").agg(F.max("open").alias("peak_sessions"), F.min_by("at", F.struct(-F.col("open"), "at")).alias("peak_at"))
    return peaks.where("peak_sessions > 0")


def user_retention_cohorts(sessions: DataFrame) -> DataFrame:
    """Per month in which users started, and per later month: how many of them were active, and their share.

    Users are cut to one row per active month before anything is ordered or joined.
    """
    active = sessions.where("user_id IS NOT NULL AND start_time IS NOT NULL")
    months = active.select("user_id", F.trunc(F.to_date("start_time"), "month").alias("month")).distinct()
    joined = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    later = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    cells = joined.groupBy("cohort_month", later.alias("months_later")).agg(F.count(F.lit(1)).alias("active_users"))
    users = F.max("active_users").over(Window.partitionBy("cohort_month"))  # all of a cohort are active in its first month
    return cells.withColumn("cohort_users", users).withColumn("retention", F.col("active_users") / F.col("cohort_users"))
