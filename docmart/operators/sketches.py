"""Distinct users of any range of days, from one stored summary per day.

A summary is a HyperLogLog sketch. Sketches of several days combine into that of the whole range, in which
a user counts once, so sessions are read only when their day is summarised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 2**14 cells: a standard error of about 0.8 percent, in at most some 16 KB a day.
PRECISION = 14


def daily_summaries(sessions: DataFrame, time_col: str = "start_time") -> DataFrame:
    """Per calendar date with a session: a sketch of its distinct user_id values (NULL is nobody) and its sessions."""
    return sessions.groupBy(F.to_date(time_col).alias("activity_date")).agg(
        F.hll_sketch_agg("user_id", PRECISION).alias("users"), F.count(F.lit(1)).alias("sessions")
    )


def users_between(summaries: DataFrame, first: str, last: str) -> int:
    """Approximate distinct users from the first to the last date, both included; 0 if none was active."""
    inside = summaries.where(F.col("activity_date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return inside.agg(F.hll_sketch_estimate(F.hll_union_agg("users"))).first()[0] or 0


def rolling_users(summaries: DataFrame, periods: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Per date with a session: approximate distinct users of the periods of so many days that end with it.

    Each summary is handed to the dates it counts for, at most the longest period, and combined there.
    Also gives the exact number of sessions in the longest period.
    """
    longest = max(periods)
    days = F.explode(F.sequence(F.lit(0), F.lit(longest - 1))).alias("age")
    handed = summaries.select("activity_date", "users", "sessions", days)
    handed = handed.withColumn("activity_date", F.date_add("activity_date", F.col("age")))
    users = [
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("users")))).alias(f"users_{n}d") for n in periods
    ]
    rolled = handed.groupBy("activity_date").agg(*users, F.sum("sessions").alias(f"sessions_{longest}d"))
    return rolled.join(summaries.select("activity_date"), "activity_date", "left_semi")
