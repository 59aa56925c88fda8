"""Reports over the stored tables and marts.

Every report is a grouped aggregation with partial aggregation before its shuffle, or a
projection; the small final results (a few statuses, ten users) are the only rows ever ordered
as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docmart.functions.json_text import one_json_value
from docmart.functions import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    elapsed_micros,
)

# Statuses shown as columns of the resolution chart, in display order.
CHART_STATUSES = ("open", "in_progress", "resolved", "closed")

# Accuracy of percentile_approx: the rank error is at most 1/ACCURACY of the group size.
PERCENTILE_ACCURACY = 10_000


def top_users(activity: DataFrame, n: int = 10) -> DataFrame:
    """The n users with most sessions; ties by user_id in binary order, NULL user last."""
    return activity.orderBy(F.desc("total_sessions"), F.asc_nulls_last("user_id")).limit(n).select(
        "user_id", "total_sessions", "avg_session_duration_minutes"
    )


def ticket_status_share(tickets: DataFrame) -> DataFrame:
    """Tickets per status and each status's share of all tickets."""
    per_status = tickets.groupBy("status").agg(F.count("ticket_id").alias("total_tickets"))
    # The window runs over the few aggregated status rows only.
    total = F.sum("total_tickets").over(Window.partitionBy())
    return per_status.select("status", "total_tickets", (F.col("total_tickets") / total).alias("share"))


def resolution_by_issue(tickets: DataFrame, statuses=CHART_STATUSES) -> DataFrame:
    """Per issue type, mean resolution hours of the tickets in each chart status, one column each."""
    aggs = []
    for s in statuses:
        in_status = F.col("status") == F.lit(s)
        us = F.when(in_status, elapsed_micros("created_at", "updated_at"))
        mean = F.sum(us.cast("decimal(38,0)")).cast("double") / F.count(us).cast("double") / F.lit(MICROS_PER_HOUR)
        aggs.append(mean.alias(s))
    return tickets.groupBy("issue_type").agg(*aggs)


def preview(table: DataFrame, n: int = 1000, order_by: list[str] | None = None) -> DataFrame:
    """Up to n unchanged rows of a table; pass order_by for a repeatable choice."""
    if order_by:
        table = table.orderBy(*order_by)
    return table.limit(n)


def session_durations(sessions: DataFrame) -> DataFrame:
    """Length of each session in seconds, minutes and hours, microseconds kept."""
    seconds = elapsed_micros("start_time", "end_time").cast("double") / F.lit(MICROS_PER_SECOND)
    return sessions.select(
        "session_id",
        seconds.alias("duration_seconds"),
        (seconds / F.lit(60.0)).alias("duration_minutes"),
        (seconds / F.lit(3600.0)).alias("duration_hours"),
    )


def ticket_resolution_durations(tickets: DataFrame) -> DataFrame:
    """Hours from creation to last update of each ticket, every status, negatives kept."""
    hours = elapsed_micros("created_at", "updated_at").cast("double") / F.lit(MICROS_PER_HOUR)
    return tickets.select("ticket_id", "status", "issue_type", hours.alias("resolution_hours"))


def events_per_type_per_day(events: DataFrame) -> DataFrame:
    """Events per calendar date and raw event type."""
    return events.groupBy(F.to_date("timestamp").alias("event_date"), "event_type").agg(
        F.count(F.lit(1)).alias("events")
    )


def moderation_status_summary(reviews: DataFrame) -> DataFrame:
    """Per raw moderation status: reviews, mean rating, flagged and spam-flagged reviews."""
    has_flags = F.coalesce(F.size("flags") > 0, F.lit(False))
    has_spam = F.coalesce(F.array_contains("flags", "spam"), F.lit(False))
    return reviews.groupBy("moderation_status").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("rating").alias("avg_rating"),
        F.count(F.when(has_flags, 1)).alias("flagged"),
        F.count(F.when(has_spam, 1)).alias("spam_flagged"),
    )


def recommended_product_reach(recommendations: DataFrame) -> DataFrame:
    """Per recommended product: distinct users it is recommended to, and total mentions."""
    mentions = recommendations.select("user_id", F.explode("recommended_products").alias("product_id")).where(
        F.col("product_id").isNotNull()
    )
    return mentions.groupBy("product_id").agg(
        F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("mentions")
    )


def user_profile_summary(sessions: DataFrame, tickets: DataFrame, reviews: DataFrame, recommendations: DataFrame) -> DataFrame:
    """One row per user of any table: activity counts, list size and the latest time seen.

    The four tables are projected to one narrow shape and unioned, so the profile is a single
    grouped aggregation with partial aggregation, not a chain of full outer joins.
    """
    def shape(df, s, t, r, seen, rec=None):
        return df.where(F.col("user_id").isNotNull()).select(
            "user_id",
            F.lit(s).cast("bigint").alias("s"),
            F.lit(t).cast("bigint").alias("t"),
            F.lit(r).cast("bigint").alias("r"),
            (rec if rec is not None else F.lit(None).cast("int")).alias("rec"),
            (F.col(seen) if seen else F.lit(None).cast("timestamp_ntz")).alias("seen"),
        )

    rec_size = F.when(F.col("recommended_products").isNotNull(), F.size("recommended_products"))
    rows = (
        shape(sessions, 1, 0, 0, "start_time")
        .unionByName(shape(tickets, 0, 1, 0, "created_at"))
        .unionByName(shape(reviews, 0, 0, 1, "submitted_at"))
        .unionByName(shape(recommendations, 0, 0, 0, None, rec_size))
    )
    return rows.groupBy("user_id").agg(
        F.sum("s").alias("sessions"),
        F.sum("t").alias("tickets"),
        F.sum("r").alias("reviews"),
        F.max("rec").alias("recommended"),
        F.max("seen").alias("last_seen"),
    )


def approx_distinct_users_per_day(sessions: DataFrame, log_size: int = 14) -> DataFrame:
    """Per start date: a HyperLogLog estimate of distinct users and the exact session count."""
    return sessions.groupBy(F.to_date("start_time").alias("activity_date")).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(log_size))), F.lit(0)).alias("approx_users"),
        F.count(F.lit(1)).alias("sessions"),
    )


def approx_session_duration_quantiles(sessions: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per raw device: approximate median, 90th and 99th percentile session minutes."""
    minutes = elapsed_micros("start_time", "end_time").cast("double") / F.lit(MICROS_PER_MINUTE)
    q = F.percentile_approx(minutes, [0.5, 0.9, 0.99], accuracy)
    rows = sessions.where(F.col("start_time").isNotNull() & F.col("end_time").isNotNull())
    return rows.groupBy("device").agg(F.count(F.lit(1)).alias("sessions"), q.alias("_q")).select(
        "device", "sessions", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def approx_resolution_percentiles(tickets: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per (issue_type, status): approximate median and 90th percentile resolution hours."""
    hours = elapsed_micros("created_at", "updated_at").cast("double") / F.lit(MICROS_PER_HOUR)
    q = F.percentile_approx(hours, [0.5, 0.9], accuracy)
    rows = tickets.where(F.col("created_at").isNotNull() & F.col("updated_at").isNotNull())
    return rows.groupBy("issue_type", "status").agg(F.count(F.lit(1)).alias("tickets"), q.alias("_q")).select(
        "issue_type", "status", "tickets", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def valid_json_text(col) -> F.Column:
    """True when text parses as one JSON value with nothing after it."""
    return one_json_value(col).isNotNull()


def invalid_ticket_messages(tickets: DataFrame) -> DataFrame:
    """Stored tickets whose non-NULL messages text is not one valid JSON value."""
    return tickets.where(F.col("messages").isNotNull() & ~valid_json_text("messages")).select(
        "ticket_id", F.length("messages").alias("message_length")
    )


# Steps of the shopping funnel, in order, as recorded in session actions.
FUNNEL_STEPS = ("view_product", "add_to_cart", "purchase")


def session_action_funnel(sessions: DataFrame) -> DataFrame:
    """Per raw device value: sessions, sessions reaching each funnel step, and their shares."""
    counts = [F.count(F.when(F.coalesce(F.array_contains("actions", s), F.lit(False)), 1)).alias(s) for s in FUNNEL_STEPS]
    per_device = sessions.groupBy("device").agg(F.count(F.lit(1)).alias("sessions"), *counts)
    shares = [(F.col(s) / F.col("sessions")).alias(f"{s}_share") for s in FUNNEL_STEPS]
    return per_device.select("device", "sessions", *FUNNEL_STEPS, *shares)
