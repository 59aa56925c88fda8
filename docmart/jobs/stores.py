"""Marts and reports over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.entities import EVENTS, RECOMMENDATIONS, REVIEWS, SESSIONS, TICKETS
from docmart.jobs.common import open_warehouse, read_table
from docmart.operators import activity, reports, sketches
from docmart.operators.marts import USER_ACTIVITY_MART_SQL, user_activity
from docmart.plans import marts as mart_plans
from docmart.plans.load import MART_LAYER, STORE_LAYER
from docmart.plans.warehouse import PART_COL
from docmart.session import run_dir


def _sessions(spark, folder):
    return read_table(spark, folder, SESSIONS.store)


def _tickets(spark, folder):
    return read_table(spark, folder, TICKETS.store)


def build_user_activity_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the user activity mart over all stored sessions and publish it atomically."""
    wh, _ = open_warehouse(spark, folder, "user-activity-mart", with_inboxes=False, view_layers=(MART_LAYER,))
    mart_plans.build_user_activity_mart(wh)
    return wh.read(MART_LAYER, mart_plans.USER_ACTIVITY_MART.name)


def build_support_efficiency_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the support efficiency mart over all stored tickets and publish it atomically."""
    wh, _ = open_warehouse(spark, folder, "support-efficiency-mart", with_inboxes=False, view_layers=(MART_LAYER,))
    mart_plans.build_support_efficiency_mart(wh)
    return wh.read(MART_LAYER, mart_plans.SUPPORT_EFFICIENCY_MART.name)


def build_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild both marts in order and report mart rows, source rows and the counted total."""
    wh, _ = open_warehouse(spark, folder, "build-marts", with_inboxes=False, view_layers=(MART_LAYER,))
    rows = mart_plans.build_marts(wh)
    return spark.createDataFrame(
        [(r["mart_name"], r["mart_rows"], r["source_rows"], r["counted"]) for r in rows],
        "mart_name string, mart_rows bigint, source_rows bigint, counted bigint",
    )


def top_users(spark: SparkSession, folder: str) -> DataFrame:
    """The ten users with most sessions, over the whole user activity mart."""
    return reports.top_users(user_activity(_sessions(spark, folder)))


def ticket_status_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.ticket_status_share(_tickets(spark, folder))


def resolution_by_issue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.resolution_by_issue(_tickets(spark, folder))


def preview_table(spark: SparkSession, folder: str, table: str = SESSIONS.store, n: int = 1000) -> DataFrame:
    """Up to n rows of a stored table, in no particular order."""
    return reports.preview(read_table(spark, folder, table), n)


def preview_mart(spark: SparkSession, folder: str, n: int = 1000) -> DataFrame:
    """Up to n rows of the user activity mart over the stored sessions."""
    return reports.preview(user_activity(_sessions(spark, folder)), n)


def rolling_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate active users over the last 1, 7 and 30 days, for every day with a session.

    The daily summaries are stored first; every period is answered from them.
    """
    stored = f"{run_dir(spark, 'active-users')}/daily"
    sketches.daily_summaries(_sessions(spark, folder)).write.parquet(stored)
    return sketches.rolling_users(spark.read.parquet(stored))


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the five stored tables and of the two marts they give (distinct groups)."""
    parts = []
    for spec in (SESSIONS, EVENTS, TICKETS, RECOMMENDATIONS, REVIEWS):
        df = read_table(spark, folder, spec.store)
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(STORE_LAYER).alias("layer"), F.lit(spec.name).alias("table_name"), "row_count"))
    marts = [
        ("user_activity_mart", _sessions(spark, folder).select("user_id")),
        ("support_efficiency_mart", _tickets(spark, folder).select("issue_type", "status")),
    ]
    for name, groups in marts:
        parts.append(groups.distinct().agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(MART_LAYER).alias("layer"), F.lit(name).alias("table_name"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def session_durations(spark: SparkSession, folder: str) -> DataFrame:
    return reports.session_durations(_sessions(spark, folder))


def ticket_resolution_durations(spark: SparkSession, folder: str) -> DataFrame:
    return reports.ticket_resolution_durations(_tickets(spark, folder))


def events_per_type_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return reports.events_per_type_per_day(read_table(spark, folder, EVENTS.store))


def moderation_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.moderation_status_summary(read_table(spark, folder, REVIEWS.store))


def recommended_product_reach(spark: SparkSession, folder: str) -> DataFrame:
    return reports.recommended_product_reach(read_table(spark, folder, RECOMMENDATIONS.store))


def user_profile_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.user_profile_summary(
        _sessions(spark, folder),
        _tickets(spark, folder),
        read_table(spark, folder, REVIEWS.store),
        read_table(spark, folder, RECOMMENDATIONS.store),
    )


def approx_distinct_users_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_distinct_users_per_day(_sessions(spark, folder))


def approx_session_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_session_duration_quantiles(_sessions(spark, folder))


def approx_resolution_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_resolution_percentiles(_tickets(spark, folder))


def invalid_ticket_messages_json(spark: SparkSession, folder: str) -> DataFrame:
    return reports.invalid_ticket_messages(_tickets(spark, folder))


def write_sessions_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Write the session table partitioned by year of start_time; report rows per partition.

    The report reads the written table back, so it shows what the partitions hold.
    """
    wh, _ = open_warehouse(spark, folder, "sessions-by-year", with_inboxes=False)
    wh.publish(STORE_LAYER, SESSIONS.name, _sessions(spark, folder))
    written = wh.read(STORE_LAYER, SESSIONS.name, with_partition=True)
    return written.groupBy(PART_COL).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("session_id").alias("sessions"),
        F.min("start_time").alias("min_start"),
        F.max("start_time").alias("max_start"),
    )


# The same results stated in SQL (DuckDB), for the reports above, over views named after the input tables.

# The ten users with most sessions.
TOP_USERS_SQL = """
SELECT user_id, total_sessions, avg_session_duration_minutes
FROM (""" + USER_ACTIVITY_MART_SQL + """)
ORDER BY total_sessions DESC, user_id ASC NULLS LAST
LIMIT 10
"""

# Tickets per status and their share of all tickets.
TICKET_STATUS_SHARE_SQL = """
SELECT status, CAST(count(ticket_id) AS BIGINT) AS total_tickets,
       count(ticket_id) / sum(count(ticket_id)) OVER () AS share
FROM ticket_store GROUP BY status
"""

# Mean resolution hours per issue type, one column per chart status.
RESOLUTION_BY_ISSUE_SQL = "SELECT issue_type, " + ", ".join(
    f"sum(CASE WHEN status = '{s}' THEN date_diff('microsecond', created_at, updated_at) END)::DOUBLE"
    f" / count(CASE WHEN status = '{s}' THEN date_diff('microsecond', created_at, updated_at) END)"
    f" / 3600000000.0::DOUBLE AS {s}"
    for s in reports.CHART_STATUSES
) + " FROM ticket_store GROUP BY issue_type"

# Rows of the stored tables and of the marts built from them.
TABLE_ROW_COUNTS_SQL = """
SELECT 'ods' AS layer, 'user_sessions' AS table_name, count(*)::BIGINT AS row_count FROM session_store
UNION ALL SELECT 'ods', 'event_logs', count(*) FROM event_store
UNION ALL SELECT 'ods', 'support_tickets', count(*) FROM ticket_store
UNION ALL SELECT 'ods', 'user_recommendations', count(*) FROM recommendation_store
UNION ALL SELECT 'ods', 'moderation_queue', count(*) FROM review_store
UNION ALL SELECT 'dm', 'user_activity_mart', count(*) FROM (SELECT DISTINCT user_id FROM session_store)
UNION ALL SELECT 'dm', 'support_efficiency_mart', count(*) FROM (SELECT DISTINCT issue_type, status FROM ticket_store)
"""

# Length of each stored session in seconds, minutes and hours.
SESSION_DURATIONS_SQL = """
SELECT session_id, s AS duration_seconds, s / 60.0 AS duration_minutes, s / 3600.0 AS duration_hours
FROM (SELECT session_id, date_diff('microsecond', start_time, end_time)::DOUBLE / 1000000.0 AS s FROM session_store)
"""

# Hours from creation to last update of each stored ticket.
TICKET_RESOLUTION_DURATIONS_SQL = """
SELECT ticket_id, status, issue_type,
       date_diff('microsecond', created_at, updated_at)::DOUBLE / 3600000000.0 AS resolution_hours
FROM ticket_store
"""

# Events per calendar date and raw event type.
EVENTS_PER_TYPE_PER_DAY_SQL = """
SELECT CAST("timestamp" AS DATE) AS event_date, event_type, count(*)::BIGINT AS events
FROM event_store GROUP BY 1, 2
"""

# Reviews, mean rating and flag counts per moderation status.
MODERATION_STATUS_SUMMARY_SQL = """
SELECT moderation_status, count(*)::BIGINT AS reviews, avg(rating) AS avg_rating,
       count(*) FILTER (WHERE len(flags) > 0)::BIGINT AS flagged,
       count(*) FILTER (WHERE list_contains(flags, 'spam'))::BIGINT AS spam_flagged
FROM review_store GROUP BY moderation_status
"""

# Users and mentions per recommended product.
RECOMMENDED_PRODUCT_REACH_SQL = """
SELECT product_id, count(DISTINCT user_id)::BIGINT AS users, count(*)::BIGINT AS mentions
FROM (SELECT user_id, unnest(recommended_products) AS product_id FROM recommendation_store)
WHERE product_id IS NOT NULL GROUP BY product_id
"""

# One profile row per user of any stored table.
USER_PROFILE_SUMMARY_SQL = """
SELECT user_id, sum(s)::BIGINT AS sessions, sum(t)::BIGINT AS tickets, sum(r)::BIGINT AS reviews,
       max(rec)::INTEGER AS recommended, max(seen) AS last_seen
FROM (
  SELECT user_id, 1 s, 0 t, 0 r, NULL::INTEGER rec, start_time seen FROM session_store
  UNION ALL SELECT user_id, 0, 1, 0, NULL, created_at FROM ticket_store
  UNION ALL SELECT user_id, 0, 0, 1, NULL, submitted_at FROM review_store
  UNION ALL SELECT user_id, 0, 0, 0, len(recommended_products), NULL FROM recommendation_store
) WHERE user_id IS NOT NULL GROUP BY user_id
"""

# Rows, distinct sessions and start range per calendar year of start_time.
SESSIONS_BY_YEAR_SQL = """
SELECT year(start_time)::INTEGER AS part_year, count(*)::BIGINT AS rows, count(DISTINCT session_id)::BIGINT AS sessions,
       min(start_time) AS min_start, max(start_time) AS max_start
FROM session_store GROUP BY 1
"""

# Mart sizes after rebuilding both marts.
BUILD_MARTS_SQL = """
SELECT 'user_activity_mart' AS mart_name, (SELECT count(*) FROM (SELECT DISTINCT user_id FROM session_store))::BIGINT AS mart_rows,
       (SELECT count(*) FROM session_store)::BIGINT AS source_rows, (SELECT count(session_id) FROM session_store)::BIGINT AS counted
UNION ALL
SELECT 'support_efficiency_mart', (SELECT count(*) FROM (SELECT DISTINCT issue_type, status FROM ticket_store)),
       (SELECT count(*) FROM ticket_store), (SELECT count(ticket_id) FROM ticket_store)
"""


def session_action_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per device, how many stored sessions viewed a product, added to cart and purchased."""
    return reports.session_action_funnel(_sessions(spark, folder))


# Sessions per device reaching each step of the shopping funnel.
SESSION_ACTION_FUNNEL_SQL = """
SELECT device, count(*)::BIGINT AS sessions,
       count(*) FILTER (WHERE list_contains(actions, 'view_product'))::BIGINT AS view_product,
       count(*) FILTER (WHERE list_contains(actions, 'add_to_cart'))::BIGINT AS add_to_cart,
       count(*) FILTER (WHERE list_contains(actions, 'purchase'))::BIGINT AS purchase,
       count(*) FILTER (WHERE list_contains(actions, 'view_product')) / count(*) AS view_product_share,
       count(*) FILTER (WHERE list_contains(actions, 'add_to_cart')) / count(*) AS add_to_cart_share,
       count(*) FILTER (WHERE list_contains(actions, 'purchase')) / count(*) AS purchase_share
FROM session_store GROUP BY device
"""


def peak_concurrent_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """The busiest moment of every day: how many stored sessions were open at once."""
    return activity.peak_concurrent_sessions(_sessions(spark, folder))


# Sessions open at the busiest moment of every date. The number only rises when a session starts or a date begins.
PEAK_CONCURRENT_SESSIONS_SQL = """
WITH open AS (SELECT start_time AS a, end_time AS b FROM session_store WHERE start_time < end_time),
days AS (SELECT unnest(generate_series(min(a)::DATE::TIMESTAMP, max(b), INTERVAL 1 DAY)) AS moment FROM open),
moments AS (SELECT a AS moment FROM open UNION SELECT moment FROM days),
counted AS (SELECT moment, count(*) AS n FROM moments JOIN open ON a <= moment AND moment < b GROUP BY moment),
ranked AS (SELECT *, row_number() OVER (PARTITION BY moment::DATE ORDER BY n DESC, moment) AS place FROM counted)
SELECT moment::DATE AS activity_date, n::BIGINT AS peak_sessions, moment AS peak_at FROM ranked WHERE place = 1
"""


def user_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """For the users who started in each month, the share active in every later month."""
    return activity.user_retention_cohorts(_sessions(spark, folder))


# Active users per month of their first session and month of activity.
USER_RETENTION_COHORTS_SQL = """
WITH months AS (SELECT DISTINCT user_id, date_trunc('month', start_time)::DATE AS month FROM session_store
                WHERE user_id IS NOT NULL AND start_time IS NOT NULL),
cohorts AS (SELECT user_id, min(month) AS cohort_month FROM months GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_users FROM cohorts GROUP BY 1)
SELECT cohort_month, datediff('month', cohort_month, month)::INTEGER AS months_later, count(*)::BIGINT AS active_users,
       cohort_users::BIGINT AS cohort_users, count(*) / cohort_users AS retention
FROM months JOIN cohorts USING (user_id) JOIN sizes USING (cohort_month) GROUP BY cohort_month, month, cohort_users
"""
