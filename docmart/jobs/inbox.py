"""Checks and forecasts over the landing inboxes, before anything is loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.entities import ALL_ENTITIES, SESSIONS, TICKETS
from docmart.functions import array_or_empty, messages_json
from docmart.jobs.common import read_table
from docmart.operators import inbox as ops
from docmart.operators.checks import batch_violations, duplicate_primary_keys, null_key_rows, time_range_violations
from docmart.operators.dedupe import first_per_key
from docmart.operators.keyed import with_keys, without_keys

# Years accepted by the relational warehouse's year partitions: [2024-01-01, 2027-01-01).
PARTITION_RANGE = ("2024-01-01 00:00:00", "2027-01-01 00:00:00")


def _per_inbox(spark, folder, build, specs=ALL_ENTITIES) -> DataFrame:
    parts = [build(s, read_table(spark, folder, s.inbox)).select(F.lit(s.inbox).alias("table_name"), "*") for s in specs]
    return ops.union_all(parts)


def check_primary_key_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Inbox rows that would clash on (load key, time) if loaded without de-duplication."""
    return _per_inbox(spark, folder, lambda s, df: duplicate_primary_keys(df, s.key, s.time_col))


def check_key_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Inbox rows whose load key or partition time is NULL, one row per NULL column."""
    return _per_inbox(spark, folder, lambda s, df: null_key_rows(df, s.primary_key))


def check_time_range(spark: SparkSession, folder: str, lo: str = PARTITION_RANGE[0], hi: str = PARTITION_RANGE[1]) -> DataFrame:
    """Inbox rows whose partition time lies outside [lo, hi)."""
    specs = [s for s in ALL_ENTITIES if s.time_col]
    return _per_inbox(
        spark,
        folder,
        lambda s, df: time_range_violations(df, s.time_col, lo, hi).select(
            "seq", F.col(s.key).alias("key_value"), F.col(s.time_col).alias("event_time")
        ),
        specs,
    )


def duplicate_versions_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per inbox: keys arriving more than once, split into exact re-sends and changed versions."""
    return _per_inbox(spark, folder, ops.duplicate_versions)


def first_version_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Per inbox and key: the surviving first arrival, its batch and the number of copies."""
    return _per_inbox(spark, folder, ops.first_versions)


def batch_key_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per inbox: rows, NULL keys, distinct keys and how many of them the store already holds."""
    return _per_inbox(spark, folder, lambda s, df: ops.key_summary(s, df, read_table(spark, folder, s.store)))


def stored_rows_replaced(spark: SparkSession, folder: str) -> DataFrame:
    """Stored sessions whose key arrives again, once each."""
    store = read_table(spark, folder, SESSIONS.store)
    return with_keys(store, read_table(spark, folder, SESSIONS.inbox), SESSIONS.key)


def stored_rows_kept(spark: SparkSession, folder: str) -> DataFrame:
    """Stored sessions that survive deleting every key present in the inbox."""
    store = read_table(spark, folder, SESSIONS.store)
    return without_keys(store, read_table(spark, folder, SESSIONS.inbox), SESSIONS.key)


def keys_changing_year(spark: SparkSession, folder: str) -> DataFrame:
    """Stored sessions whose new version moves them to another year partition."""
    return ops.keys_changing_year(
        SESSIONS, read_table(spark, folder, SESSIONS.inbox), read_table(spark, folder, SESSIONS.store)
    )


def years_touched_by_load(spark: SparkSession, folder: str) -> DataFrame:
    """Year partitions a session load rewrites, with rows before and after."""
    return ops.years_touched(SESSIONS, read_table(spark, folder, SESSIONS.inbox), read_table(spark, folder, SESSIONS.store))


def repair_session_arrays(spark: SparkSession, folder: str) -> DataFrame:
    """Session lists forced to be lists: real lists kept as they are, NULL made empty."""
    docs = read_table(spark, folder, SESSIONS.inbox)
    return docs.select(
        "seq", "session_id", array_or_empty("pages_visited").alias("pages_visited"), array_or_empty("actions").alias("actions")
    )


def ticket_messages_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each inbox ticket's message thread as the JSON text the warehouse stores."""
    docs = read_table(spark, folder, TICKETS.inbox)
    return docs.select("seq", "ticket_id", messages_json("messages").alias("messages_json"))


def ticket_first_reply_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Hours from creation to the first support reply of each kept inbox ticket."""
    return ops.first_reply_lag(read_table(spark, folder, TICKETS.inbox))


# The same results stated in SQL (DuckDB), for the inbox reports, over views named after the input tables.


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


# Inbox rows whose load key or partition time is NULL.
KEY_NOT_NULL_SQL = _union(
    [
        f"SELECT '{s.inbox}' AS table_name, seq, '{c}' AS column_name FROM {s.inbox} WHERE \"{c}\" IS NULL"
        for s in ALL_ENTITIES
        for c in s.primary_key
    ]
)

# Inbox rows whose partition time lies outside the accepted years.
TIME_RANGE_SQL = _union(
    [
        f"SELECT '{s.inbox}' AS table_name, seq, {s.key} AS key_value, \"{s.time_col}\" AS event_time FROM {s.inbox}"
        f" WHERE \"{s.time_col}\" < TIMESTAMP '{PARTITION_RANGE[0]}' OR \"{s.time_col}\" >= TIMESTAMP '{PARTITION_RANGE[1]}'"
        for s in ALL_ENTITIES
        if s.time_col
    ]
)

# The surviving first arrival of each inbox key.
FIRST_VERSION_PER_KEY_SQL = _union(
    [
        f"SELECT '{s.inbox}' AS table_name, {s.key} AS key_value, min(seq) AS kept_seq,"
        f" arg_min(batch_id, seq) AS kept_batch, count(*)::BIGINT AS copies"
        f" FROM {s.inbox} WHERE {s.key} IS NOT NULL GROUP BY {s.key}"
        for s in ALL_ENTITIES
    ]
)

# Per inbox: rows, NULL keys, distinct keys and keys already stored.
BATCH_KEY_SUMMARY_SQL = _union(
    [
        f"SELECT '{s.inbox}' AS table_name, (SELECT count(*) FROM {s.inbox})::BIGINT AS rows,"
        f" (SELECT count(*) FROM {s.inbox} WHERE {s.key} IS NULL)::BIGINT AS null_keys,"
        f" (SELECT count(DISTINCT {s.key}) FROM {s.inbox})::BIGINT AS distinct_keys,"
        f" (SELECT count(DISTINCT {s.key}) FROM {s.inbox} WHERE {s.key} IN (SELECT {s.key} FROM {s.store}))::BIGINT AS existing_keys,"
        f" (SELECT count(DISTINCT {s.key}) FROM {s.inbox} WHERE {s.key} NOT IN (SELECT {s.key} FROM {s.store} WHERE {s.key} IS NOT NULL))::BIGINT AS new_keys"
        for s in ALL_ENTITIES
    ]
)

# Stored sessions whose key arrives again.
STORED_ROWS_REPLACED_SQL = "SELECT * FROM session_store WHERE session_id IN (SELECT session_id FROM session_docs)"

# Stored sessions that no inbox key removes.
STORED_ROWS_KEPT_SQL = (
    "SELECT * FROM session_store WHERE session_id NOT IN "
    "(SELECT session_id FROM session_docs WHERE session_id IS NOT NULL)"
)

_KEPT_SESSIONS = (
    "SELECT * FROM session_docs WHERE session_id IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY seq) = 1"
)

# Stored sessions whose kept new version lies in another year.
KEYS_CHANGING_YEAR_SQL = f"""
SELECT o.session_id, year(o.start_time)::INTEGER AS old_year, year(k.start_time)::INTEGER AS new_year
FROM session_store o JOIN ({_KEPT_SESSIONS}) k USING (session_id)
WHERE year(o.start_time) <> year(k.start_time)
"""

# Year partitions rewritten by a session load.
YEARS_TOUCHED_BY_LOAD_SQL = f"""
WITH kept AS ({_KEPT_SESSIONS}),
rows AS (
  SELECT year(start_time) y, 1 b, 0 r, 0 bf FROM kept
  UNION ALL SELECT year(start_time), 0, 1, 0 FROM session_store WHERE session_id IN (SELECT session_id FROM kept)
  UNION ALL SELECT year(start_time), 0, 0, 1 FROM session_store
)
SELECT y::INTEGER AS part_year, sum(b)::BIGINT AS batch_rows, sum(r)::BIGINT AS replaced_rows,
       sum(bf)::BIGINT AS rows_before, (sum(bf) - sum(r) + sum(b))::BIGINT AS rows_after
FROM rows WHERE y IS NOT NULL GROUP BY y HAVING sum(b) > 0 OR sum(r) > 0
"""

# Session lists forced to be lists.
REPAIR_SESSION_ARRAYS_SQL = """
SELECT seq, session_id, coalesce(pages_visited, []::VARCHAR[]) AS pages_visited, coalesce(actions, []::VARCHAR[]) AS actions
FROM session_docs
"""

# First support reply of each kept inbox ticket.
TICKET_FIRST_REPLY_LAG_SQL = """
SELECT ticket_id, issue_type, coalesce(len(messages), 0)::INTEGER AS messages, first_reply_at,
       date_diff('microsecond', created_at, first_reply_at)::DOUBLE / 3600000000.0 AS first_reply_hours
FROM (
  SELECT *, list_min(list_transform(list_filter(messages, lambda m: m.sender = 'support'), lambda m: m."timestamp")) AS first_reply_at
  FROM ticket_docs WHERE ticket_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY seq) = 1
)
"""


def load_refusals(spark: SparkSession, folder: str) -> DataFrame:
    """Per typed inbox: the kept rows that would refuse its load, with their reasons."""
    return _per_inbox(spark, folder, lambda s, df: batch_violations(s, first_per_key(df, s.key)))


def _refusals_sql(s) -> str:
    checks = [(f"{s.key} IS NULL", f"null {s.key}")]
    if s.time_col:
        checks.append((f'"{s.time_col}" IS NULL', f"null {s.time_col}"))
    checks += [(f"length(rtrim({c})) > 50", f"{c} over 50 characters") for c in s.load_checked]
    cases = ", ".join(f"CASE WHEN {cond} THEN '{reason}' END" for cond, reason in checks)
    kept = f"SELECT * FROM {s.inbox} QUALIFY row_number() OVER (PARTITION BY {s.key} ORDER BY seq) = 1"
    return (
        f"SELECT '{s.inbox}' AS table_name, seq, {s.key} AS key_value,"
        f" list_filter([{cases}], lambda x: x IS NOT NULL) AS reasons"
        f" FROM ({kept}) WHERE {' OR '.join(cond for cond, _ in checks)}"
    )


# Kept inbox rows that would refuse a typed load, with their reasons.
LOAD_REFUSALS_SQL = _union([_refusals_sql(s) for s in ALL_ENTITIES])


def _content(columns) -> str:
    """A DuckDB struct of the given columns, for comparing whole rows."""
    return "{" + ", ".join(f"'{c}': \"{c}\"" for c in columns) + "}"


# Primary-key values held by more than one inbox row, with their distinct versions.
PRIMARY_KEY_CLASHES_SQL = _union(
    [
        f"SELECT '{s.inbox}' AS table_name, {s.key} AS key_value,"
        f" {(chr(34) + s.time_col + chr(34)) if s.time_col else 'NULL::TIMESTAMP'} AS key_time,"
        f" count(*)::BIGINT AS rows, count(DISTINCT {_content(s.column_names)})::BIGINT AS versions"
        f" FROM {s.inbox} GROUP BY {s.key}{(', ' + chr(34) + s.time_col + chr(34)) if s.time_col else ''} HAVING count(*) > 1"
        for s in ALL_ENTITIES
    ]
)

# Keys, repeated keys, exact re-sends and changed versions per inbox.
DUPLICATE_VERSIONS_SQL = _union(
    [
        f"""SELECT '{s.inbox}' AS table_name, coalesce(sum(rows), 0)::BIGINT AS rows, count(*)::BIGINT AS distinct_keys,
       count(*) FILTER (WHERE rows > 1)::BIGINT AS repeated_keys,
       coalesce(sum(rows - contents), 0)::BIGINT AS resent_rows, coalesce(sum(contents - 1), 0)::BIGINT AS changed_rows
FROM (SELECT k, sum(n) AS rows, count(*) AS contents
      FROM (SELECT {s.key} AS k, {_content(s.column_names)} AS c, count(*) AS n
            FROM {s.inbox} WHERE {s.key} IS NOT NULL GROUP BY 1, 2)
      GROUP BY k)"""
        for s in ALL_ENTITIES
    ]
)
