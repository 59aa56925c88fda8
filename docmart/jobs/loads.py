"""Keyed loads of the typed inboxes into the warehouse, and what follows them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.entities import ALL_ENTITIES, EVENTS, RECOMMENDATIONS, REVIEWS, SESSIONS, TICKETS, EntitySpec
from docmart.jobs.common import open_warehouse, read_table, table_path
from docmart.operators.keyed import with_keys
from docmart.operators.marts import USER_ACTIVITY_MART_SQL
from docmart.plans import marts as mart_plans
from docmart.plans.load import (
    LANDING_LAYER,
    MART_LAYER,
    STORE_LAYER,
    load_entity,
    outcomes_frame,
    publish_staged,
    replay_runs_by_version,
    replicate_all as replicate_all_plan,
    stage_first_versions,
    store_table,
)
from docmart.session import run_dir
from docmart.sources.landing import append_documents as append, read_documents
from docmart.types import struct_of


def _replicate(spark: SparkSession, folder: str, spec: EntitySpec) -> DataFrame:
    wh, run = open_warehouse(spark, folder, f"replicate-{spec.name}")
    outcome = load_entity(wh, spec, wh.read(LANDING_LAYER, spec.inbox), f"{run}/staging")
    if outcome.violations is not None:
        outcome.violations.write.parquet(f"{run}/rejected/{spec.name}")
    return wh.read(STORE_LAYER, spec.name)


def replicate_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Load the session inbox: first arrival per session_id wins, lists repaired, stored versions replaced."""
    return _replicate(spark, folder, SESSIONS)


def replicate_events(spark: SparkSession, folder: str) -> DataFrame:
    """Load the event inbox by event_id; details stay text."""
    return _replicate(spark, folder, EVENTS)


def replicate_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Load the ticket inbox by ticket_id; message threads stored as JSON text."""
    return _replicate(spark, folder, TICKETS)


def replicate_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Load the recommendation inbox by user_id; the kept list replaces the stored one whole."""
    return _replicate(spark, folder, RECOMMENDATIONS)


def replicate_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Load the moderation inbox by review_id; flags pass through untouched."""
    return _replicate(spark, folder, REVIEWS)


def replicate_all(spark: SparkSession, folder: str) -> DataFrame:
    """Load the five inboxes in order, stopping at the first rejected table; report per table."""
    wh, run = open_warehouse(spark, folder, "replicate-all")
    batches = {s.name: wh.read(LANDING_LAYER, s.inbox) for s in ALL_ENTITIES}
    return outcomes_frame(spark, replicate_all_plan(wh, batches, f"{run}/staging"))


def load_empty_batch(spark: SparkSession, folder: str, run_id: int = 0) -> DataFrame:
    """Load only the inbox rows of one load run; a run with no rows writes nothing."""
    wh, run = open_warehouse(spark, folder, "load-run")
    batch = wh.read(LANDING_LAYER, SESSIONS.inbox).where(F.col("batch_id") == run_id)
    load_entity(wh, SESSIONS, batch, f"{run}/staging")
    return wh.read(STORE_LAYER, SESSIONS.name)


def drain_session_inbox(spark: SparkSession, folder: str, cutoff: int = 18) -> DataFrame:
    """Load the session documents of runs up to the cutoff, then show the inbox left after the drain."""
    wh, run = open_warehouse(spark, folder, "drain-sessions")
    batch = wh.read(LANDING_LAYER, SESSIONS.inbox).where(F.col("batch_id") <= cutoff)
    load_entity(wh, SESSIONS, batch, f"{run}/staging")
    return wh.read(LANDING_LAYER, SESSIONS.inbox)


def replay_session_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the session inbox run by run in batch_id order; invalid runs are skipped whole.

    Every accepted run is published as one table version. The documents of refused runs that broke a
    rule are written to the run folder.
    """
    wh, run = open_warehouse(spark, folder, "replay-sessions")
    for outcome in replay_runs_by_version(wh, SESSIONS, wh.read(LANDING_LAYER, SESSIONS.inbox), f"{run}/staging"):
        if outcome.violations is not None:
            outcome.violations.write.parquet(f"{run}/rejected/batch_id={outcome.batch_id}")
    return wh.read(STORE_LAYER, SESSIONS.name)


def load_sessions_then_user_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Load the session inbox, then rebuild the user activity mart over the loaded table."""
    wh, run = open_warehouse(spark, folder, "sessions-then-mart", view_layers=(MART_LAYER,))
    load_entity(wh, SESSIONS, wh.read(LANDING_LAYER, SESSIONS.inbox), f"{run}/staging")
    mart_plans.build_user_activity_mart(wh)
    return wh.read(MART_LAYER, mart_plans.USER_ACTIVITY_MART.name)


def load_tickets_then_support_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Load the ticket inbox, then rebuild the support efficiency mart over the loaded table."""
    wh, run = open_warehouse(spark, folder, "tickets-then-mart", view_layers=(MART_LAYER,))
    load_entity(wh, TICKETS, wh.read(LANDING_LAYER, TICKETS.inbox), f"{run}/staging")
    mart_plans.build_support_efficiency_mart(wh)
    return wh.read(MART_LAYER, mart_plans.SUPPORT_EFFICIENCY_MART.name)


def incremental_user_activity_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Load the session inbox, then refresh the mart rows of the users it touched; refreshed marks them.

    Touched are the users of the loaded rows and of the stored rows that these replace. A refused load
    touches nobody.
    """
    wh, run = open_warehouse(spark, folder, "incremental-user-mart")
    mart_plans.build_user_activity_mart(wh)
    before = wh.read(STORE_LAYER, SESSIONS.name)
    staged, stats = stage_first_versions(SESSIONS, wh.read(LANDING_LAYER, SESSIONS.inbox), f"{run}/staging")
    touched = with_keys(before, staged, SESSIONS.key).select("user_id").union(staged.select("user_id")).distinct()
    if publish_staged(wh, SESSIONS, staged, stats).version:
        mart_plans.refresh_user_activity_mart(wh, touched)
    else:
        touched = touched.limit(0)
    mart, users = wh.read(MART_LAYER, mart_plans.USER_ACTIVITY_MART.name), touched.select(F.col("user_id").alias("_user"), F.lit(True).alias("_hit"))
    marked = mart.join(users, F.col("user_id").eqNullSafe(F.col("_user")), "left")
    return marked.select(*mart.columns, F.coalesce("_hit", F.lit(False)).alias("refreshed"))


def load_into_bucketed_store(spark: SparkSession, folder: str, cutoff: int = 18, buckets: int = 16) -> DataFrame:
    """Load the session runs up to the cutoff, then the rest, into a table bucketed by session_id."""
    wh, run = open_warehouse(spark, folder, "bucketed-sessions", with_inboxes=False)
    wh.define(store_table(SESSIONS, table_path(folder, SESSIONS.store), buckets))
    inbox, early = read_table(spark, folder, SESSIONS.inbox), F.coalesce(F.col("batch_id") <= cutoff, F.lit(True))
    for name, batch in (("first", inbox.where(early)), ("second", inbox.where(~early))):
        load_entity(wh, SESSIONS, batch, f"{run}/staging-{name}")
    return wh.read(STORE_LAYER, SESSIONS.name)


INIT_COLUMNS = struct_of(
    [
        ("layer", "string"),
        ("table_name", "string"),
        ("column_name", "string"),
        ("position", "int"),
        ("data_type", "string"),
        ("in_primary_key", "boolean"),
        ("partition_column", "string"),
    ]
)


def init_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Create the store and mart layers and the five typed tables; describe every column.

    Tables start from the stored tables of the folder; running it again keeps their rows.
    The description is read back from the session catalog.
    """
    wh, _ = open_warehouse(spark, folder, "init-warehouse", with_inboxes=False, view_layers=None)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{MART_LAYER}` LOCATION '{wh.root}/{MART_LAYER}'")
    rows = []
    for s in ALL_ENTITIES:
        fields = spark.table(f"`{STORE_LAYER}`.`{s.name}`").schema.fields
        for i, f in enumerate(fields, start=1):
            rows.append((STORE_LAYER, s.name, f.name, i, f.dataType.simpleString(), f.name in s.primary_key, s.time_col))
    return spark.createDataFrame(rows, INIT_COLUMNS)


# The same results stated in SQL (DuckDB), for the loads, over views named after the input tables.


def _loaded_table_sql(spec: EntitySpec) -> str:
    """The store after a load of its whole inbox, or unchanged when the batch is refused."""
    cut = {c: f"CASE WHEN length({c}) > 50 THEN substr({c}, 1, 50) ELSE {c} END" for c in spec.load_checked}
    fixed = {c: f"coalesce({c}, []::VARCHAR[])" for c in spec.repaired_arrays}
    cols = ", ".join(f'{fixed.get(c, cut.get(c, chr(34) + c + chr(34)))} AS "{c}"' for c in spec.column_names)
    plain = ", ".join(f'"{c}"' for c in spec.column_names)
    bad = [f"{spec.key} IS NULL"] + ([f'"{spec.time_col}" IS NULL'] if spec.time_col else [])
    bad += [f"length(rtrim({c})) > 50" for c in spec.load_checked]
    return f"""
WITH kept AS (SELECT * FROM {spec.inbox} QUALIFY row_number() OVER (PARTITION BY {spec.key} ORDER BY seq) = 1),
refused AS (SELECT count(*) AS n FROM kept WHERE {' OR '.join(bad)})
SELECT {plain} FROM {spec.store}
WHERE (SELECT n FROM refused) > 0 OR {spec.key} NOT IN (SELECT {spec.key} FROM kept WHERE {spec.key} IS NOT NULL)
UNION ALL
SELECT {cols} FROM kept WHERE (SELECT n FROM refused) = 0
"""


# The session table after loading the session inbox.
LOADED_SESSIONS_SQL = _loaded_table_sql(SESSIONS)
# The event table after loading the event inbox.
LOADED_EVENTS_SQL = _loaded_table_sql(EVENTS)
# The recommendation table after loading the recommendation inbox.
LOADED_RECOMMENDATIONS_SQL = _loaded_table_sql(RECOMMENDATIONS)
# The review table after loading the review inbox.
LOADED_REVIEWS_SQL = _loaded_table_sql(REVIEWS)

# The user activity mart over the session table after the load.
USER_MART_AFTER_LOAD_SQL = (
    "WITH session_store AS (" + LOADED_SESSIONS_SQL + ")\n" + USER_ACTIVITY_MART_SQL
)

# The session inbox after loading runs up to 18 and draining what the load read; a refused
# load drains nothing.
DRAINED_SESSION_INBOX_SQL = """
WITH kept AS (
  SELECT * FROM session_docs WHERE batch_id <= 18
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY seq) = 1
),
refused AS (
  SELECT count(*) AS n FROM kept
  WHERE session_id IS NULL OR start_time IS NULL OR length(rtrim(user_id)) > 50 OR length(rtrim(device)) > 50
)
SELECT * FROM session_docs
WHERE (SELECT n FROM refused) > 0
   OR seq > (SELECT max(seq) FROM session_docs WHERE batch_id <= 18)
   OR session_id IS NULL
"""

# The session table after an empty load.
EMPTY_LOAD_SQL = "SELECT * FROM session_store"

# The session table after replaying every run in order (runs with a refused row skipped).
REPLAYED_SESSIONS_SQL = """
WITH per_run AS (
  SELECT * FROM session_docs QUALIFY row_number() OVER (PARTITION BY batch_id, session_id ORDER BY seq) = 1
),
bad_runs AS (
  SELECT DISTINCT batch_id FROM per_run
  WHERE session_id IS NULL OR start_time IS NULL OR length(rtrim(user_id)) > 50 OR length(rtrim(device)) > 50
),
latest AS (
  SELECT * FROM per_run WHERE batch_id NOT IN (SELECT batch_id FROM bad_runs)
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY batch_id DESC) = 1
)
SELECT * FROM session_store WHERE session_id NOT IN (SELECT session_id FROM latest)
UNION ALL
SELECT session_id,
       CASE WHEN length(user_id) > 50 THEN substr(user_id, 1, 50) ELSE user_id END,
       start_time, end_time, coalesce(pages_visited, []::VARCHAR[]),
       CASE WHEN length(device) > 50 THEN substr(device, 1, 50) ELSE device END,
       coalesce(actions, []::VARCHAR[])
FROM latest
"""


def append_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Append every session inbox document to an empty JSON-lines landing folder and read it back."""
    landing = f"{run_dir(spark, 'append-documents')}/landing/{SESSIONS.inbox}"
    append(read_table(spark, folder, SESSIONS.inbox), landing)
    return read_documents(spark, landing, SESSIONS.inbox_schema())
