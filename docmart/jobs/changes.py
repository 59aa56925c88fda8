"""Jobs that show, set aside or take back what loads change in the stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.entities import ALL_ENTITIES, SESSIONS, TICKETS
from docmart.jobs.common import open_warehouse, read_table, table_path
from docmart.operators.changes import row_changes
from docmart.operators.checks import batch_violation_reasons
from docmart.operators.dedupe import first_per_key
from docmart.operators.history import counts_by_day, value_stretches
from docmart.plans.erase import erase_users as erase
from docmart.plans.load import STORE_LAYER, after_staged_runs, clean_up, replay_runs_by_version, stage_first_versions, stage_runs
from docmart.plans.marts import build_marts
from docmart.plans.quarantine import load_with_quarantine, raw_inbox
from docmart.plans.revert import revert_run


def load_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Which stored rows a load of the five inboxes inserts or changes, and in which columns.

    Tables come in load order; the first one whose load would be refused ends the feed.
    """
    wh, run = open_warehouse(spark, folder, "change-feed", with_inboxes=False)
    feed = []
    for spec in ALL_ENTITIES:
        staged, stats = stage_first_versions(spec, read_table(spark, folder, spec.inbox), f"{run}/staging/{spec.name}")
        if stats["bad"]:
            break
        feed.append(row_changes(spec, wh.read(STORE_LAYER, spec.name), clean_up(spec, staged)))
    nothing = "table_name string, key_value string, change string, changed_columns array<string>"
    return reduce(DataFrame.unionByName, feed, spark.createDataFrame([], nothing))


def refused_runs_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per inbox and load run: its documents, the kept ones that break a rule, and whether that refuses the run."""
    parts = []
    for spec in ALL_ENTITIES:
        inbox = read_table(spark, folder, spec.inbox)
        kept = first_per_key(inbox, ["batch_id", spec.key]).select("batch_id", batch_violation_reasons(spec).alias("found"))
        missing = F.exists("found", lambda x: x.startswith("null "))
        too_long = F.exists("found", lambda x: ~x.startswith("null "))
        judged = kept.groupBy("batch_id").agg(
            F.count_if(F.size("found") > 0).alias("bad_documents"), F.bool_or(missing).alias("missing"), F.bool_or(too_long).alias("long")
        )
        sizes = inbox.groupBy(F.col("batch_id").alias("run")).agg(F.count(F.lit(1)).alias("documents"))
        reasons = F.array(F.when(F.col("missing"), F.lit("missing_key")), F.when(F.col("long"), F.lit("too_long")))
        parts.append(
            judged.join(sizes, F.col("batch_id").eqNullSafe(F.col("run"))).select(
                F.lit(spec.inbox).alias("table_name"), "batch_id", "documents", "bad_documents",
                (F.col("bad_documents") > 0).alias("refused"), F.filter(reasons, lambda x: x.isNotNull()).alias("reasons"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def load_raw_with_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Load every good raw document and set the bad ones aside; report per collection."""
    wh, run = open_warehouse(spark, folder, "raw-quarantine", with_inboxes=False)
    wh.define(raw_inbox(table_path(folder, "raw_docs")))
    columns = "collection string, documents bigint, quarantined bigint, loaded_keys bigint, table_rows bigint"
    return spark.createDataFrame(load_with_quarantine(wh, f"{run}/judged"), columns)


def erase_users(spark: SparkSession, folder: str, users: tuple[str, ...] = ("user_1", "user_2", "user_3")) -> DataFrame:
    """Erase the users from every stored table and inbox, then rebuild the marts; report per table."""
    wh, _ = open_warehouse(spark, folder, "erase-users")
    wh.define(raw_inbox(table_path(folder, "raw_docs")))
    given = {s.name: s.store for s in ALL_ENTITIES}
    found = erase(wh, spark.createDataFrame([(u,) for u in users], "user_id string"))
    rows = [(given.get(name, name), before, removed, before - removed) for _, name, before, removed in found]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_removed bigint, rows_after bigint")


def ticket_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each status a ticket had, with its start and end, from the stored version and all that arrived since."""
    stored, docs = read_table(spark, folder, TICKETS.store), read_table(spark, folder, TICKETS.inbox)
    return value_stretches(stored, docs, TICKETS.key, "status")


def support_mart_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets per issue type and status at the end of every day, from the stored version and all that arrived since."""
    stored, docs = read_table(spark, folder, TICKETS.store), read_table(spark, folder, TICKETS.inbox)
    return counts_by_day(stored, docs, TICKETS.key, ["issue_type", "status"]).withColumnRenamed("keys", "tickets")


def revert_load_run(spark: SparkSession, folder: str, batch_id: int = 20) -> DataFrame:
    """Apply all load runs to the five tables, take one of them back out and rebuild the marts; report per changed key."""
    wh, run = open_warehouse(spark, folder, "revert-run", with_inboxes=False)
    reports = []
    for spec in ALL_ENTITIES:
        original, docs = wh.read(STORE_LAYER, spec.name), read_table(spark, folder, spec.inbox)
        staged = stage_runs(spec, docs, f"{run}/staging/{spec.name}")
        wh.publish(STORE_LAYER, spec.name, after_staged_runs(spec, original, staged))
        report = revert_run(wh, spec, original, docs, batch_id, f"{run}/reverted-{spec.name}", staged)
        reports.append(report.select(F.lit(spec.inbox).alias("table_name"), "*"))
    build_marts(wh)
    return reduce(DataFrame.unionByName, reports)


def expirable_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The versions of the session table that later load runs superseded, with the run that published each.

    Version 0 is the table as stored. Nothing is removed; Warehouse.superseded() names the folders.
    """
    wh, run = open_warehouse(spark, folder, "expirable-versions", with_inboxes=False)
    store = wh.read(STORE_LAYER, SESSIONS.name)
    made = {wh.publish(STORE_LAYER, SESSIONS.name, store): (None, store.count())}
    for outcome in replay_runs_by_version(wh, SESSIONS, read_table(spark, folder, SESSIONS.inbox), f"{run}/staging"):
        if outcome.version:
            made[outcome.version] = (outcome.batch_id, outcome.table_rows)
    order = {path.rpartition("/")[2]: number for number, path in enumerate(made)}
    by_name = {path.rpartition("/")[2]: found for path, found in made.items()}
    names = [path.rpartition("/")[2] for path in wh.superseded(STORE_LAYER, SESSIONS.name)]
    return spark.createDataFrame([(order[n], *by_name[n]) for n in names], "version int, batch_id int, table_rows bigint")
