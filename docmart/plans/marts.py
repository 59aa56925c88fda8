"""Rebuilding the marts as atomic table versions."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from docmart.entities import SESSIONS, TICKETS
from docmart.functions import MICROS_PER_HOUR, MICROS_PER_MINUTE, elapsed_micros
from docmart.operators.marts import support_efficiency, user_activity
from docmart.plans.load import MART_LAYER, STORE_LAYER
from docmart.plans.warehouse import TableDef, Warehouse
from docmart.types import struct_of

USER_ACTIVITY_MART = TableDef(
    MART_LAYER,
    "user_activity_mart",
    struct_of(
        [
            ("user_id", "string"),
            ("total_sessions", "bigint"),
            ("avg_session_duration_minutes", "double"),
            ("last_active_time", "timestamp_ntz"),
        ]
    ),
)
SUPPORT_EFFICIENCY_MART = TableDef(
    MART_LAYER,
    "support_efficiency_mart",
    struct_of(
        [
            ("issue_type", "string"),
            ("status", "string"),
            ("total_tickets", "bigint"),
            ("avg_resolution_hours", "double"),
            ("last_updated_time", "timestamp_ntz"),
        ]
    ),
)


def _build(wh: Warehouse, table: TableDef, source: DataFrame, mart_fn, count_col: str) -> dict:
    wh.define(table)
    src = Observation(f"src_{table.name}")
    out = Observation(f"out_{table.name}")
    mart = mart_fn(source.observe(src, F.count(F.lit(1)).alias("rows")))
    mart = mart.observe(
        out,
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(count_col), F.lit(0)).cast("bigint").alias("counted"),
    )
    wh.publish(table.layer, table.name, mart)
    return {
        "mart_name": table.name,
        "mart_rows": int(out.get["rows"]),
        "source_rows": int(src.get["rows"]),
        "counted": int(out.get["counted"]),
    }


def build_user_activity_mart(wh: Warehouse) -> dict:
    """Rebuild the user activity mart from the whole session table; one aggregation, one write."""
    return _build(wh, USER_ACTIVITY_MART, wh.read(STORE_LAYER, SESSIONS.name), user_activity, "total_sessions")


def build_support_efficiency_mart(wh: Warehouse) -> dict:
    """Rebuild the support efficiency mart from the whole ticket table."""
    return _build(wh, SUPPORT_EFFICIENCY_MART, wh.read(STORE_LAYER, TICKETS.name), support_efficiency, "total_tickets")


def build_marts(wh: Warehouse) -> list[dict]:
    """User activity, then support efficiency; a failure of the first raises before the second."""
    first = build_user_activity_mart(wh)
    second = build_support_efficiency_mart(wh)
    return [first, second]


def _put_groups(wh: Warehouse, table: TableDef, group_cols: list[str], groups: DataFrame, rows: DataFrame) -> None:
    """Republish the mart with rows in place of those of the groups (columns _g_...)."""
    current = wh.read(table.layer, table.name)
    kept = current.join(groups, _same_group(current, groups, group_cols), "left_anti")
    wh.publish(table.layer, table.name, kept.unionByName(rows))


def _same_group(df: DataFrame, groups: DataFrame, group_cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [df[c].eqNullSafe(groups[f"_g_{c}"]) for c in group_cols])


def _refresh_groups(wh: Warehouse, table: TableDef, source: DataFrame, mart_fn, group_cols: list[str], touched: DataFrame) -> None:
    """Recompute only the mart rows of the groups in touched and republish the mart.

    Groups compare null-safely, so the NULL group is refreshed like any other. The source is
    still scanned, but only the touched groups are aggregated; untouched mart rows are copied.
    """
    wh.define(table)
    if wh.current_version(table.layer, table.name) is None:
        wh.publish(table.layer, table.name, mart_fn(source))
        return
    groups = touched.select(*[F.col(c).alias(f"_g_{c}") for c in group_cols]).distinct()
    _put_groups(wh, table, group_cols, groups, mart_fn(source.join(groups, _same_group(source, groups, group_cols), "left_semi")))


def refresh_user_activity_mart(wh: Warehouse, touched_sessions: DataFrame) -> None:
    """Bring the user activity mart up to date after a load that touched these session rows."""
    _refresh_groups(wh, USER_ACTIVITY_MART, wh.read(STORE_LAYER, SESSIONS.name), user_activity, ["user_id"], touched_sessions)


def refresh_support_efficiency_mart(wh: Warehouse, touched_tickets: DataFrame) -> None:
    """Bring the support efficiency mart up to date after a load that touched these ticket rows."""
    _refresh_groups(
        wh, SUPPORT_EFFICIENCY_MART, wh.read(STORE_LAYER, TICKETS.name), support_efficiency, ["issue_type", "status"], touched_tickets
    )


@dataclass(frozen=True)
class FollowedMart:
    """A mart that follows a series of load runs: its rows after every run come from one pass over the row lifetimes."""

    table: TableDef
    group_cols: tuple[str, ...]
    key: str
    start: str
    end: str
    unit_micros: float
    latest: str

    def rows_after_runs(self, lifetimes: DataFrame) -> DataFrame:
        """For each run (_run), the mart rows of the groups whose source rows it changed; _left is false where none is left.

        Rows of a group that came and went with the same runs are summed first, so a group of any size has few parts.
        """
        micros, names = elapsed_micros(self.start, self.end), [f.name for f in self.table.schema.fields[len(self.group_cols) :]]
        parts = lifetimes.groupBy(*self.group_cols, "_from", "_to").agg(
            F.count(F.lit(1)).alias("_rows"), F.count(self.key).alias("_keys"), F.count(micros).alias("_timed"),
            F.sum(micros.cast("decimal(38,0)")).alias("_micros"), F.max(self.latest).alias("_latest"),
        )
        groups = [F.col(c).alias(f"_g_{c}") for c in self.group_cols]
        touched = parts.select(*groups, F.explode(F.array("_from", "_to")).alias("_run")).where("_run IS NOT NULL").distinct()
        there = F.expr("(_from IS NULL OR _from <= _run) AND (_to IS NULL OR _to > _run)")
        found = touched.join(parts, _same_group(parts, touched, self.group_cols) & there, "left")
        totals = found.groupBy(*[f"_g_{c}" for c in self.group_cols], "_run").agg(
            *[F.sum(c).alias(c) for c in ("_rows", "_keys", "_timed", "_micros")], F.max("_latest").alias("_latest")
        )
        mean = F.col("_micros").cast("double") / F.col("_timed").cast("double") / F.lit(self.unit_micros)
        values = [c.alias(n) for c, n in zip((F.col("_keys"), mean, F.col("_latest")), names)]
        return totals.select(*[F.col(f"_g_{c}").alias(c) for c in self.group_cols], *values, F.col("_rows").isNotNull().alias("_left"), "_run")

    def refresh(self, wh: Warehouse, rows: DataFrame) -> None:
        """Bring the mart, once built, up to date with the rows of one run."""
        groups = rows.select(*[F.col(c).alias(f"_g_{c}") for c in self.group_cols])
        _put_groups(wh, self.table, self.group_cols, groups, rows.where("_left").drop("_left"))


FOLLOWED_USERS = FollowedMart(USER_ACTIVITY_MART, ("user_id",), "session_id", "start_time", "end_time", MICROS_PER_MINUTE, "start_time")
FOLLOWED_TICKETS = FollowedMart(
    SUPPORT_EFFICIENCY_MART, ("issue_type", "status"), "ticket_id", "created_at", "updated_at", MICROS_PER_HOUR, "updated_at"
)
