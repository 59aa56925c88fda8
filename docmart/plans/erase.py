"""Erasing users from every table that names them, so that no later load or mart brings them back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmart.operators.conform import parse_body, text_value
from docmart.plans.marts import build_marts
from docmart.plans.warehouse import Warehouse


def named_user(wh: Warehouse, layer: str, name: str) -> Column | None:
    """The user a row of the table belongs to, NULL if nobody; None if the table names no users.

    Raw documents name theirs in the body. An unreadable body belongs to nobody.
    """
    columns = wh.tables[(layer, name)].schema.fieldNames()
    if "user_id" in columns:
        return F.col("user_id")
    return text_value(parse_body("body"), "user_id") if "body" in columns else None


def erase_users(wh: Warehouse, users: DataFrame, order: tuple[str, ...] = ("landing", "ods")) -> list[tuple[str, str, int, int]]:
    """Publish every table of these layers without the rows of the users (column user_id), then both marts.

    Ids compare exactly. Inboxes come before stored tables, so that a load that runs after a stop cannot
    bring erased rows back; repeating the call finishes what is left. A table without such rows is not
    rewritten, so a second call changes nothing. Superseded versions still hold the rows until they are
    expired. Returns layer, table, rows before and rows removed.
    """
    gone = users.select(F.col("user_id").alias("_user")).where("_user is not null").distinct()
    found = []
    for layer, name in sorted(wh.tables, key=lambda t: (order.index(t[0]) if t[0] in order else -1, t[1])):
        user = named_user(wh, layer, name) if layer in order else None
        if user is None:
            continue
        rows = wh.read(layer, name).withColumn("_of", user)
        counted = rows.select("_of").join(gone.withColumn("_hit", F.lit(1)), F.col("_of") == F.col("_user"), "left")
        before, removed = counted.agg(F.count(F.lit(1)), F.count("_hit")).first()
        if removed:
            wh.publish(layer, name, rows.join(gone, F.col("_of") == F.col("_user"), "left_anti").drop("_of"))
        found.append((layer, name, before, removed))
    build_marts(wh)
    return found
