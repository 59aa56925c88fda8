"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from docmart.entities import ALL_ENTITIES
from docmart.plans.load import open_entities
from docmart.plans.warehouse import Warehouse
from docmart.session import run_dir
from docmart.sources.tables import read_table, table_path


def store_buckets(spark: SparkSession) -> int:
    """Buckets for stored tables: spark.docmart.storeBuckets, 0 (off) when unset."""
    return int(spark.conf.get("spark.docmart.storeBuckets", "0"))


def open_warehouse(
    spark: SparkSession, folder: str, job: str, with_inboxes: bool = True, view_layers: tuple[str, ...] | None = ()
) -> tuple[Warehouse, str]:
    """A warehouse in a new run folder whose tables start as the stored tables of the folder.

    view_layers lists the layers registered as catalog views (None: all). Stored tables are
    bucketed by load key when spark.docmart.storeBuckets is set.
    """
    run = run_dir(spark, job)
    wh = Warehouse(spark, f"{run}/warehouse", view_layers)
    stores = {s.name: table_path(folder, s.store) for s in ALL_ENTITIES}
    inboxes = {s.name: table_path(folder, s.inbox) for s in ALL_ENTITIES} if with_inboxes else {}
    open_entities(wh, stores, inboxes, buckets=store_buckets(spark))
    return wh, run


__all__ = ["open_warehouse", "read_table", "table_path"]
