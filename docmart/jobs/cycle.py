"""One full cycle of the warehouse: generated documents land, all inboxes load, both marts are rebuilt."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.entities import ALL_ENTITIES, EVENTS, RECOMMENDATIONS, REVIEWS, SESSIONS, TICKETS
from docmart.jobs.common import open_warehouse
from docmart.jobs.generate import AS_OF, RUN_SIZES, SEED, arrived, next_seq
from docmart.operators.keyed import replace_by_key
from docmart.plans import generate as gen
from docmart.plans.load import LANDING_LAYER, MART_LAYER, STORE_LAYER, replicate_all
from docmart.plans.marts import build_marts
from docmart.plans.warehouse import Warehouse


def land_generated(wh: Warehouse, spark: SparkSession, folder: str, multiple: int, seed: int, as_of: str) -> None:
    """Add one generation run to the inboxes; a user's new recommendations replace those waiting in the inbox."""
    makers = {
        SESSIONS.name: gen.generate_sessions, EVENTS.name: gen.generate_events, TICKETS.name: gen.generate_tickets, REVIEWS.name: gen.generate_reviews,
    }
    for spec in ALL_ENTITIES:
        size, first = RUN_SIZES[spec.collection] * multiple, next_seq(spark, folder, spec.inbox)
        waiting = wh.read(LANDING_LAYER, spec.inbox)
        if spec is RECOMMENDATIONS:
            made = gen.generate_recommendations(spark, size, seed, as_of)
            number = F.regexp_extract(spec.key, r"([0-9]+)$", 1).cast("bigint")
            made = arrived(spark, made.withColumn("seq", number + first - 1), folder, spec.inbox, as_of)
            landed = replace_by_key(waiting, made, spec.key)
        else:
            made = arrived(spark, makers[spec.name](spark, size, seed, as_of, first), folder, spec.inbox, as_of)
            landed = waiting.unionByName(made.select(*waiting.columns))
        wh.publish(LANDING_LAYER, spec.inbox, landed)


def full_warehouse_run(spark: SparkSession, folder: str, multiple: int = 1000, seed: int = SEED, as_of: str = AS_OF) -> DataFrame:
    """Generate documents, load the five inboxes in order and rebuild both marts; report per table.

    multiple scales the sizes of one generation run. The first refused inbox ends the loads, but the marts are
    still rebuilt over what is stored.
    """
    wh, run = open_warehouse(spark, folder, "full-run")
    land_generated(wh, spark, folder, multiple, seed, as_of)
    loads = replicate_all(wh, {s.name: wh.read(LANDING_LAYER, s.inbox) for s in ALL_ENTITIES}, f"{run}/staging")
    for o in loads:
        if o.violations is not None:
            o.violations.write.parquet(f"{run}/rejected/{o.table}")
    rows = [(STORE_LAYER, o.table, o.status, o.loaded_keys, o.table_rows) for o in loads]
    rows += [(MART_LAYER, m["mart_name"], "built", None, m["counted"]) for m in build_marts(wh)]
    return spark.createDataFrame(rows, "layer string, table_name string, status string, loaded_keys bigint, records bigint")
