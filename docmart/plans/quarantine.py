"""Loading raw documents with a quarantine: bad documents step aside and hold up nothing.

The raw inbox is read and judged once. Then, in this order:
  1. the bad documents are added to the quarantine table, with their reasons;
  2. the good ones of each collection are loaded into its table;
  3. the inbox is published without the documents that were read.
Each step is one atomic publish and gives the same result when repeated. After a stop anywhere, every
document is therefore still in the inbox, in the quarantine or in its table, and the next load goes on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmart.entities import ALL_ENTITIES, LANDING_COLUMNS, RECOMMENDATIONS, EntitySpec
from docmart.operators.conform import document_reasons, parse_collection
from docmart.operators.dedupe import first_per_key
from docmart.operators.keyed import replace_by_key, upsert_fields
from docmart.plans.load import LANDING_LAYER, STORE_LAYER, clean_up
from docmart.plans.warehouse import TableDef, Warehouse
from docmart.types import struct_of

RAW_COLUMNS = [*LANDING_COLUMNS, ("collection", "string"), ("body", "string")]
QUARANTINE = TableDef(LANDING_LAYER, "raw_quarantine", struct_of([*RAW_COLUMNS, ("reasons", "array<string>")]))


def raw_inbox(baseline: str | None = None) -> TableDef:
    return TableDef(LANDING_LAYER, "raw_docs", struct_of(RAW_COLUMNS), None, baseline)


def loaded_table(wh: Warehouse, spec: EntitySpec, good: DataFrame) -> DataFrame:
    """The stored table after its good documents: patches change only the fields they supply, others replace whole rows."""
    stored, rows = wh.read(STORE_LAYER, spec.name), parse_collection(good, spec)
    if spec is RECOMMENDATIONS:
        fields = [c for c in spec.column_names if c != spec.key]
        return upsert_fields(stored, rows, spec.key, fields, supplied={c: f"has_{c}" for c in fields})
    return replace_by_key(stored, clean_up(spec, first_per_key(rows, spec.key)), spec.key)


def load_with_quarantine(wh: Warehouse, scratch: str) -> list[tuple[str, int, int, int, int | None]]:
    """Load the raw inbox (see module doc). scratch: a new folder for the judged documents.

    Returns per collection value: documents read, documents quarantined, distinct keys of the good ones,
    and the rows of its table afterwards (None for a collection that has no table).
    """
    wh.define(QUARANTINE)
    names = [c for c, _ in RAW_COLUMNS]
    judged = document_reasons(wh.read(LANDING_LAYER, "raw_docs"), keep=names)
    judged.withColumn("reasons", F.coalesce("reasons", F.array(F.lit("unknown_collection")))).write.parquet(scratch)
    judged = wh.spark.read.parquet(scratch)
    is_bad = F.size("reasons") > 0
    counted = judged.groupBy("collection").agg(F.count(F.lit(1)).alias("documents"), F.count_if(is_bad).alias("bad")).collect()
    if not counted:
        return []

    bad = judged.where(is_bad)
    if any(r["bad"] for r in counted):
        held = wh.read(QUARANTINE.layer, QUARANTINE.name)
        wh.publish(QUARANTINE.layer, QUARANTINE.name, held.join(bad.select("seq"), "seq", "left_anti").select(*held.columns).unionByName(bad))

    report, tables = [], {s.collection: s for s in ALL_ENTITIES}
    for r in sorted(counted, key=lambda r: list(tables).index(r["collection"]) if r["collection"] in tables else len(tables)):
        spec, keys, size = tables.get(r["collection"]), 0, None
        if spec is not None:
            good = judged.where(~is_bad & (F.col("collection") == spec.collection))
            if r["bad"] < r["documents"]:
                keys = parse_collection(good, spec).agg(F.count_distinct(spec.key)).first()[0]
                wh.publish(STORE_LAYER, spec.name, loaded_table(wh, spec, good))
            size = wh.read(STORE_LAYER, spec.name).count()
        report.append((r["collection"], r["documents"], r["bad"], keys, size))

    left = wh.read(LANDING_LAYER, "raw_docs")
    wh.publish(LANDING_LAYER, "raw_docs", left.join(judged.select("seq"), "seq", "left_anti").select(*left.columns))
    return report
