"""Taking one load run back out of a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmart.entities import EntitySpec
from docmart.operators.keyed import with_keys, without_keys
from docmart.plans.load import STORE_LAYER, clean_up, stage_runs
from docmart.plans.warehouse import Warehouse


def revert_run(wh: Warehouse, spec: EntitySpec, original: DataFrame, docs: DataFrame, run: int, scratch: str, staged: DataFrame | None = None) -> DataFrame:
    """Publish the table as if the load run had never landed; rows that later runs loaded stay.

    original is the table before the first run, docs the documents of all runs applied since. For each key
    whose current row came from the run, the row of the latest accepted run before it returns, else the
    original one, else the key goes. Returns one row per such key: key_value, action (restored or removed) and
    restored_batch_id, the run whose row returned.

    A note beside the table names the version that the reversal published. It counts once that version is
    committed, so a reversal that stopped half-way is done again and a finished one is not repeated.
    scratch is a new folder. staged holds docs as stage_runs wrote them, if that was done before.
    """
    name, note = spec.name, f"{wh.root}/reverted/{spec.name}"
    committed = {v.rpartition("/")[2] for v in wh.versions(STORE_LAYER, name)}
    if staged is None:
        staged = stage_runs(spec, docs, f"{scratch}/runs")
    refused = [r["_run"] for r in staged.where(F.size("_reasons") > 0).select("_run").distinct().collect()]
    accepted = staged.where(~F.col("_run").isin(refused)).drop("_run")

    order = F.struct(F.col("batch_id").isNotNull().alias("known"), F.col("batch_id").alias("run"))  # no run number: before all others
    other = ~F.col("batch_id").eqNullSafe(F.lit(run))
    latest = accepted.groupBy(spec.key).agg(F.max(order).alias("_now"), F.max(F.when(other, order)).alias("_before"))
    latest.where(F.col("_now.run") == run).select(spec.key, "_before").write.parquet(f"{scratch}/keys")
    keys = wh.spark.read.parquet(f"{scratch}/keys")
    if any(text in committed for file, text in wh.read_texts(note).items() if file.startswith(f"{run}-")):
        keys = keys.limit(0)

    stored = with_keys(original, keys.where("_before IS NULL"), spec.key)
    had = stored.select(F.col(spec.key).alias("_stored")).distinct()
    found = keys.join(had, F.col(spec.key) == F.col("_stored"), "left")
    report = found.select(
        F.col(spec.key).alias("key_value"),
        F.when(F.col("_before").isNotNull() | F.col("_stored").isNotNull(), "restored").otherwise("removed").alias("action"),
        F.col("_before.run").alias("restored_batch_id"),
    )
    if not keys.isEmpty():
        earlier = keys.where("_before IS NOT NULL").select(F.col(spec.key).alias("_key"), F.col("_before.run").alias("_run"))
        same = (F.col(spec.key) == F.col("_key")) & F.col("batch_id").eqNullSafe(F.col("_run"))
        back = clean_up(spec, accepted.join(earlier, same, "left_semi"))
        current = wh.read(STORE_LAYER, name)
        table = without_keys(current, keys, spec.key).unionByName(back.select(*current.columns)).unionByName(stored.select(*current.columns))
        wh.publish(STORE_LAYER, name, table, lambda path: wh.write_text(f"{note}/{run}-{path.rpartition('/')[2]}", path.rpartition("/")[2]))
    return report
