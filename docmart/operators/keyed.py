"""Changes by load key: membership, delete, whole-row replace, field upsert and drain.

Key sets are never collected to the driver: every operation is a join, which Spark plans as a
broadcast when its runtime statistics show the key side is small and as a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of df whose key is in keys; NULL keys never match."""
    return df.join(keys.select(key).where(F.col(key).isNotNull()), key, "left_semi")


def without_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of df whose key is not in keys (a delete by key); NULL keys in keys remove nothing."""
    return df.join(keys.select(key).where(F.col(key).isNotNull()), key, "left_anti")


def replace_by_key(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Whole-row upsert: batch rows win, other target rows stay; applying it twice changes nothing."""
    return without_keys(target, batch, key).unionByName(batch.select(*target.columns))


def upsert_fields(
    target: DataFrame,
    patches: DataFrame,
    key: str,
    fields: list[str],
    order_col: str = "seq",
    supplied: dict[str, str] | None = None,
) -> DataFrame:
    """Field-level upsert of patches applied in ascending order_col.

    A field present in a patch overwrites, even with NULL; an absent one keeps the stored value;
    an unknown key is inserted with unsupplied fields NULL. Each field therefore ends as its value
    in the latest patch that supplies it. `supplied` maps a field to the boolean column saying
    whether a patch carries it (all patches carry it when omitted). Patches are pre-aggregated
    per key, so a key patched very often is combined before the shuffle.
    """
    supplied = supplied or {}
    aggs = []
    for f in fields:
        has = F.col(supplied[f]) if f in supplied else F.lit(True)
        latest = F.max(F.when(has, F.struct(F.col(order_col).alias("o"), F.col(f).alias("v"))))
        aggs.append(latest.alias(f"_p_{f}"))
    per_key = patches.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)
    joined = target.alias("t").join(per_key.alias("p"), key, "full_outer")
    cols = []
    for c in target.columns:
        if c == key:
            cols.append(F.col(key))
        elif c in fields:
            p = F.col(f"p._p_{c}")
            cols.append(F.when(p.isNotNull(), p["v"]).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            cols.append(F.col(f"t.{c}").alias(c))
    return joined.select(*cols)


def drained_inbox(inbox: DataFrame, loaded_keys: DataFrame, key: str, max_seq_read) -> DataFrame:
    """Inbox rows that stay after a load: only documents that the load read are consumed.

    A document is consumed when its seq is at most the largest seq the load read and its key was
    loaded, discarded repeats included. Documents landing after the read, and NULL-key
    documents, stay.
    """
    keys = loaded_keys.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull())
    cond = (inbox[key] == keys["_k"]) & (inbox["seq"] <= F.lit(max_seq_read))
    return inbox.join(keys, cond, "left_anti")
