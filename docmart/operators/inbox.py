"""What a load of the inbox would do, asked before loading.

These reports read an inbox (and its store) and never change either. All of them are grouped
aggregations or key joins, so a key that arrives very often is combined before any shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmart.entities import EntitySpec
from docmart.operators.checks import row_fingerprint
from docmart.operators.dedupe import first_per_key
from docmart.operators.keyed import with_keys

LANDING = ("seq", "batch_id", "arrived_at")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def first_versions(spec: EntitySpec, inbox: DataFrame) -> DataFrame:
    """Per non-NULL key: the kept (smallest) seq, its batch and the number of copies."""
    first = F.min(F.struct(F.col("seq"), F.col("batch_id")))
    return (
        inbox.where(F.col(spec.key).isNotNull())
        .groupBy(spec.key)
        .agg(first.alias("_first"), F.count(F.lit(1)).alias("copies"))
        .select(
            F.col(spec.key).alias("key_value"),
            F.col("_first.seq").alias("kept_seq"),
            F.col("_first.batch_id").alias("kept_batch"),
            "copies",
        )
    )


def duplicate_versions(spec: EntitySpec, inbox: DataFrame) -> DataFrame:
    """Per inbox: keys, repeated keys, exact re-sends and changed versions (one row).

    Rows are compared by a fingerprint of every column but the landing ones. Within a key, the
    first row of each distinct content is the original or a changed version; every later row
    with the same content is a re-send.
    """
    value_cols = [c for c in inbox.columns if c not in LANDING]
    per_content = (
        inbox.where(F.col(spec.key).isNotNull())
        .select(F.col(spec.key).alias("k"), row_fingerprint(value_cols).alias("fp"))
        .groupBy("k", "fp")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_key = per_content.groupBy("k").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("contents")
    )
    return per_key.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count(F.when(F.col("rows") > 1, 1)).alias("repeated_keys"),
        F.coalesce(F.sum(F.col("rows") - F.col("contents")), F.lit(0)).cast("bigint").alias("resent_rows"),
        F.coalesce(F.sum(F.col("contents") - 1), F.lit(0)).cast("bigint").alias("changed_rows"),
    )


def key_summary(spec: EntitySpec, inbox: DataFrame, store: DataFrame) -> DataFrame:
    """One row: inbox rows, NULL keys, distinct keys, and how many of them the store holds.

    The store's keys are unique, so a left join of the distinct inbox keys counts matches
    without multiplying rows. Two partial results are combined by union and sum rather than
    by joining one-row frames.
    """
    k = spec.key
    counts = inbox.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col(k).isNull(), 1)).alias("null_keys"),
    ).select("rows", "null_keys", F.lit(0).cast("bigint").alias("distinct_keys"), F.lit(0).cast("bigint").alias("existing_keys"))
    keys = inbox.where(F.col(k).isNotNull()).select(k).distinct()
    known = store.select(k).distinct().withColumn("_in_store", F.lit(1))
    matched = keys.join(known, k, "left").agg(
        F.count(F.lit(1)).alias("distinct_keys"), F.count("_in_store").alias("existing_keys")
    ).select(F.lit(0).cast("bigint").alias("rows"), F.lit(0).cast("bigint").alias("null_keys"), "distinct_keys", "existing_keys")
    both = counts.unionByName(matched).agg(*[F.sum(c).cast("bigint").alias(c) for c in ("rows", "null_keys", "distinct_keys", "existing_keys")])
    return both.withColumn("new_keys", F.col("distinct_keys") - F.col("existing_keys"))


def kept_rows(spec: EntitySpec, inbox: DataFrame) -> DataFrame:
    """The rows a load keeps: the first arrival of each non-NULL key."""
    return first_per_key(inbox.where(F.col(spec.key).isNotNull()), spec.key)


def keys_changing_year(spec: EntitySpec, inbox: DataFrame, store: DataFrame) -> DataFrame:
    """Stored keys whose kept new version falls in another calendar year than the stored row.

    A version without a time belongs to no year and is left out.
    """
    t = spec.time_col
    new = kept_rows(spec, inbox).select(spec.key, F.year(t).alias("new_year"))
    old = store.select(spec.key, F.year(t).alias("old_year"))
    return old.join(new, spec.key).where(F.col("old_year") != F.col("new_year")).select(
        spec.key, "old_year", "new_year"
    )


def years_touched(spec: EntitySpec, inbox: DataFrame, store: DataFrame) -> DataFrame:
    """Per year partition a load rewrites: kept rows, replaced rows, and rows before and after."""
    t = spec.time_col
    kept = kept_rows(spec, inbox)
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    incoming = kept.select(F.year(t).alias("part_year"), one.alias("b"), zero.alias("r"), zero.alias("before"))
    replaced = with_keys(store, kept, spec.key).select(
        F.year(t).alias("part_year"), zero.alias("b"), one.alias("r"), zero.alias("before")
    )
    existing = store.select(F.year(t).alias("part_year"), zero.alias("b"), zero.alias("r"), one.alias("before"))
    per_year = incoming.unionByName(replaced).unionByName(existing).groupBy("part_year").agg(
        F.sum("b").alias("batch_rows"), F.sum("r").alias("replaced_rows"), F.sum("before").alias("rows_before")
    )
    return per_year.where("part_year is not null").where((F.col("batch_rows") > 0) | (F.col("replaced_rows") > 0)).select(
        "part_year",
        "batch_rows",
        "replaced_rows",
        "rows_before",
        (F.col("rows_before") - F.col("replaced_rows") + F.col("batch_rows")).alias("rows_after"),
    )


def first_reply_lag(tickets: DataFrame) -> DataFrame:
    """Per kept ticket: thread length, first support reply time and hours from creation to it."""
    from docmart.functions import MICROS_PER_HOUR, elapsed_micros

    replies = F.filter("messages", lambda m: m["sender"] == F.lit("support"))
    first_reply = F.array_min(F.transform(replies, lambda m: m["timestamp"]))
    rows = first_per_key(tickets.where(F.col("ticket_id").isNotNull()), "ticket_id")
    out = rows.select(
        "ticket_id",
        "issue_type",
        F.when(F.col("messages").isNull(), 0).otherwise(F.size("messages")).cast("int").alias("messages"),
        first_reply.alias("first_reply_at"),
        "created_at",
    )
    hours = elapsed_micros("created_at", "first_reply_at").cast("double") / F.lit(MICROS_PER_HOUR)
    return out.select("ticket_id", "issue_type", "messages", "first_reply_at", hours.alias("first_reply_hours"))
