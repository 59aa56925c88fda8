"""Table rules as queries that return the rows breaking them.

Parquet tables enforce no keys or lengths, so every rule of the relational warehouse is a
query: a load runs them over its batch and refuses to publish when any returns a row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmart.entities import SHORT_TEXT_LIMIT, EntitySpec


def too_long(col: Column | str, limit: int = SHORT_TEXT_LIMIT) -> Column:
    """True when a value exceeds the limit even after trailing spaces are ignored."""
    c = F.col(col) if isinstance(col, str) else col
    return F.length(F.rtrim(c)) > F.lit(limit)


def fit_short_text(col: Column | str, limit: int = SHORT_TEXT_LIMIT) -> Column:
    """Cut a value that is too long only because of trailing spaces to the limit."""
    c = F.col(col) if isinstance(col, str) else col
    only_spaces_over = (F.length(c) > F.lit(limit)) & ~too_long(c, limit)
    return F.when(only_spaces_over, F.substring(c, 1, limit)).otherwise(c)


def row_fingerprint(columns: list[str]) -> Column:
    """64-bit fingerprint of whole rows: NULLs, list order and microseconds all count."""
    as_json = F.to_json(
        F.struct(*[F.col(c) for c in columns]),
        {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"},
    )
    return F.xxhash64(as_json)


def null_key_rows(df: DataFrame, columns: list[str], id_col: str = "seq") -> DataFrame:
    """One row (id, column_name) per row and key column that is NULL."""
    parts = [
        df.where(F.col(c).isNull()).select(F.col(id_col), F.lit(c).alias("column_name"))
        for c in columns
    ]
    return reduce(DataFrame.unionByName, parts)


def duplicate_primary_keys(
    df: DataFrame, key: str, time_col: str | None, ignore: tuple[str, ...] = ("seq", "batch_id", "arrived_at")
) -> DataFrame:
    """Primary-key values held by more than one row, with their row and distinct-version counts.

    NULL key parts group together. Versions compare whole rows without the landing columns;
    each row is reduced to a 64-bit hash first, so a hot key costs one long per row in the
    aggregation buffer. A hash collision could only under-count versions by merging two.
    """
    value_cols = [c for c in df.columns if c not in ignore]
    row_hash = row_fingerprint(value_cols)
    tcol = F.col(time_col) if time_col else F.lit(None).cast("timestamp_ntz")
    return (
        df.select(F.col(key).alias("key_value"), tcol.alias("key_time"), row_hash.alias("_h"))
        .groupBy("key_value", "key_time")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("_h").alias("versions"))
        .where("rows > 1")
    )


def time_range_violations(df: DataFrame, time_col: str, lo: str, hi: str) -> DataFrame:
    """Rows whose non-NULL time lies outside the half-open range [lo, hi)."""
    t = F.col(time_col)
    lo_c = F.lit(lo).cast("timestamp_ntz")
    hi_c = F.lit(hi).cast("timestamp_ntz")
    return df.where(t.isNotNull() & ((t < lo_c) | (t >= hi_c)))


def batch_violation_reasons(spec: EntitySpec) -> Column:
    """Array of reasons why one kept row stops a typed load; empty when the row is fine."""
    checks = [F.when(F.col(spec.key).isNull(), F.lit(f"null {spec.key}"))]
    if spec.time_col:
        checks.append(F.when(F.col(spec.time_col).isNull(), F.lit(f"null {spec.time_col}")))
    for c in spec.load_checked:
        checks.append(F.when(too_long(c), F.lit(f"{c} over {SHORT_TEXT_LIMIT} characters")))
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def batch_violations(spec: EntitySpec, kept: DataFrame) -> DataFrame:
    """The kept rows that stop a load, with their seq, key and reasons."""
    return (
        kept.select("seq", F.col(spec.key).alias("key_value"), batch_violation_reasons(spec).alias("reasons"))
        .where(F.size("reasons") > 0)
    )
