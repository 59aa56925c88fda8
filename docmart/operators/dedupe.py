"""First arrival per load key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, key: str | list[str], order_col: str = "seq") -> DataFrame:
    """Keep, per key, the whole row with the smallest order value (the first arrival).

    Rows with a NULL key form one group of their own, as in the source system. The order
    values must be unique within a key; a row without one comes after all others. This is one grouped aggregation keeping
    the row with the smallest order value, planned as a partial aggregation before the shuffle,
    so a key that holds a large share of the rows is cut to one row per input partition before
    it is exchanged.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    first = F.min_by(F.struct(*[F.col(c) for c in others]), F.struct(F.col(order_col).isNull(), order_col))
    picked = df.groupBy(*keys).agg(first.alias("_first"))
    return picked.select(*[F.col(c) if c in keys else F.col(f"_first.{c}").alias(c) for c in df.columns])
