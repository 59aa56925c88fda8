"""Identifier helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def prefixed_id(prefix: str, col: Column | str) -> Column:
    """Build ids such as user_7 from a prefix and a number or text column."""
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(F.lit(prefix), c.cast("string"))
