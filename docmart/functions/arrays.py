"""List repair for document fields that must be lists."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_or_empty(col: Column | str) -> Column:
    """Keep a list exactly as it is (order, repeats, NULL elements); turn NULL into an empty list."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.array().cast("array<string>"))
