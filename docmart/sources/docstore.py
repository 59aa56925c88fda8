"""Document stores read through a Spark data source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_source(spark: SparkSession, fmt: str, options: dict | None = None, drop_fields=("_id",)) -> DataFrame:
    """Read a whole collection with an empty filter, dropping the store's own object id.

    fmt names any Spark data source: a document-store connector's format when its jar is on the
    classpath, or "json" for an exported collection.
    """
    df = spark.read.format(fmt).options(**(options or {})).load()
    return df.drop(*[f for f in drop_fields if f in df.columns])
