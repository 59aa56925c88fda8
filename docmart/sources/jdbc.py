"""Relational warehouse tables over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, replace: bool = True) -> None:
    """Replace (or append to) a relational table with df.

    With replace, the table is truncated rather than dropped, so its declared types, grants and
    dependent views survive. Spark commits per partition, so a failed write can leave a
    partial table; rerun it, which replaces the table again.
    """
    writer = df.write.mode("overwrite" if replace else "append").option("truncate", "true")
    writer.jdbc(url, table, properties=properties or {})


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    split_column: str | None = None,
    lower_bound: str | None = None,
    upper_bound: str | None = None,
    num_partitions: int = 1,
    properties: dict | None = None,
) -> DataFrame:
    """Read a relational table, in parallel slices of split_column when given.

    The bounds only decide the slice width: the first and last slices are open-ended and the
    first also takes NULL split values, so every row is read exactly once.
    """
    props = dict(properties or {})
    if split_column is None:
        return spark.read.jdbc(url, table, properties=props)
    return (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", split_column)
        .option("lowerBound", lower_bound)
        .option("upperBound", upper_bound)
        .option("numPartitions", num_partitions)
        .options(**props)
        .load()
    )
