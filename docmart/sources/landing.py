"""Landing folders: where producers append documents and loads pick them up.

Documents are appended as JSON lines (one document per line) or as Parquet. JSON lines are
written with explicit nulls, so a null list stays distinct from an empty one, and with
microsecond times. Appending never checks keys: a second append of the same documents doubles
them, and de-duplication is the load's job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

JSON_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def append_documents(df: DataFrame, folder: str, fmt: str = "json") -> None:
    """Append every row as a document to a landing folder."""
    writer = df.write.mode("append")
    if fmt == "json":
        writer.option("ignoreNullFields", "false").option("timestampNTZFormat", JSON_TIME_FORMAT).option(
            "timestampFormat", JSON_TIME_FORMAT
        ).json(folder)
    else:
        writer.format(fmt).save(folder)


def read_documents(spark: SparkSession, folder: str, schema: T.StructType, fmt: str = "json") -> DataFrame:
    """Read a landing folder with a declared schema (no inference)."""
    reader = spark.read.schema(schema)
    if fmt == "json":
        return reader.option("timestampNTZFormat", JSON_TIME_FORMAT).option("mode", "FAILFAST").json(folder)
    return reader.format(fmt).load(folder)


def land_runs(df: DataFrame, folder: str, run_col: str = "batch_id") -> None:
    """Append documents to a landing folder with one sub-folder per load run.

    A streaming load reading the folder then sees each run's documents together.
    """
    df.write.mode("append").partitionBy(run_col).parquet(folder)
