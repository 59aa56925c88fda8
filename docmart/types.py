"""Spark types for the few column types the warehouse declares."""

from __future__ import annotations

from pyspark.sql import types as T

MESSAGE_STRUCT = T.StructType(
    [
        T.StructField("sender", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
    ]
)

# Type names used in column declarations, and the Spark type each stands for.
TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "array<string>": T.ArrayType(T.StringType()),
    "array<struct<sender:string,message:string,timestamp:timestamp_ntz>>": T.ArrayType(MESSAGE_STRUCT),
}


def struct_of(columns) -> T.StructType:
    """A StructType from (name, type name) pairs."""
    return T.StructType([T.StructField(name, TYPES[kind]) for name, kind in columns])
