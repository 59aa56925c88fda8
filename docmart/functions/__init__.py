"""Column-level functions: each takes and returns Spark Columns and stays inside the JVM."""

from docmart.functions.arrays import array_or_empty
from docmart.functions.durations import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    duration_in,
    elapsed_micros,
    mean_duration,
)
from docmart.functions.ids import prefixed_id
from docmart.functions.json_text import messages_json, timestamp_text

__all__ = [
    "MICROS_PER_HOUR",
    "MICROS_PER_MINUTE",
    "MICROS_PER_SECOND",
    "array_or_empty",
    "duration_in",
    "elapsed_micros",
    "mean_duration",
    "messages_json",
    "prefixed_id",
    "timestamp_text",
]
