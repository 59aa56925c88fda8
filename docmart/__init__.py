"""docmart: load nested application documents into a typed Parquet warehouse with Spark.

The library de-duplicates, validates and normalises document batches, replaces stored rows by
load key and publishes each table version atomically. It builds the user-activity and
support-efficiency marts and their reports, generates repeatable synthetic input at any size,
and runs the same loads incrementally with Structured Streaming.
"""

__version__ = "0.1.0"
