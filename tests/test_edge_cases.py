"""Hand-written edge cases of list repair, text conversion, time ranges, lengths and conformance."""

import datetime as dt
import json
from docmart.operators.checks import fit_short_text, time_range_violations, too_long

RAW = "seq bigint, batch_id int, arrived_at timestamp_ntz, collection string, body string"


def raw_frame(spark, collection, bodies):
    return spark.createDataFrame([(i, 1, None, collection, b) for i, b in enumerate(bodies)], RAW)


def test_time_range_bounds(spark):
    times = [dt.datetime(2023, 12, 31, 23, 59, 59), dt.datetime(2024, 1, 1), dt.datetime(2027, 1, 1), None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "seq bigint, t timestamp_ntz")
    bad = [r["seq"] for r in time_range_violations(df, "t", "2024-01-01 00:00:00", "2027-01-01 00:00:00").collect()]
    assert sorted(bad) == [0, 2]


def test_fifty_character_limit(spark):
    values = ["x" * 50, "x" * 51, "x" * 50 + "  ", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(too_long("v").alias("long"), fit_short_text("v").alias("fit")).collect()
    assert [r["long"] for r in rows] == [False, True, False, None]
    assert [r["fit"] for r in rows] == ["x" * 50, "x" * 51, "x" * 50, None]
