"""Text counts as JSON only when it is exactly one value; times keep their wall clock in any zone."""

from docmart.functions.json_text import timestamp_text


def test_time_text_ignores_clock_changes(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = spark.sql("SELECT timestamp_ntz'2025-03-09 02:30:00' a, timestamp_ntz'2025-03-09 02:30:00.12' b")
        assert tuple(times.select(timestamp_text("a"), timestamp_text("b")).first()) == ("2025-03-09 02:30:00", "2025-03-09 02:30:00.120000")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
