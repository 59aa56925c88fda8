"""Exact durations between two timestamps.

Durations are taken as whole microseconds, so fractions of a second are kept. Means sum those
microseconds exactly in a decimal and divide once, which gives the same double whatever the
order in which partial sums are combined.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000.0
MICROS_PER_MINUTE = 60_000_000.0
MICROS_PER_HOUR = 3_600_000_000.0


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Signed microseconds from start to end; NULL if either is NULL."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end))


def duration_in(start: Column | str, end: Column | str, unit_micros: float) -> Column:
    """Signed duration in a unit given as microseconds per unit (seconds, minutes, hours)."""
    return elapsed_micros(start, end).cast("double") / F.lit(unit_micros)


def mean_duration(start: Column | str, end: Column | str, unit_micros: float) -> Column:
    """Aggregate: mean duration over rows with both times, NULL when there are none.

    Negative durations count. The sum of microseconds is exact, so the result does not depend on
    how Spark splits the partial aggregates.
    """
    us = elapsed_micros(start, end)
    total = F.sum(us.cast("decimal(38,0)")).cast("double")
    return total / F.count(us).cast("double") / F.lit(unit_micros)
