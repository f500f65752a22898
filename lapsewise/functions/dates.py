"""Arithmetic on ``timestamp_ntz`` columns, independent of the session time zone.

``datediff`` counts calendar days, while ``timestamp_diff`` and ``date_trunc`` convert through the
session time zone, where DST gaps shift the result. Intervals and date casts avoid both problems.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def days(count: int) -> Column:
    """Return an interval of ``count`` 24-hour days."""
    return F.expr(f"INTERVAL '{count:d}' DAY")


def elapsed_days(start: Column, end: Column) -> Column:
    """Count whole 24-hour days from ``start`` to ``end``; for example, 23:00 to 01:00 is 0."""
    return (end - start).cast("interval day").cast("bigint")


def month_start(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(timestamp.cast("date"), "month")


def period_number(timestamp: Column, length_days: int) -> Column:
    """Return the index of the timestamp's ``length_days``-day period since the Unix epoch."""
    return F.floor(F.unix_date(timestamp.cast("date")) / length_days)
