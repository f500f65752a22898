"""Aggregate expressions with small buffers that support partial aggregation before the shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(amount: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0))


def sum_if(condition: Column, amount: Column) -> Column:
    """Sum the non-null amounts where ``condition`` is true, returning 0 if there are none."""
    return total(F.when(condition, amount))


def latest_observation(column: str) -> Column:
    """Return a sales column's latest non-null value as a ``(sale_ts, seq, value)`` struct.

    The struct sorts by event time, then arrival order, then value. Observations from different
    batches can therefore be merged with ``max``, and late data never overwrites a newer value.
    """
    value = F.col(column)
    return F.max(
        F.when(value.isNotNull(), F.struct("sale_ts", "seq", value.alias("value")))
    )


def most_frequent(value: Column | str) -> Column:
    """Return the most frequent non-null value, breaking ties by the smallest value."""
    return F.mode(value, deterministic=True)
