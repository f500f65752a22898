"""Numeric helper expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since NaN propagates through sums and sorts above every number."""
    return F.when(~F.isnan(value), value)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def logit(probability: Column) -> Column:
    """Convert a probability strictly between 0 and 1 to log-odds."""
    return F.log(probability / (1 - probability))


def softplus(value: Column) -> Column:
    """Compute ``ln(1 + exp(value))``, the log-loss of a logit for label 0, without overflow."""
    return F.greatest(value, F.lit(0.0)) + F.log1p(F.exp(-F.abs(value)))


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements of an ascending array strictly below ``value`` using binary search."""

    def search_step(acc: Column, bit: Column) -> Column:
        probe = acc + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(sorted_array, probe - 1) < value, probe).otherwise(acc)

    highest_bit = F.log2(F.size(sorted_array) + 1).cast("int")
    return F.aggregate(F.sequence(highest_bit, F.lit(0)), F.lit(0), search_step)
