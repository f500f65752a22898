"""A lookup join that tolerates skewed join keys."""

from pyspark.sql import DataFrame

from lapsewise.sources.scratch import materialize


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame to a derived lookup table that has one row per join key.

    The lookup table is materialized first, so Spark knows its actual size and broadcasts it only
    if it is under the broadcast threshold. Otherwise both sides are shuffled with no aggregation
    between the shuffle and the join, which is the only plan shape in which adaptive query
    execution splits skewed partitions.
    """
    return df.join(materialize(lookup_df, "lookup"), on, how)
