"""Split a table into batches that together cover every row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.execution import collect_at_most
from lapsewise.sources.scratch import scratch_path
from lapsewise.sources.tables import save_table

MAX_BATCHES = 100_000


def assign_batch_numbers(
    df: DataFrame, position_col: str, num_batches: int
) -> DataFrame:
    """Add a zero-based ``batch_no`` by splitting ``position_col`` into equal-width ranges."""
    filters = enumerate(_batch_range_filters(df, position_col, num_batches))
    return df.withColumn(
        "batch_no", F.coalesce(*(F.when(cond, i) for i, cond in filters))
    )


def split_into_batches(
    df: DataFrame, position_col: str, num_batches: int
) -> list[DataFrame]:
    """Return a DataFrame per ``assign_batch_numbers`` batch, using pushed-down range filters."""
    return [
        df.where(cond) for cond in _batch_range_filters(df, position_col, num_batches)
    ]


def collect_batch_numbers(df: DataFrame, column: str) -> list[int]:
    """Collect the distinct batch or run numbers in a column, in ascending order."""
    rows = collect_at_most(
        df.select(column).distinct(), MAX_BATCHES, f"values of {column}"
    )
    return sorted(row[column] for row in rows)


def partition_by_batch(df: DataFrame, column: str) -> DataFrame:
    """Materialize ``df`` partitioned by batch, so iterating over batches reads each row once."""
    return save_table(
        df, scratch_path(df.sparkSession, "batches"), partition_by=[column]
    )


def _batch_range_filters(
    df: DataFrame, position_col: str, num_batches: int
) -> list[Column]:
    min_pos, max_pos = (
        df.agg(F.min(position_col), F.max(position_col)).fillna(0).first()
    )
    width = (max_pos - min_pos) // num_batches + 1
    return [
        F.col(position_col).between(start, min(start + width - 1, max_pos))
        for start in range(min_pos, max_pos + 1, width)
    ]
