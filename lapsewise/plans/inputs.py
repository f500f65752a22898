"""Shared inputs for the named queries."""

from pyspark.sql import DataFrame, SparkSession

from lapsewise.operators.cleaning import filter_valid_sales
from lapsewise.operators.profiles import build_profile
from lapsewise.sources.scratch import scratch_path
from lapsewise.sources.tables import read_table


def read_valid_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read historical sales with a non-null timestamp and customer ID."""
    return filter_valid_sales(read_table(spark, data_dir, "card_sales"))


def read_valid_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read sales from incremental deliveries with a non-null timestamp and customer ID."""
    return filter_valid_sales(read_table(spark, data_dir, "new_card_sales"))


def build_history_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full customer profile from valid historical sales."""
    return build_profile(read_valid_history(spark, data_dir))


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, defaulting to a new path in the shared scratch space."""
    return output_dir or scratch_path(spark, "output")
