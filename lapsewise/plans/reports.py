"""Queries that report on churn across the customer base and over time."""

from pyspark.sql import DataFrame, SparkSession

from lapsewise.operators import segments
from lapsewise.operators.gaps import return_rates, estimate_return_curve
from lapsewise.operators.labels import compare_thresholds
from lapsewise.operators.timelines import churn_by_month
from lapsewise.plans.inputs import build_history_profile, read_valid_history


def churn_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare churned customer counts and their past spend at 90, 120 and 180-day thresholds."""
    return compare_thresholds(read_valid_history(spark, data_dir))


def churn_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn rate and customer value by region, sex and age band, with subtotals."""
    return segments.segment_churn(build_history_profile(spark, data_dir))


def churn_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each store's customers who churned from the chain versus only switched stores."""
    return segments.store_churn(read_valid_history(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and spend for cohorts defined by first purchase month."""
    return segments.compute_cohort_retention(read_valid_history(spark, data_dir))


def monthly_churn_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill month-end churn rates, with counts of new, lapsed and reactivated customers."""
    return churn_by_month(read_valid_history(spark, data_dir))


def lapse_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reactivation rate after lapses exceeding each churn threshold."""
    return return_rates(read_valid_history(spark, data_dir))


def return_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve for days until the next purchase."""
    return estimate_return_curve(read_valid_history(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active customer counts by month and rolling quarter, per region and chain-wide."""
    return segments.estimate_active_customers(read_valid_history(spark, data_dir))
