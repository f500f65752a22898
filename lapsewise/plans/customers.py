"""Customer-level queries."""

from pyspark.sql import DataFrame, SparkSession

from lapsewise.operators.gaps import number_purchases
from lapsewise.operators.grades import compute_rfm_grades
from lapsewise.operators.labels import label_at_thresholds
from lapsewise.operators.profiles import compare_habits, split_spend
from lapsewise.plans.inputs import build_history_profile, read_valid_history


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one labelled row per customer, with recency, frequency, spend and habit features."""
    return build_history_profile(spark, data_dir)


def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's churn labels at 90, 120 and 180 days, with the underlying dates."""
    return label_at_thresholds(read_valid_history(spark, data_dir))


def spend_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer's spend in the last 90 days with all earlier spend."""
    return split_spend(read_valid_history(spark, data_dir))


def purchase_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's sales chronologically and add the days since the previous sale."""
    return number_purchases(read_valid_history(spark, data_dir))


def habits_mode_versus_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer's last-seen region, month and weekday with the most frequent ones."""
    return compare_habits(read_valid_history(spark, data_dir))


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return compute_rfm_grades(read_valid_history(spark, data_dir))
