"""Gaps between a customer's purchases, and lapses (gaps longer than the churn threshold)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.defaults import CHURN_DAYS, STANDARD_CHURN_DAYS
from lapsewise.functions.aggregates import total, sum_if
from lapsewise.functions.dates import elapsed_days, period_number
from lapsewise.operators.cleaning import reference_time
from lapsewise.operators.ordering import (
    running_count,
    running_max,
    with_running_aggregates,
)
from lapsewise.schema import CUSTOMER


def number_purchases(sales: DataFrame) -> DataFrame:
    """Number each customer's sales in time order and compute whole days since the previous sale."""
    ordered = with_running_aggregates(
        sales.select("seq", CUSTOMER, "sale_ts"),
        by=[CUSTOMER],
        order=["sale_ts", "seq"],
        purchases=running_count(),
        time=running_max(F.col("sale_ts")),
    )
    purchase_no = F.col("purchases_before") + 1
    return ordered.select(
        "seq",
        CUSTOMER,
        "sale_ts",
        purchase_no.alias("purchase_no"),
        elapsed_days(F.col("time_before"), F.col("sale_ts")).alias(
            "days_since_previous"
        ),
        (purchase_no == F.col("purchases_overall")).alias("is_last"),
    )


def active_periods(sales: DataFrame, churn_days: int = CHURN_DAYS) -> DataFrame:
    """Return each customer's first and last sale per fixed-length calendar period.

    A period is too short to contain a lapse, so lapses can only occur between periods. A few rows
    per customer per year therefore locate them exactly, regardless of sales volume or arrival order.
    """
    return merge_periods(
        sales.select(
            CUSTOMER,
            period_number(F.col("sale_ts"), churn_days + 1).alias("period"),
            F.col("sale_ts").alias("first_sale_ts"),
            F.col("sale_ts").alias("last_sale_ts"),
        )
    )


def merge_periods(periods: DataFrame) -> DataFrame:
    """Merge active periods from any number of batches."""
    return periods.groupBy(CUSTOMER, "period").agg(
        F.min("first_sale_ts").alias("first_sale_ts"),
        F.max("last_sale_ts").alias("last_sale_ts"),
    )


def find_lapses(
    periods: DataFrame, reference_ts: Column, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Find purchase gaps longer than ``churn_days``. ``returned_ts`` is null for ongoing gaps."""
    next_sale = F.lead("first_sale_ts").over(
        Window.partitionBy(CUSTOMER).orderBy("period")
    )
    gap_days = elapsed_days(
        F.col("last_sale_ts"), F.coalesce("returned_ts", reference_ts)
    )
    return (
        periods.select(CUSTOMER, "last_sale_ts", next_sale.alias("returned_ts"))
        .withColumn("silent_days", gap_days)
        .where(F.col("silent_days") > churn_days)
    )


def return_rates(
    sales: DataFrame, thresholds: Sequence[int] = STANDARD_CHURN_DAYS
) -> DataFrame:
    """Compute lapse counts, return rate and median days to return for each churn threshold."""
    min_threshold = min(thresholds)
    exploded_thresholds = F.explode(F.lit(sorted(set(thresholds)))).alias("churn_days")
    gap_days = F.col("silent_days")
    is_closed = F.col("closed")
    lapses = F.col("lapses")

    # A customer has lapsed if their longest gap exceeds the threshold, so count them on that gap.
    longest_first = Window.partitionBy(CUSTOMER).orderBy(
        gap_days.desc(), "last_sale_ts"
    )
    histogram = (
        find_lapses(
            active_periods(sales, min_threshold), reference_time(sales), min_threshold
        )
        .withColumn("is_longest", F.row_number().over(longest_first) == 1)
        .groupBy(gap_days, F.col("returned_ts").isNotNull().alias("closed"))
        .agg(F.count("*").alias("lapses"), F.count_if("is_longest").alias("customers"))
        .select("*", exploded_thresholds)
        .where(gap_days > F.col("churn_days"))
    )

    # Window partitions stay small: the histogram has at most two rows per day of history.
    by_threshold = Window.partitionBy("churn_days")
    returns = F.sum(F.when(is_closed, lapses))
    reached_median = 2 * returns.over(by_threshold.orderBy(gap_days)) >= returns.over(
        by_threshold
    )
    return (
        sales.sparkSession.range(1)
        .select(exploded_thresholds)
        .unionByName(
            histogram.withColumn("past_middle", reached_median),
            allowMissingColumns=True,
        )
        .groupBy("churn_days")
        .agg(
            total(lapses).alias("lapses"),
            total("customers").alias("lapsed_customers"),
            sum_if(is_closed, lapses).alias("returned"),
            F.try_divide(sum_if(is_closed, lapses), total(lapses)).alias("return_rate"),
            F.min(F.when(F.col("past_middle"), gap_days)).alias("median_return_days"),
        )
    )


def estimate_return_curve(sales: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve for days until the next purchase.

    Each of a customer's distinct sale times starts a gap. Ongoing gaps are right-censored at the
    reference time, so recent buyers are not mistaken for churned customers.
    """
    sale_times = with_running_aggregates(
        sales.select(CUSTOMER, "sale_ts").distinct(),
        by=[CUSTOMER],
        order=["sale_ts"],
        time=running_max(F.col("sale_ts")),
    )
    sale_ts = F.col("sale_ts")
    is_closed = F.col("state") == "ended"
    open_gap_start = F.when(sale_ts == F.col("time_overall"), sale_ts)
    gaps = sale_times.select(
        elapsed_days(F.col("time_before"), sale_ts).alias("ended"),
        elapsed_days(open_gap_start, reference_time(sales)).alias("open"),
    ).unpivot([], ["ended", "open"], "state", "silent_days")

    # Unpartitioned windows are safe: the histogram has at most one row per day of history.
    longest_first = Window.orderBy(F.desc("silent_days"))
    survival_factor = 1 - F.col("returned") / F.col("at_risk")
    return (
        gaps.where(F.col("silent_days").isNotNull())
        .groupBy("silent_days")
        .agg(F.count("*").alias("at_risk"), F.count_if(is_closed).alias("returned"))
        .withColumn("at_risk", F.sum("at_risk").over(longest_first))
        .withColumn(
            "still_away", F.product(survival_factor).over(Window.orderBy("silent_days"))
        )
    )
