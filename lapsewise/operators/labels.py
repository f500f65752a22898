"""Churn labels for jobs that do not need the full customer profile."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.defaults import CHURN_DAYS, STANDARD_CHURN_DAYS
from lapsewise.functions.aggregates import sum_if
from lapsewise.functions.churn import churn_flag
from lapsewise.functions.dates import elapsed_days
from lapsewise.operators.cleaning import reference_time
from lapsewise.schema import CUSTOMER, LABEL


def purchase_spans(sales: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute each customer's first and last purchase, recency, tenure and any extra aggregates."""
    reference_ts = reference_time(sales)
    return (
        sales.groupBy(CUSTOMER)
        .agg(
            F.min("sale_ts").alias("first_purchase_ts"),
            F.max("sale_ts").alias("last_purchase_ts"),
            *extra_aggs,
        )
        .withColumns(
            {
                "recency_days": elapsed_days(F.col("last_purchase_ts"), reference_ts),
                "tenure_days": elapsed_days(F.col("first_purchase_ts"), reference_ts),
            }
        )
    )


def label_customers(sales: DataFrame, churn_days: int = CHURN_DAYS) -> DataFrame:
    """Return the churn label for each customer."""
    label = churn_flag(F.col("recency_days"), churn_days)
    return purchase_spans(sales).select(CUSTOMER, label.alias(LABEL))


def label_at_thresholds(
    sales: DataFrame, thresholds: Sequence[int] = STANDARD_CHURN_DAYS
) -> DataFrame:
    """Return ``purchase_spans`` with a ``churned_<days>`` label column for each threshold."""
    return purchase_spans(sales).withColumns(
        {
            f"{LABEL}_{days}": churn_flag(F.col("recency_days"), days)
            for days in thresholds
        }
    )


def compare_thresholds(
    sales: DataFrame, thresholds: Sequence[int] = STANDARD_CHURN_DAYS
) -> DataFrame:
    """Summarize churned customers and their historical spend, with one row per threshold."""

    def summarize(churn_days: int) -> Column:
        is_churned = churn_flag(F.col("recency_days"), churn_days) == 1
        spend = F.col("net_total")
        return F.struct(
            F.lit(churn_days).alias("churn_days"),
            F.count("*").alias("customers"),
            F.count_if(is_churned).alias("churned_customers"),
            F.try_divide(F.count_if(is_churned), F.count("*")).alias("churn_rate"),
            sum_if(is_churned, spend).cast("double").alias("churned_net_total"),
            sum_if(~is_churned, spend).cast("double").alias("retained_net_total"),
        )

    customers = purchase_spans(sales, F.sum("net_amount").alias("net_total"))
    summaries = customers.agg(F.array(*map(summarize, thresholds)).alias("outcomes"))
    return summaries.select(F.inline("outcomes"))


def find_status_changes(
    history: DataFrame, new_sales: DataFrame, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Find customers who are new, lapsed or reactivated after adding ``new_sales`` to history."""
    sales = history.select(
        CUSTOMER, "sale_ts", F.col("sale_ts").alias("known_ts")
    ).unionByName(new_sales.select(CUSTOMER, "sale_ts"), allowMissingColumns=True)
    last_purchases = sales.groupBy(CUSTOMER).agg(
        F.max("known_ts").alias("last_purchase_before"),
        F.max("sale_ts").alias("last_purchase_after"),
    )

    def churn_label(last_purchase: str, sales_df: DataFrame) -> Column:
        return churn_flag(
            elapsed_days(F.col(last_purchase), reference_time(sales_df)), churn_days
        )

    before = F.col("churned_before")
    after = F.col("churned_after")
    change = (
        F.when(before.isNull(), "new")
        .when(after == 1, "lapsed")
        .otherwise("reactivated")
    )
    return (
        last_purchases.withColumns(
            {
                "churned_before": churn_label("last_purchase_before", history),
                "churned_after": churn_label("last_purchase_after", sales),
            }
        )
        .where(~before.eqNullSafe(after))
        .select(
            CUSTOMER,
            change.alias("change"),
            before,
            after,
            "last_purchase_before",
            "last_purchase_after",
        )
    )
