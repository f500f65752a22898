"""Churn and activity metrics by customer segment, store, cohort and region."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.defaults import CHURN_DAYS
from lapsewise.functions.aggregates import latest_observation, total, sum_if
from lapsewise.functions.churn import churn_timestamp
from lapsewise.functions.dates import month_start
from lapsewise.operators.cleaning import reference_time
from lapsewise.schema import CUSTOMER, LABEL, MONEY_TOTAL

AGE_BAND_YEARS = 10

# Theta sketches are exact up to 2 ** 14 customers, with a standard error of 0.8% above that.
SKETCH_SIZE_BITS = 14


def segment_churn(profile: DataFrame) -> DataFrame:
    """Roll up churn and value metrics by region, sex and age band.

    ``depth`` is the number of dimensions a row is grouped by.
    """
    age_band = F.floor(F.col("age") / AGE_BAND_YEARS).cast("double") * AGE_BAND_YEARS
    dimensions = ["top_region", "sex", "age_band"]
    measures = {
        "customers": F.count("*"),
        "churned_customers": F.sum(LABEL),
        "churn_rate": F.avg(LABEL),
        "mean_recency_days": F.avg("recency_days"),
        "mean_monthly_frequency": F.avg("monthly_frequency"),
        "net_total": F.sum(F.col("net_total").cast(MONEY_TOTAL)).cast("double"),
    }
    depth = len(dimensions) - F.bit_count(F.grouping_id())
    return (
        profile.withColumn("age_band", age_band)
        .rollup(*dimensions)
        .agg(
            depth.alias("depth"),
            *(measure.alias(name) for name, measure in measures.items())
        )
        .select("depth", *dimensions, *measures)
    )


def store_churn(sales: DataFrame, churn_days: int = CHURN_DAYS) -> DataFrame:
    """Count each store's customers who left the chain, moved to other stores or remain active."""
    reference_ts = reference_time(sales)
    # Each customer has one row per store here, so the store count bounds each window partition.
    customer_window = Window.partitionBy(CUSTOMER)
    customer_stores = (
        sales.groupBy(CUSTOMER, "store_id")
        .agg(
            F.max("sale_ts").alias("last_ts"),
            latest_observation("store_id").alias("sighting"),
        )
        .select(
            "store_id",
            (
                churn_timestamp(F.max("last_ts").over(customer_window), churn_days)
                <= reference_ts
            ).alias("left_chain"),
            (churn_timestamp(F.col("last_ts"), churn_days) <= reference_ts).alias(
                "left_store"
            ),
            (F.col("sighting") == F.max("sighting").over(customer_window)).alias(
                "seen_last"
            ),
        )
    )
    left_chain = F.col("left_chain")
    left_store = F.col("left_store")
    return (
        customer_stores.where(F.col("store_id").isNotNull())
        .groupBy("store_id")
        .agg(
            F.count("*").alias("customers"),
            F.count_if(left_chain).alias("churned_customers"),
            F.count_if(left_store & ~left_chain).alias("moved_customers"),
            F.count_if(~left_store).alias("active_customers"),
            F.count_if(left_chain & F.col("seen_last")).alias("last_seen_here"),
        )
        .withColumn("churn_rate", F.col("churned_customers") / F.col("customers"))
    )


def compute_cohort_retention(
    sales: DataFrame, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Compute monthly activity and retention for cohorts defined by first purchase month."""
    # Customers and cohorts each have one row per month here, so both windows have small partitions.
    customer_window = Window.partitionBy(CUSTOMER)
    month, last_ts = F.col("month"), F.col("last_ts")
    is_lost = (month == F.max(month).over(customer_window)) & (
        churn_timestamp(last_ts, churn_days) <= reference_time(sales)
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        sales.groupBy(CUSTOMER, month_start(F.col("sale_ts")).alias("month"))
        .agg(F.max("sale_ts").alias("last_ts"), F.sum("net_amount").alias("net_total"))
        .withColumns(
            {"cohort_month": F.min(month).over(customer_window), "lost": is_lost}
        )
        .groupBy("cohort_month", month)
        .agg(
            F.count("*").alias("active_customers"),
            F.count_if("lost").alias("lost_customers"),
            total("net_total").cast("double").alias("net_total"),
        )
        .select(
            "cohort_month",
            (_month_index(month) - _month_index(F.col("cohort_month"))).alias(
                "month_no"
            ),
            cohort_size.alias("cohort_size"),
            "active_customers",
            "lost_customers",
            (F.col("active_customers") / cohort_size).alias("retention"),
            "net_total",
        )
    )


def estimate_active_customers(sales: DataFrame, rolling_months: int = 3) -> DataFrame:
    """Estimate monthly and rolling distinct customer counts, per region and chain-wide.

    Sales are scanned once to build a theta sketch per region and month, and all estimates come
    from unions of those sketches. A union keeps the smallest hashes, so duplicates and row order
    do not affect the estimates.
    """
    monthly_sketches = sales.groupBy(
        "region", month_start(F.col("sale_ts")).alias("month")
    ).agg(
        F.count("*").alias("sale_rows"),
        F.theta_sketch_agg(F.xxhash64(CUSTOMER), SKETCH_SIZE_BITS).alias("sketch"),
    )

    def estimate_distinct(sketch: Column) -> Column:
        return F.theta_sketch_estimate(F.theta_union_agg(sketch, SKETCH_SIZE_BITS))

    is_sale_month = F.col("months_later") == 0
    return (
        monthly_sketches.withColumn("scope", F.explode(F.lit(["region", "chain"])))
        .withColumn("months_later", F.explode(F.lit(list(range(rolling_months)))))
        .groupBy(
            "scope",
            F.when(F.col("scope") == "region", F.col("region")).alias("region"),
            F.add_months("month", "months_later").alias("sale_month"),
        )
        .agg(
            sum_if(is_sale_month, F.col("sale_rows")).alias("sale_rows"),
            estimate_distinct(F.when(is_sale_month, F.col("sketch"))).alias(
                "month_customers"
            ),
            estimate_distinct(F.col("sketch")).alias("rolling_customers"),
        )
        .where(F.col("sale_rows") > 0)
    )


def _month_index(month: Column) -> Column:
    return F.year(month) * 12 + F.month(month)
