"""Filter valid sales, derive the reference time, and summarise data quality."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.defaults import RECENT_DAYS
from lapsewise.functions.aggregates import total, sum_if
from lapsewise.functions.churn import is_recent
from lapsewise.functions.dates import days
from lapsewise.functions.numeric import nan_to_null
from lapsewise.schema import CUSTOMER, SALE_COLUMNS, SALE_FIELDS

_NULL_COUNT_COLUMNS = {
    "no_store_rows": "store_id",
    "no_region_rows": "region",
    "no_age_rows": "age",
    "no_sex_rows": "sex",
    "no_net_rows": "net_amount",
    "no_tickets_rows": "tickets",
}


def has_date_and_card() -> Column:
    """Return the only validity condition for a sale. Duplicates, returns and outliers are kept."""
    return F.col("sale_ts").isNotNull() & F.col(CUSTOMER).isNotNull()


def filter_valid_sales(sales_df: DataFrame) -> DataFrame:
    """Return valid sales with NaN replaced by null, as the input to all other sales operators.

    A missing ``seq`` (arrival order) column defaults to 0, so timestamp ties resolve to the
    greater value.
    """
    valid_df = _replace_nan_with_null(sales_df.where(has_date_and_card()))
    return (
        valid_df
        if "seq" in sales_df.columns
        else valid_df.withColumn("seq", F.lit(0).cast("bigint"))
    )


def reference_time(df: DataFrame, column: str = "sale_ts") -> Column:
    """Return the latest timestamp as a scalar subquery, used everywhere as the current time."""
    return df.agg(F.max(column)).scalar()


def with_calendar_columns(
    sales_df: DataFrame, recent_days: int = RECENT_DAYS
) -> DataFrame:
    """Add the month, weekday (Monday = 0) and a recency flag to each valid sale."""
    recent = is_recent(F.col("sale_ts"), reference_time(sales_df), recent_days)
    return sales_df.withColumns(
        {
            "sale_month": F.month("sale_ts"),
            "sale_weekday": F.weekday("sale_ts"),
            "is_recent": recent.cast("int"),
        }
    )


def validation_summary(
    sales_df: DataFrame, recent_days: int = RECENT_DAYS
) -> DataFrame:
    """Return a one-row data quality summary of raw sales: invalid, duplicate and incomplete rows.

    Scans the input once, aggregating by distinct row, then by customer, then globally.
    """
    status = (
        F.when(has_date_and_card(), "valid")
        .when(F.col("sale_ts").isNull(), "no_date")
        .otherwise("no_card")
    )
    checks = {
        "return_rows": F.col("net_amount") < 0,
        **{
            name: F.col(column).isNull() for name, column in _NULL_COUNT_COLUMNS.items()
        },
    }
    row_count = F.col("rows")
    per_customer_df = (
        _replace_nan_with_null(sales_df)
        .groupBy(*SALE_COLUMNS)
        .agg(F.count("*").alias("rows"))
        .groupBy(status.alias("verdict"), CUSTOMER)
        .agg(
            F.sum(row_count).alias("rows"),
            F.sum(row_count - 1).alias("repeated_rows"),
            *(sum_if(cond, row_count).alias(name) for name, cond in checks.items()),
            F.max("sale_ts").alias("last_purchase_ts"),
        )
    )
    is_valid = F.col("verdict") == "valid"
    return per_customer_df.agg(
        total(row_count).alias("total_rows"),
        *(
            sum_if(F.col("verdict") == name, row_count).alias(f"{name}_rows")
            for name in ("no_date", "no_card", "valid")
        ),
        *(
            sum_if(is_valid, F.col(name)).alias(name)
            for name in ("repeated_rows", *checks)
        ),
        F.count_if(is_valid).alias("customers"),
        F.coalesce(F.max(F.when(is_valid, row_count)), F.lit(0)).alias(
            "largest_customer_rows"
        ),
        F.max(F.when(is_valid, F.col("last_purchase_ts"))).alias("reference_ts"),
    ).withColumn("cutoff_ts", F.col("reference_ts") - days(recent_days))


def _replace_nan_with_null(sales_df: DataFrame) -> DataFrame:
    double_cols = [field.name for field in SALE_FIELDS if field.type == "double"]
    return sales_df.withColumns(
        {name: nan_to_null(F.col(name)) for name in double_cols}
    )
