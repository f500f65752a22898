"""Point-in-time training data without label leakage.

The profile's label is a threshold on ``recency_days``, which is also a feature, so a model trained
on it learns nothing about future churn. Here the features use sales up to a cutoff and the label
uses sales after it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.defaults import CHURN_DAYS
from lapsewise.functions.dates import days
from lapsewise.operators.cleaning import reference_time
from lapsewise.operators.profiles import features_as_of
from lapsewise.schema import (
    CATEGORICAL_FEATURES,
    CUSTOMER,
    NUMERIC_FEATURES,
    PROFILE,
    SALE_COLUMNS,
    conform_to_schema,
)

NEXT_LABEL = "churned_next"
DEFAULT_DAYS_BACK = (90, 180, 270)

_OUTPUT_SCHEMA = {
    "cutoff_ts": "timestamp_ntz",
    **{
        name: PROFILE[name]
        for name in (CUSTOMER, *CATEGORICAL_FEATURES, *NUMERIC_FEATURES)
    },
    NEXT_LABEL: "int",
}


def build_point_in_time_dataset(
    sales: DataFrame,
    days_back: Sequence[int] = DEFAULT_DAYS_BACK,
    horizon_days: int = CHURN_DAYS,
) -> DataFrame:
    """Build one row per cutoff and customer who had made a purchase by that cutoff.

    The label is 1 if the customer makes no purchase in the following ``horizon_days``. Cutoffs are
    ``days_back`` days before the latest sale, and each offset must be at least ``horizon_days``.
    """
    if min(days_back) < horizon_days:
        raise ValueError(
            f"A cutoff needs {horizon_days} days of later sales to be labelled"
        )
    cutoff = F.col("cutoff_ts")
    sale_ts = F.col("sale_ts")
    offsets = [days(num_days) for num_days in sorted(set(days_back))]
    sales_by_cutoff = (
        _repartition_by_customer_range(sales, copies=len(offsets))
        .withColumn("offset", F.explode(F.array(*offsets)))
        .withColumn("cutoff_ts", reference_time(sales) - F.col("offset"))
        .where(sale_ts <= cutoff + days(horizon_days))
        .withColumn("is_later", sale_ts > cutoff)
    )
    # Null out all but the customer ID on post-cutoff sales. They still count towards the label,
    # while the feature aggregates ignore nulls.
    is_after_cutoff = F.col("is_later")
    masked_sales = sales_by_cutoff.withColumns(
        {
            name: F.when(~is_after_cutoff, F.col(name))
            for name in SALE_COLUMNS
            if name != CUSTOMER
        }
    )
    churn_label = (F.count(F.when(is_after_cutoff, F.col(CUSTOMER))) == 0).alias(
        NEXT_LABEL
    )
    labelled = features_as_of(
        masked_sales, cutoff, by=["cutoff_ts"], also=[churn_label]
    )
    existing_customers = labelled.where(F.col("first_purchase_ts").isNotNull())
    return conform_to_schema(existing_customers, _OUTPUT_SCHEMA).fillna(
        0, list(NUMERIC_FEATURES)
    )


def _repartition_by_customer_range(sales: DataFrame, copies: int) -> DataFrame:
    """Repartition sales so that replicating each row ``copies`` times does not increase task size.

    Spark's set and mode aggregations sort all of a task's rows, both before and after the shuffle.
    Co-locating a customer's sales means shuffling one partial aggregate per customer and cutoff,
    rather than one from every file containing that customer. Unlike hash partitioning, range
    partitioning also splits a customer with very many sales across partitions.
    """
    if copies == 1:
        return sales
    shuffle_partitions = int(
        sales.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = max(copies * sales.rdd.getNumPartitions(), shuffle_partitions)
    return sales.repartitionByRange(num_partitions, CUSTOMER, "sale_ts", "seq")
