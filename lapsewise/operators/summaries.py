"""Mergeable sales summaries for building profiles without rereading the sales.

Each summary has a merge function whose result is independent of batching and row order.
Row size does not grow with a customer's sale count: the only collection is the store set, which
is bounded by the number of stores. Sale timestamps and regions are stored as separate rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.defaults import RECENT_DAYS
from lapsewise.functions.aggregates import latest_observation, total, sum_if
from lapsewise.functions.churn import is_recent
from lapsewise.functions.dates import days
from lapsewise.schema import CUSTOMER, MONEY_TOTAL

MONTH_COUNTS = {month: f"rows_in_month_{month}" for month in range(1, 13)}
WEEKDAY_COUNTS = {weekday: f"rows_on_weekday_{weekday}" for weekday in range(7)}

_SUMS = {
    "total_units": "units",
    "gross_total": "gross_amount",
    "net_total": "net_amount",
    "total_tickets": "tickets",
}
_COUNTS = {"gross_count": "gross_amount", "net_count": "net_amount"}
_LAST_SEEN_COLUMNS = {"last_region": "region", "last_age": "age", "last_sex": "sex"}


def summarise(
    sales: DataFrame, *extra_aggs: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate sales by customer and ``by``, computing ``extra_aggs`` in the same pass.

    Each summary holds the first and last purchase timestamps, totals, non-null amount counts, the
    store set, and the latest region, age and sex with their observation timestamps.
    """
    return sales.groupBy(CUSTOMER, *by).agg(
        F.min("sale_ts").alias("first_purchase_ts"),
        F.max("sale_ts").alias("last_purchase_ts"),
        *(total(column).alias(name) for name, column in _SUMS.items()),
        *(F.count(column).alias(name) for name, column in _COUNTS.items()),
        F.collect_set("store_id").alias("stores"),
        *(
            latest_observation(column).alias(name)
            for name, column in _LAST_SEEN_COLUMNS.items()
        ),
        *extra_aggs,
    )


def merge_summaries(summaries: DataFrame, counters: Sequence[str] = ()) -> DataFrame:
    """Merge partial summaries into one per customer, also summing the ``counters`` columns."""
    # Explode the stores so collect_set deduplicates incrementally, regardless of the batch count.
    exploded = summaries.select(
        "*", F.posexplode_outer("stores").alias("copy", "store_id")
    )
    is_first_copy = F.coalesce("copy", F.lit(0)) == 0
    dtypes = dict(summaries.dtypes)
    return exploded.groupBy(CUSTOMER).agg(
        F.min("first_purchase_ts").alias("first_purchase_ts"),
        F.max("last_purchase_ts").alias("last_purchase_ts"),
        *(
            sum_if(is_first_copy, F.col(name)).cast(dtypes[name]).alias(name)
            for name in (*_SUMS, *_COUNTS, *counters)
        ),
        F.collect_set("store_id").alias("stores"),
        *(F.max(name).alias(name) for name in _LAST_SEEN_COLUMNS),
    )


def flatten_summaries(
    summaries: DataFrame, *extra_columns: Column | str, by: Sequence[str] = ()
) -> DataFrame:
    """Flatten summaries: cast totals to double, count stores and extract last-seen values."""
    return summaries.select(
        *by,
        CUSTOMER,
        "first_purchase_ts",
        "last_purchase_ts",
        *(F.col(name).cast("double") for name in _SUMS),
        *_COUNTS,
        F.size("stores").cast("bigint").alias("distinct_stores"),
        *(F.col(name)["value"].alias(name) for name in _LAST_SEEN_COLUMNS),
        *extra_columns,
    )


def recent_spend(reference_ts: Column, recent_days: int = RECENT_DAYS) -> Column:
    """Return an aggregate over sales or visits that sums net spend within the recent window."""
    in_window = is_recent(F.col("sale_ts"), reference_ts, recent_days)
    return (
        sum_if(in_window, F.col("net_amount")).cast(MONEY_TOTAL).alias("recent_spend")
    )


def visits(sales: DataFrame) -> DataFrame:
    """Aggregate row count and net spend by customer and sale timestamp."""
    return sales.groupBy(CUSTOMER, "sale_ts").agg(
        F.count("*").alias("sale_rows"), F.sum("net_amount").alias("net_amount")
    )


def dated_spend(sales: DataFrame, reference_ts: Column) -> DataFrame:
    """Sum recent net spend by customer and timestamp, sorted by day within partitions.

    The reference time only moves forward, so expired sales never re-enter the recent window.
    """
    return (
        sales.where(is_recent(F.col("sale_ts"), reference_ts, RECENT_DAYS))
        .groupBy(CUSTOMER, "sale_ts")
        .agg(total("net_amount").cast(MONEY_TOTAL).alias("net_amount"))
        .withColumn("sale_day", F.col("sale_ts").cast("date"))
        .sortWithinPartitions("sale_day")
    )


def expired_spend(
    spend: DataFrame, previous_ts: Column, reference_ts: Column
) -> DataFrame:
    """Return negated ``dated_spend`` amounts that expire as the reference time advances.

    With literal timestamps, the ``sale_day`` filter lets the scan skip all other days.
    """
    old_start, new_start = (
        ts - days(RECENT_DAYS) for ts in (previous_ts, reference_ts)
    )
    pruned = spend.where(
        F.col("sale_day").between(old_start.cast("date"), new_start.cast("date"))
    )
    expired = pruned.where(
        (F.col("sale_ts") > old_start) & (F.col("sale_ts") <= new_start)
    )
    return expired.select(CUSTOMER, (-F.col("net_amount")).alias("recent_spend"))


def merge_recent_spend(changes: DataFrame) -> DataFrame:
    """Sum ``recent_spend`` deltas per customer, dropping customers whose total is zero."""
    recent_total = F.sum("recent_spend").cast(MONEY_TOTAL).alias("recent_spend")
    return changes.groupBy(CUSTOMER).agg(recent_total).where("recent_spend != 0")


def region_counts(sales: DataFrame) -> DataFrame:
    """Count rows per customer and non-null region."""
    sales_with_region = sales.where(F.col("region").isNotNull())
    return sales_with_region.groupBy(CUSTOMER, "region").agg(
        F.count("*").alias("sale_rows")
    )


def calendar_counts(batch: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Count each customer's sale timestamps and rows by month and weekday in a batch of visits.

    ``purchase_days`` excludes visits already in ``history``, so it is additive across batches.
    """
    join_keys = [CUSTOMER, "sale_ts"]
    is_new = F.lit(True)
    if history is not None:
        # The semi-join lets a small batch probe the historical visits without shuffling them.
        overlapping = history.where(
            F.col("sale_ts") >= batch.agg(F.min("sale_ts")).scalar()
        )
        duplicates = (
            overlapping.join(batch, join_keys, "left_semi").groupBy(*join_keys).count()
        )
        batch = batch.join(duplicates, join_keys, "left")
        is_new = F.col("count").isNull()
    sale_rows = F.col("sale_rows")
    return batch.groupBy(CUSTOMER).agg(
        F.count_if(is_new).alias("purchase_days"),
        *(
            sum_if(date_part("sale_ts") == value, sale_rows).alias(name)
            for date_part, counts in (
                (F.month, MONTH_COUNTS),
                (F.weekday, WEEKDAY_COUNTS),
            )
            for value, name in counts.items()
        ),
    )


def merge_counts(counts: DataFrame, keys: Sequence[str] = (CUSTOMER,)) -> DataFrame:
    """Merge region counts or calendar counts by summing every non-key column."""
    return counts.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in counts.columns if name not in keys)
    )


def union_store_sets(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Union each customer's stores from historical and new sales, and count the added stores."""
    known_stores = history.select(
        CUSTOMER, "store_id", F.col("store_id").alias("known_store")
    )
    store_sets = (
        known_stores.unionByName(
            batch.select(CUSTOMER, "store_id"), allowMissingColumns=True
        )
        .groupBy(CUSTOMER)
        .agg(
            F.size(F.collect_set("known_store")).cast("bigint").alias("history_stores"),
            F.sort_array(F.collect_set("store_id")).alias("stores"),
        )
    )
    distinct_stores = F.size("stores").cast("bigint")
    return store_sets.select(
        CUSTOMER,
        "history_stores",
        (distinct_stores - F.col("history_stores")).alias("added_stores"),
        distinct_stores.alias("distinct_stores"),
        F.array_join("stores", ",").alias("store_ids"),
    )
