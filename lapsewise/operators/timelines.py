"""Point-in-time churn metrics per step, where a step is a month or a delivery batch.

Customers are not relabelled at every step. Instead, each step in which a customer is active emits
state change events (new, lapsed, reactivated), and running sums of those events give the counts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.defaults import CHURN_DAYS
from lapsewise.functions.churn import churn_timestamp
from lapsewise.functions.dates import month_start
from lapsewise.functions.numeric import count_below
from lapsewise.operators.cleaning import has_date_and_card
from lapsewise.schema import CUSTOMER
from lapsewise.sources.scratch import materialize

_FLOWS = ("new_customers", "lapsed_customers", "reactivated_customers")

# Sorts before every 32-bit batch number.
_HISTORY_STEP = -(2**32)


def churn_by_month(sales: DataFrame, churn_days: int = CHURN_DAYS) -> DataFrame:
    """Compute customer counts, churn and customer flows as of the end of each month with sales."""
    step_sales = sales.select(
        month_start(F.col("sale_ts")).alias("step"), CUSTOMER, "sale_ts"
    )
    return _accumulate_flows(
        step_sales, _step_reference_times(step_sales), churn_days
    ).select(
        F.col("step").alias("sale_month"),
        "reference_ts",
        "customers",
        "churned_customers",
        *_FLOWS,
        "churn_rate",
    )


def churn_by_delivery(
    history: DataFrame, deliveries: DataFrame, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Count customers and churners after each raw delivery, plus its dropped and late rows."""
    batch_sales = deliveries.select(
        F.col("batch_no").cast("bigint").alias("step"), CUSTOMER, "sale_ts"
    )
    step_sales = history.select(
        F.lit(_HISTORY_STEP).alias("step"), CUSTOMER, "sale_ts"
    ).union(batch_sales)
    reference_times = _step_reference_times(step_sales)
    is_valid = has_date_and_card()
    row_counts = (
        batch_sales.join(reference_times, "step")
        .groupBy("step")
        .agg(
            F.count_if(is_valid).alias("valid_rows"),
            F.count_if(~is_valid).alias("dropped_rows"),
            F.count_if(is_valid & (F.col("sale_ts") < F.col("previous_ts"))).alias(
                "late_rows"
            ),
        )
    )
    return row_counts.join(
        _accumulate_flows(step_sales.where(is_valid), reference_times, churn_days),
        "step",
    ).select(
        F.col("step").cast("int").alias("batch_no"),
        "valid_rows",
        "dropped_rows",
        "late_rows",
        "reference_ts",
        "customers",
        "new_customers",
        "churned_customers",
        "churn_rate",
    )


def _step_reference_times(step_sales: DataFrame) -> DataFrame:
    """Return one row per step with the latest valid sale timestamp seen before and after it."""
    step_window = Window.orderBy("step")
    latest_ts = F.max(F.when(has_date_and_card(), F.col("sale_ts")))
    reference_times = (
        step_sales.groupBy("step")
        .agg(latest_ts.alias("latest_ts"))
        .select("step", F.max("latest_ts").over(step_window).alias("reference_ts"))
        .withColumn("previous_ts", F.lag("reference_ts").over(step_window))
    )
    return materialize(reference_times, "steps")


def _accumulate_flows(sales: DataFrame, clock: DataFrame, churn_days: int) -> DataFrame:
    """Add customer flows and their running totals to the per-step reference times in ``clock``."""
    step_window = Window.orderBy("step")
    net_lapses = F.col("lapsed_customers") - F.col("reactivated_customers")
    return (
        clock.join(_count_flows(sales, clock, churn_days), "step", "left")
        .fillna(0, list(_FLOWS))
        .withColumn("customers", F.sum("new_customers").over(step_window))
        .withColumn("churned_customers", F.sum(net_lapses).over(step_window))
        .withColumn("churn_rate", F.try_divide("churned_customers", "customers"))
    )


def _count_flows(sales: DataFrame, clock: DataFrame, churn_days: int) -> DataFrame:
    """Count new, lapsed and reactivated customers at each step."""
    # Each customer has at most one row per step here, so window partitions stay small.
    step, due_step = F.col("step"), F.col("due_step")
    window = Window.partitionBy(CUSTOMER).orderBy(step)
    activity = (
        sales.groupBy(CUSTOMER, step)
        .agg(F.max("sale_ts").alias("latest_ts"))
        .withColumn(
            "due_ts", churn_timestamp(F.max("latest_ts").over(window), churn_days)
        )
        .transform(_with_due_step, clock)
        .select(
            step,
            # A late-arriving sale can already be older than the churn threshold.
            F.when(due_step < step, step).otherwise(due_step).alias("lapse_step"),
            F.lead(step).over(window).alias("next_step"),
            (F.row_number().over(window) == 1).alias("is_first"),
            F.coalesce(F.lag(due_step).over(window) < step, F.lit(False)).alias(
                "was_churned"
            ),
        )
    )

    lapse_step = F.col("lapse_step")
    was_churned = F.col("was_churned")
    stays_churned = was_churned & lapse_step.eqNullSafe(step)
    lapses_before_next = F.col("next_step").isNull() | (lapse_step < F.col("next_step"))
    event_steps = (
        F.when(F.col("is_first"), step),
        F.when(lapses_before_next & ~stays_churned, lapse_step),
        F.when(was_churned & ~stays_churned, step),
    )
    return (
        activity.select(F.posexplode(F.array(*event_steps)).alias("flow", "step"))
        .where(step.isNotNull())
        .groupBy(step)
        .agg(
            *(
                F.count_if(F.col("flow") == index).alias(name)
                for index, name in enumerate(_FLOWS)
            )
        )
    )


def _with_due_step(rows: DataFrame, clock: DataFrame) -> DataFrame:
    """Add ``due_step``: the first step with a reference time at or after ``due_ts``, or null."""
    entry = F.when(F.col("reference_ts").isNotNull(), F.struct("step", "reference_ts"))
    lookup = clock.agg(F.sort_array(F.collect_list(entry)).alias("ticks"))
    steps, times = (
        lookup.select(f"ticks.{name}").scalar() for name in ("step", "reference_ts")
    )
    due_step = F.get(steps, count_below(F.col("times"), F.col("due_ts")))
    return (
        rows.withColumn("times", times).withColumn("due_step", due_step).drop("times")
    )
