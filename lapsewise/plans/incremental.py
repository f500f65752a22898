"""Queries that incrementally process new sales deliveries and scoring runs.

Queries with an ``output_dir`` persist their state there, so reruns apply only new batches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.operators import summaries
from lapsewise.operators.batching import collect_batch_numbers, partition_by_batch
from lapsewise.operators.cleaning import reference_time
from lapsewise.operators.feature_checks import measure_drift
from lapsewise.operators.labels import find_status_changes
from lapsewise.operators.profiles import build_profile
from lapsewise.operators.timelines import churn_by_delivery
from lapsewise.plans.inputs import (
    resolve_output_dir,
    read_valid_deliveries,
    read_valid_history,
)
from lapsewise.sources.tables import read_table, save_table
from lapsewise.state.customers import HISTORY, CustomerTotals, FullProfiles
from lapsewise.state.scores import CurrentScores


def batch_partial_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute partial aggregates per delivery and customer, and write them in mergeable form."""
    sales_df = read_valid_deliveries(spark, data_dir)
    recent_spend_agg = summaries.recent_spend(reference_time(sales_df))
    partials_df = summaries.summarise(sales_df, recent_spend_agg, by=["batch_no"])
    path = f"{resolve_output_dir(spark, output_dir)}/batch_summaries"
    return summaries.flatten_summaries(
        save_table(partials_df, path, partition_by=["batch_no"]),
        (F.col("net_total") - F.col("recent_spend"))
        .cast("double")
        .alias("prior_spend"),
        F.col("recent_spend").cast("double"),
        by=["batch_no"],
    )


def customer_state_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the sales history, then each delivery in order, and return the customer totals."""
    state = CustomerTotals(
        spark, f"{resolve_output_dir(spark, output_dir)}/customer_totals"
    )
    state.apply(HISTORY, read_table(spark, data_dir, "card_sales"))
    state.apply_deliveries(
        read_table(spark, data_dir, "new_card_sales"), one_by_one=True
    )
    state.store.compact()
    return state.totals()


def profile_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the full profile from stored state and new deliveries, and write the result."""
    output_dir = resolve_output_dir(spark, output_dir)
    state = FullProfiles(spark, f"{output_dir}/profile_state")
    state.apply(HISTORY, read_table(spark, data_dir, "card_sales"))
    state.apply_deliveries(read_table(spark, data_dir, "new_card_sales"))
    return save_table(state.profile(), f"{output_dir}/current_profile")


def store_set_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union each customer's stores across history and deliveries, and count the new stores."""
    return summaries.union_store_sets(
        read_valid_history(spark, data_dir), read_valid_deliveries(spark, data_dir)
    )


def churn_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers who are new, newly churned or reactivated after applying the deliveries."""
    return find_status_changes(
        read_valid_history(spark, data_dir), read_valid_deliveries(spark, data_dir)
    )


def churn_after_each_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reference time, customer counts and churn rate after each delivery."""
    deliveries_df = read_table(spark, data_dir, "new_card_sales")
    return churn_by_delivery(read_valid_history(spark, data_dir), deliveries_df)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each numeric feature's drift from the historical baseline after the deliveries."""
    history_df = read_valid_history(spark, data_dir)
    all_sales_df = history_df.unionByName(
        read_valid_deliveries(spark, data_dir).drop("batch_no")
    )
    return measure_drift(build_profile(history_df), build_profile(all_sales_df))


def latest_predictions_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert scoring runs in order and return each customer's latest score and risk band."""
    scores_df = partition_by_batch(
        read_table(spark, data_dir, "outside_scores"), "run_id"
    )
    state = CurrentScores(
        spark, f"{resolve_output_dir(spark, output_dir)}/current_scores"
    )
    for run_id in collect_batch_numbers(scores_df, "run_id"):
        state.apply(run_id, scores_df)
    state.store.compact()
    return state.scores()
