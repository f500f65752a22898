"""Build customer profiles with one labelled row per loyalty card.

The two profile variants differ in their habit features. The full profile uses each customer's
most frequent region, month and weekday. The last-seen profile uses the latest values, and needs
far less state to update incrementally.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.defaults import CHURN_DAYS, RECENT_DAYS
from lapsewise.functions import churn
from lapsewise.functions.aggregates import most_frequent, sum_if
from lapsewise.functions.dates import elapsed_days
from lapsewise.operators.cleaning import reference_time
from lapsewise.operators.summaries import (
    MONTH_COUNTS,
    WEEKDAY_COUNTS,
    recent_spend,
    summarise,
)
from lapsewise.schema import (
    CUSTOMER,
    LABEL,
    LAST_SEEN_PROFILE,
    PROFILE,
    conform_to_schema,
)


def build_profile(
    sales: DataFrame, churn_days: int = CHURN_DAYS, recent_days: int = RECENT_DAYS
) -> DataFrame:
    """Build the full customer profile from valid sales.

    Every column except ``purchase_days`` comes from one aggregation with a map-side combine, so
    even a skewed card with a third of all sales shuffles one row per task. Distinct sale
    timestamps have no compact partial aggregate, so they are counted separately, partitioned by
    card and timestamp. The optimizer prunes that branch from queries that do not read the column.
    """
    features = features_as_of(sales, reference_time(sales), recent_days=recent_days)
    visit_counts = sales.groupBy(CUSTOMER).agg(
        F.count_distinct("sale_ts").alias("purchase_days")
    )
    return conform_to_schema(
        _with_churn_label(features, churn_days).join(visit_counts, CUSTOMER, "left"),
        PROFILE,
    )


def features_as_of(
    sales: DataFrame,
    reference_ts: Column,
    by: Sequence[str] = (),
    recent_days: int = RECENT_DAYS,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute profile features as of ``reference_ts``, grouped by customer and ``by``.

    ``also`` lists extra aggregates to compute in the same pass.
    """
    recent_spend_agg = recent_spend(reference_ts, recent_days)
    summaries = summarise(sales, recent_spend_agg, *_habit_modes(), *also, by=by)
    return _derive_features(summaries, reference_ts)


def finalize_last_seen_profile(
    summaries: DataFrame, reference_ts: Column, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Build the last-seen profile from merged per-customer summaries with ``recent_spend``."""
    customers = summaries.withColumns(
        {f"top_{habit}": value for habit, value in _last_seen_habits().items()}
    )
    profile = _with_churn_label(_derive_features(customers, reference_ts), churn_days)
    return conform_to_schema(profile, LAST_SEEN_PROFILE).fillna(
        0.0, ["gross_mean", "net_mean"]
    )


def finalize_profile(
    summaries: DataFrame,
    visits: DataFrame,
    region_counts: DataFrame,
    calendar_counts: DataFrame,
    reference_ts: Column,
    churn_days: int = CHURN_DAYS,
    recent_days: int = RECENT_DAYS,
) -> DataFrame:
    """Build the full profile from merged summaries, visits, region counts and calendar counts."""
    sort_key = F.struct(-F.col("sale_rows"), "region")
    top_regions = region_counts.groupBy(CUSTOMER).agg(
        F.min(sort_key)["region"].alias("top_region")
    )
    habits = calendar_counts.select(
        CUSTOMER,
        "purchase_days",
        _mode_from_counts(MONTH_COUNTS).alias("top_month"),
        _mode_from_counts(WEEKDAY_COUNTS).alias("top_weekday"),
    )
    customers = (
        summaries.join(habits, CUSTOMER, "left")
        .join(top_regions, CUSTOMER, "left")
        .join(
            _recent_spend_by_customer(visits, reference_ts, recent_days),
            CUSTOMER,
            "left",
        )
    )
    return conform_to_schema(
        _with_churn_label(_derive_features(customers, reference_ts), churn_days),
        PROFILE,
    )


def compare_habits(sales: DataFrame) -> DataFrame:
    """Return each customer's most frequent and last-seen habits, and how many of them differ."""
    columns, mismatch_count = [], F.lit(0)
    for habit, last_value in _last_seen_habits().items():
        mode_value = F.col(f"top_{habit}")
        columns += [mode_value, last_value.alias(f"last_{habit}")]
        mismatch_count += (~mode_value.eqNullSafe(last_value)).cast("int")
    return summarise(sales, *_habit_modes()).select(
        CUSTOMER, *columns, mismatch_count.alias("differences")
    )


def split_spend(sales: DataFrame, recent_days: int = RECENT_DAYS) -> DataFrame:
    """Compute recent and prior row counts and net spend per customer, plus the spend change."""
    is_recent = F.col("recent")
    amount = F.col("net_amount")
    prior_total = F.col("prior_spend")
    recent_total = F.col("recent_spend")
    in_window = churn.is_recent(F.col("sale_ts"), reference_time(sales), recent_days)
    return (
        sales.withColumn("recent", in_window)
        .groupBy(CUSTOMER)
        .agg(
            F.count_if(~is_recent).alias("prior_rows"),
            F.count_if(is_recent).alias("recent_rows"),
            sum_if(~is_recent, amount).alias("prior_spend"),
            sum_if(is_recent, amount).alias("recent_spend"),
        )
        .withColumns(
            {
                "prior_spend": prior_total.cast("double"),
                "recent_spend": recent_total.cast("double"),
                "spend_change": churn.spend_change(prior_total, recent_total),
            }
        )
    )


def _habit_modes() -> list[Column]:
    return [
        most_frequent("region").alias("top_region"),
        most_frequent(F.month("sale_ts")).alias("top_month"),
        most_frequent(F.weekday("sale_ts")).alias("top_weekday"),
    ]


def _last_seen_habits() -> dict[str, Column]:
    return {
        "region": F.col("last_region.value"),
        "month": F.month("last_purchase_ts"),
        "weekday": F.weekday("last_purchase_ts"),
    }


def _mode_from_counts(counters: Mapping[int, str]) -> Column:
    """Return the value with the highest count, choosing the first on a tie."""
    counts = F.array(*counters.values())
    position = F.array_position(counts, F.array_max(counts))
    return F.element_at(F.lit(list(counters)), position.cast("int"))


def _recent_spend_by_customer(
    spend: DataFrame, reference_ts: Column, recent_days: int
) -> DataFrame:
    recent_rows = spend.where(
        churn.is_recent(F.col("sale_ts"), reference_ts, recent_days)
    )
    return recent_rows.groupBy(CUSTOMER).agg(F.sum("net_amount").alias("recent_spend"))


def _derive_features(summaries: DataFrame, reference_ts: Column) -> DataFrame:
    net_total = F.col("net_total")
    tickets = F.col("total_tickets")
    recent_total = F.coalesce("recent_spend", F.lit(0))
    return summaries.withColumns(
        {
            "recency_days": elapsed_days(F.col("last_purchase_ts"), reference_ts),
            "tenure_days": elapsed_days(F.col("first_purchase_ts"), reference_ts),
        }
    ).withColumns(
        {
            "gross_mean": F.try_divide(
                F.col("gross_total").cast("double"), "gross_count"
            ),
            "net_mean": F.try_divide(net_total.cast("double"), "net_count"),
            "distinct_stores": F.size("stores"),
            "age": F.col("last_age.value"),
            "sex": F.col("last_sex.value"),
            "monthly_frequency": churn.monthly_frequency(tickets, F.col("tenure_days")),
            "avg_ticket": churn.avg_ticket(net_total, tickets),
            "spend_change": churn.spend_change(net_total - recent_total, recent_total),
        }
    )


def _with_churn_label(features: DataFrame, churn_days: int) -> DataFrame:
    return features.withColumn(
        LABEL, churn.churn_flag(F.col("recency_days"), churn_days)
    )
