"""Evaluate scoring runs from any source.

Input rows have a ``run_id``, ``scored_at``, customer ID and ``score``.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.defaults import CHURN_DAYS, RISK_CUTS
from lapsewise.functions.aggregates import sum_if
from lapsewise.functions.dates import days
from lapsewise.functions.numeric import nan_to_null
from lapsewise.functions.risk import RISK_BANDS, RiskCuts, parse_risk_cuts, risk_band
from lapsewise.operators.cleaning import reference_time
from lapsewise.operators.gaps import active_periods
from lapsewise.operators.joins import join_lookup
from lapsewise.operators.ordering import running_sum, with_running_aggregates
from lapsewise.schema import CUSTOMER, LABEL, PROBABILITY, SIGNALS

log = logging.getLogger(__name__)

DECILES = 10
UNSCORED = "unscored"


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep rows with a customer ID and a score in [0, 1]. NaN sorts above 1, so it is dropped."""
    return scores.where(F.col(CUSTOMER).isNotNull() & F.col("score").between(0, 1))


def with_outcomes(scores: DataFrame, customers: DataFrame) -> DataFrame:
    """Inner-join valid scores to ``customers``, preserving duplicate scores."""
    return join_lookup(filter_valid_scores(scores), customers, CUSTOMER)


def with_forward_outcomes(
    scores: DataFrame, sales: DataFrame, horizon_days: int = CHURN_DAYS
) -> DataFrame:
    """Label valid scores 1 if the customer made no purchase within the horizon after scoring.

    Scores that predate the customer's first sale, or whose horizon has not ended, cannot be
    labelled and are dropped. Sales are bucketed into periods as long as the horizon, so a horizon
    containing any sale of a period also contains its first or last sale. The join therefore needs
    only two timestamps per customer and period instead of every sale.
    """
    bounds = F.flatten(F.collect_list(F.array("first_sale_ts", "last_sale_ts"))).alias(
        "times"
    )
    customers = active_periods(sales, horizon_days - 1).groupBy(CUSTOMER).agg(bounds)
    start = F.col("scored_at")
    end = F.col("scored_at") + days(horizon_days)
    has_purchase = F.exists("times", lambda ts: (ts > start) & (ts <= end))
    return (
        with_outcomes(scores.where(end <= reference_time(sales)), customers)
        .where(F.array_min("times") <= start)
        .select(*scores.columns, (~has_purchase).cast("int").alias(LABEL))
    )


def band_scores(
    scores: DataFrame, profile: DataFrame, cuts: RiskCuts = RISK_CUTS
) -> DataFrame:
    """Return all scores in the predictions schema, with null signals for unmatched customers."""
    risk = risk_band(F.col("score"), cuts).alias("risk")
    return join_lookup(
        scores, profile.select(CUSTOMER, *SIGNALS), CUSTOMER, "left"
    ).select(
        "run_id",
        CUSTOMER,
        nan_to_null(F.col("score")).alias(PROBABILITY),
        risk,
        *SIGNALS,
    )


def compare_cuts(labelled_scores: DataFrame, settings: Sequence[str]) -> DataFrame:
    """Compute the size and churn rate of all four risk bands per run and valid cut setting."""
    valid_settings = [cuts for cuts in dict.fromkeys(settings) if _is_valid(cuts)]
    if not valid_settings:
        raise ValueError(f"None of the risk cut settings is valid: {settings!r}")
    band_assignments = [
        F.struct(
            F.lit(cuts).alias("cuts"), risk_band(F.col("score"), cuts).alias("band")
        )
        for cuts in valid_settings
    ]
    # Scores that meet the same thresholds share their bands, so pre-aggregate them into one row.
    thresholds = {cut for cuts in valid_settings for cut in parse_risk_cuts(cuts)}
    cuts_reached = sum(
        (F.col("score") >= cut).cast("int") for cut in sorted(thresholds)
    )
    in_band = F.col("band") == F.col("risk")
    return (
        labelled_scores.groupBy("run_id", cuts_reached.alias("cuts_reached"))
        .agg(
            F.min("score").alias("score"),
            F.count("*").alias("rows"),
            F.sum(LABEL).alias(LABEL),
        )
        .select("*", F.inline(F.array(*band_assignments)))
        .withColumn("risk", F.explode(F.lit(list(RISK_BANDS))))
        .groupBy("cuts", "run_id", "risk")
        .agg(
            sum_if(in_band, F.col("rows")).alias("scored_rows"),
            sum_if(in_band, F.col(LABEL)).alias("churned_rows"),
        )
        .withColumn("churn_rate", F.try_divide("churned_rows", "scored_rows"))
    )


def decile_lift(labelled_scores: DataFrame) -> DataFrame:
    """Compute lift and cumulative churn capture per run and decile, highest scores first."""
    run_window = Window.partitionBy("run_id")
    run_churners = F.sum("churned_rows").over(run_window)
    base_rate = run_churners / F.sum("scored_rows").over(run_window)
    cumulative_churners = F.sum("churned_rows").over(run_window.orderBy("decile"))
    return (
        _assign_deciles(labelled_scores)
        .groupBy("run_id", "decile")
        .agg(
            F.sum("copies").alias("scored_rows"),
            F.sum(F.col("copies") * F.col(LABEL)).alias("churned_rows"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
        )
        .withColumn(
            "lift",
            F.try_divide(F.col("churned_rows") / F.col("scored_rows"), base_rate),
        )
        .withColumn(
            "cumulative_capture", F.try_divide(cumulative_churners, run_churners)
        )
    )


def get_latest_scores(scores: DataFrame) -> DataFrame:
    """Return the latest valid score per customer and run, breaking ties by highest score."""
    latest = F.max(F.struct("scored_at", "score")).alias("latest")
    return (
        filter_valid_scores(scores)
        .groupBy("run_id", CUSTOMER)
        .agg(latest)
        .select(CUSTOMER, "run_id", "latest.*")
    )


def band_migration(scores: DataFrame, cuts: RiskCuts = RISK_CUTS) -> DataFrame:
    """Count customers for each risk band transition between consecutive runs."""
    run_ids = (
        filter_valid_scores(scores).agg(F.sort_array(F.collect_set("run_id"))).scalar()
    )
    position, risk = F.col("position"), F.col("risk")

    # Each customer has one row per run here, so window partitions stay small.
    window = Window.partitionBy(CUSTOMER).orderBy(position)
    next_risk = F.when(
        F.lead(position).over(window) == position + 1, F.lead(risk).over(window)
    )
    was_scored = F.lag(position).over(window).eqNullSafe(position - 1)
    outgoing = _band_transition(
        position, risk, F.coalesce("next_risk", F.lit(UNSCORED))
    )
    incoming = F.when(
        ~F.col("was_scored"), _band_transition(position - 1, F.lit(UNSCORED), risk)
    )
    from_band_window = Window.partitionBy("pair", "from_risk")
    return (
        get_latest_scores(scores)
        .select(
            CUSTOMER,
            F.array_position(run_ids, F.col("run_id")).cast("int").alias("position"),
            risk_band(F.col("score"), cuts).alias("risk"),
        )
        .withColumns({"next_risk": next_risk, "was_scored": was_scored})
        .select(F.inline(F.array(outgoing, incoming)))
        .groupBy("pair", "from_risk", "to_risk")
        .agg(F.count("*").alias("customers"))
        .where(F.col("pair").between(1, F.size(run_ids) - 1))
        .select(
            F.element_at(run_ids, F.col("pair")).alias("from_run_id"),
            F.element_at(run_ids, F.col("pair") + 1).alias("to_run_id"),
            "from_risk",
            "to_risk",
            "customers",
            (F.col("customers") / F.sum("customers").over(from_band_window)).alias(
                "share"
            ),
        )
    )


def _assign_deciles(labelled_scores: DataFrame) -> DataFrame:
    """Assign distinct rows to deciles, with ``copies`` counting their occurrences in each.

    Duplicates are ranked as one weighted row, whose count is then split across the deciles that
    its rank range spans. A row with millions of duplicates therefore costs no more than any other.
    """
    ranked = with_running_aggregates(
        labelled_scores.groupBy("run_id", CUSTOMER, "score", LABEL).agg(
            F.count("*").alias("copies")
        ),
        by=["run_id"],
        order=[F.desc("score"), CUSTOMER],
        rows=running_sum(F.col("copies")),
    )
    run_size = F.col("rows_overall")
    decile = F.col("decile")
    start = F.col("rows_before")
    end = F.col("rows_before") + F.col("copies")

    def decile_at(position: Column) -> Column:
        return F.call_function("div", DECILES * position, run_size).cast("int") + 1

    def decile_end(decile_no: Column) -> Column:
        return F.call_function(
            "div", decile_no * run_size + DECILES - 1, F.lit(DECILES)
        )

    return (
        ranked.withColumn(
            "decile", F.explode(F.sequence(decile_at(start), decile_at(end - 1)))
        )
        .withColumn(
            "copies",
            F.least(end, decile_end(decile))
            - F.greatest(start, decile_end(decile - 1)),
        )
        .where(F.col("copies") > 0)
    )


def _band_transition(pair: Column, from_risk: Column, to_risk: Column) -> Column:
    return F.struct(
        pair.alias("pair"), from_risk.alias("from_risk"), to_risk.alias("to_risk")
    )


def _is_valid(cuts: str) -> bool:
    try:
        parse_risk_cuts(cuts)
    except ValueError as error:
        log.warning("Skipping a setting: %s", error)
        return False
    return True
