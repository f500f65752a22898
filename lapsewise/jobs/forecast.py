"""Forecasting without target leakage: train on an earlier cutoff and predict on a later one."""

from functools import partial

from pyspark.sql import DataFrame

from lapsewise.defaults import CHURN_DAYS, SEED
from lapsewise.execution import run_concurrently
from lapsewise.jobs.export import save_metrics
from lapsewise.models.learners import BoostedTrees, Learner
from lapsewise.operators.encoding import Dataset, encode, fit_features
from lapsewise.operators.evaluation import evaluate
from lapsewise.operators.point_in_time import NEXT_LABEL, build_point_in_time_dataset
from lapsewise.schema import CUSTOMER, LABEL, PROBABILITY
from lapsewise.sources.scratch import materialize

# Future labels are noisy, so this model is smaller and more regularized than a current-label model.
FORECAST_LEARNER = BoostedTrees(
    trees=30, learning_rate=0.1, depth=3, bins=64, min_leaf_rows=20
)


def leak_free_dataset(sales: DataFrame, days_back: int = CHURN_DAYS) -> Dataset:
    """Build an encoded point-in-time dataset for one cutoff, labeled with subsequent churn."""
    cutoff_df = _build_cutoff_rows(sales, days_back)
    return encode(cutoff_df, fit_features(cutoff_df))


def build_backtest_datasets(sales: DataFrame) -> tuple[Dataset, DataFrame]:
    """Build training and test sets as of two horizons and one horizon before the latest sale."""
    train_dataset, test_df = run_concurrently(
        sales.sparkSession,
        [
            partial(leak_free_dataset, sales, 2 * CHURN_DAYS),
            partial(_build_cutoff_rows, sales, CHURN_DAYS),
        ],
    )
    return train_dataset, test_df


def validate_out_of_time(
    sales: DataFrame,
    output_dir: str,
    learner: Learner = FORECAST_LEARNER,
    seed: int = SEED,
) -> DataFrame:
    """Train two horizons before the latest sale, forecast one horizon before it, and evaluate.

    The training label window ends at the forecast cutoff, so no later sales leak into the model.
    """
    train_dataset, test_df = build_backtest_datasets(sales)
    model = learner.fit(train_dataset, seed)
    scored_df = model.score(model.encode(test_df), "score")
    forecasts = materialize(
        scored_df.select(CUSTOMER, "recency_days", LABEL, "score"), "forecasts"
    )
    save_metrics(evaluate(forecasts), output_dir)
    return forecasts.withColumnsRenamed({LABEL: NEXT_LABEL, "score": PROBABILITY})


def _build_cutoff_rows(sales: DataFrame, days_back: int) -> DataFrame:
    cutoff_df = build_point_in_time_dataset(sales, [days_back]).withColumnRenamed(
        NEXT_LABEL, LABEL
    )
    return materialize(cutoff_df, "cutoff-rows")
