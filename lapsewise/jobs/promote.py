"""Champion/challenger retraining: promote a new model only if it outperforms the current one."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.defaults import SEED
from lapsewise.jobs.forecast import FORECAST_LEARNER, build_backtest_datasets
from lapsewise.models.ensemble import TreeModel
from lapsewise.models.learners import Learner
from lapsewise.models.storage import feature_table, save_model
from lapsewise.operators.calibration import mean_log_loss
from lapsewise.operators.encoding import INPUTS, count_levels
from lapsewise.operators.point_in_time import NEXT_LABEL
from lapsewise.schema import CATEGORICAL_FEATURES, CUSTOMER, LABEL
from lapsewise.sources.scratch import materialize
from lapsewise.sources.tables import save_table

MODEL_FILES = "model"
DECISION_FILES = "decision"


class ChallengeResult(NamedTuple):
    """The promotion decision and both models' forecasts with each customer's actual outcome."""

    promoted: bool
    forecasts: DataFrame


def evaluate_challenger(
    champion: TreeModel,
    sales: DataFrame,
    output_dir: str,
    learner: Learner = FORECAST_LEARNER,
    seed: int = SEED,
) -> ChallengeResult:
    """Fit a leakage-free challenger on valid sales and evaluate both models on the next horizon.

    The challenger is promoted only if its mean log-loss is strictly lower. Both losses and the
    result are written to the ``decision`` table, and the best model is saved under ``model``.
    """
    train_dataset, test_df = build_backtest_datasets(sales)
    models = {"saved": champion, "candidate": learner.fit(train_dataset, seed)}
    for name, model in models.items():
        test_df = model.score(model.encode(test_df), f"{name}_probability").drop(INPUTS)
    forecasts = test_df.select(
        CUSTOMER, LABEL, *(f"{name}_probability" for name in models)
    )
    forecasts = materialize(forecasts, "forecasts")

    losses = forecasts.agg(
        *(
            mean_log_loss(F.col(f"{name}_probability")).alias(f"{name}_log_loss")
            for name in models
        )
    )
    decision = losses.withColumn(
        "promoted", F.col("candidate_log_loss") < F.col("saved_log_loss")
    )
    promoted = save_table(decision, f"{output_dir}/{DECISION_FILES}").first()[
        "promoted"
    ]

    if promoted:
        best_model = models["candidate"]
        levels = count_levels(train_dataset.rows)
    else:
        features_df = feature_table(sales.sparkSession, champion.features)
        best_model = champion
        levels = features_df.where(F.col("source_column").isin(*CATEGORICAL_FEATURES))
    save_model(best_model, levels, train_dataset.rows, f"{output_dir}/{MODEL_FILES}")
    return ChallengeResult(promoted, forecasts.withColumnRenamed(LABEL, NEXT_LABEL))
