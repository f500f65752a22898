"""Scoring and explainability queries for the saved tree ensembles."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.defaults import DECISION_THRESHOLD
from lapsewise.execution import run_concurrently
from lapsewise.jobs.export import (
    export_profile,
    save_importances,
    save_shap_importances,
)
from lapsewise.models import explanations
from lapsewise.models.ensemble import BOOSTED, FOREST, TreeModel
from lapsewise.models.storage import read_model
from lapsewise.operators.campaigns import call_list, spend_by_risk
from lapsewise.operators.encoding import INPUTS
from lapsewise.plans.inputs import build_history_profile, resolve_output_dir
from lapsewise.schema import CUSTOMER, PROBABILITY
from lapsewise.sources.scratch import materialize


def export_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score all customers with the boosted model and write predictions and feature importances."""
    model = read_model(spark, data_dir, BOOSTED)
    profile_df = build_history_profile(spark, data_dir)
    return export_profile(
        model, profile_df, resolve_output_dir(spark, output_dir)
    ).predictions


def score_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's churn probability and class with both models in a single pass."""
    boosted_model, encoded_df = _load_boosted_model_and_inputs(spark, data_dir)
    scored_df = read_model(spark, data_dir, FOREST).score(
        boosted_model.score(encoded_df, BOOSTED), FOREST
    )
    return scored_df.unpivot(
        CUSTOMER, [BOOSTED, FOREST], "model", PROBABILITY
    ).withColumn("predicted", (F.col(PROBABILITY) > DECISION_THRESHOLD).cast("int"))


def gain_importance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the boosted model's features by mean gain per split and write the ranking."""
    return save_importances(
        read_model(spark, data_dir, BOOSTED), resolve_output_dir(spark, output_dir)
    )


def impurity_importance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the forest model's features by mean decrease in impurity and write the ranking."""
    return save_importances(
        read_model(spark, data_dir, FOREST), resolve_output_dir(spark, output_dir)
    )


def shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the boosted model's exact SHAP values for each customer and feature."""
    return explanations.attribution_rows(
        *_load_boosted_model_and_inputs(spark, data_dir)
    )


def shap_importance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank each model's features by mean absolute SHAP value and write both rankings."""
    output_dir = resolve_output_dir(spark, output_dir)
    boosted_model, encoded_df = _load_boosted_model_and_inputs(spark, data_dir)
    encoded_df = materialize(encoded_df.select(CUSTOMER, INPUTS), "inputs")

    def save_ranking(model: TreeModel) -> DataFrame:
        ranked_df = save_shap_importances(
            model, encoded_df, f"{output_dir}/{model.kind}"
        )
        return ranked_df.select(F.lit(model.kind).alias("model"), "*")

    models = [boosted_model, read_model(spark, data_dir, FOREST)]
    return reduce(
        DataFrame.union,
        run_concurrently(spark, (partial(save_ranking, m) for m in models)),
    )


def sampled_shap_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the boosted model's SHAP importances from a random sample of 2,000 customers."""
    return explanations.sampled_attributions(
        *_load_boosted_model_and_inputs(spark, data_dir)
    )


def top_churn_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three churn reasons for each customer in the two highest risk bands."""
    return explanations.churn_reasons(*_load_boosted_model_and_inputs(spark, data_dir))


def retention_call_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 retained customers per region by expected loss."""
    model, encoded_df = _load_boosted_model_and_inputs(spark, data_dir)
    return call_list(model.score(encoded_df))


def spend_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customer counts and monthly spend at risk by region and risk band."""
    model, encoded_df = _load_boosted_model_and_inputs(spark, data_dir)
    return spend_by_risk(model.score(encoded_df))


def boosting_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the boosted model's log loss on current customers after each boosting round."""
    model, encoded_df = _load_boosted_model_and_inputs(spark, data_dir)
    return model.staged_losses(encoded_df).drop("customers")


def _load_boosted_model_and_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[TreeModel, DataFrame]:
    model = read_model(spark, data_dir, BOOSTED)
    return model, model.encode(build_history_profile(spark, data_dir))
