"""Train and save a model with its category levels, and reload it for batch scoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.defaults import RISK_CUTS
from lapsewise.functions.risk import RiskCuts
from lapsewise.jobs.export import save_metrics, save_predictions
from lapsewise.jobs.settings import DEFAULT_SETTINGS, RunSettings
from lapsewise.jobs.train import fit_with_holdout
from lapsewise.models.ensemble import TreeModel
from lapsewise.models.storage import load_model, save_model
from lapsewise.models.validation import holdout_scores
from lapsewise.operators import encoding
from lapsewise.operators.campaigns import with_risk
from lapsewise.operators.evaluation import evaluate
from lapsewise.schema import CUSTOMER, LABEL, MODEL_COLUMNS, PROBABILITY
from lapsewise.sources.scratch import materialize


def train_and_save(
    profile: DataFrame, model_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> TreeModel:
    """Train on a profile and save the model, holdout metrics, category levels and customer IDs."""
    profile = materialize(profile.select(*MODEL_COLUMNS), "profile")
    dataset = encoding.encode(profile, encoding.fit_features(profile))
    model, holdout = fit_with_holdout(
        dataset.without(settings.ignore_features), settings
    )
    save_model(model, encoding.count_levels(profile), profile, model_dir)
    save_metrics(evaluate(holdout_scores(model, holdout)), model_dir)
    return model


def score_with_saved_model(
    profile: DataFrame, model_dir: str, output_dir: str, risk_cuts: RiskCuts = RISK_CUTS
) -> DataFrame:
    """Score a profile with a saved model, without refitting, and write the predictions.

    The output flags customers who are new since training or have an unseen sex or region value.
    """
    model, levels, customers = load_model(profile.sparkSession, model_dir)
    known_df = customers.withColumn("known", F.lit(True))
    scored_df = with_risk(
        model.score(model.encode(profile.join(known_df, CUSTOMER, "left"))), risk_cuts
    )
    return save_predictions(
        scored_df.select(
            CUSTOMER,
            F.col("known").isNull().alias("is_new"),
            encoding.has_unseen_level(levels).alias("has_unseen_level"),
            "recency_days",
            LABEL,
            PROBABILITY,
            "risk",
        ),
        output_dir,
    )
