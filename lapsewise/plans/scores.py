"""Queries that evaluate past scoring runs against observed churn."""

from pyspark.sql import DataFrame, SparkSession

from lapsewise.jobs.export import save_metrics
from lapsewise.operators import evaluation, score_runs
from lapsewise.operators.calibration import calibration_bins, recalibrate
from lapsewise.operators.labels import label_customers
from lapsewise.operators.monitoring import estimate_ranking_metrics
from lapsewise.plans.inputs import (
    build_history_profile,
    resolve_output_dir,
    read_valid_history,
)
from lapsewise.schema import CATEGORICAL_FEATURES, CUSTOMER, LABEL
from lapsewise.sources.metrics_json import document_values
from lapsewise.sources.tables import read_table

PER_RUN = ("run_id",)

# Risk threshold scenarios to compare. The last two are invalid, and are reported and skipped.
CUT_SCENARIOS = (
    "0.2,0.4,0.6",
    "0.3,0.6,0.9",
    "0.5,0.5,0.8",
    "0.6,0.3,0.9",
    "0.2,0.4",
    "0.2,0.4,1.1",
)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's per-class and average precision, recall and F1, support and accuracy."""
    confusion_df = evaluation.confusion_counts(
        _read_labelled_scores(spark, data_dir), PER_RUN
    )
    return evaluation.report_rows(confusion_df, PER_RUN)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each run."""
    metrics_df = evaluation.evaluate(_read_labelled_scores(spark, data_dir), PER_RUN)
    return metrics_df.select(*PER_RUN, "positives", "negatives", "roc_auc")


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact average precision for each run."""
    metrics_df = evaluation.evaluate(_read_labelled_scores(spark, data_dir), PER_RUN)
    return metrics_df.select(*PER_RUN, "positives", "thresholds", "pr_auc")


def metrics_json_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each run's metrics as JSON, then read back and return all numeric values."""
    metrics_df = evaluation.evaluate(_read_labelled_scores(spark, data_dir), PER_RUN)
    return document_values(
        save_metrics(metrics_df, resolve_output_dir(spark, output_dir), *PER_RUN),
        PER_RUN,
    )


def score_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's full ROC and precision-recall curves, for choosing risk thresholds."""
    return evaluation.threshold_curve(_read_labelled_scores(spark, data_dir), PER_RUN)


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each run by sex and by region to find segments where it underperforms."""
    customers_df = build_history_profile(spark, data_dir).select(
        CUSTOMER, LABEL, *CATEGORICAL_FEATURES
    )
    labelled_df = score_runs.with_outcomes(
        read_table(spark, data_dir, "outside_scores"), customers_df
    )
    return evaluation.evaluate_segments(labelled_df, PER_RUN)


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's ROC AUC and average precision from at most 1,000 score bins."""
    return estimate_ranking_metrics(_read_labelled_scores(spark, data_dir), PER_RUN)


def forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each run against churn in the 90 days after scoring, not the current label."""
    scores_df = read_table(spark, data_dir, "outside_scores")
    labelled_df = score_runs.with_forward_outcomes(
        scores_df, read_valid_history(spark, data_dir)
    )
    metrics_df = evaluation.evaluate(labelled_df, PER_RUN)
    return metrics_df.select(*PER_RUN, "positives", "negatives", "roc_auc", "pr_auc")


def band_and_enrich_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each score a risk band and enrich it with the customer's profile signals."""
    scores_df = read_table(spark, data_dir, "outside_scores")
    return score_runs.band_scores(scores_df, build_history_profile(spark, data_dir))


def risk_cut_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each risk band's size and observed churn rate across threshold scenarios."""
    return score_runs.compare_cuts(
        _read_labelled_scores(spark, data_dir), CUT_SCENARIOS
    )


def lift_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift and the cumulative share of churners captured per score decile for each run."""
    return score_runs.decile_lift(_read_labelled_scores(spark, data_dir))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's scores with observed churn in ten score bins."""
    return calibration_bins(_read_labelled_scores(spark, data_dir), PER_RUN)


def probability_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic calibration that maps each run's scores to probabilities."""
    return recalibrate(_read_labelled_scores(spark, data_dir))


def risk_band_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer transitions between risk bands across consecutive runs."""
    return score_runs.band_migration(read_table(spark, data_dir, "outside_scores"))


def _read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    labels_df = label_customers(read_valid_history(spark, data_dir))
    return score_runs.with_outcomes(
        read_table(spark, data_dir, "outside_scores"), labels_df
    )
