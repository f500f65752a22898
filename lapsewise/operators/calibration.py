"""Probability calibration metrics and logistic recalibration (Platt scaling)."""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lapsewise.execution import collect_at_most
from lapsewise.functions.numeric import logit, sigmoid, softplus
from lapsewise.operators.evaluation import score_counts
from lapsewise.schema import LABEL
from lapsewise.sources.scratch import materialize

SCORE_BINS = 10
MIN_LIKELIHOOD = 1e-15
SCORE_CLIP = (0.000001, 0.999999)

MAX_RUNS = 10_000
_MAX_ITERATIONS = 200
_STEP_TOLERANCE = 1e-7


def calibration_bins(
    scored_df: DataFrame, by: Sequence[str], num_bins: int = SCORE_BINS
) -> DataFrame:
    """Compute the mean score, churn rate, Brier score and log-loss per equal-width score bin."""
    score, label = F.col("score"), F.col(LABEL)
    bin_index = sum((score >= i / num_bins).cast("int") for i in range(1, num_bins))
    return scored_df.groupBy(*by, F.lit(bin_index).alias("bin")).agg(
        F.count("*").alias("scored_rows"),
        F.avg(score).alias("mean_score"),
        F.avg(label).alias("churn_rate"),
        F.avg((score - label) ** 2).alias("brier"),
        mean_log_loss(score).alias("log_loss"),
    )


def mean_log_loss(score: Column) -> Column:
    """Average the log-loss over labelled rows, clipped to stay finite for confident errors."""
    likelihood = F.when(F.col(LABEL) == 1, score).otherwise(1 - score)
    return F.avg(-F.log(F.greatest(likelihood, F.lit(MIN_LIKELIHOOD))))


def recalibrate(scored_df: DataFrame) -> DataFrame:
    """For each ``run_id``, fit a slope and intercept on the score log-odds to minimise log-loss.

    All runs are fitted together by Newton's method. Each iteration makes one pass over the distinct
    scores and returns six sums per run. A run without a unique finite minimum gets nulls.
    """
    low, high = SCORE_CLIP
    x = logit(F.least(F.greatest("score", F.lit(low)), F.lit(high))).alias("x")
    counts_df = score_counts(scored_df, ["run_id"]).select(
        "run_id", x, "positives", "negatives"
    )
    points_df = materialize(counts_df, "calibration")
    row_count = F.sum(F.col("positives") + F.col("negatives"))
    return (
        _with_coefficients(points_df, _fit_coefficients(points_df))
        .groupBy("run_id")
        .agg(
            row_count.alias("scored_rows"),
            F.max("slope").alias("slope"),
            F.max("intercept").alias("intercept"),
            (_total_loss(F.col("x")) / row_count).alias("log_loss_before"),
            (_total_loss(F.col("log_odds")) / row_count).alias("log_loss_after"),
        )
    )


@dataclass
class _NewtonSolver:
    """Damped Newton solver for one run's slope and intercept."""

    line: np.ndarray
    loss: float = math.inf
    step: np.ndarray = field(default_factory=lambda: np.zeros(2))
    settled: bool = False

    @property
    def trial(self) -> np.ndarray:
        return self.line + self.step

    def advance(self, stats: Row) -> None:
        if stats.loss > self.loss and not math.isclose(
            stats.loss, self.loss, rel_tol=1e-12
        ):
            self.step /= 2
            return
        self.line, self.loss = self.trial, stats.loss
        hessian = [stats.curvature[:2], stats.curvature[1:]]
        self.step = -np.linalg.lstsq(hessian, stats.gradient)[0]
        self.settled = np.allclose(
            self.trial, self.line, _STEP_TOLERANCE, _STEP_TOLERANCE
        )


def _fit_coefficients(points_df: DataFrame) -> dict[int, np.ndarray]:
    solvers = {
        run.run_id: _NewtonSolver(np.array([0.0, run.base_log_odds]))
        for run in collect_at_most(
            _non_separable_runs(points_df), MAX_RUNS, "runs to recalibrate"
        )
    }
    for _ in range(_MAX_ITERATIONS):
        trial_coefs = {
            run: solver.trial for run, solver in solvers.items() if not solver.settled
        }
        if not trial_coefs:
            return {run: solver.trial for run, solver in solvers.items()}
        for stats in _compute_loss_derivatives(points_df, trial_coefs).collect():
            solvers[stats.run_id].advance(stats)
    raise ArithmeticError(f"Recalibration did not converge in {_MAX_ITERATIONS} passes")


def _non_separable_runs(points_df: DataFrame) -> DataFrame:
    """Return the runs in which each class's maximum score exceeds the other class's minimum."""
    positive, negative = (
        F.when(F.col(c) > 0, F.col("x")) for c in ("positives", "negatives")
    )
    overlap = (F.min(positive) < F.max(negative)) & (F.min(negative) < F.max(positive))
    base_log_odds = F.log(F.try_divide(F.sum("positives"), F.sum("negatives")))
    return (
        points_df.groupBy("run_id")
        .agg(overlap.alias("overlap"), base_log_odds.alias("base_log_odds"))
        .where("overlap")
    )


def _compute_loss_derivatives(
    points_df: DataFrame, coefs_by_run: Mapping[int, np.ndarray]
) -> DataFrame:
    x, log_odds = F.col("x"), F.col("log_odds")
    positives = F.col("positives")
    negatives = F.col("negatives")
    residual = negatives * sigmoid(log_odds) - positives * sigmoid(-log_odds)
    weight = (positives + negatives) * sigmoid(log_odds) * sigmoid(-log_odds)
    return (
        _with_coefficients(points_df, coefs_by_run)
        .where(F.col("slope").isNotNull())
        .groupBy("run_id")
        .agg(
            _total_loss(log_odds).alias("loss"),
            F.array(F.sum(residual * x), F.sum(residual)).alias("gradient"),
            F.array(F.sum(weight * x * x), F.sum(weight * x), F.sum(weight)).alias(
                "curvature"
            ),
        )
    )


def _with_coefficients(
    points_df: DataFrame, coefs_by_run: Mapping[int, np.ndarray]
) -> DataFrame:
    coefs_json = json.dumps(
        {run: coefs.tolist() for run, coefs in coefs_by_run.items()}
    )
    lookup = F.from_json(F.lit(coefs_json), "map<string, array<double>>")
    coefs = F.try_element_at(lookup, F.col("run_id").cast("string"))
    return points_df.withColumns({"slope": coefs[0], "intercept": coefs[1]}).withColumn(
        "log_odds", F.col("slope") * F.col("x") + F.col("intercept")
    )


def _total_loss(log_odds: Column) -> Column:
    return F.sum(
        F.col("positives") * softplus(-log_odds)
        + F.col("negatives") * softplus(log_odds)
    )
