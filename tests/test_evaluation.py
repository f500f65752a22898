"""Tests for risk bands, evaluation metrics, their JSON reports and recalibration."""

import json
import math
import random

import pytest
from lapsewise.operators.calibration import SCORE_CLIP, recalibrate
from lapsewise.operators.evaluation import CONFUSION, evaluate, report_rows
from lapsewise.operators.score_runs import compare_cuts
from tests import brute_force
from tests.support import make_df, index_by_key, make_scored_df


def test_compare_cuts_requires_at_least_one_valid_setting(spark):
    with pytest.raises(ValueError, match="None of the risk cut settings"):
        compare_cuts(make_scored_df(spark, {}), ["0.2,0.4"])


def test_ranking_metrics_match_known_values(spark, like_a_cluster):
    runs = {
        1: ([0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8]),
        2: ([0, 1, 0, 1], [0.5, 0.5, 0.5, 0.5]),
        3: ([0, 0, 1, 1], [0.1, 0.5, 0.5, 0.9]),
        4: ([1, 1], [0.2, 0.7]),
        5: ([0, 0], [0.2, 0.7]),
    }
    results = index_by_key(evaluate(make_scored_df(spark, runs), ["run_id"]), "run_id")

    roc_auc, pr_auc = (
        [results[run_id][metric] for run_id in runs] for metric in ("roc_auc", "pr_auc")
    )
    assert roc_auc == pytest.approx([3 / 4, 1 / 2, 7 / 8, None, None])
    assert pr_auc == pytest.approx([5 / 6, 1 / 2, 5 / 6, 1, None])


def test_classification_report_for_large_holdout(spark):
    counts = dict(zip(CONFUSION, [760_613, 1_224, 819, 2_199_419]))
    confusion_df = make_df(spark, [counts], dict.fromkeys(CONFUSION, "bigint"))

    report = index_by_key(report_rows(confusion_df, []), "entry")

    expected = {
        "0": [0.998924, 0.998393, 0.998659, 761_837],
        "1": [0.999444, 0.999628, 0.999536, 2_200_238],
        "macro avg": [0.999184, 0.999011, 0.999097, 2_962_075],
        "weighted avg": [0.999310, 0.999310, 0.999310, 2_962_075],
    }
    for entry, values in expected.items():
        assert list(report[entry].values()) == pytest.approx(
            [entry, *values, 0.999310], abs=5e-7
        )


def test_recalibration_minimizes_log_loss_or_returns_null_for_degenerate_runs(spark):
    rng = random.Random(6)
    scores = [
        rng.choice([0.0, 1.0, *(rng.random() for _ in range(20))]) for _ in range(2000)
    ]
    low_variance_scores = [0.9 + rng.random() * 1e-5 for _ in range(300)]
    solvable_runs = {
        1: ([int(rng.random() < score**2) for score in scores], scores),
        2: ([int(rng.random() > 0.1 + 0.8 * score) for score in scores], scores),
        3: ([0] * 50 + [1, 0] + [1] * 50, [step / 103 for step in range(1, 103)]),
        4: (
            [int(rng.random() * 1e-5 < score - 0.9) for score in low_variance_scores],
            low_variance_scores,
        ),
    }
    degenerate_runs = {
        5: ([1, 1], [0.2, 0.7]),
        6: ([0, 1], [0.0, 1e-9]),
        7: ([0, 0, 1, 1], [0.1, 0.5, 0.5, 0.9]),
        8: ([1, 0], [0.1, 0.9]),
    }

    results = index_by_key(
        recalibrate(make_scored_df(spark, solvable_runs | degenerate_runs)), "run_id"
    )

    for run_id, (labels, scores) in solvable_runs.items():
        row = results[run_id]
        clipped = [min(max(score, SCORE_CLIP[0]), SCORE_CLIP[1]) for score in scores]
        logits = [math.log(score / (1 - score)) for score in clipped]
        calibrated = [
            1 / (1 + math.exp(-row["slope"] * x - row["intercept"])) for x in logits
        ]
        residuals = [p - label for p, label in zip(calibrated, labels)]
        scaled_logits = [
            (x - min(logits)) / (max(logits) - min(logits)) for x in logits
        ]
        gradient = sum(residuals), sum(r * x for r, x in zip(residuals, scaled_logits))
        assert gradient == pytest.approx((0, 0), abs=1e-6)
        assert row["log_loss_before"] == pytest.approx(
            brute_force.log_loss(labels, clipped)
        )
        assert row["log_loss_after"] == pytest.approx(
            brute_force.log_loss(labels, calibrated)
        )
    for run_id, (labels, _) in degenerate_runs.items():
        row = results[run_id]
        assert row["slope"] is row["intercept"] is row["log_loss_after"] is None
        assert row["scored_rows"] == len(labels) and row["log_loss_before"] > 0
