"""Tests that approximate results stay within their documented error bounds."""

import bisect
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lapsewise.operators.evaluation import evaluate
from lapsewise.operators.feature_checks import PERCENTS, estimate_quantiles
from lapsewise.operators.monitoring import estimate_ranking_metrics
from lapsewise.operators.segments import estimate_active_customers
from lapsewise.plans.inputs import read_valid_history
from lapsewise.plans.reports import approx_active_customers
from lapsewise.schema import NUMERIC_FEATURES
from tests.support import as_dicts, assert_same_rows, index_by_key, make_scored_df


def test_approx_ranking_metrics_are_accurate_across_score_distributions(
    spark, like_a_cluster
):
    rng = random.Random(7)
    scores = [rng.random() for _ in range(20_000)]
    labels = [int(rng.random() < score) for score in scores]
    scored_df = make_scored_df(
        spark,
        {
            1: (labels, scores),
            2: (labels, [1 - (1 - score) * 1e-9 for score in scores]),
            3: (labels, [0.5 if 0.3 < score < 0.7 else score for score in scores]),
            4: ([int(rng.random() < score**300) for score in scores], scores),
            5: ([1 - label for label in labels], scores),
            6: ([0, 0], [0.1, 0.2]),
            7: ([1], [0.0]),
        },
    )

    estimates = index_by_key(estimate_ranking_metrics(scored_df, ["run_id"]), "run_id")

    for run_id, exact in index_by_key(
        evaluate(scored_df, ["run_id"]), "run_id"
    ).items():
        assert 1 <= estimates[run_id]["score_ranges"] <= 1000
        for metric in ("positives", "negatives", "roc_auc", "pr_auc"):
            assert estimates[run_id][metric] == pytest.approx(
                exact[metric], abs=0.001
            ), (run_id, metric)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark):
    feature_exprs = {
        name: F.floor(F.rand(index) ** 3 * 4**index)
        for index, name in enumerate(NUMERIC_FEATURES)
    }
    profile_df = spark.range(40_000).withColumns(
        {**feature_exprs, "churned": (F.col("id") > 9).cast("int")}
    )
    values_by_group = defaultdict(list)
    for row in as_dicts(profile_df):
        for name in NUMERIC_FEATURES:
            values_by_group[row["churned"], name].append(row[name])
    values_by_group = {key: sorted(values) for key, values in values_by_group.items()}

    quantiles = as_dicts(estimate_quantiles(profile_df))

    assert len(quantiles) == len(values_by_group) * len(PERCENTS)
    for row in quantiles:
        values = values_by_group[row["churned"], row["feature"]]
        start = bisect.bisect_left(values, row["value"])
        end = bisect.bisect(values, row["value"])
        target_rank = len(values) * row["percent"] / 100
        tolerance = len(values) / 1000 + 1
        assert row["customers"] == len(values)
        assert start < end and start + 1 - tolerance <= target_rank <= end + tolerance


def test_active_customer_counts_are_exact_at_low_cardinality(
    spark, like_a_cluster, odd_dir
):
    customers_by_group = defaultdict(list)
    for row in as_dicts(read_valid_history(spark, odd_dir)):
        month = row["sale_ts"].year * 12 + row["sale_ts"].month
        customers_by_group["region", row["region"], month].append(row["customer_id"])
        customers_by_group["chain", None, month].append(row["customer_id"])

    estimates = as_dicts(approx_active_customers(spark, odd_dir))

    assert len(estimates) == len(customers_by_group)
    for row in estimates:
        month = row["sale_month"].year * 12 + row["sale_month"].month
        monthly_ids = [
            customers_by_group.get((row["scope"], row["region"], month - lag), [])
            for lag in range(3)
        ]
        expected = [
            len(monthly_ids[0]),
            len(set(monthly_ids[0])),
            len(set().union(*monthly_ids)),
        ]
        assert [
            row["sale_rows"],
            row["month_customers"],
            row["rolling_customers"],
        ] == expected


def test_active_customer_counts_are_close_and_ignore_duplicates_at_high_cardinality(
    spark,
):
    sales_df = spark.range(300_000).selectExpr(
        "string(id) AS customer_id",
        "'Sur' AS region",
        "TIMESTAMP_NTZ '2024-01-05' AS sale_ts",
    )

    baseline = as_dicts(estimate_active_customers(sales_df).drop("sale_rows"))

    assert [row["month_customers"] for row in baseline] == pytest.approx(
        [300_000] * 2, rel=0.03
    )
    with_duplicates_df = estimate_active_customers(
        sales_df.union(sales_df).repartition(3)
    )
    assert_same_rows(with_duplicates_df.drop("sale_rows"), baseline)
