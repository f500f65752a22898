"""Tests for saved-model scores and SHAP values against brute-force reference implementations."""

import math
from collections import defaultdict
from dataclasses import replace
from statistics import fmean

import pyarrow.parquet as pq
import pytest
from pyspark import Broadcast, SparkContext
from pyspark.sql import functions as F

from lapsewise.models.ensemble import BOOSTED, FOREST
from lapsewise.models.storage import read_model
from lapsewise.plans import saved_models
from lapsewise.plans.datasets_sql import ENCODE_WITH_SAVED_LEVELS
from lapsewise.plans.inputs import build_history_profile
from lapsewise.sources.tables import table_path
from tests import brute_force
from tests.support import (
    assert_same_rows,
    read_csv_rows,
    get_data_dir,
    connect_duckdb,
    index_by_key,
)


def load_inputs(data_dir):
    inputs = defaultdict(dict)
    for customer_id, feature, value in (
        connect_duckdb(data_dir).sql(ENCODE_WITH_SAVED_LEVELS).fetchall()
    ):
        inputs[customer_id][feature] = value
    return inputs


def load_trees(data_dir, kind):
    return brute_force.build_trees(
        pq.read_table(table_path(data_dir, "tree_nodes")).to_pylist(), kind
    )


@pytest.fixture(scope="module")
def exact(odd_dir):
    """Compute exact Shapley values of the summed tree outputs for each model and customer."""
    inputs = load_inputs(odd_dir)
    return {
        kind: {
            customer_id: brute_force.compute_shapley_values(trees, inputs[customer_id])
            for customer_id in inputs
        }
        for kind, trees in (
            (kind, load_trees(odd_dir, kind)) for kind in (BOOSTED, FOREST)
        )
    }


def test_shap_values_match_brute_force(spark, like_a_cluster, odd_dir, exact):
    base_value = sum(
        brute_force.compute_expected_output(tree, {}, ())
        for tree in load_trees(odd_dir, BOOSTED)
    )
    expected = [
        {
            "customer_id": customer_id,
            "feature": feature,
            "feature_value": value,
            "shap_value": exact[BOOSTED][customer_id][feature],
            "base_value": base_value,
        }
        for customer_id, values in load_inputs(odd_dir).items()
        for feature, value in values.items()
    ]
    assert_same_rows(saved_models.shap_values(spark, odd_dir), expected)


def test_shap_values_sum_to_model_output_with_400_trees(spark):
    data_dir = get_data_dir("sf0.001")
    trees = load_trees(data_dir, BOOSTED)
    inputs = load_inputs(data_dir)

    rows = index_by_key(
        saved_models.shap_values(spark, data_dir), "customer_id", "feature"
    )

    for index, (customer_id, values) in enumerate(inputs.items()):
        actual = {
            feature: rows[customer_id, feature]["shap_value"] for feature in values
        }
        output = sum(
            brute_force.compute_expected_output(tree, values, values) for tree in trees
        )
        assert rows[customer_id, "age"]["base_value"] + sum(
            actual.values()
        ) == pytest.approx(output, 1e-9)
        if index < 3:
            assert actual == pytest.approx(
                brute_force.compute_shapley_values(trees, values), abs=1e-11
            )


def test_ranks_features_by_mean_absolute_shap_value(spark, odd_dir, exact, tmp_path):
    result_df = saved_models.shap_importance(spark, odd_dir, str(tmp_path))

    for kind, divisor in ((BOOSTED, 1), (FOREST, len(load_trees(odd_dir, FOREST)))):
        shap_rows = list(exact[kind].values())
        means = {
            name: fmean(abs(row[name]) for row in shap_rows) / divisor
            for name in shap_rows[0]
        }
        ranking = sorted(means, key=lambda name: (-means[name], name))
        expected = [
            {
                "model": kind,
                "feature": name,
                "mean_abs_shap": means[name],
                "shap_rank": rank,
            }
            for rank, name in enumerate(ranking, 1)
        ]
        assert_same_rows(result_df.where(F.col("model") == kind), expected)
        assert [
            row["feature"] for row in read_csv_rows(tmp_path / kind / "shap_importance")
        ] == ranking


def test_churn_reasons_are_top_positive_shap_values(spark, odd_dir, exact):
    trees, expected = load_trees(odd_dir, BOOSTED), []
    for customer_id, values in load_inputs(odd_dir).items():
        margin = sum(
            brute_force.compute_expected_output(tree, values, values) for tree in trees
        )
        probability = 1 / (1 + math.exp(-margin))
        ranked_features = sorted(
            exact[BOOSTED][customer_id].items(), key=lambda item: (-item[1], item[0])
        )
        expected += [
            {
                "customer_id": customer_id,
                "reason_no": reason_no,
                "feature": feature,
                "feature_value": values[feature],
                "shap_value": shap_value,
                "churn_probability": probability,
            }
            for reason_no, (feature, shap_value) in enumerate(ranked_features[:3], 1)
            if probability >= 0.4 and shap_value > 1e-9
        ]

    assert expected
    assert_same_rows(saved_models.top_churn_reasons(spark, odd_dir), expected)


def test_sampled_importance_is_exact_when_all_customers_are_sampled(
    spark, odd_dir, exact
):
    shap_rows = exact[BOOSTED].values()
    for name, row in index_by_key(
        saved_models.sampled_shap_importance(spark, odd_dir), "feature"
    ).items():
        assert row["customers"] == row["sampled_customers"] == len(shap_rows)
        assert row["mean_abs_shap"] == pytest.approx(
            fmean(abs(shap_row[name]) for shap_row in shap_rows)
        )


def test_sampled_importance_approximates_exact_importance(spark):
    data_dir = get_data_dir("sf0.01")
    shap_df = saved_models.shap_values(spark, data_dir)
    means_df = shap_df.groupBy("feature").agg(F.avg(F.abs("shap_value")))

    sampled = index_by_key(
        saved_models.sampled_shap_importance(spark, data_dir), "feature"
    )

    for feature, mean in means_df.collect():
        assert (
            sampled[feature]["customers"]
            > sampled[feature]["sampled_customers"]
            == 2000
        )
        assert sampled[feature]["mean_abs_shap"] == pytest.approx(
            mean, rel=0.15, abs=0.01
        )


def test_large_model_is_broadcast_one_shard_at_a_time(spark, odd_dir, monkeypatch):
    events = []
    broadcast = SparkContext.broadcast
    destroy = Broadcast.destroy
    monkeypatch.setattr(
        SparkContext, "broadcast", lambda *args: events.append("+") or broadcast(*args)
    )
    monkeypatch.setattr(
        Broadcast, "destroy", lambda *args: events.append("-") or destroy(*args)
    )
    max_tree_nodes = max(map(len, load_trees(odd_dir, FOREST)))
    model = replace(
        read_model(spark, odd_dir, FOREST), max_broadcast_nodes=max_tree_nodes
    )

    assert model.score(model.encode(build_history_profile(spark, odd_dir))).collect()

    assert len(events) > 4 and events == ["+", "-"] * (len(events) // 2)


def test_rejects_invalid_models(spark, odd_dir):
    model = read_model(spark, odd_dir, BOOSTED)
    encoded_df = model.encode(build_history_profile(spark, odd_dir))
    for overrides, expected_error in (
        ({"features": []}, "features that the model lacks"),
        ({"nodes": model.nodes.where(F.lit(False))}, "has no trees"),
        ({"max_broadcast_nodes": 2}, "alone has over 2 nodes"),
        ({"kind": "linear"}, "A model is"),
    ):
        with pytest.raises(ValueError, match=expected_error):
            replace(model, **overrides).score(encoded_df)
