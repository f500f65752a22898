"""Tests for learners, training jobs, and validation on held-out customers."""

import json
import math
import weakref
from dataclasses import replace
from statistics import fmean
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from lapsewise.jobs.forecast import leak_free_dataset
from lapsewise.jobs.promote import evaluate_challenger
from lapsewise.models.storage import load_model, read_model, save_model
from lapsewise.operators.encoding import count_levels, encode, fit_features
from lapsewise.plans.inputs import build_history_profile, read_valid_history
from lapsewise.sources.scratch import materialize
from lapsewise.sources.tables import read_table
from tests.support import assert_same_rows, get_data_dir, index_by_key


@pytest.fixture(scope="module")
def sales(spark):
    return read_table(spark, get_data_dir("sf0.01"), "card_sales")


@pytest.fixture(scope="module")
def profile(spark):
    return materialize(build_history_profile(spark, get_data_dir("sf0.01")), "profile")


@pytest.fixture(scope="module")
def leak_free(spark):
    return leak_free_dataset(read_valid_history(spark, get_data_dir("sf0.01")))


def column(rows, name):
    return [row[name] for row in rows]


def list_file_names(directory):
    return {path.name for path in directory.iterdir()}


def read_metrics(output_dir):
    (path,) = output_dir.glob("metrics/*.json")
    return json.loads(path.read_text())


def assert_valid_predictions(predictions):
    rows = index_by_key(predictions, "customer_id").values()
    for row in rows:
        probability = row["churn_probability"]
        band_index = sum(probability >= threshold for threshold in (0.2, 0.4, 0.6))
        assert (
            0 <= probability <= 1
            and row["risk"] == ["Bajo", "Medio", "Alto", "Critico"][band_index]
        )
    for label in (0, 1):
        predicted_churn = [
            row["churn_probability"] > 0.5 for row in rows if row["churned"] == label
        ]
        assert fmean(predicted_churn) == pytest.approx(label, abs=0.05)


def test_failed_save_leaves_previous_model_intact(spark, odd_dir, profile, tmp_path):
    boosted, forest = (
        read_model(spark, odd_dir, model_type) for model_type in ("boosted", "forest")
    )
    save_model(boosted, count_levels(profile), profile, str(tmp_path))
    failing_df = profile.withColumn(
        "customer_id", F.raise_error("stopped").cast("string")
    )

    with pytest.raises(Exception, match="stopped"):
        save_model(forest, count_levels(profile), failing_df, str(tmp_path))

    loaded = load_model(spark, str(tmp_path))
    assert_same_rows(loaded.model.nodes, boosted.nodes)
    assert loaded.customers.count() == profile.count()


def test_tied_challenger_does_not_replace_champion(spark, tmp_path):
    champion = read_model(spark, get_data_dir("sf0.001"), "boosted")
    sales_df = read_valid_history(spark, get_data_dir("sf0.001"))
    stub_learner = SimpleNamespace(fit=lambda training, seed: champion)

    assert not evaluate_challenger(
        champion, sales_df, str(tmp_path), stub_learner
    ).promoted

    current_model = load_model(spark, f"{tmp_path}/model").model
    assert_same_rows(current_model.nodes, champion.nodes)
    assert current_model.features == champion.features
