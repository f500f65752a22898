"""Tests for training and scoring code paths used on large datasets."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapsewise.models import kernels
from lapsewise.models.early_stopping import EarlyStoppedTrees
from lapsewise.operators.encoding import Dataset, Feature
from lapsewise.sources.scratch import materialize

BOOSTING = EarlyStoppedTrees(max_trees=4, learning_rate=0.5, depth=3, partitions=3)


@pytest.fixture(scope="module")
def many(spark):
    """Return 16,000 synthetic customers with a noisy label and one feature per distribution type."""
    feature_exprs = {
        "signed": F.randn(1),
        "days": F.floor(F.rand(100) * 300),
        "often_zero": F.greatest(F.randn(200), F.lit(0)),
        "few_values": F.floor(F.rand(300) * 5) + 1,
        "indicator": F.floor(F.rand(400) + 0.3),
        "constant": F.lit(0),
    }
    risk = F.expr("signed + days / 100 - often_zero - few_values / 2 + 2 * indicator")
    customers_df = (
        spark.range(0, 16_000, 1, 2)
        .withColumns(feature_exprs)
        .select(
            F.col("id").cast("string").alias("customer_id"),
            (risk > F.randn(500)).cast("int").alias("churned"),
            F.array(*feature_exprs).cast("array<double>").alias("inputs"),
        )
    )
    return Dataset(
        materialize(customers_df, "many"),
        [Feature(name, name) for name in feature_exprs],
    )


def test_large_tree_scoring_avoids_per_node_lookups():
    lookups = []

    class LookupTrackingArray(np.ndarray):
        def __getitem__(self, index):
            lookups.append(index)
            return np.asarray(self)[index]

    rng = np.random.default_rng(0)
    nodes = np.arange(2047)
    trees = {
        "feature": np.log2(nodes + 1).astype(int),
        "threshold": rng.integers(3, 6, nodes.size).astype(float),
        "left": np.where(nodes < 1000, 2 * nodes + 1, -1),
        "right": np.where(nodes < 1000, 2 * nodes + 2, -1),
        "value": nodes.astype(float),
        "roots": nodes[:1],
    }
    inputs = rng.choice([*range(9), np.nan], (10, 3000))

    def find_leaf(values):
        node = 0
        while trees["left"][node] >= 0:
            goes_left = values[trees["feature"][node]] <= trees["threshold"][node]
            node = trees["left" if goes_left else "right"][node]
        return node

    (actual_leaves,) = kernels.leaf_values(trees, inputs.view(LookupTrackingArray))

    assert actual_leaves.tolist() == [find_leaf(values) for values in inputs.T]
    assert len(lookups) < 50
