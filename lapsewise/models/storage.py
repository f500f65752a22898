"""Model persistence using plain Parquet tables of nodes, features and category levels."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.execution import collect_at_most, run_concurrently
from lapsewise.models.ensemble import TreeModel
from lapsewise.operators.encoding import MAX_FEATURES, Feature, Levels, collect_levels
from lapsewise.schema import CATEGORICAL_FEATURES, CUSTOMER
from lapsewise.sources.tables import read_table, save_table, table_path
from lapsewise.sources.versions import VersionedDirectory


class SavedModel(NamedTuple):
    """A model with its training customers and all their category levels, baselines included."""

    model: TreeModel
    levels: Levels
    customers: DataFrame


def read_features(spark: SparkSession, model_dir: str) -> list[Feature]:
    """Read the features from the ``model_features`` table, in their saved order or by name."""
    rows = collect_at_most(
        read_table(spark, model_dir, "model_features"), MAX_FEATURES, "features"
    )
    return [
        Feature(
            name,
            source_col,
            level if level or source_col in CATEGORICAL_FEATURES else None,
        )
        for _, name, source_col, level in sorted(rows)
    ]


def read_model(spark: SparkSession, model_dir: str, kind: str) -> TreeModel:
    """Read the model of the given kind from the ``tree_nodes`` and ``model_features`` tables."""
    nodes_df = read_table(spark, model_dir, "tree_nodes").where(F.col("model") == kind)
    return TreeModel(kind, nodes_df, read_features(spark, model_dir))


def feature_table(spark: SparkSession, features: Sequence[Feature]) -> DataFrame:
    """Build the ``model_features`` table, recording the feature order in ``feature_no``."""
    columns = {
        "feature_no": pa.array(range(len(features)), pa.int32()),
        "feature": pa.array([feature.name for feature in features], pa.string()),
        "source_column": pa.array(
            [feature.source_column for feature in features], pa.string()
        ),
        "level_value": pa.array(
            [feature.level or "" for feature in features], pa.string()
        ),
    }
    return spark.createDataFrame(pa.table(columns))


def save_model(
    model: TreeModel, levels_df: DataFrame, customers_df: DataFrame, model_dir: str
) -> None:
    """Publish a model with the category levels and customers that it was trained on.

    The previous version remains current and intact until the new one is fully written.
    """
    spark = levels_df.sparkSession
    tables = {
        "tree_nodes": model.nodes,
        "model_features": feature_table(spark, model.features).coalesce(1),
        "category_levels": levels_df,
        "known_customers": customers_df.select(CUSTOMER),
    }
    with VersionedDirectory(spark, model_dir).next_version() as version_dir:
        run_concurrently(
            spark,
            (
                partial(save_table, df, table_path(version_dir, name))
                for name, df in tables.items()
            ),
        )


def load_model(spark: SparkSession, model_dir: str) -> SavedModel:
    """Load the latest model version published by ``save_model``."""
    version_dir = VersionedDirectory(spark, model_dir).current()
    kind = read_table(spark, version_dir, "tree_nodes").first().model
    levels = collect_levels(read_table(spark, version_dir, "category_levels"))
    customers_df = read_table(spark, version_dir, "known_customers")
    return SavedModel(read_model(spark, version_dir, kind), levels, customers_df)
