"""Encode profile columns as model features: null-filled numerics and one-hot categoricals."""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.execution import collect_at_most
from lapsewise.schema import CATEGORICAL_FEATURES, CUSTOMER, LABEL, NUMERIC_FEATURES

INPUTS = "inputs"
"""The array column that holds a row's feature values, in the order of the feature list."""

# Each feature is a column of the wide dataset. Exceeding this limit suggests bad categorical data.
MAX_FEATURES = 10_000


class Feature(NamedTuple):
    """A model input: a numeric profile column or an indicator for one categorical level."""

    name: str
    source_column: str
    level: str | None = None

    @classmethod
    def indicator(cls, source_column: str, level: str) -> "Feature":
        """Create the 0/1 indicator feature for a categorical level."""
        return cls(f"{source_column}_{level}", source_column, level)

    @classmethod
    def named(cls, name: str) -> "Feature":
        """Parse a feature from its column name in the wide dataset."""
        for column in CATEGORICAL_FEATURES:
            if name.startswith(f"{column}_"):
                return cls.indicator(column, name.removeprefix(f"{column}_"))
        return cls(name, name)

    def value(self) -> Column:
        """Return the feature's column expression. Nulls and non-matching levels encode as 0."""
        if self.level is None:
            return F.coalesce(self.source_column, F.lit(0))
        return F.col(self.source_column).eqNullSafe(self.level).cast("int")


class Dataset(NamedTuple):
    """Rows of customer ID, label and ``INPUTS``, with the features listed in ``INPUTS`` order."""

    rows: DataFrame
    features: Sequence[Feature]

    def without(self, source_columns: Collection[str]) -> "Dataset":
        """Return the dataset without the features derived from the given profile columns."""
        if not source_columns:
            return self
        if unknown := set(source_columns) - {
            feature.source_column for feature in self.features
        }:
            raise ValueError(f"No feature comes from {', '.join(sorted(unknown))}")
        indices = [
            i
            for i, f in enumerate(self.features)
            if f.source_column not in source_columns
        ]
        inputs = F.array(*(F.col(INPUTS)[i] for i in indices))
        return Dataset(
            self.rows.withColumn(INPUTS, inputs), [self.features[i] for i in indices]
        )


Levels = dict[str, list[str]]
"""The levels of each categorical column, sorted by code point."""


def count_levels(profile: DataFrame) -> DataFrame:
    """Return each observed level with its index, customer counts and indicator name."""
    level_no = (
        F.row_number().over(Window.partitionBy("source_column").orderBy("level_value"))
        - 1
    )
    indicator = F.concat_ws("_", "source_column", "level_value")
    return (
        _unpivot_levels(profile, [LABEL])
        .groupBy("source_column", "level_value")
        .agg(F.count("*").alias("customers"), F.sum(LABEL).alias("churned_customers"))
        .select(
            "source_column",
            "level_value",
            level_no.alias("level_no"),
            "customers",
            "churned_customers",
        )
        .withColumn("indicator", F.when(F.col("level_no") > 0, indicator))
    )


def collect_levels(levels_df: DataFrame) -> Levels:
    """Collect levels from a DataFrame with one row per ``source_column`` and ``level_value``."""
    rows = collect_at_most(levels_df, MAX_FEATURES, "category levels")
    return {
        column: sorted(row.level_value for row in rows if row.source_column == column)
        for column in CATEGORICAL_FEATURES
    }


def fit_features(profile: DataFrame) -> list[Feature]:
    """Return the numeric features, then one-hot indicators, dropping each column's first level."""
    levels = collect_levels(_unpivot_levels(profile).distinct())
    indicators = [
        Feature.indicator(column, level)
        for column in levels
        for level in levels[column][1:]
    ]
    return [Feature(name, name) for name in NUMERIC_FEATURES] + indicators


def encode(profile: DataFrame, features: Sequence[Feature]) -> Dataset:
    """Add the feature values to the profile as the ``INPUTS`` array."""
    inputs = F.array(*(feature.value() for feature in features)).cast("array<double>")
    return Dataset(profile.withColumn(INPUTS, inputs), features)


def has_unseen_level(levels: Levels) -> Column:
    """Return whether a profile row has a non-null sex or region that is not in ``levels``."""
    unseen = F.lit(False)
    for column, known_levels in levels.items():
        unseen |= F.col(column).isNotNull() & ~F.col(column).isin(known_levels)
    return unseen


def to_indicator_names(profile: DataFrame, features: Sequence[Feature]) -> DataFrame:
    """Return the dataset in a fixed schema, naming the active indicator of each categorical."""

    def indicator_name(column: str) -> Column:
        levels = [
            feature.level for feature in features if feature.source_column == column
        ]
        return F.when(F.col(column).isin(levels), F.concat(F.lit(f"{column}_"), column))

    return profile.select(
        CUSTOMER,
        *(
            feature.value().alias(feature.name)
            for feature in features
            if feature.level is None
        ),
        LABEL,
        indicator_name("sex").alias("sex_indicator"),
        indicator_name("top_region").alias("region_indicator"),
    )


def feature_names(features: Sequence[Feature]) -> Column:
    """Return the feature names as an array literal aligned with ``INPUTS``."""
    return F.lit([feature.name for feature in features]).cast("array<string>")


def unpivot_features(dataset: Dataset, keys: Sequence[str]) -> DataFrame:
    """Unpivot the dataset to long format, with one row per input row and ``feature``."""
    exploded = dataset.rows.select(
        *keys, F.posexplode(INPUTS).alias("position", "value")
    )
    name = feature_names(dataset.features)[F.col("position")]
    return exploded.select(*keys, name.alias("feature"), "value")


def _unpivot_levels(profile: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    pairs = profile.unpivot(
        list(keys), list(CATEGORICAL_FEATURES), "source_column", "level_value"
    )
    return pairs.where(F.col("level_value").isNotNull())
