"""Feature diagnostics: distributions, drift and label leakage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.operators.encoding import Feature, encode, unpivot_features
from lapsewise.operators.evaluation import area_under_roc, rank_scores
from lapsewise.operators.ordering import running_sum, with_running_aggregates
from lapsewise.schema import LABEL, NUMERIC_FEATURES

PERCENTS = (1, 5, 25, 50, 75, 95, 99)

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000

DRIFT_BINS = 10

# Replaces the zero share of an empty bin to keep the population stability index finite.
MIN_BIN_SHARE = 1e-4


def audit_label_leak(profile: DataFrame) -> DataFrame:
    """Measure how well each numeric feature alone separates churned from retained customers."""
    value = F.col("score")

    def summary_stats(prefix: str, customer_count: Column) -> list[Column]:
        observed = F.when(customer_count > 0, value)
        return [
            F.min(observed).alias(f"{prefix}_min"),
            F.try_divide(F.sum(observed * customer_count), F.sum(customer_count)).alias(
                f"{prefix}_mean"
            ),
            F.max(observed).alias(f"{prefix}_max"),
        ]

    separates_classes = (F.col("retained_max") < F.col("churned_min")) | (
        F.col("churned_max") < F.col("retained_min")
    )
    return (
        rank_scores(
            _unpivot_numeric_features(profile).withColumnRenamed("value", "score"),
            ["feature"],
        )
        .groupBy("feature")
        .agg(
            area_under_roc().alias("auc"),
            *summary_stats("retained", F.col("negatives")),
            *summary_stats("churned", F.col("positives")),
        )
        .withColumn("separates", separates_classes)
    )


def estimate_quantiles(
    profile: DataFrame, percentiles: Sequence[int] = PERCENTS
) -> DataFrame:
    """Estimate quantiles of each numeric feature per class, using sketches merged across tasks."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        _unpivot_numeric_features(profile)
        .groupBy(LABEL, "feature")
        .agg(
            F.count("*").alias("customers"),
            F.percentile_approx("value", probabilities, QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .select("*", F.posexplode("quantiles").alias("position", "value"))
        .withColumn("percent", F.lit(list(percentiles))[F.col("position")])
        .select(LABEL, "feature", "percent", "customers", "value")
    )


def measure_drift(
    baseline: DataFrame, current: DataFrame, num_bins: int = DRIFT_BINS
) -> DataFrame:
    """Compute each numeric feature's mean in both profiles and its population stability index.

    The bins are exact quantiles of the baseline profile. By a common rule of thumb, an index
    below 0.1 means a stable feature and one above 0.25 calls for retraining.
    """
    sides = ("earlier", "later")
    tagged = [
        _unpivot_numeric_features(profile).withColumn("side", F.lit(side))
        for side, profile in zip(sides, (baseline, current))
    ]
    counts = (
        DataFrame.union(*tagged)
        .groupBy("feature", "value")
        .agg(*(F.count_if(F.col("side") == side).alias(side) for side in sides))
    )
    ranked = with_running_aggregates(
        counts, ["feature"], ["value"], rank=running_sum(F.col("earlier"))
    )
    bin_index = F.floor(F.try_divide(num_bins * F.col("rank_before"), "rank_overall"))

    def bin_share(side: str) -> Column:
        share = F.try_divide(side, F.sum(side).over(Window.partitionBy("feature")))
        return F.when(share == 0, MIN_BIN_SHARE).otherwise(share)

    expected = F.col("earlier_share")
    actual = F.col("later_share")
    return (
        ranked.groupBy("feature", F.least(bin_index, F.lit(num_bins - 1)).alias("bin"))
        .agg(
            *(F.sum(side).alias(side) for side in sides),
            *(
                F.sum(F.col(side) * F.col("value")).alias(f"{side}_sum")
                for side in sides
            ),
        )
        .withColumns({f"{side}_share": bin_share(side) for side in sides})
        .groupBy("feature")
        .agg(
            *(
                F.try_divide(F.sum(f"{s}_sum"), F.sum(s)).alias(f"{s}_mean")
                for s in sides
            ),
            F.sum((actual - expected) * F.log(actual / expected)).alias(
                "stability_index"
            ),
        )
    )


def _unpivot_numeric_features(profile: DataFrame) -> DataFrame:
    numeric_features = [Feature(name, name) for name in NUMERIC_FEATURES]
    return unpivot_features(encode(profile, numeric_features), [LABEL])
