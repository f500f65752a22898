"""Approximate ranking metrics from a score histogram, for runs too large to rank every time."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.functions.numeric import count_below
from lapsewise.operators.evaluation import area_under_roc
from lapsewise.operators.joins import join_lookup
from lapsewise.schema import LABEL

MAX_SCORE_RANGES = 1000


def estimate_ranking_metrics(
    scored: DataFrame, by: Sequence[str], max_ranges: int = MAX_SCORE_RANGES
) -> DataFrame:
    """Estimate ROC AUC and average precision per group from at most ``max_ranges`` score ranges.

    The cut points are quantiles of the positive-class scores. Each cut point is its own range, so
    heavily tied scores are handled exactly, and the intervals between cut points each hold a
    similar, small fraction of the positives. This bounds the ROC AUC error by about
    ``1 / max_ranges`` for any distribution. Both passes over the data shuffle only these summaries.
    """
    higher_scores = (
        Window.partitionBy(*by)
        .orderBy(F.desc("cuts_below"), F.desc("on_cut"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    histogram = _count_by_score_range(
        scored, by, cut_count=(max_ranges - 1) // 2
    ).withColumns(
        {
            f"{column}_before": F.coalesce(F.sum(column).over(higher_scores), F.lit(0))
            for column in ("positives", "negatives")
        }
    )
    return histogram.groupBy(*by).agg(
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        F.count("*").cast("int").alias("score_ranges"),
        area_under_roc().alias("roc_auc"),
        F.try_divide(
            F.sum(_precision() * F.col("positives")), F.sum("positives")
        ).alias("pr_auc"),
    )


def _count_by_score_range(
    scored: DataFrame, by: Sequence[str], cut_count: int
) -> DataFrame:
    """Count positives and negatives at each cut point and in each interval between cut points."""
    score, label = F.col("score"), F.col(LABEL)
    probabilities = F.lit(np.arange(1, cut_count + 1) / cut_count)
    quantiles = F.percentile_approx(F.when(label == 1, score), probabilities)
    cuts = scored.groupBy(*by).agg(
        F.coalesce(F.array_distinct(quantiles), F.array()).alias("cuts")
    )
    return (
        join_lookup(scored, cuts, list(by))
        .withColumn("cuts_below", count_below(F.col("cuts"), score))
        .groupBy(
            *by,
            "cuts_below",
            F.get("cuts", "cuts_below").eqNullSafe(score).alias("on_cut"),
        )
        .agg(F.sum(label).alias("positives"), F.sum(1 - label).alias("negatives"))
    )


def _precision() -> Column:
    """Return precision at the end of a range of tied scores, otherwise at its median positive."""
    positives = F.col("positives")
    negatives = F.col("negatives")
    is_tied = F.col("on_cut")
    tp = F.col("positives_before") + F.when(is_tied, positives).otherwise(
        (positives + 1) / 2
    )
    fp = F.col("negatives_before") + F.when(is_tied, negatives).otherwise(negatives / 2)
    return tp / (tp + fp)
