"""Filter low-quality documents with heuristic rules and an isolation forest over text statistics.

The forest learns the typical ratios of symbols, capitals, repetition and word lengths. Labelled
documents determine the feature weights used for splits and the anomaly score threshold. Scoring
needs no shuffle, and the model size depends only on its configuration.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.llm.arrays import iter_slices
from lapsewise.llm.frames import unwrap_columns, workspace, wrap_columns
from lapsewise.llm.isolation_forest import IsolationForest, fit_isolation_forest
from lapsewise.llm.text_statistics import STATISTICS, compute_text_statistics
from lapsewise.sources.scratch import materialize

# The features are ratios, so that length alone does not make a document an outlier.
RATIOS = (
    ("word_chars", "n_words"),
    ("n_short_words", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_dup_lines", "n_lines"),
    ("n_symbols", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_punctuation", "word_chars"),
)

_INLIER_QUANTILES = (0.005, 0.995)
_MIN_FEATURE_WEIGHT = 0.02
_SCORE_STEPS = 1000


@dataclass(frozen=True)
class QualityRules:
    """Heuristic rule thresholds and isolation forest hyperparameters.

    The forest is trained on at most ``max_fit_rows`` labelled documents, sampled with ``seed``.
    Rejecting a good document costs ``false_rejection_cost`` times as much as keeping a bad one.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    trees: int = 100
    rows_per_tree: int = 256
    max_fit_rows: int = 20_000
    false_rejection_cost: float = 2.0
    seed: int = 0

    def failed(self, stats: Column) -> Column:
        """Return whether a document with these statistics is too short or too repetitive."""
        n_words = stats["n_words"]
        n_repeats = stats["n_repeat_words"]
        return (n_words < self.min_words) | (
            100 * n_repeats > self.max_repeat_percent * n_words
        )


@dataclass(frozen=True)
class QualityModel:
    """Heuristic rules, a fitted forest and the anomaly score above which documents are rejected."""

    rules: QualityRules
    forest: IsolationForest
    threshold: float


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, rules: QualityRules = QualityRules()
) -> QualityModel:
    """Fit a model on documents that pass the heuristic rules and have a ``quality`` of 0 or 1.

    The threshold minimizes the misclassification cost over all such documents. Labels with a null
    ``doc_id`` or ``quality`` are ignored, and duplicate labels each count. If there are no negative
    examples, e.g. with empty tables, the forest rejects nothing.
    """
    stats = F.col("counts")
    valid_labels = labels.select(
        "doc_id", (F.col("quality") != 0).alias("good")
    ).dropna()
    with workspace(docs.sparkSession, "quality"):
        doc_stats = materialize(
            docs.select("doc_id", _statistics_struct().alias("counts")), "statistics"
        )
        examples = doc_stats.where(~rules.failed(stats)).join(valid_labels, "doc_id")
        examples = materialize(examples, "examples")
        sample_key = F.xxhash64("doc_id", stats, F.lit(rules.seed))
        sample = examples.orderBy(sample_key, "good").limit(rules.max_fit_rows)
        forest = _fit_weighted_forest(
            sample.select("good", "counts.*").toArrow(), rules
        )
        scored = examples.select("good", _anomaly_score(forest, stats).alias("anomaly"))
        return QualityModel(
            rules, forest, _min_cost_threshold(scored, rules.false_rejection_cost)
        )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add the ``STATISTICS`` of each full ``text``, plus ``base_failed``, ``anomaly`` and ``kept``.

    A document is kept if it passes the heuristic rules and its anomaly score does not exceed the
    threshold. Null text is treated as empty, so it fails the length rule. Every row is scored,
    including duplicates and null ids. Existing columns with an output name are overwritten and
    others pass through. Empty input returns an empty DataFrame.
    """
    stats = F.col("judged")
    return unwrap_columns(
        wrap_columns(docs, judged=_statistics_struct(model.forest)),
        **{name: stats[name] for name in STATISTICS},
        base_failed=model.rules.failed(stats),
        anomaly=stats["anomaly"],
        kept=_passes_quality_filter(stats, model),
    )


def drop_low_quality_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows that ``score_quality`` marks as kept, with their columns unchanged."""
    scored = wrap_columns(docs, judged=_statistics_struct(model.forest))
    return unwrap_columns(scored.where(_passes_quality_filter(F.col("judged"), model)))


def _fit_weighted_forest(sample: pa.Table, rules: QualityRules) -> IsolationForest:
    """Fit a forest, weighting each feature by the fraction of bad examples outside the good range.

    This keeps rare but harmless traits, such as a duplicate line, from scoring as high as junk.
    """
    features = _compute_ratios(sample)
    is_good = np.asarray(sample["good"], bool)
    weights = np.full(len(RATIOS), _MIN_FEATURE_WEIGHT)
    if is_good.any() and not is_good.all():
        low, high = np.quantile(features[is_good], _INLIER_QUANTILES, axis=0)
        weights += ((features[~is_good] < low) | (features[~is_good] > high)).mean(
            axis=0
        )
    return fit_isolation_forest(
        features, weights, rules.trees, rules.rows_per_tree, rules.seed
    )


def _passes_quality_filter(stats: Column, model: QualityModel) -> Column:
    return ~model.rules.failed(stats) & (stats["anomaly"] <= model.threshold)


def _statistics_struct(forest: IsolationForest | None = None) -> Column:
    """Return a struct of ``text`` statistics, including ``anomaly`` if a forest is given."""
    fields = [f"{name} long" for name in STATISTICS] + (
        ["anomaly double"] if forest else []
    )

    @F.arrow_udf(", ".join(fields))
    def compute_statistics(texts: pa.Array) -> pa.Array:
        results = []
        for chunk in iter_slices(texts):
            stats = compute_text_statistics(chunk)
            if forest:
                stats["anomaly"] = forest.score(_compute_ratios(stats))
            results.append(pa.record_batch(stats).to_struct_array())
        return pa.concat_arrays(results)

    return compute_statistics("text")


def _anomaly_score(forest: IsolationForest, stats: Column) -> Column:
    @F.arrow_udf("double")
    def score(stats: pa.Array) -> pa.Array:
        return pa.array(
            forest.score(_compute_ratios(pa.RecordBatch.from_struct_array(stats)))
        )

    return score(stats)


def _compute_ratios(
    stats: Mapping[str, np.ndarray] | pa.Table | pa.RecordBatch,
) -> np.ndarray:
    return np.column_stack(
        [
            np.asarray(stats[numer]) / np.maximum(stats[denom], 1)
            for numer, denom in RATIOS
        ]
    )


def _min_cost_threshold(scored: DataFrame, false_rejection_cost: float) -> float:
    """Return the median of the minimum-cost thresholds, or 1 if rejecting never lowers the cost."""
    score_bin = F.ceil(F.col("anomaly") * _SCORE_STEPS).alias("step")
    gain = F.when(F.col("good"), -false_rejection_cost).otherwise(1.0)
    gains = np.zeros(_SCORE_STEPS + 1)
    for row in sorted(
        scored.groupBy(score_bin).agg(F.sum(gain).alias("gain")).collect()
    ):
        gains[: row["step"]] += row["gain"]
    if gains.max() <= 0:
        return 1.0
    best_bins = np.flatnonzero(gains == gains.max())
    return float(best_bins[len(best_bins) // 2] / _SCORE_STEPS)
