"""Exact classification and ranking metrics.

Metrics are computed from *scored rows*: a ``score``, the 0/1 label, and the ``by`` columns that
identify the groups to evaluate, such as runs, models or segments.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.defaults import DECISION_THRESHOLD
from lapsewise.functions.aggregates import total, sum_if
from lapsewise.functions.numeric import ratio_or_zero
from lapsewise.operators.ordering import running_sum, with_running_aggregates
from lapsewise.schema import CATEGORICAL_FEATURES, LABEL

CONFUSION = ("tn", "fp", "fn", "tp")
REPORT_ENTRIES = ("0", "1", "macro avg", "weighted avg")
_METRICS = ("precision", "recall", "f1-score")


def score_counts(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count positives and negatives per distinct score. Ties are aggregated before the shuffle."""
    return scored.groupBy(*by, "score").agg(
        F.count_if(F.col(LABEL) == 1).alias("positives"),
        F.count_if(F.col(LABEL) == 0).alias("negatives"),
    )


def rank_scores(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ``score_counts`` with sums over higher (``_before``) and all (``_overall``) scores."""
    return with_running_aggregates(
        score_counts(scored, by),
        by,
        [F.desc("score")],
        positives=running_sum(F.col("positives")),
        negatives=running_sum(F.col("negatives")),
    )


def area_under_roc() -> Column:
    """Return the ROC AUC aggregate over ranked scores.

    This is the fraction of correctly ordered positive-negative pairs, counting ties as half.
    """
    concordant = F.col("negatives") * (
        F.col("positives_before") + F.col("positives") / 2
    )
    return F.try_divide(
        F.sum(concordant), F.sum("positives").cast("double") * F.sum("negatives")
    )


def confusion_counts(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the confusion matrix for each group, without ranking the scores."""
    return scored.groupBy(*by).agg(
        *_confusion_aggregates(F.col(LABEL), 1 - F.col(LABEL))
    )


def evaluate(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute class counts, confusion counts, ROC AUC and average precision for each group.

    ``pr_auc`` is the step-wise sum of precision over recall. Spark's built-in evaluator bins the
    scores and interpolates between points, so its result differs.
    """
    positives = F.col("positives")
    tp = _cumulative_count("positives")
    fp = _cumulative_count("negatives")
    return (
        rank_scores(scored, by)
        .groupBy(*by)
        .agg(
            total(positives).alias("positives"),
            total("negatives").alias("negatives"),
            F.count("*").alias("thresholds"),
            *_confusion_aggregates(positives, F.col("negatives")),
            area_under_roc().alias("roc_auc"),
            F.try_divide(F.sum(tp / (tp + fp) * positives), F.sum(positives)).alias(
                "pr_auc"
            ),
        )
    )


def threshold_curve(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute metrics at each distinct score, predicting positive when ``score >= threshold``."""
    tp = F.col("tp")
    fp = F.col("fp")
    fn = F.col("fn")
    tn = F.col("tn")
    metrics = _class_metrics(tp, fp, fn)
    return (
        rank_scores(scored, by)
        .select(
            *by,
            F.col("score").alias("threshold"),
            _cumulative_count("positives").alias("tp"),
            _cumulative_count("negatives").alias("fp"),
            (F.col("positives_overall") - _cumulative_count("positives")).alias("fn"),
            (F.col("negatives_overall") - _cumulative_count("negatives")).alias("tn"),
        )
        .withColumns(
            {
                "precision": metrics["precision"],
                "recall": metrics["recall"],
                "false_positive_rate": ratio_or_zero(fp, fp + tn),
                "f1": metrics["f1-score"],
            }
        )
    )


def with_classification_report(confusion: DataFrame) -> DataFrame:
    """Add the nested ``classification_report`` to rows of confusion counts.

    A class absent from both the labels and the predictions is null and excluded from the averages.
    """
    tn, fp, fn, tp = map(F.col, CONFUSION)
    row_count = (tn + fp + fn + tp).cast("double")
    classes = [F.col("class_0"), F.col("class_1")]

    def class_entry(true_pos: Column, false_pos: Column, false_neg: Column) -> Column:
        entry = _report_entry(
            _class_metrics(true_pos, false_pos, false_neg),
            (true_pos + false_neg).cast("double"),
        )
        return F.when(true_pos + false_pos + false_neg > 0, entry)

    def mean_entry(weights: Sequence[Column]) -> Column:
        def weighted_mean(name: str) -> Column:
            terms = (
                F.coalesce(entry[name], F.lit(0.0)) * w
                for entry, w in zip(classes, weights)
            )
            return F.try_divide(sum(terms), sum(weights))

        return _report_entry(
            {name: weighted_mean(name) for name in _METRICS}, row_count
        )

    report = F.struct(
        classes[0].alias("0"),
        classes[1].alias("1"),
        F.try_divide(tn + tp, row_count).alias("accuracy"),
        mean_entry([entry.isNotNull().cast("int") for entry in classes]).alias(
            "macro avg"
        ),
        mean_entry([tn + fp, fn + tp]).alias("weighted avg"),
    )
    return confusion.withColumns(
        {"class_0": class_entry(tn, fn, fp), "class_1": class_entry(tp, fp, fn)}
    ).select(*confusion.columns, report.alias("classification_report"))


def report_rows(confusion: DataFrame, by: Sequence[str]) -> DataFrame:
    """Flatten the classification report to one row per class and one per averaging method."""
    report = F.col("classification_report")
    entries = [
        F.struct(F.lit(name).alias("entry"), report[name].alias("measures"))
        for name in REPORT_ENTRIES
    ]
    metrics = F.col("measures")
    return (
        with_classification_report(confusion)
        .select(*by, F.inline(F.array(*entries)), report["accuracy"].alias("accuracy"))
        .where(metrics.isNotNull())
        .select(
            *by,
            "entry",
            "measures.precision",
            "measures.recall",
            metrics["f1-score"].alias("f1"),
            metrics["support"].cast("bigint").alias("support"),
            "accuracy",
        )
    )


def metrics_documents(evaluation: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Convert the output of ``evaluate`` to the schema of the metrics JSON document."""
    return with_classification_report(evaluation).select(
        *by, "classification_report", "roc_auc", "pr_auc"
    )


def evaluate_segments(
    scored: DataFrame,
    by: Sequence[str],
    dimensions: Sequence[str] = CATEGORICAL_FEATURES,
) -> DataFrame:
    """Compute the main metrics for each level of each dimension, treating null as a level."""
    segment_keys = [*by, "dimension", "level_value"]
    segmented = scored.unpivot(
        [*by, "score", LABEL], list(dimensions), "dimension", "level_value"
    )
    tn, fp, fn, tp = map(F.col, CONFUSION)
    row_count = tn + fp + fn + tp
    metrics = _class_metrics(tp, fp, fn)
    return evaluate(segmented, segment_keys).select(
        *segment_keys,
        row_count.alias("scored_rows"),
        "positives",
        ((tn + tp) / row_count).alias("accuracy"),
        metrics["precision"].alias("precision"),
        metrics["recall"].alias("recall"),
        "roc_auc",
    )


def _cumulative_count(column: str) -> Column:
    return F.col(f"{column}_before") + F.col(column)


def _confusion_aggregates(positives: Column, negatives: Column) -> list[Column]:
    predicted_positive = F.col("score") > DECISION_THRESHOLD
    return [
        sum_if(~predicted_positive, negatives).alias("tn"),
        sum_if(predicted_positive, negatives).alias("fp"),
        sum_if(~predicted_positive, positives).alias("fn"),
        sum_if(predicted_positive, positives).alias("tp"),
    ]


def _class_metrics(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1-score": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def _report_entry(metrics: dict[str, Column], support: Column) -> Column:
    return F.struct(
        *(metrics[name].alias(name) for name in _METRICS), support.alias("support")
    )
