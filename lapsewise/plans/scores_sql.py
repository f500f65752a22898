"""DuckDB SQL for the queries that evaluate past scoring runs."""

from lapsewise.plans.inputs_sql import (
    HISTORY_LABELS,
    HISTORY_PROFILE,
    LATEST_SALE,
    VALID_HISTORY,
    band_sql,
)

_VALID_SCORES = """
SELECT * FROM outside_scores
WHERE customer_id IS NOT NULL AND score BETWEEN 0 AND 1 AND NOT isnan(score)"""

_SCORED = f"SELECT * FROM ({_VALID_SCORES}) JOIN ({HISTORY_LABELS}) USING (customer_id)"

# Compute ROC AUC from the Mann-Whitney U statistic, using mid-ranks for ties.
_AUC = """
(avg(mid_rank) FILTER (churned = 1) - (sum(churned) + 1) / 2) / nullif(sum(1 - churned), 0)"""


def _mid_rank_sql(partition_by: str) -> str:
    return f"""
    rank() OVER (PARTITION BY {partition_by} ORDER BY score)
        + (count(*) OVER (PARTITION BY {partition_by}, score) - 1) / 2 AS mid_rank"""


CLASSIFICATION_REPORT = f"""
WITH counts AS (
    SELECT run_id, class, count(*) FILTER (churned = class AND predicted = class) AS hits,
           count(*) FILTER (predicted = class) AS flagged,
           count(*) FILTER (churned = class) AS members, avg((churned = predicted)::INT) AS accuracy
    FROM (SELECT *, (score > 0.5)::INT AS predicted, unnest([0, 1]) AS class FROM ({_SCORED}))
    GROUP BY run_id, class),
classes AS (
    SELECT run_id, class::VARCHAR AS entry, coalesce(hits / nullif(flagged, 0), 0) AS precision,
           coalesce(hits / nullif(members, 0), 0) AS recall, 2 * hits / (flagged + members) AS f1,
           members AS support, accuracy
    FROM counts WHERE flagged + members > 0)
SELECT * FROM classes
UNION ALL
SELECT run_id, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT,
       max(accuracy)
FROM classes GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted avg', sum(precision * support) / sum(support),
       sum(recall * support) / sum(support), sum(f1 * support) / sum(support),
       sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY run_id"""

ROC_AUC = f"""
SELECT run_id, sum(churned)::BIGINT AS positives, sum(1 - churned)::BIGINT AS negatives,
       {_AUC} AS roc_auc
FROM (SELECT *, {_mid_rank_sql("run_id")} FROM ({_SCORED})) GROUP BY run_id"""

SCORE_THRESHOLD_CURVE = f"""
WITH counts AS (
    SELECT DISTINCT run_id, score AS threshold,
           sum(churned) OVER flagged::BIGINT AS tp, sum(1 - churned) OVER flagged::BIGINT AS fp,
           sum(churned) OVER run::BIGINT - tp AS fn, sum(1 - churned) OVER run::BIGINT - fp AS tn
    FROM ({_SCORED})
    WINDOW run AS (PARTITION BY run_id), flagged AS (PARTITION BY run_id ORDER BY score DESC))
SELECT *, tp / (tp + fp) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(fp / nullif(fp + tn, 0), 0) AS false_positive_rate,
       2 * tp / (2 * tp + fp + fn) AS f1
FROM counts"""

AVERAGE_PRECISION = f"""
SELECT run_id, max(tp) AS positives, count(*) AS thresholds,
       if(max(tp) > 0, sum(precision * rise), NULL) AS pr_auc
FROM (SELECT *, recall - lag(recall, 1, 0) OVER (PARTITION BY run_id ORDER BY threshold DESC)
                    AS rise
      FROM ({SCORE_THRESHOLD_CURVE}))
GROUP BY run_id"""

METRICS_JSON_EXPORT = f"""
WITH report AS (SELECT * RENAME (f1 AS "f1-score") FROM ({CLASSIFICATION_REPORT}))
SELECT run_id, concat_ws('/', 'classification_report', entry, measure) AS path, value
FROM (UNPIVOT report ON "precision", recall, "f1-score", support INTO NAME measure VALUE value)
UNION ALL SELECT DISTINCT run_id, 'classification_report/accuracy', accuracy FROM report
UNION ALL SELECT run_id, 'roc_auc', roc_auc FROM ({ROC_AUC}) WHERE roc_auc IS NOT NULL
UNION ALL SELECT run_id, 'pr_auc', pr_auc FROM ({AVERAGE_PRECISION}) WHERE pr_auc IS NOT NULL"""

METRICS_BY_SEGMENT = f"""
WITH segmented AS (
    SELECT run_id, score, churned, (score > 0.5)::INT AS predicted,
           unnest(['sex', 'top_region']) AS dimension, unnest([sex, top_region]) AS level_value
    FROM ({_VALID_SCORES}) JOIN ({HISTORY_PROFILE}) USING (customer_id))
SELECT run_id, dimension, level_value, count(*) AS scored_rows, sum(churned)::BIGINT AS positives,
       avg((predicted = churned)::INT) AS accuracy,
       coalesce(avg(churned) FILTER (predicted = 1), 0) AS precision,
       coalesce(avg(predicted) FILTER (churned = 1), 0) AS recall, {_AUC} AS roc_auc
FROM (SELECT *, {_mid_rank_sql("run_id, dimension, level_value")} FROM segmented)
GROUP BY run_id, dimension, level_value"""

FORWARD_BACKTEST = f"""
WITH sales AS ({VALID_HISTORY}),
judged AS (
    SELECT run_id, score,
           (NOT EXISTS (SELECT * FROM sales
                        WHERE sales.customer_id = scores.customer_id AND sale_ts > scored_at
                          AND sale_ts <= scored_at + INTERVAL 90 DAY))::INT AS churned
    FROM ({_VALID_SCORES}) scores
    WHERE scored_at + INTERVAL 90 DAY <= {LATEST_SALE}
      AND EXISTS (SELECT * FROM sales
                  WHERE sales.customer_id = scores.customer_id AND sale_ts <= scored_at))
SELECT run_id, sum(churned)::BIGINT AS positives, sum(1 - churned)::BIGINT AS negatives,
       {_AUC} AS roc_auc, avg(hit_rate) FILTER (churned = 1) AS pr_auc
FROM (SELECT *, {_mid_rank_sql("run_id")},
             avg(churned) OVER (PARTITION BY run_id ORDER BY score DESC) AS hit_rate
      FROM judged)
GROUP BY run_id"""

BAND_AND_ENRICH_SCORES = f"""
SELECT run_id, customer_id, if(isnan(score), NULL, score) AS churn_probability,
       {band_sql("churn_probability")} AS risk, recency_days, churned, monthly_frequency, avg_ticket
FROM outside_scores LEFT JOIN ({HISTORY_PROFILE}) USING (customer_id)"""

RISK_CUT_SCENARIOS = f"""
WITH settings AS (
    SELECT *, unnest(['0.2,0.4,0.6', '0.3,0.6,0.9', '0.5,0.5,0.8', '0.6,0.3,0.9']) AS cuts
    FROM ({_SCORED})),
banded AS (
    SELECT *, {band_sql("score", ["cut[1]", "cut[2]", "cut[3]"])} AS band,
           unnest(['Bajo', 'Medio', 'Alto', 'Critico']) AS risk
    FROM (SELECT *, string_split(cuts, ',')::DOUBLE[] AS cut FROM settings))
SELECT cuts, run_id, risk, count(*) FILTER (band = risk) AS scored_rows,
       count(*) FILTER (band = risk AND churned = 1) AS churned_rows,
       avg(churned) FILTER (band = risk) AS churn_rate
FROM banded GROUP BY cuts, run_id, risk"""

LIFT_BY_DECILE = f"""
WITH placed AS (
    SELECT *, avg(churned) OVER run AS run_rate, sum(churned) OVER run AS run_churners,
           (10 * (row_number() OVER (run ORDER BY score DESC, customer_id) - 1)
               // count(*) OVER run + 1)::INT AS decile
    FROM ({_SCORED}) WINDOW run AS (PARTITION BY run_id))
SELECT run_id, decile, count(*) AS scored_rows, sum(churned)::BIGINT AS churned_rows,
       min(score) AS min_score, max(score) AS max_score,
       avg(churned) / nullif(max(run_rate), 0) AS lift,
       sum(sum(churned)) OVER (PARTITION BY run_id ORDER BY decile) / nullif(max(run_churners), 0)
           AS cumulative_capture
FROM placed GROUP BY run_id, decile"""

SCORE_CALIBRATION = f"""
SELECT run_id, len(list_filter(range(1, 10), lambda tenth: tenth / 10 <= score))::INT AS bin,
       count(*) AS scored_rows, avg(score) AS mean_score, avg(churned) AS churn_rate,
       avg((score - churned) ** 2) AS brier,
       avg(-ln(greatest(if(churned = 1, score, 1 - score), 1e-15))) AS log_loss
FROM ({_SCORED}) GROUP BY ALL"""

RISK_BAND_MIGRATION = f"""
WITH bands AS (
    SELECT run_id, customer_id, {band_sql("last(score ORDER BY scored_at, score)")} AS risk
    FROM ({_VALID_SCORES}) GROUP BY run_id, customer_id),
pairs AS (
    SELECT run_id AS from_run_id, lead(run_id) OVER (ORDER BY run_id) AS to_run_id
    FROM bands GROUP BY run_id QUALIFY to_run_id IS NOT NULL)
SELECT from_run_id, to_run_id, coalesce(earlier.risk, 'unscored') AS from_risk,
       coalesce(later.risk, 'unscored') AS to_risk, count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY from_run_id, from_risk) AS share
FROM (SELECT * FROM pairs JOIN bands ON run_id = from_run_id) earlier
FULL JOIN (SELECT * FROM pairs JOIN bands ON run_id = to_run_id) later
    USING (from_run_id, to_run_id, customer_id)
GROUP BY from_run_id, to_run_id, from_risk, to_risk"""
