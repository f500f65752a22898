"""DuckDB SQL for the queries that apply the saved tree ensembles."""

from lapsewise.plans.datasets_sql import feature_values_sql
from lapsewise.plans.inputs_sql import HISTORY_PROFILE, band_sql


def reached_leaves_sql(profile_query: str, model_name: str) -> str:
    """Return SQL that traverses each tree of a saved model to find each customer's leaf node."""
    return f"""
    WITH RECURSIVE inputs AS MATERIALIZED ({feature_values_sql(profile_query)}),
    nodes AS MATERIALIZED (SELECT * FROM tree_nodes WHERE model = '{model_name}'),
    walk AS (
        SELECT customer_id, unnest((SELECT list(DISTINCT tree_no) FROM nodes)) AS tree_no,
               0 AS node_no
        FROM (SELECT DISTINCT customer_id FROM inputs)
        UNION ALL
        SELECT customer_id, tree_no, if(value <= threshold, left_no, right_no)
        FROM walk JOIN nodes USING (tree_no, node_no) LEFT JOIN inputs USING (customer_id, feature)
        WHERE left_no <> -1)
    SELECT customer_id, tree_no, leaf_value
    FROM walk JOIN nodes USING (tree_no, node_no) WHERE left_no = -1"""


def boosted_scores_sql(profile_query: str) -> str:
    """Return SQL that adds the boosted model's churn probability and risk band to each profile."""
    return f"""
    SELECT *, {band_sql("churn_probability")} AS risk
    FROM ({profile_query}) JOIN (
        SELECT customer_id, 1 / (1 + exp(-sum(leaf_value))) AS churn_probability
        FROM ({reached_leaves_sql(profile_query, "boosted")}) GROUP BY customer_id
    ) USING (customer_id)"""


_SCORED = boosted_scores_sql(HISTORY_PROFILE)
_IMPORTANCE_RANK = (
    "row_number() OVER (ORDER BY importance DESC, feature)::INT AS importance_rank"
)

EXPORT_RESULTS = f"""
SELECT customer_id, churn_probability, risk, recency_days, churned, monthly_frequency, avg_ticket
FROM ({_SCORED})"""

SCORE_SAVED_MODELS = f"""
SELECT *, (churn_probability > 0.5)::INT AS predicted
FROM (SELECT customer_id, 'boosted' AS model, churn_probability FROM ({_SCORED})
      UNION ALL
      SELECT customer_id, 'forest', avg(leaf_value)
      FROM ({reached_leaves_sql(HISTORY_PROFILE, "forest")}) GROUP BY customer_id)"""

GAIN_IMPORTANCE = f"""
SELECT *, {_IMPORTANCE_RANK}
FROM (SELECT feature, count(gain) AS splits, coalesce(avg(gain), 0) AS importance
      FROM model_features
      LEFT JOIN (SELECT * FROM tree_nodes WHERE model = 'boosted' AND left_no <> -1) USING (feature)
      GROUP BY feature)"""

IMPURITY_IMPORTANCE = f"""
WITH splits AS (
    SELECT tree_no, feature,
           gain / sum(gain) OVER (PARTITION BY tree_no) / count(DISTINCT tree_no) OVER () AS share
    FROM tree_nodes WHERE model = 'forest' AND left_no <> -1)
SELECT *, {_IMPORTANCE_RANK}
FROM (SELECT feature, count(DISTINCT tree_no) AS trees, coalesce(sum(share), 0) AS importance
      FROM model_features LEFT JOIN splits USING (feature) GROUP BY feature)"""

RETENTION_CALL_LIST = f"""
SELECT top_region,
       row_number() OVER (PARTITION BY top_region ORDER BY expected_loss DESC, customer_id)::INT
           AS call_no,
       customer_id, churn_probability, risk, expected_loss
FROM (SELECT *, churn_probability * monthly_frequency * avg_ticket AS expected_loss
      FROM ({_SCORED}))
WHERE churned = 0 AND expected_loss > 0 QUALIFY call_no <= 25"""

SPEND_AT_RISK = f"""
SELECT top_region, risk, count(*) AS customers, sum(churned)::BIGINT AS churned_customers,
       avg(churn_probability) AS mean_probability,
       sum((1 - churned) * monthly_frequency * avg_ticket) AS monthly_spend,
       sum((1 - churned) * monthly_frequency * avg_ticket * churn_probability) AS expected_loss
FROM ({_SCORED}) GROUP BY top_region, risk"""

BOOSTING_LOSS_CURVE = f"""
WITH staged AS (
    SELECT *, 1 / (1 + exp(-sum(leaf_value) OVER (PARTITION BY customer_id ORDER BY tree_no))) AS p
    FROM ({reached_leaves_sql(HISTORY_PROFILE, "boosted")}))
SELECT tree_no, avg(-ln(if(churned = 1, p, 1 - p))) AS log_loss, avg(p) AS mean_probability
FROM staged JOIN ({HISTORY_PROFILE}) USING (customer_id) GROUP BY tree_no"""
