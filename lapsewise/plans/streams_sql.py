"""DuckDB SQL for the final state of the streaming jobs after all sales are processed."""

from lapsewise.plans.inputs_sql import (
    ALL_VALID_SALES,
    LATEST_SALE,
    VALID_HISTORY,
    last_seen_profile_sql,
)
from lapsewise.plans.saved_models_sql import boosted_scores_sql

STREAM_PROFILES = last_seen_profile_sql(ALL_VALID_SALES)

STREAM_RISK_SCORES = f"""
SELECT customer_id, later.churn_probability, later.risk, earlier.risk AS initial_risk,
       later.recency_days, later.churned
FROM ({boosted_scores_sql(STREAM_PROFILES)}) later
LEFT JOIN ({boosted_scores_sql(last_seen_profile_sql(VALID_HISTORY))}) earlier
    USING (customer_id)"""

STREAM_LAPSE_ALERTS = f"""
SELECT customer_id, sale_ts AS last_sale_ts, sale_ts + INTERVAL 91 DAY AS alert_ts,
       lead(sale_ts) OVER (PARTITION BY customer_id ORDER BY sale_ts) AS returned_ts
FROM ({VALID_HISTORY}) QUALIFY alert_ts <= coalesce(returned_ts, {LATEST_SALE})"""
