"""DuckDB SQL for the reports on churn across the customer base and over time."""

from lapsewise.plans.inputs_sql import (
    HISTORY_LABELS,
    HISTORY_PROFILE,
    LATEST_SALE,
    VALID_HISTORY,
    days_sql,
    latest_sql,
)

_THRESHOLDS = "(VALUES (90), (120), (180)) thresholds (churn_days)"

CHURN_THRESHOLD_SWEEP = f"""
WITH spenders AS (
    SELECT customer_id, {days_sql("max(sale_ts)", LATEST_SALE)} AS silent, sum(net_amount) AS net
    FROM ({VALID_HISTORY}) GROUP BY customer_id)
SELECT churn_days, count(customer_id) AS customers,
       count(*) FILTER (silent > churn_days) AS churned_customers,
       avg((silent > churn_days)::INT) AS churn_rate,
       coalesce(sum(net) FILTER (silent > churn_days), 0)::DOUBLE AS churned_net_total,
       coalesce(sum(net) FILTER (silent <= churn_days), 0)::DOUBLE AS retained_net_total
FROM {_THRESHOLDS}
LEFT JOIN (SELECT *, unnest([90, 120, 180]) AS churn_days FROM spenders) USING (churn_days)
GROUP BY churn_days"""

CHURN_BY_SEGMENT = f"""
SELECT (3 - grouping(top_region) - grouping(sex) - grouping(age_band))::INT AS depth,
       top_region, sex, age_band, count(*) AS customers, sum(churned)::BIGINT AS churned_customers,
       avg(churned) AS churn_rate, avg(recency_days) AS mean_recency_days,
       avg(monthly_frequency) AS mean_monthly_frequency, fsum(net_total) AS net_total
FROM (SELECT *, floor(age / 10) * 10 AS age_band FROM ({HISTORY_PROFILE}))
GROUP BY ROLLUP (top_region, sex, age_band) HAVING count(*) > 0"""

CHURN_BY_STORE = f"""
WITH visited AS (
    SELECT customer_id, store_id, {days_sql("max(sale_ts)", LATEST_SALE)} > 90 AS left_store
    FROM ({VALID_HISTORY}) WHERE store_id IS NOT NULL GROUP BY customer_id, store_id),
last_stores AS (
    SELECT customer_id, {latest_sql("store_id")} AS last_store
    FROM ({VALID_HISTORY}) GROUP BY customer_id)
SELECT store_id, count(*) AS customers, sum(churned)::BIGINT AS churned_customers,
       count(*) FILTER (churned = 0 AND left_store) AS moved_customers,
       count(*) FILTER (churned = 0 AND NOT left_store) AS active_customers,
       count(*) FILTER (churned = 1 AND store_id = last_store) AS last_seen_here,
       avg(churned) AS churn_rate
FROM visited JOIN last_stores USING (customer_id) JOIN ({HISTORY_LABELS}) USING (customer_id)
GROUP BY store_id"""

COHORT_RETENTION = f"""
WITH members AS (
    SELECT customer_id, churned, last_purchase_ts,
           date_trunc('month', first_purchase_ts)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM ({HISTORY_PROFILE}))
SELECT cohort_month, date_diff('month', cohort_month, sale_ts::DATE)::INT AS month_no, cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) FILTER (churned = 1 AND sale_ts = last_purchase_ts)
           AS lost_customers,
       active_customers / cohort_size AS retention,
       coalesce(sum(net_amount), 0)::DOUBLE AS net_total
FROM ({VALID_HISTORY}) JOIN members USING (customer_id)
GROUP BY cohort_month, month_no, cohort_size"""

MONTHLY_CHURN_BACKFILL = f"""
WITH months AS (
    SELECT date_trunc('month', sale_ts)::DATE AS sale_month, max(sale_ts) AS reference_ts
    FROM ({VALID_HISTORY}) GROUP BY ALL),
labelled AS (
    SELECT sale_month, reference_ts, customer_id,
           max(sale_ts) <= reference_ts - INTERVAL 91 DAY AS churned,
           lag(churned) OVER (PARTITION BY customer_id ORDER BY sale_month) AS was_churned
    FROM months JOIN ({VALID_HISTORY}) ON sale_ts <= reference_ts
    GROUP BY sale_month, reference_ts, customer_id)
SELECT sale_month, reference_ts, count(*) AS customers,
       count(*) FILTER (churned) AS churned_customers,
       count(*) FILTER (was_churned IS NULL) AS new_customers,
       count(*) FILTER (churned AND was_churned IS NOT TRUE) AS lapsed_customers,
       count(*) FILTER (was_churned AND NOT churned) AS reactivated_customers,
       avg(churned::INT) AS churn_rate
FROM labelled GROUP BY sale_month, reference_ts"""

_GAPS = f"""
SELECT customer_id, lead(sale_ts) OVER (PARTITION BY customer_id ORDER BY sale_ts) AS next_ts,
       {days_sql("sale_ts", f"coalesce(next_ts, {LATEST_SALE})")} AS silent
FROM (SELECT DISTINCT customer_id, sale_ts FROM ({VALID_HISTORY}))"""

LAPSE_RETURN_RATES = f"""
SELECT churn_days, count(customer_id) AS lapses, count(DISTINCT customer_id) AS lapsed_customers,
       count(next_ts) AS returned, returned / nullif(lapses, 0) AS return_rate,
       quantile_disc(silent, 0.5) FILTER (next_ts IS NOT NULL) AS median_return_days
FROM {_THRESHOLDS} LEFT JOIN ({_GAPS}) ON silent > churn_days GROUP BY churn_days"""

RETURN_CURVE = f"""
WITH lengths AS (
    SELECT silent AS silent_days, sum(count(*)) OVER (ORDER BY silent DESC)::BIGINT AS at_risk,
           count(next_ts) AS returned
    FROM ({_GAPS}) GROUP BY silent)
SELECT *, product(1 - returned / at_risk) OVER (ORDER BY silent_days) AS still_away FROM lengths"""
