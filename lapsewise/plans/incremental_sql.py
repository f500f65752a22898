"""DuckDB SQL for the incremental queries, each expressed as a full recomputation."""

from lapsewise.plans.datasets_sql import numeric_values_sql
from lapsewise.plans.inputs_sql import (
    ALL_VALID_SALES,
    HISTORY_PROFILE,
    VALID_DELIVERIES,
    band_sql,
    full_profile_sql,
    latest_sql,
)

_SUMMARY = f"""
min(sale_ts) AS first_purchase_ts, max(sale_ts) AS last_purchase_ts,
coalesce(sum(units), 0) AS total_units, coalesce(sum(gross_amount), 0)::DOUBLE AS gross_total,
coalesce(sum(net_amount), 0)::DOUBLE AS net_total, coalesce(sum(tickets), 0) AS total_tickets,
count(gross_amount) AS gross_count, count(net_amount) AS net_count,
count(DISTINCT store_id) AS distinct_stores, {latest_sql("region")} AS last_region,
{latest_sql("age")} AS last_age, {latest_sql("sex")} AS last_sex"""

BATCH_PARTIAL_STATE = f"""
SELECT batch_no, customer_id, {_SUMMARY},
       coalesce(sum(net_amount) FILTER (sale_ts <= cutoff), 0)::DOUBLE AS prior_spend,
       coalesce(sum(net_amount) FILTER (sale_ts > cutoff), 0)::DOUBLE AS recent_spend
FROM (SELECT *, max(sale_ts) OVER () - INTERVAL 90 DAY AS cutoff FROM ({VALID_DELIVERIES}))
GROUP BY batch_no, customer_id"""

CUSTOMER_STATE_UPSERT = f"""
SELECT customer_id, {_SUMMARY}, count(DISTINCT batch_no) AS batches
FROM ({ALL_VALID_SALES}) GROUP BY customer_id"""

PROFILE_REFRESH = full_profile_sql(ALL_VALID_SALES)

STORE_SET_UNION = f"""
SELECT customer_id, count(DISTINCT store_id) FILTER (batch_no IS NULL) AS history_stores,
       count(DISTINCT store_id) - history_stores AS added_stores,
       count(DISTINCT store_id) AS distinct_stores,
       coalesce(string_agg(DISTINCT store_id, ',' ORDER BY store_id), '') AS store_ids
FROM ({ALL_VALID_SALES}) GROUP BY customer_id"""

CHURN_STATUS_CHANGES = f"""
SELECT customer_id,
       CASE earlier.churned WHEN 0 THEN 'lapsed' WHEN 1 THEN 'reactivated' ELSE 'new' END AS change,
       earlier.churned AS churned_before, later.churned AS churned_after,
       earlier.last_purchase_ts AS last_purchase_before,
       later.last_purchase_ts AS last_purchase_after
FROM ({PROFILE_REFRESH}) later LEFT JOIN ({HISTORY_PROFILE}) earlier USING (customer_id)
WHERE earlier.churned IS DISTINCT FROM later.churned"""

CHURN_AFTER_EACH_BATCH = f"""
WITH known AS (
    SELECT batch.batch_no, customer_id, max(sale_ts) AS last_ts,
           max(sale_ts) FILTER (sale.batch_no IS DISTINCT FROM batch.batch_no) AS earlier_ts,
           max(last_ts) OVER (PARTITION BY batch.batch_no) AS now
    FROM (SELECT DISTINCT batch_no FROM new_card_sales) batch
    JOIN ({ALL_VALID_SALES}) sale ON coalesce(sale.batch_no <= batch.batch_no, true)
    GROUP BY batch.batch_no, customer_id),
standing AS (
    SELECT batch_no, max(now) AS reference_ts, max(earlier_ts) AS previous_ts, count(*) AS everyone,
           count(*) - count(earlier_ts) AS newcomers,
           count(*) FILTER (last_ts <= now - INTERVAL 91 DAY) AS churners
    FROM known GROUP BY batch_no)
SELECT batch_no, count(sale_ts) FILTER (customer_id IS NOT NULL) AS valid_rows,
       count(*) - valid_rows AS dropped_rows,
       count(customer_id) FILTER (sale_ts < previous_ts) AS late_rows, reference_ts,
       coalesce(everyone, 0) AS customers, coalesce(newcomers, 0) AS new_customers,
       coalesce(churners, 0) AS churned_customers, churners / everyone AS churn_rate
FROM new_card_sales LEFT JOIN standing USING (batch_no)
GROUP BY batch_no, reference_ts, everyone, newcomers, churners"""

FEATURE_DRIFT = f"""
WITH ranked AS (
    SELECT *, sum(early) OVER (PARTITION BY feature ORDER BY value)
                  - sum(early) OVER (PARTITION BY feature, value) AS below,
           nullif(sum(early) OVER (PARTITION BY feature), 0) AS earlier_size,
           nullif(sum(1 - early) OVER (PARTITION BY feature), 0) AS later_size
    FROM (SELECT *, 1 AS early FROM ({numeric_values_sql(HISTORY_PROFILE)})
          UNION ALL SELECT *, 0 FROM ({numeric_values_sql(PROFILE_REFRESH)}))),
bins AS (
    SELECT feature, sum(early * value / earlier_size) AS earlier_part,
           sum((1 - early) * value / later_size) AS later_part,
           sum(early / earlier_size) AS earlier_share, sum((1 - early) / later_size) AS later_share,
           if(earlier_share = 0, 1e-4, earlier_share) AS was,
           if(later_share = 0, 1e-4, later_share) AS now
    FROM ranked GROUP BY feature, least(10 * below // earlier_size, 9))
SELECT feature, sum(earlier_part) AS earlier_mean, sum(later_part) AS later_mean,
       sum((now - was) * ln(now / was)) AS stability_index
FROM bins GROUP BY feature"""

LATEST_PREDICTIONS_UPSERT = f"""
SELECT customer_id, run_id, scored_at, score, {band_sql("score")} AS risk,
       count(DISTINCT run_id) OVER (PARTITION BY customer_id) AS runs
FROM outside_scores WHERE customer_id IS NOT NULL AND score BETWEEN 0 AND 1 AND NOT isnan(score)
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY run_id DESC, scored_at DESC, score DESC) = 1"""
