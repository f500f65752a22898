"""DuckDB SQL equivalents of the customer-level queries."""

from lapsewise.plans.inputs_sql import (
    HISTORY_PROFILE,
    LATEST_SALE,
    VALID_HISTORY,
    days_sql,
    profile_sql,
)

CUSTOMER_PROFILE = HISTORY_PROFILE

CHURN_LABELS = f"""
SELECT customer_id, first_purchase_ts, last_purchase_ts, recency_days, tenure_days,
       (recency_days > 90)::INT AS churned_90, (recency_days > 120)::INT AS churned_120,
       (recency_days > 180)::INT AS churned_180
FROM ({HISTORY_PROFILE})"""

SPEND_BY_PERIOD = f"""
WITH periods AS (
    SELECT customer_id, count(*) FILTER (NOT recent) AS prior_rows,
           count(*) FILTER (recent) AS recent_rows,
           coalesce(sum(net_amount) FILTER (NOT recent), 0) AS earlier,
           coalesce(sum(net_amount) FILTER (recent), 0) AS later
    FROM (SELECT *, sale_ts > {LATEST_SALE} - INTERVAL 90 DAY AS recent FROM ({VALID_HISTORY}))
    GROUP BY customer_id)
SELECT customer_id, prior_rows, recent_rows, earlier::DOUBLE AS prior_spend,
       later::DOUBLE AS recent_spend,
       (later - earlier)::DOUBLE / (earlier::DOUBLE + 1e-6) AS spend_change
FROM periods"""

PURCHASE_SEQUENCE = f"""
SELECT seq, customer_id, sale_ts, row_number() OVER own AS purchase_no,
       {days_sql("lag(sale_ts) OVER own", "sale_ts")} AS days_since_previous,
       lead(seq) OVER own IS NULL AS is_last
FROM ({VALID_HISTORY}) WINDOW own AS (PARTITION BY customer_id ORDER BY sale_ts, seq)"""

HABITS_MODE_VERSUS_LAST = f"""
SELECT customer_id, top_region, last_region, top_month, month(last_purchase_ts)::INT AS last_month,
       top_weekday, isodow(last_purchase_ts)::INT - 1 AS last_weekday,
       (top_region IS DISTINCT FROM last_region)::INT + (top_month <> last_month)::INT
           + (top_weekday <> last_weekday)::INT AS differences
FROM ({profile_sql(VALID_HISTORY)})"""

RFM_SEGMENTS = f"""
WITH ranked AS (
    SELECT *, count(*) OVER () AS n, rank() OVER (ORDER BY recency_days DESC) - 1 AS less_recent,
           rank() OVER (ORDER BY total_tickets) - 1 AS less_frequent,
           rank() OVER (ORDER BY net_total) - 1 AS less_spent
    FROM ({HISTORY_PROFILE}))
SELECT customer_id, recency_days, total_tickets, net_total, churned,
       (1 + 5 * less_recent // n)::INT AS recency_grade,
       (1 + 5 * less_frequent // n)::INT AS frequency_grade,
       (1 + 5 * less_spent // n)::INT AS monetary_grade,
       concat(recency_grade, frequency_grade, monetary_grade) AS segment
FROM ranked"""
