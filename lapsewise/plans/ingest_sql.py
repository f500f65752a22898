"""DuckDB SQL for the queries that validate and clean incoming sales."""

from lapsewise.plans.inputs_sql import LATEST_SALE, VALID_HISTORY

CLEAN_SALES = f"""
SELECT *, month(sale_ts)::INT AS sale_month, isodow(sale_ts)::INT - 1 AS sale_weekday,
       (sale_ts > {LATEST_SALE} - INTERVAL 90 DAY)::INT AS is_recent
FROM ({VALID_HISTORY})"""

SALES_VALIDATION_SUMMARY = f"""
WITH sales AS ({VALID_HISTORY})
SELECT (SELECT count(*) FROM card_sales) AS total_rows,
       (SELECT count(*) FROM card_sales WHERE sale_ts IS NULL) AS no_date_rows,
       (SELECT count(sale_ts) FROM card_sales WHERE customer_id IS NULL) AS no_card_rows,
       count(*) AS valid_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (seq) FROM sales))
           AS repeated_rows,
       count(*) FILTER (net_amount < 0) AS return_rows,
       count(*) - count(store_id) AS no_store_rows, count(*) - count(region) AS no_region_rows,
       count(*) - count(age) AS no_age_rows, count(*) - count(sex) AS no_sex_rows,
       count(*) - count(net_amount) AS no_net_rows, count(*) - count(tickets) AS no_tickets_rows,
       count(DISTINCT customer_id) AS customers,
       (SELECT coalesce(max(n), 0) FROM (SELECT count(*) AS n FROM sales GROUP BY customer_id))
           AS largest_customer_rows,
       max(sale_ts) AS reference_ts, max(sale_ts) - INTERVAL 90 DAY AS cutoff_ts
FROM sales"""

RESENT_EXPORTS = """
SELECT file_id, file_name, min(file_id) OVER (PARTITION BY content) AS first_file_id,
       count(*) OVER (PARTITION BY content) AS times_sent
FROM export_files WHERE octet_length(content) > 0 QUALIFY file_id <> first_file_id"""
