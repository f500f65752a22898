"""DuckDB SQL for the inputs shared by the named queries."""

from collections.abc import Sequence

from lapsewise.defaults import RISK_CUTS


def valid_sales_sql(table: str) -> str:
    """Return SQL that selects sales with a timestamp and customer ID, replacing NaN with null."""
    return f"""
    SELECT * REPLACE (if(isnan(age), NULL, age) AS age, if(isnan(units), NULL, units) AS units,
                      if(isnan(tickets), NULL, tickets) AS tickets)
    FROM {table} WHERE sale_ts IS NOT NULL AND customer_id IS NOT NULL"""


def days_sql(start: str, end: str) -> str:
    """Return a SQL expression for the number of whole 24-hour days between two timestamps."""
    return f"((epoch_us({end}) - epoch_us({start})) // 86400000000)"


def band_sql(probability: str, thresholds: Sequence[float | str] = RISK_CUTS) -> str:
    """Return a SQL expression that maps a probability to its risk band."""
    return f"""
    CASE WHEN {probability} < {thresholds[0]} THEN 'Bajo' WHEN {probability} < {thresholds[1]} THEN 'Medio'
         WHEN {probability} < {thresholds[2]} THEN 'Alto' WHEN {probability} IS NOT NULL THEN 'Critico'
    END"""


def latest_sql(column: str) -> str:
    """Return a SQL aggregate for the latest non-null value of a sales column."""
    return (
        f"last({column} ORDER BY sale_ts, seq, {column}) FILTER ({column} IS NOT NULL)"
    )


def profile_sql(sales_query: str, now: str = "SELECT max(sale_ts) FROM counted") -> str:
    """Return SQL that builds the full profile from valid sales, with ``last_region`` appended."""

    def mode_sql(expr: str, alias: str) -> str:
        return f"""
        SELECT customer_id, first(value ORDER BY n DESC, value) AS {alias}
        FROM (SELECT customer_id, {expr} AS value, count(*) AS n FROM counted GROUP BY ALL)
        WHERE value IS NOT NULL GROUP BY ALL"""

    return f"""
    WITH counted AS ({sales_query}),
    totals AS (
        SELECT customer_id, min(sale_ts) AS first_purchase_ts, max(sale_ts) AS last_purchase_ts,
               count(DISTINCT sale_ts) AS purchase_days, coalesce(sum(units), 0) AS total_units,
               sum(gross_amount)::DOUBLE / count(gross_amount) AS gross_mean,
               coalesce(sum(gross_amount), 0)::DOUBLE AS gross_total,
               sum(net_amount)::DOUBLE / count(net_amount) AS net_mean,
               coalesce(sum(net_amount), 0)::DOUBLE AS net_total,
               coalesce(sum(tickets), 0) AS total_tickets,
               count(DISTINCT store_id) AS distinct_stores,
               {latest_sql("age")} AS age, {latest_sql("sex")} AS sex,
               {latest_sql("region")} AS last_region,
               {days_sql("max(sale_ts)", "now")} AS recency_days,
               {days_sql("min(sale_ts)", "now")} AS tenure_days,
               coalesce(sum(net_amount) FILTER (sale_ts > now - INTERVAL 90 DAY), 0) AS recent,
               coalesce(sum(net_amount) FILTER (sale_ts <= now - INTERVAL 90 DAY), 0) AS earlier
        FROM (SELECT *, ({now}) AS now FROM counted) GROUP BY customer_id, now)
    SELECT customer_id, first_purchase_ts, last_purchase_ts, purchase_days, total_units,
           gross_mean, gross_total, net_mean, net_total, total_tickets, distinct_stores,
           top_region, age, sex, recency_days, tenure_days,
           total_tickets / (tenure_days / 30 + 1) AS monthly_frequency,
           if(total_tickets > 0, net_total / total_tickets, 0) AS avg_ticket,
           top_month, top_weekday,
           (recent - earlier)::DOUBLE / (earlier::DOUBLE + 1e-6) AS spend_change,
           (recency_days > 90)::INT AS churned, last_region
    FROM totals
    LEFT JOIN ({mode_sql("region", "top_region")}) USING (customer_id)
    LEFT JOIN ({mode_sql("month(sale_ts)::INT", "top_month")}) USING (customer_id)
    LEFT JOIN ({mode_sql("isodow(sale_ts)::INT - 1", "top_weekday")}) USING (customer_id)"""


def full_profile_sql(sales_query: str) -> str:
    """Return SQL that builds the full profile from valid sales."""
    return f"SELECT * EXCLUDE (last_region) FROM ({profile_sql(sales_query)})"


def last_seen_profile_sql(sales_query: str) -> str:
    """Return SQL that builds the last-seen profile from valid sales."""
    return f"""
    SELECT * EXCLUDE (purchase_days, last_region) REPLACE (
        last_region AS top_region, month(last_purchase_ts)::INT AS top_month,
        isodow(last_purchase_ts)::INT - 1 AS top_weekday,
        coalesce(gross_mean, 0) AS gross_mean, coalesce(net_mean, 0) AS net_mean)
    FROM ({profile_sql(sales_query)})"""


VALID_HISTORY = valid_sales_sql("card_sales")
VALID_DELIVERIES = valid_sales_sql("new_card_sales")
ALL_VALID_SALES = f"({VALID_HISTORY}) UNION ALL BY NAME ({VALID_DELIVERIES})"
LATEST_SALE = f"(SELECT max(sale_ts) FROM ({VALID_HISTORY}))"

HISTORY_PROFILE = full_profile_sql(VALID_HISTORY)

HISTORY_LABELS = f"""
SELECT customer_id, ({days_sql("max(sale_ts)", LATEST_SALE)} > 90)::INT AS churned
FROM ({VALID_HISTORY}) GROUP BY customer_id"""
