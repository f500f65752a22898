"""DuckDB SQL for the queries that prepare, encode and validate training data."""

from lapsewise.plans.inputs_sql import (
    HISTORY_LABELS,
    HISTORY_PROFILE,
    LATEST_SALE,
    VALID_HISTORY,
    last_seen_profile_sql,
    profile_sql,
)
from lapsewise.schema import NUMERIC_FEATURES

_FILLED_NUMERICS = ", ".join(
    f"coalesce({name}, 0) AS {name}" for name in NUMERIC_FEATURES
)


def feature_values_sql(profile_query: str) -> str:
    """Return SQL that encodes profiles as one row per customer and saved feature."""
    numeric_cases = " ".join(
        f"WHEN '{name}' THEN {name}::DOUBLE" for name in NUMERIC_FEATURES
    )
    return f"""
    SELECT customer_id, saved.feature,
           coalesce(CASE saved.source_column {numeric_cases}
                        WHEN 'sex' THEN (sex = saved.level_value)::DOUBLE
                        WHEN 'top_region' THEN (top_region = saved.level_value)::DOUBLE
                    END, 0) AS value
    FROM (SELECT *, unnest((SELECT list(f) FROM model_features f)) AS saved FROM ({profile_query}))"""


def numeric_values_sql(profile_query: str) -> str:
    """Return SQL that unpivots numeric features to ``feature`` and ``value``, keeping the label."""
    return f"""
    UNPIVOT (SELECT churned, {_FILLED_NUMERICS} FROM ({profile_query}))
    ON COLUMNS(* EXCLUDE (churned)) INTO NAME feature VALUE value"""


def _cutoff_rows_sql(days_back: int) -> str:
    cutoff = f"({LATEST_SALE} - INTERVAL {days_back} DAY)"
    sales_as_of_cutoff = f"SELECT * FROM ({VALID_HISTORY}) WHERE sale_ts <= {cutoff}"
    return f"""
    SELECT {cutoff} AS cutoff_ts, customer_id, sex, top_region, {_FILLED_NUMERICS},
           (customer_id NOT IN (
               SELECT customer_id FROM ({VALID_HISTORY})
               WHERE sale_ts > {cutoff} AND sale_ts <= {cutoff} + INTERVAL 90 DAY
           ))::INT AS churned_next
    FROM ({profile_sql(sales_as_of_cutoff, now=cutoff)})"""


PREPARE_IN_BATCHES = last_seen_profile_sql(VALID_HISTORY)

MODEL_DATASET = f"""
SELECT customer_id, {_FILLED_NUMERICS}, churned,
       if(sex > min(sex) OVER (), 'sex_' || sex, NULL) AS sex_indicator,
       if(top_region > min(top_region) OVER (), 'top_region_' || top_region, NULL)
           AS region_indicator
FROM ({HISTORY_PROFILE})"""

PREPARED_CSV_ROUND_TRIP = f"""
SELECT customer_id, first_purchase_ts, last_purchase_ts, top_region, sex, age, net_mean,
       coalesce(age, 0) AS dataset_age, spend_change, (recency_days > 180)::INT AS churned,
       if(sex > min(sex) OVER (), 1, 0) + if(top_region > min(top_region) OVER (), 1, 0)
           AS indicators_set
FROM ({HISTORY_PROFILE})"""

CATEGORY_LEVELS = f"""
WITH levels AS (
    SELECT source_column, level_value,
           row_number() OVER (PARTITION BY source_column ORDER BY level_value)::INT - 1 AS level_no,
           count(*) AS customers, sum(churned)::BIGINT AS churned_customers
    FROM (UNPIVOT ({HISTORY_PROFILE}) ON sex, top_region INTO NAME source_column VALUE level_value)
    GROUP BY source_column, level_value)
SELECT *, if(level_no > 0, source_column || '_' || level_value, NULL) AS indicator FROM levels"""

ENCODE_WITH_SAVED_LEVELS = feature_values_sql(HISTORY_PROFILE)

BALANCED_CLASS_WEIGHTS = f"""
SELECT *, count(*) OVER () / count(DISTINCT churned) OVER () / count(*) OVER (PARTITION BY churned)
              AS weight
FROM ({HISTORY_LABELS})"""

POINT_IN_TIME_DATASET = " UNION ALL ".join(map(_cutoff_rows_sql, (90, 180, 270)))

LABEL_LEAK_AUDIT = f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY feature ORDER BY value)
                  + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS mid_rank
    FROM ({numeric_values_sql(HISTORY_PROFILE)}))
SELECT feature,
       (avg(mid_rank) FILTER (churned = 1) - (sum(churned) + 1) / 2) / nullif(sum(1 - churned), 0)
           AS auc,
       min(value) FILTER (churned = 0) AS retained_min,
       avg(value) FILTER (churned = 0) AS retained_mean,
       max(value) FILTER (churned = 0) AS retained_max,
       min(value) FILTER (churned = 1) AS churned_min,
       avg(value) FILTER (churned = 1) AS churned_mean,
       max(value) FILTER (churned = 1) AS churned_max,
       retained_max < churned_min OR churned_max < retained_min AS separates
FROM ranked GROUP BY feature"""
