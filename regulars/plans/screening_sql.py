"""DuckDB reference queries for feature statistics and exact versions of the approximations."""

from regulars.catalogue import MODEL_INPUTS
from regulars.plans.features_sql import (
    CUSTOMER_ORDERS,
    LABELS,
    features_as_of_sql,
    wide_features_sql,
)
from regulars.plans.retention_sql import PURCHASES


def _unpivot_sql(wide_query: str) -> str:
    """Build a subquery that unpivots ``wide_query`` to one row per customer and feature."""
    values = ", ".join(f"{name}::DOUBLE" for name in MODEL_INPUTS)
    return f"""(
        SELECT customer_id, unnest({list(MODEL_INPUTS)}) AS feature, unnest([{values}]) AS value
        FROM ({wide_query}))"""


_FEATURE_NAMES = f"(SELECT unnest({list(MODEL_INPUTS)}) AS feature)"

FEATURE_VALUES = f"FROM {_unpivot_sql(wide_features_sql())}"

FEATURE_SUMMARY = f"""
    SELECT feature, count(v) AS value_count, count(label) - count(v) AS never_count,
           min(v) AS min_value, max(v) AS max_value, stddev(v) AS stddev_value,
           avg(v) FILTER (label = 1) AS mean_returning, avg(v) FILTER (label = 0) AS mean_lost,
           if(stddev(v) >= 1e-9 AND stddev(label) FILTER (v IS NOT NULL) >= 1e-9,
              corr(v, label), NULL) AS label_correlation
    FROM {_FEATURE_NAMES} LEFT JOIN (
        SELECT feature, is_returning_customer AS label,
               if(starts_with(feature, 'days_') AND value = 999999999, NULL, value) AS v
        FROM ({FEATURE_VALUES}) JOIN {LABELS} USING (customer_id)
    ) USING (feature) GROUP BY feature"""

FEATURE_CORRELATIONS = f"""
    WITH cells AS MATERIALIZED ({FEATURE_VALUES})
    SELECT x.feature AS feature_a, y.feature AS feature_b,
           if(stddev(a.value) >= 1e-9 AND stddev(b.value) >= 1e-9, corr(a.value, b.value), NULL)
               AS correlation
    FROM {_FEATURE_NAMES} AS x JOIN {_FEATURE_NAMES} AS y ON x.feature < y.feature
    LEFT JOIN cells AS a ON a.feature = x.feature
    LEFT JOIN cells AS b ON b.feature = y.feature AND b.customer_id = a.customer_id
    GROUP BY 1, 2"""

EXACT_FEATURE_DRIFT = f"""
    SELECT feature, avg(value) FILTER (early = 1) AS mean_before,
           avg(value) FILTER (early = 0) AS mean_after, max(abs(gap)) AS ks_distance
    FROM (
        SELECT *, sum(early) OVER up_to / sum(early) OVER whole
                  - sum(1 - early) OVER up_to / sum(1 - early) OVER whole AS gap
        FROM (
            SELECT *, 1 AS early FROM {_unpivot_sql(features_as_of_sql("2016-08-31"))}
            UNION ALL SELECT *, 0 FROM {_unpivot_sql(features_as_of_sql("2017-02-28"))})
        WINDOW whole AS (PARTITION BY feature),
               up_to AS (PARTITION BY feature ORDER BY round(value, 6))
    ) GROUP BY feature"""

CUSTOMER_VALUE_LISTS = f"""
    SELECT customer_id, is_failed, count(*) AS order_rows,
           coalesce(list(order_hour) FILTER (order_hour IS NOT NULL), [0]) AS hours,
           coalesce(list(epoch(order_date)) FILTER (order_date IS NOT NULL), [0]) AS timestamps,
           count(DISTINCT restaurant_id) AS distinct_restaurants
    FROM {CUSTOMER_ORDERS} GROUP BY customer_id, is_failed"""

EXACT_ACTIVE_CUSTOMERS = f"""
    SELECT city_id, (year_month + to_months(age))::DATE AS year_month,
           count(*) FILTER (age = 0) AS order_count,
           count(DISTINCT customer_id) FILTER (age < 1) AS customers_1m,
           count(DISTINCT customer_id) FILTER (age < 3) AS customers_3m,
           count(DISTINCT customer_id) AS customers_12m
    FROM (SELECT *, unnest(range(12))::INT AS age FROM {PURCHASES} WHERE city_id IS NOT NULL)
    GROUP BY 1, 2 HAVING order_count > 0"""

HEAVY_CUSTOMERS = """
    SELECT customer_id, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
    FROM food_orders WHERE customer_id IS NOT NULL
    GROUP BY customer_id QUALIFY estimated_rows >= 0.002 * total_rows"""
