"""Retention report queries in plain DuckDB SQL."""

from regulars.plans.evaluation_sql import F1, OUTCOME_COUNTS
from regulars.plans.features_sql import CUSTOMER_ORDERS, LABELS, finite_or_null
from regulars.schema import CATEGORY_COLUMNS

PURCHASES = """(
    SELECT *, date_trunc('month', order_date)::DATE AS year_month FROM food_orders
    WHERE is_failed = 0 AND customer_id IS NOT NULL AND order_date <= DATE '2017-02-28')"""

# One row per customer and month from their first purchase on, including months with no orders.
_CUSTOMER_MONTHS = f"""(
    SELECT customer_id, cohort_month, year_month, count(order_date) AS orders,
           lag(count(order_date)) OVER (PARTITION BY customer_id ORDER BY year_month) AS previous
    FROM (
        SELECT *, unnest(
            generate_series(cohort_month, DATE '2017-02-01', INTERVAL 1 MONTH))::DATE AS year_month
        FROM (SELECT customer_id, min(year_month) AS cohort_month FROM {PURCHASES} GROUP BY ALL)
    ) LEFT JOIN {PURCHASES} USING (customer_id, year_month)
    GROUP BY customer_id, cohort_month, year_month)"""

_RETURN_RATE = """
    count(*) AS customers, sum(is_returning_customer)::BIGINT AS returners,
    avg(is_returning_customer) AS return_rate"""

RETURN_LABELS = f"""
    SELECT cutoff, customer_id, if(wait IS NULL, 0, 1) AS is_returning_customer,
           wait::INT AS days_to_return
    FROM (
        SELECT cutoff, customer_id, min(order_date - cutoff) FILTER (
            is_failed = 0 AND order_date - cutoff BETWEEN 1 AND 90) AS wait
        FROM (
            SELECT customer_id, is_failed, order_date, last_day(unnest(
                generate_series(DATE '2015-01-01', DATE '2016-11-01', INTERVAL 1 MONTH))) AS cutoff
            FROM {CUSTOMER_ORDERS}
        ) GROUP BY cutoff, customer_id HAVING min(order_date) <= cutoff)"""

COHORT_RETENTION = f"""
    SELECT cohort_month, date_diff('month', cohort_month, year_month)::INT AS months_since,
           count(*) AS cohort_size, count(*) FILTER (orders > 0) AS active_customers,
           sum(orders)::BIGINT AS order_count, active_customers / cohort_size AS retention
    FROM {_CUSTOMER_MONTHS} GROUP BY 1, 2"""

MONTHLY_CUSTOMER_FLOWS = f"""
    SELECT year_month, count(*) FILTER (orders > 0) AS active_customers,
           count(*) FILTER (previous IS NULL) AS new_customers,
           count(*) FILTER (orders > 0 AND previous > 0) AS retained,
           count(*) FILTER (orders > 0 AND previous = 0) AS reactivated,
           count(*) FILTER (orders = 0 AND previous > 0) AS lapsed
    FROM {_CUSTOMER_MONTHS} GROUP BY year_month"""

TIME_TO_SECOND_ORDER = f"""
    SELECT *, product(1 - returned / at_risk) OVER (ORDER BY duration_days) AS still_away
    FROM (
        SELECT duration_days, (sum(count(*)) OVER (ORDER BY duration_days DESC))::BIGINT AS at_risk,
               count(days[2]) AS returned, count(*) - count(days[2]) AS censored
        FROM (
            SELECT days, (coalesce(days[2], DATE '2017-02-28') - days[1])::INT AS duration_days
            FROM (
                SELECT list_sort(list(DISTINCT order_date)) AS days
                FROM {PURCHASES} GROUP BY customer_id)
        ) GROUP BY duration_days)"""

ACTIVITY_FORECAST = f"""
    WITH RECURSIVE months AS MATERIALIZED (FROM {_CUSTOMER_MONTHS}),
    moves AS (
        SELECT least(previous, 3) AS a, least(orders, 3) AS b, count(*) AS n
        FROM months WHERE previous IS NOT NULL GROUP BY ALL
    ), chances AS (
        SELECT a, b, coalesce(coalesce(n, 0) / sum(n) OVER (PARTITION BY a), if(a = b, 1, 0)) AS p
        FROM (SELECT range // 4 AS a, range % 4 AS b FROM range(16)) LEFT JOIN moves USING (a, b)
    ), forecast AS (
        SELECT 0 AS months_ahead, range::INT AS state, count(orders)::DOUBLE AS expected_customers
        FROM range(4)
        LEFT JOIN months ON least(orders, 3) = range AND year_month = DATE '2017-02-01'
        GROUP BY range
        UNION ALL
        SELECT months_ahead + 1, b::INT, sum(expected_customers * p)
        FROM forecast JOIN chances ON state = a WHERE months_ahead < 12 GROUP BY months_ahead, b
    )
    FROM forecast WHERE months_ahead > 0"""

RESTAURANT_REPEAT_RANKING = f"""
    SELECT city_id, restaurant_id, row_number() OVER (
               PARTITION BY city_id ORDER BY repeat_customers DESC, customers, restaurant_id
           )::INT AS city_rank,
           customers, repeat_customers, repeat_customers / customers AS repeat_rate
    FROM (
        SELECT city_id, restaurant_id, count(*) AS customers,
               count(*) FILTER (days > 1) AS repeat_customers
        FROM (
            SELECT city_id, restaurant_id, customer_id, count(DISTINCT order_date) AS days
            FROM {PURCHASES} WHERE city_id IS NOT NULL AND restaurant_id IS NOT NULL GROUP BY ALL
        ) GROUP BY ALL
    ) QUALIFY city_rank <= 10"""

FAILURE_RECOVERY = f"""
    WITH placed AS (
        SELECT *, row_number() OVER (ORDER BY order_date, order_seq) AS place
        FROM {CUSTOMER_ORDERS} WHERE order_date IS NOT NULL
    )
    SELECT failure.order_seq, failure.customer_id, success.order_seq AS next_success_seq,
           (success.order_date - failure.order_date)::INT AS days_to_success,
           success.payment_id <> failure.payment_id AS payment_changed
    FROM (FROM placed WHERE is_failed = 1) AS failure
    ASOF LEFT JOIN (FROM placed WHERE is_failed = 0) AS success
        ON failure.customer_id = success.customer_id AND failure.place < success.place"""

RFM_SCORES = f"""
    SELECT * EXCLUDE (n),
           (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INT AS r_score,
           (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // n)::INT AS f_score,
           (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // n)::INT AS m_score
    FROM (
        SELECT customer_id, (DATE '2017-02-28' - max(order_date))::INT AS recency_days,
               count(*) AS order_count,
               round(coalesce(sum({finite_or_null("amount_paid")}), 0), 2) AS spend, count(*) OVER () AS n
        FROM {PURCHASES} GROUP BY customer_id)"""

RETURN_RATE_BY_FAVOURITE = " UNION ALL ".join(f"""
    SELECT '{name}' AS attribute, favourite, {_RETURN_RATE}
    FROM {LABELS} JOIN (
        SELECT customer_id,
               coalesce(mode({name} ORDER BY {name}) FILTER (is_failed = 0), 0) AS favourite
        FROM {CUSTOMER_ORDERS} GROUP BY customer_id
    ) USING (customer_id) GROUP BY favourite""" for name in CATEGORY_COLUMNS)

RETURN_RATE_BY_FIRST_ORDER = f"""
    SELECT coalesce(a, 'all') AS failed, coalesce(b, 'all') AS promo,
           coalesce(c, 'all') AS free_delivery, coalesce(d, 'all') AS meal, {_RETURN_RATE}
    FROM {LABELS} JOIN (
        SELECT customer_id, if(is_failed = 1, 'yes', 'no') AS a,
               if(voucher_amount = 0, 'no', 'yes') AS b, if(delivery_fee = 0, 'yes', 'no') AS c,
               CASE WHEN order_hour IS NULL THEN 'unknown'
                    WHEN order_hour BETWEEN 5 AND 10 THEN 'breakfast'
                    WHEN order_hour BETWEEN 11 AND 16 THEN 'lunch'
                    WHEN order_hour BETWEEN 17 AND 22 THEN 'dinner'
                    ELSE 'supper' END AS d
        FROM {CUSTOMER_ORDERS} WHERE order_date IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_seq) = 1
    ) USING (customer_id) GROUP BY CUBE (a, b, c, d) HAVING count(*) > 0"""

RECENCY_RULE_SEARCH = f"""
    SELECT *, row_number() OVER (ORDER BY f1 DESC, max_days) = 1 AS is_best
    FROM (
        SELECT max_days, {OUTCOME_COUNTS}, {F1} AS f1
        FROM (
            SELECT *, if(recency <= max_days, 1, 0) AS predicted_class
            FROM (SELECT range::INT AS max_days FROM range(366)) LEFT JOIN (
                SELECT *, unnest(range(366))::INT AS max_days
                FROM {LABELS} JOIN (
                    SELECT customer_id,
                           DATE '2017-02-28' - max(order_date) FILTER (is_failed = 0) AS recency
                    FROM {CUSTOMER_ORDERS} GROUP BY customer_id
                ) USING (customer_id)
            ) USING (max_days)
        ) GROUP BY max_days)"""
