"""DuckDB batch queries that reproduce the final tables of the streaming jobs."""

from regulars.plans.evaluation_sql import F1, OUTCOME_COUNTS
from regulars.plans.features_sql import LABELS, finite_or_null
from regulars.plans.ingest_sql import MERGED_ORDERS
from regulars.schema import ORDER_COLUMNS

NEW_ORDERS = """(
    SELECT DISTINCT * FROM order_feed WHERE message_kind = 'new' AND is_failed IN (0, 1))"""

LANDED_ORDERS = f"""
    SELECT DISTINCT message_id, sent_at, make_timestamp(epoch_us(sent_at))::DATE AS sent_date,
           message_kind, order_seq, {", ".join(ORDER_COLUMNS)}
    FROM order_feed WHERE message_kind IN ('new', 'fix', 'void')"""

FAILURE_RATES = f"""
    SELECT to_timestamp((floor(epoch(sent_at) / 21600) - back) * 21600) AS window_start, payment_id,
           count(*) AS attempts, sum(is_failed)::BIGINT AS failures, avg(is_failed) AS failure_rate
    FROM (SELECT *, unnest(range(4)) AS back FROM {NEW_ORDERS} WHERE payment_id IS NOT NULL)
    GROUP BY ALL"""

RETRY_SESSIONS = f"""
    SELECT customer_id, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at,
           count(*) AS attempts, sum(is_failed)::BIGINT AS failures,
           last(is_failed ORDER BY sent_at, message_id) = 0 AS recovered
    FROM (
        SELECT *, count(*) FILTER (pause > 1800000000) OVER (
            PARTITION BY customer_id ORDER BY sent_at, message_id) AS session_no
        FROM (
            SELECT *, epoch_us(sent_at) - lag(epoch_us(sent_at)) OVER (
                PARTITION BY customer_id ORDER BY sent_at, message_id) AS pause
            FROM {NEW_ORDERS} WHERE customer_id IS NOT NULL)
    ) GROUP BY customer_id, session_no HAVING failures > 0"""

CUSTOMER_TOTALS = f"""
    SELECT customer_id, is_failed, count(order_date) AS order_count,
           min(order_date) AS first_order, max(order_date) AS last_order,
           coalesce(avg(order_hour), 0) AS avg_hour, coalesce(stddev(order_hour), 0) AS stddev_hour,
           count(*) FILTER (voucher_amount IS DISTINCT FROM 0) AS promo_orders,
           coalesce(sum({finite_or_null("amount_paid")}), 0) AS total_amount_paid,
           count(DISTINCT restaurant_id) AS distinct_restaurants,
           coalesce(mode(restaurant_id ORDER BY restaurant_id), 0) AS favourite_restaurant_id
    FROM {NEW_ORDERS} WHERE customer_id IS NOT NULL GROUP BY customer_id, is_failed"""

CURRENT_MONTHLY_ACTIVITY = f"""
    SELECT customer_id, is_failed, date_trunc('month', order_date)::DATE AS year_month,
           count(*) AS order_count,
           coalesce(sum({finite_or_null("voucher_amount")}), 0) AS voucher_amount,
           coalesce(sum({finite_or_null("delivery_fee")}), 0) AS delivery_fee,
           coalesce(sum({finite_or_null("amount_paid")}), 0) AS amount_paid
    FROM ({MERGED_ORDERS})
    WHERE customer_id IS NOT NULL AND is_failed IN (0, 1) AND order_date IS NOT NULL GROUP BY ALL"""

RETURNED_CUSTOMERS = f"""
    SELECT customer_id, last_logged_order, message_id, sent_at AS returned_at,
           (order_date - last_logged_order)::INT AS days_away
    FROM {NEW_ORDERS} JOIN (
        SELECT customer_id, max(order_date) AS last_logged_order
        FROM food_orders WHERE is_failed = 0 GROUP BY customer_id
    ) USING (customer_id)
    WHERE is_failed = 0 AND order_date > last_logged_order
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sent_at, message_id) = 1"""

MODEL_QUALITY = f"""
    SELECT model_name, scored_date, calls, calls - tp - fp - fn - tn AS unjudged, tp, fp, fn, tn,
           {F1} AS f1
    FROM (
        SELECT model_name, make_timestamp(epoch_us(scored_at))::DATE AS scored_date,
               count(*) AS calls, {OUTCOME_COUNTS}
        FROM past_predictions LEFT JOIN {LABELS} USING (customer_id) GROUP BY ALL)"""
