"""Feature queries in plain DuckDB SQL, written for clarity rather than scale."""

from __future__ import annotations

_MONEY_COLUMNS = ("voucher_amount", "delivery_fee", "amount_paid")
_CATEGORY_COLUMNS = ("restaurant_id", "payment_id", "city_id", "platform_id")


def finite_or_null(column: str) -> str:
    """Build a SQL expression that replaces NaN and infinite values with null."""
    return f"(CASE WHEN isfinite({column}) THEN {column} END)"


def _month_indexed_sql(
    table: str = "food_orders", first_month_of: str | None = None
) -> str:
    """Build a subquery that adds the 1-based month index ``x`` to each order."""
    min_date = f"(SELECT min(order_date) FROM {first_month_of or table})"
    return f"(SELECT *, (date_diff('month', {min_date}, order_date) + 1)::INT AS x FROM {table})"


def _slope_sql(y: str) -> str:
    return f"coalesce(if(count(*) = 1, max({y}) / nullif(2 * max(x), 0), regr_slope({y}, x)), 0)"


def _intercept_sql(y: str) -> str:
    return f"if(count(*) = 1, max({y}) / 2, regr_intercept({y}, x))"


def _profile_columns(status: str, legacy: bool = False) -> list[tuple[str, str, str]]:
    """Return the name, SQL type and aggregate of each of the 38 profile columns for ``status``."""
    columns = [
        (f"number_of_{status}_order", "BIGINT", "count(order_date)"),
        (f"first_{status}_order", "DATE", "min(order_date)"),
        (f"last_{status}_order", "DATE", "max(order_date)"),
    ]
    for suffix, expr in (("timestamp", "epoch(order_date)"), ("hour", "order_hour")):
        columns += [
            (f"{statistic}_{status}_order_{suffix}", "DOUBLE", f"{statistic}({expr})")
            for statistic in ("avg", "stddev", "median")
        ]
    columns.append((f"avg_days_between_{status}_order", "DOUBLE", "avg(gap)"))
    flag_conditions = {
        "free_delivery": "delivery_fee = 0",
        "promo": "voucher_amount IS DISTINCT FROM 0",
        "breakfast": "order_hour BETWEEN 5 AND 10",
        "lunch": "order_hour BETWEEN 11 AND 16",
        "dinner": "order_hour BETWEEN 17 AND 22",
        "supper": "false" if legacy else "order_hour NOT BETWEEN 5 AND 22",
    }
    for flag, condition in flag_conditions.items():
        columns.append(
            (f"total_{flag}_{status}_order", "BIGINT", f"count(*) FILTER ({condition})")
        )
    for name in _MONEY_COLUMNS:
        columns.append(
            (f"avg_{name}_{status}_order", "DOUBLE", f"avg({finite_or_null(name)})")
        )
        columns.append(
            (f"total_{name}_{status}_order", "DOUBLE", f"sum({finite_or_null(name)})")
        )
    for name in _CATEGORY_COLUMNS:
        columns.append(
            (
                f"number_distinct_{name}_{status}_order",
                "BIGINT",
                f"count(DISTINCT {name})",
            )
        )
        columns.append(
            (
                f"most_favourite_{name}_{status}_order",
                "BIGINT",
                f"mode({name} ORDER BY {name})",
            )
        )
    columns.append((f"slope_{status}_order", "DOUBLE", "max(slope_order)"))
    columns += [
        (f"slope_{m}_{status}_order", "DOUBLE", f"max(slope_{m})")
        for m in _MONEY_COLUMNS
    ]
    columns += [
        (f"intercept_{m}_{status}_order", "DOUBLE", f"max(intercept_{m})")
        for m in ("order", *_MONEY_COLUMNS)
    ]
    return columns


def _monthly_activity_sql(indexed_orders: str) -> str:
    sums = ", ".join(
        f"coalesce(sum({finite_or_null(name)}), 0) AS {name}" for name in _MONEY_COLUMNS
    )
    return f"""
        SELECT customer_id, is_failed, date_trunc('month', order_date)::DATE AS year_month, x,
               count(*) AS order_count, {sums}
        FROM {indexed_orders}
        WHERE is_failed IN (0, 1) AND customer_id IS NOT NULL AND order_date IS NOT NULL
        GROUP BY ALL"""


def _trends_sql(indexed_orders: str) -> str:
    measures = {"order": "order_count", **{name: name for name in _MONEY_COLUMNS}}
    slopes = ", ".join(
        f"{_slope_sql(y)} AS slope_{name}" for name, y in measures.items()
    )
    intercepts = ", ".join(
        f"{_intercept_sql(y)} AS intercept_{name}" for name, y in measures.items()
    )
    return f"""
        SELECT customer_id, is_failed, count(*) AS active_months, {slopes}, {intercepts}
        FROM ({_monthly_activity_sql(indexed_orders)}) GROUP BY customer_id, is_failed"""


def _profile(status: str, indexed_orders: str, legacy: bool = False) -> str:
    columns = ", ".join(
        (
            f"{expr} AS {name}"
            if dtype == "DATE"
            else f"coalesce({expr}, 0)::{dtype} AS {name}"
        )
        for name, dtype, expr in _profile_columns(status, legacy)
    )
    return f"""
        SELECT customer_id, {columns}
        FROM (
            SELECT *, order_date - lag(order_date) OVER (
                PARTITION BY customer_id ORDER BY {"order_seq" if legacy else "order_date"}) AS gap
            FROM {indexed_orders}
            WHERE is_failed = {int(status == "failed")} AND customer_id IS NOT NULL
        ) LEFT JOIN ({_trends_sql(indexed_orders)}) USING (customer_id, is_failed)
        GROUP BY customer_id"""


def wide_features_sql(
    table: str = "food_orders",
    as_of: str = "2017-02-28",
    first_month_of: str | None = None,
    legacy: bool = False,
) -> str:
    """Build the customer feature query over ``table``, with one named column per feature."""
    indexed_orders = _month_indexed_sql(table, first_month_of)
    columns = []
    for status in ("success", "failed"):
        columns += [
            name if dtype == "DATE" else f"coalesce({name}, 0) AS {name}"
            for name, dtype, _ in _profile_columns(status)
        ]
        date_diffs = {
            f"days_since_last_{status}_order": f"DATE '{as_of}' - last_{status}_order",
            f"days_days_between_first_last_{status}_order": f"last_{status}_order - first_{status}_order",
        }
        columns += [
            f"coalesce({expr}, 999999999)::INT AS {name}"
            for name, expr in date_diffs.items()
        ]
    return f"""
        SELECT customer_id, {", ".join(columns)}
        FROM ({_profile("success", indexed_orders, legacy)})
        FULL JOIN ({_profile("failed", indexed_orders, legacy)}) USING (customer_id)"""


def packed_features_sql(wide_query: str, dates: bool = True) -> str:
    """Wrap a :func:`wide_features_sql` query, packing each profile's numerics into two arrays."""
    columns = []
    for status in ("success", "failed"):
        integer_columns, double_columns = (
            ", ".join(
                name
                for name, dtype, _ in _profile_columns(status)
                if dtype == target_dtype
            )
            for target_dtype in ("BIGINT", "DOUBLE")
        )
        columns.append(f"[{integer_columns}] AS {status}_integers")
        columns += [f"first_{status}_order", f"last_{status}_order"] if dates else []
        columns.append(f"[{double_columns}] AS {status}_doubles")
        columns += [
            f"days_since_last_{status}_order",
            f"days_days_between_first_last_{status}_order",
        ]
    return f"SELECT customer_id, {', '.join(columns)} FROM ({wide_query})"


def features_as_of_sql(cutoff: str) -> str:
    """Build a point-in-time :func:`wide_features_sql` query from orders on or before ``cutoff``."""
    return wide_features_sql(
        f"(FROM food_orders WHERE order_date <= DATE '{cutoff}')", cutoff
    )


def valid_labels_sql(table: str = "return_labels") -> str:
    """Build a subquery of labels for customers with exactly one distinct 0/1 label."""
    return f"""(
        SELECT customer_id, max(is_returning_customer) AS is_returning_customer
        FROM {table} WHERE is_returning_customer IN (0, 1) AND customer_id IS NOT NULL
        GROUP BY customer_id HAVING count(DISTINCT is_returning_customer) = 1)"""


LABELS = valid_labels_sql()
CUSTOMER_ORDERS = (
    "(FROM food_orders WHERE is_failed IN (0, 1) AND customer_id IS NOT NULL)"
)

FAILED_ORDERS = "SELECT * EXCLUDE (order_note) FROM food_orders WHERE is_failed = 1"

ORDER_FLAGS = f"""
    SELECT order_seq, is_failed, epoch(order_date)::BIGINT AS order_timestamp,
           date_trunc('month', order_date)::DATE AS year_month, x,
           if(delivery_fee = 0, 1, 0) AS is_free_delivery,
           if(voucher_amount = 0, 0, 1) AS is_promo,
           if(order_hour BETWEEN 5 AND 10, 1, 0) AS is_breakfast_order,
           if(order_hour BETWEEN 11 AND 16, 1, 0) AS is_lunch_order,
           if(order_hour BETWEEN 17 AND 22, 1, 0) AS is_dinner_order,
           if(order_hour NOT BETWEEN 5 AND 22, 1, 0) AS is_supper_order
    FROM {_month_indexed_sql()} WHERE is_failed IN (0, 1)"""

ORDER_GAPS = f"""
    SELECT order_seq, customer_id, is_failed,
           (order_date - lag(order_date) OVER (own ORDER BY order_date, order_seq))::INT
               AS gap_by_date,
           (order_date - lag(order_date) OVER (own ORDER BY order_seq))::INT AS gap_in_log
    FROM {CUSTOMER_ORDERS} WINDOW own AS (PARTITION BY customer_id, is_failed)"""

MONTH_BOUNDS = """
    SELECT date_trunc('month', min(order_date))::DATE AS first_month,
           date_trunc('month', max(order_date))::DATE AS last_month
    FROM food_orders"""

MONTH_CALENDAR = f"""
    SELECT year_month, row_number() OVER (ORDER BY year_month)::INT AS x,
           count(order_date) AS order_rows
    FROM (
        SELECT unnest(
            generate_series(first_month, last_month, INTERVAL 1 MONTH))::DATE AS year_month
        FROM ({MONTH_BOUNDS})
    ) LEFT JOIN food_orders ON date_trunc('month', order_date) = year_month
    GROUP BY year_month"""

MONTHLY_ACTIVITY = _monthly_activity_sql(_month_indexed_sql())

MONTHLY_SERIES = f"""
    SELECT customer_id, is_failed, list(x ORDER BY x) AS x,
           list(order_count ORDER BY x) AS order_counts,
           list(voucher_amount ORDER BY x) AS voucher_amounts,
           list(delivery_fee ORDER BY x) AS delivery_fees,
           list(amount_paid ORDER BY x) AS amounts_paid
    FROM ({MONTHLY_ACTIVITY}) GROUP BY customer_id, is_failed"""

MONTHLY_TRENDS = _trends_sql(_month_indexed_sql())

ZERO_FILLED_TRENDS = f"""
    WITH active AS (
        FROM ({MONTHLY_ACTIVITY}) WHERE is_failed = 0 AND year_month <= DATE '2017-02-01'
    ), grid AS (
        SELECT customer_id, unnest(months)::DATE AS year_month, generate_subscripts(months, 1) AS t
        FROM (
            SELECT customer_id,
                   generate_series(min(year_month), DATE '2017-02-01', INTERVAL 1 MONTH) AS months
            FROM active GROUP BY customer_id)
    ), points AS (
        SELECT customer_id, t, coalesce(order_count, 0) AS orders, coalesce(amount_paid, 0) AS paid
        FROM grid LEFT JOIN active USING (customer_id, year_month)
    )
    SELECT customer_id, count(*)::INT AS month_count,
           if(count(*) = 1, 0, regr_slope(orders, t)) AS slope_order,
           if(count(*) = 1, max(orders), regr_intercept(orders, t)) AS intercept_order,
           if(count(*) = 1, 0, regr_slope(paid, t)) AS slope_amount_paid,
           if(count(*) = 1, max(paid), regr_intercept(paid, t)) AS intercept_amount_paid
    FROM points GROUP BY customer_id"""

_ATTRIBUTE_VALUES = " UNION ALL ".join(
    f"SELECT customer_id, is_failed, '{name}' AS attribute, {name} AS value FROM {CUSTOMER_ORDERS}"
    for name in _CATEGORY_COLUMNS
)

FAVOURITE_VALUES = f"""
    SELECT customer_id, is_failed, attribute, count(*) AS distinct_values,
           min(value) FILTER (n = most) AS favourite, max(n) AS favourite_rows,
           max(n) / sum(n) AS favourite_share, count(*) FILTER (n = most) AS tied_values
    FROM (
        SELECT *, max(n) OVER (PARTITION BY customer_id, is_failed, attribute) AS most
        FROM (SELECT *, count(*) AS n FROM ({_ATTRIBUTE_VALUES}) WHERE value NOT NULL GROUP BY ALL)
    ) GROUP BY customer_id, is_failed, attribute"""

PROFILE_COUNTS = f"""
    SELECT is_failed, coalesce(sum(n), 0)::BIGINT AS order_rows, count(n) AS customers,
           count(*) FILTER (statuses = 1) AS only_this_status,
           count(*) FILTER (months = 1) AS single_month, count(*) FILTER (months = 0) AS undated
    FROM (VALUES (0), (1)) AS codes(is_failed) LEFT JOIN (
        SELECT is_failed, count(*) AS n, count(DISTINCT date_trunc('month', order_date)) AS months,
               count(*) OVER (PARTITION BY customer_id) AS statuses
        FROM {CUSTOMER_ORDERS} GROUP BY customer_id, is_failed
    ) USING (is_failed) GROUP BY is_failed"""

RESTAURANT_PROFILE = f"""
    WITH lines AS (
        SELECT restaurant_id, is_failed, {_slope_sql("y")} AS slope, {_intercept_sql("y")} AS intercept
        FROM (
            SELECT restaurant_id, is_failed, x, count(*) AS y
            FROM {_month_indexed_sql()} WHERE x IS NOT NULL GROUP BY ALL
        ) GROUP BY restaurant_id, is_failed
    )
    SELECT restaurant_id, is_failed, count(order_date) AS order_count,
           min(order_date) AS first_order, max(order_date) AS last_order,
           coalesce(median(order_hour), 0) AS median_hour,
           count(*) FILTER (voucher_amount IS DISTINCT FROM 0) AS promo_orders,
           coalesce(sum({finite_or_null("amount_paid")}), 0) AS total_amount_paid,
           count(DISTINCT customer_id) AS distinct_customers,
           coalesce(mode(payment_id ORDER BY payment_id), 0) AS favourite_payment_id,
           coalesce(max(slope), 0) AS slope_order, coalesce(max(intercept), 0) AS intercept_order
    FROM food_orders LEFT JOIN lines USING (restaurant_id, is_failed)
    WHERE is_failed IN (0, 1) AND restaurant_id IS NOT NULL
    GROUP BY restaurant_id, is_failed"""

SUCCESS_PROFILE = _profile("success", _month_indexed_sql())
FAILED_PROFILE = _profile("failed", _month_indexed_sql())
CUSTOMER_FEATURES = packed_features_sql(wide_features_sql())
LEGACY_CUSTOMER_FEATURES = packed_features_sql(wide_features_sql(legacy=True))

FEATURE_MATRIX = f"""
    SELECT * EXCLUDE (
        first_success_order, last_success_order, first_failed_order, last_failed_order)
    FROM ({wide_features_sql()}) LEFT JOIN {LABELS} USING (customer_id)"""

# The training table without its pseudo-random train/test split.
LABELLED_FEATURES = f"""
    FROM ({packed_features_sql(wide_features_sql(), dates=False)}) JOIN {LABELS} USING (customer_id)"""

FEATURE_SNAPSHOTS = " UNION ALL ".join(
    f"""
    SELECT DATE '{cutoff}' AS cutoff, *, if(customer_id IN (
        SELECT customer_id FROM food_orders
        WHERE is_failed = 0 AND order_date - DATE '{cutoff}' BETWEEN 1 AND 90
    ), 1, 0) AS is_returning_customer
    FROM ({packed_features_sql(features_as_of_sql(cutoff), dates=False)})"""
    for cutoff in ("2016-05-31", "2016-08-31", "2016-11-30")
)
