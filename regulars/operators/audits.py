"""Data quality checks for order and label defects that would silently distort features or training."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regulars.functions.formulas import to_select_exprs
from regulars.operators.group_stats import aggregate
from regulars.operators.orders import filter_customer_orders, filter_dated_orders
from regulars.operators.skew import join_lookup
from regulars.schema import CUSTOMER_COL, LABEL_COL, MONEY_COLUMNS, ORDER_COLUMNS


def audit_order_log(orders: DataFrame, as_of: date) -> DataFrame:
    """Return one row per check with its count of failing rows. A row can fail several checks."""
    infinity = "double('Infinity')"
    checks = {
        **{f"null_{column}": f"{column} IS NULL" for column in ORDER_COLUMNS},
        "blank_customer_id": "customer_id = '' OR customer_id != trim(customer_id)",
        "bad_hour": "order_hour NOT BETWEEN 0 AND 23",
        "bad_status": "is_failed NOT IN (0, 1)",
        "non_finite_money": " OR ".join(
            f"isnan({column}) OR abs({column}) = {infinity}" for column in MONEY_COLUMNS
        ),
        "negative_money": " OR ".join(
            f"{column} < 0 AND {column} > -{infinity}" for column in MONEY_COLUMNS
        ),
        "after_as_of": f"order_date > DATE'{as_of}'",
        "logged_late": "order_seq > overtaken_at",
    }
    count_exprs = {name: f"count_if({check})" for name, check in checks.items()}
    return (
        join_lookup(orders, _get_late_arrival_thresholds(orders), "order_date", "left")
        .selectExpr("count(*) AS total_rows", *to_select_exprs(count_exprs))
        .unpivot("total_rows", list(checks), "check_name", "bad_rows")
        .select("check_name", "bad_rows", "total_rows")
    )


def _get_late_arrival_thresholds(orders: DataFrame) -> DataFrame:
    """Return, per date, the lowest ``order_seq`` of any later date. Rows after it arrived late.

    This avoids a running maximum over the whole log: the window processes only one row per day.
    """
    days = (
        filter_dated_orders(orders)
        .groupBy("order_date")
        .agg(F.min("order_seq").alias("first_seq"))
    )
    later_days = Window.orderBy(F.desc("order_date")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return days.select(
        "order_date", F.min("first_seq").over(later_days).alias("overtaken_at")
    )


def audit_labels(orders: DataFrame, labels: DataFrame) -> DataFrame:
    """Return customers whose labels are missing, invalid, conflicting, duplicated or orphaned."""
    order_counts = aggregate(
        filter_customer_orders(orders), [CUSTOMER_COL], {"order_rows": "count(*)"}
    )
    label_counts = aggregate(
        labels.filter(F.isnotnull(CUSTOMER_COL)),
        [CUSTOMER_COL],
        {
            "label_rows": "count(*)",
            "zeros": f"count_if({LABEL_COL} = 0)",
            "ones": f"count_if({LABEL_COL} = 1)",
        },
    )
    problem_expr = """CASE
        WHEN order_rows = 0 THEN 'no_orders'
        WHEN label_rows = 0 THEN 'no_label'
        WHEN zeros + ones = 0 THEN 'unusable'
        WHEN zeros > 0 AND ones > 0 THEN 'conflict'
        WHEN label_rows > 1 THEN 'repeated'
    END"""
    return (
        order_counts.join(label_counts, CUSTOMER_COL, "full")
        .fillna(0)
        .selectExpr(
            CUSTOMER_COL, f"{problem_expr} AS problem", "order_rows", "label_rows"
        )
        .filter("problem IS NOT NULL")
    )


def find_duplicate_orders(orders: DataFrame) -> DataFrame:
    """Return one row per group of duplicates, matching on all eleven order columns."""
    agg_exprs = {
        "first_order_seq": "min(order_seq)",
        "last_order_seq": "max(order_seq)",
        "copies": "count(*)",
    }
    return (
        aggregate(orders, list(ORDER_COLUMNS), agg_exprs)
        .filter("copies > 1")
        .select(
            "first_order_seq", "last_order_seq", CUSTOMER_COL, "order_date", "copies"
        )
    )
