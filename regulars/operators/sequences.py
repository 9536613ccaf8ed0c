"""Sequence features derived from the previous and next orders in a customer's history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regulars.operators.orders import filter_customer_orders, filter_dated_orders
from regulars.operators.running import MAX, MIN, with_running_aggregates
from regulars.operators.skew import apply_with_skew_handling, join_lookup
from regulars.schema import CUSTOMER_COL, STATUS_COL


def get_log_order_columns(orders: DataFrame) -> list[str]:
    """Return the columns that define log order: the sequence number, or else file and line."""
    for columns in (["order_seq"], ["file_name", "line_no"]):
        if set(columns) <= set(orders.columns):
            return columns
    raise ValueError("log order needs the column order_seq, or file_name and line_no")


def with_gap(
    orders: DataFrame, output_col: str, order_by: Sequence[str], spread: bool
) -> DataFrame:
    """Add the days since the previous row of the same customer and status, sorted by ``order_by``.

    The gap is null for the first row, and if either row has a null date.
    """
    if not spread:
        previous_date = F.lag("order_date").over(
            Window.partitionBy(CUSTOMER_COL, STATUS_COL).orderBy(*order_by)
        )
        return orders.withColumn(output_col, F.datediff("order_date", previous_date))
    with_position = orders.withColumn(
        "place", F.struct(*order_by, F.col("order_date").alias("day"))
    )
    with_previous = with_running_aggregates(
        with_position, [CUSTOMER_COL, STATUS_COL], order_by, {"place": MAX}, spread
    )
    return with_previous.selectExpr(
        *orders.columns, f"datediff(order_date, place_before.day) AS {output_col}"
    )


def compute_order_gaps(orders: DataFrame) -> DataFrame:
    """Compute the days since the previous order per customer and status, in date and log order."""

    def add_gaps(df: DataFrame, spread: bool) -> DataFrame:
        return with_gap(
            _with_gap_by_date(df, spread), "gap_in_log", ["order_seq"], spread
        )

    customer_orders = filter_customer_orders(orders).select(
        "order_seq", CUSTOMER_COL, STATUS_COL, "order_date"
    )
    return apply_with_skew_handling(customer_orders, CUSTOMER_COL, add_gaps).drop(
        "order_date"
    )


def compute_failure_recovery(orders: DataFrame) -> DataFrame:
    """Match each dated failed order to the customer's next successful order.

    The result includes the days between the two and whether the payment method changed.
    """

    def add_next_success(df: DataFrame, spread: bool) -> DataFrame:
        success = F.expr(
            "if(is_failed = 0, struct(order_date, order_seq, payment_id), NULL)"
        )
        latest_first = [F.desc("order_date"), F.desc("order_seq")]
        with_success = df.withColumn("success", success)
        return with_running_aggregates(
            with_success, [CUSTOMER_COL], latest_first, {"success": MIN}, spread
        )

    dated_orders = filter_dated_orders(filter_customer_orders(orders)).select(
        "order_seq", CUSTOMER_COL, STATUS_COL, "order_date", "payment_id"
    )
    return (
        apply_with_skew_handling(dated_orders, CUSTOMER_COL, add_next_success)
        .filter("is_failed = 1")
        .withColumnRenamed("success_before", "next_success")
        .selectExpr(
            "order_seq",
            CUSTOMER_COL,
            "next_success.order_seq AS next_success_seq",
            "datediff(next_success.order_date, order_date) AS days_to_success",
            "next_success.payment_id != payment_id AS payment_changed",
        )
    )


def _with_gap_by_date(orders: DataFrame, spread: bool) -> DataFrame:
    if not spread:
        return with_gap(
            orders, "gap_by_date", ["order_date", "order_seq"], spread=False
        )
    # Only a day's first order has a nonzero gap, so a hot key only needs its distinct dates sorted.
    orders_by_day = filter_dated_orders(orders).groupBy(
        CUSTOMER_COL, STATUS_COL, "order_date"
    )
    first_orders = orders_by_day.agg(F.min("order_seq").alias("order_seq"))
    daily_gaps = with_gap(first_orders, "step", ["order_date"], spread=False)
    joined = join_lookup(
        orders,
        daily_gaps.selectExpr("order_seq", "step", "true AS first"),
        "order_seq",
        "left",
    )
    gap_expr = "CASE WHEN first THEN step WHEN order_date IS NOT NULL THEN 0 END"
    return joined.selectExpr(*orders.columns, f"{gap_expr} AS gap_by_date")
