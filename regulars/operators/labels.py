"""Clean supplied training labels, or derive them from the order log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.operators.group_stats import aggregate
from regulars.operators.orders import (
    filter_customer_orders,
    filter_dated_orders,
    filter_purchases,
)
from regulars.schema import CUSTOMER_COL, LABEL_COL, LABEL_COLUMNS, require_columns

RETURN_WINDOW_DAYS = 90


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one row per customer whose 0/1 labels all agree, ignoring other values and columns."""
    require_columns(labels, LABEL_COLUMNS, "the label table")
    valid_labels = labels.filter(
        f"{CUSTOMER_COL} IS NOT NULL AND {LABEL_COL} IN (0, 1)"
    )
    label_bounds = aggregate(
        valid_labels,
        [CUSTOMER_COL],
        {"low": f"min({LABEL_COL})", "high": f"max({LABEL_COL})"},
    )
    return label_bounds.filter("low = high").selectExpr(
        CUSTOMER_COL, f"int(low) AS {LABEL_COL}"
    )


def attach_labels(customers: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the label to a table of customers; null where it is missing or conflicting."""
    return customers.join(clean_labels(labels), CUSTOMER_COL, "left")


def get_labelled_customers(orders: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the customers eligible for training: those with both an order and a label."""
    customers_with_orders = (
        filter_customer_orders(orders).select(CUSTOMER_COL).distinct()
    )
    return clean_labels(labels).join(customers_with_orders, CUSTOMER_COL)


def attach_return_labels(
    customers: DataFrame,
    orders: DataFrame,
    cutoff: date,
    window_days: int = RETURN_WINDOW_DAYS,
) -> DataFrame:
    """Label each customer by whether they purchased within ``window_days`` after ``cutoff``."""
    window_purchases = filter_purchases(orders, cutoff + timedelta(window_days)).filter(
        F.col("order_date") > F.lit(cutoff)
    )
    returning_customers = (
        window_purchases.select(CUSTOMER_COL).distinct().withColumn(LABEL_COL, F.lit(1))
    )
    return customers.join(returning_customers, CUSTOMER_COL, "left").fillna(
        0, [LABEL_COL]
    )


def derive_return_labels(
    orders: DataFrame, cutoffs: Sequence[date], window_days: int = RETURN_WINDOW_DAYS
) -> DataFrame:
    """Derive the label and days to return for each cutoff and each customer who had ordered by then.

    One aggregation finds the next purchase for every cutoff, so orders are never replicated per cutoff.
    """
    next_order_structs = ", ".join(
        f"struct(DATE'{cutoff}' AS cutoff, "
        f"min(if(is_failed = 0 AND order_date > DATE'{cutoff}', order_date, NULL)) AS next_order)"
        for cutoff in cutoffs
    )
    customers = aggregate(
        filter_dated_orders(filter_customer_orders(orders)),
        [CUSTOMER_COL],
        {"first_order": "min(order_date)", "waits": f"array({next_order_structs})"},
    )
    return (
        customers.select(CUSTOMER_COL, "first_order", F.inline("waits"))
        .filter("first_order <= cutoff")
        .withColumn("days", F.datediff("next_order", "cutoff"))
        .selectExpr(
            "cutoff",
            CUSTOMER_COL,
            f"if(days <= {window_days}, 1, 0) AS {LABEL_COL}",
            f"if(days <= {window_days}, days, NULL) AS days_to_return",
        )
    )
