"""Filters and row-level enrichment for the order log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.functions.dates import epoch_seconds
from regulars.functions.flags import (
    MEAL_HOURS,
    is_free_delivery,
    is_meal_order,
    is_promo,
)
from regulars.operators.months import month_origin, with_month_index
from regulars.schema import CUSTOMER_COL, STATUS_COL, STATUS_CODES


def filter_status(orders: DataFrame, status: str | None = None) -> DataFrame:
    """Return ``'success'`` or ``'failed'`` orders, both by default. Other codes are excluded."""
    codes = [STATUS_CODES[status]] if status else list(STATUS_CODES.values())
    return orders.filter(F.col(STATUS_COL).isin(codes))


def filter_customer_orders(orders: DataFrame, status: str | None = None) -> DataFrame:
    """Return orders with a known status and a non-null customer id."""
    return filter_status(orders, status).filter(F.isnotnull(CUSTOMER_COL))


def filter_dated_orders(orders: DataFrame) -> DataFrame:
    """Return orders with a non-null date."""
    return orders.filter("order_date IS NOT NULL")


def up_to(orders: DataFrame, end_date: date) -> DataFrame:
    """Return orders dated on or before ``end_date``."""
    return orders.filter(F.col("order_date") <= F.lit(end_date))


def filter_purchases(orders: DataFrame, as_of: date) -> DataFrame:
    """Return successful customer orders placed on or before ``as_of``."""
    return up_to(filter_customer_orders(orders, "success"), as_of)


def derive_order_flags(orders: DataFrame) -> DataFrame:
    """Derive the timestamp, month index and six 0/1 flags for each order of known status."""
    flags = {
        "is_free_delivery": is_free_delivery(),
        "is_promo": is_promo(),
        **{f"is_{meal}_order": is_meal_order(meal) for meal in MEAL_HOURS},
    }
    return with_month_index(filter_status(orders), month_origin(orders)).select(
        "order_seq",
        STATUS_COL,
        epoch_seconds("order_date").alias("order_timestamp"),
        "year_month",
        "x",
        *(flag.cast("int").alias(name) for name, flag in flags.items()),
    )
