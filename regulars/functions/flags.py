"""Order flags, each expressed as a non-null boolean column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Start and end hour of each meal, both inclusive.
MEAL_HOURS = {
    "breakfast": (5, 10),
    "lunch": (11, 16),
    "dinner": (17, 22),
    "supper": (23, 4),
}


def is_free_delivery(fee_col: str = "delivery_fee") -> Column:
    """Check whether the fee is exactly zero. Null fees evaluate to false."""
    return F.expr(f"{fee_col} <=> 0")


def is_promo(voucher_col: str = "voucher_amount") -> Column:
    """Check whether the voucher amount is non-zero. Negative and null amounts evaluate to true."""
    return F.expr(f"NOT {voucher_col} <=> 0")


def is_in_hour_range(
    hour_col: str, start_hour: int, end_hour: int, wrap_midnight: bool = True
) -> Column:
    """Check whether the hour is between ``start_hour`` and ``end_hour``, inclusive.

    A range that ends before it starts wraps around midnight, or is empty if ``wrap_midnight`` is
    false. Null hours evaluate to false.
    """
    logical_op = "OR" if start_hour > end_hour and wrap_midnight else "AND"
    return F.expr(
        f"({hour_col} >= {start_hour} {logical_op} {hour_col} <= {end_hour}) IS TRUE"
    )


def is_meal_order(
    meal: str, hour_col: str = "order_hour", wrap_midnight: bool = True
) -> Column:
    """Flag orders placed during ``'breakfast'``, ``'lunch'``, ``'dinner'`` or ``'supper'``."""
    return is_in_hour_range(hour_col, *MEAL_HOURS[meal], wrap_midnight)


def build_order_flags(wrap_midnight: bool = True) -> dict[str, Column]:
    """Return all six order flag expressions, keyed by name."""
    return {
        "free_delivery": is_free_delivery(),
        "promo": is_promo(),
        **{
            meal: is_meal_order(meal, wrap_midnight=wrap_midnight)
            for meal in MEAL_HOURS
        },
    }
