"""Monetary sums that are independent of row order.

Floating-point addition is not associative: summing 0.1, 0.2 and 0.3 in different orders changes the
last digits, which is enough to alter a tree split or a ranking tie. Integers below 2**53 add
exactly, so amounts are summed as integer millionths ("micros") and divided once at the end.
Higher-precision amounts and totals above nine billion fall back to ordinary double arithmetic, and
overflow above about 1e302.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_UNIT = 1_000_000


def is_finite(amount_col: str) -> Column:
    """Check that the amount is neither NaN nor infinite. Null amounts evaluate to null."""
    return F.expr(f"abs({amount_col}) < double('Infinity')")


def to_micros(amount_col: str) -> Column:
    """Convert the amount to micros, or null if it is not finite."""
    scaled = f"{amount_col} * {MICROS_PER_UNIT}D"
    rounded = f"rint({scaled})"
    micros = F.expr(
        f"if({rounded} / {MICROS_PER_UNIT} = {amount_col}, {rounded}, {scaled})"
    )
    return F.when(is_finite(amount_col), micros)


def from_micros(micros: Column) -> Column:
    """Convert a sum of micros back to currency units. A null sum becomes 0."""
    return F.coalesce(micros / MICROS_PER_UNIT, F.lit(0.0))


def sum_money(amount_col: str) -> Column:
    """Return an aggregate that sums the finite amounts; 0 if there are none."""
    return from_micros(F.sum(to_micros(amount_col)))
