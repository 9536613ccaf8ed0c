"""Monthly totals per customer and the linear trends fitted to them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regulars.functions.dates import month_number
from regulars.functions.formulas import LinearFit, to_select_exprs
from regulars.functions.money import MICROS_PER_UNIT, sum_money, to_micros
from regulars.operators.group_stats import aggregate
from regulars.operators.months import month_origin, with_month_index
from regulars.operators.orders import (
    filter_customer_orders,
    filter_dated_orders,
    filter_purchases,
)
from regulars.schema import CUSTOMER_COL, MONEY_COLUMNS, STATUS_COL

MEASURES = ("order", *MONEY_COLUMNS)


def monthly_activity(orders: DataFrame) -> DataFrame:
    """Aggregate order counts and monetary totals per customer, status and active month."""
    dated_orders = with_month_index(
        filter_dated_orders(filter_customer_orders(orders)), month_origin(orders)
    )
    return dated_orders.groupBy(CUSTOMER_COL, STATUS_COL, "year_month", "x").agg(
        F.count("*").alias("order_count"),
        *(sum_money(column).alias(column) for column in MONEY_COLUMNS),
    )


def build_monthly_series(monthly_totals: DataFrame) -> DataFrame:
    """Collect :func:`monthly_activity` into five aligned arrays, one element per active month."""
    array_fields = {
        "x": "x",
        "order_counts": "order_count",
        "voucher_amounts": "voucher_amount",
        "delivery_fees": "delivery_fee",
        "amounts_paid": "amount_paid",
    }
    history = F.sort_array(F.collect_list(F.struct(*array_fields.values())))
    return (
        monthly_totals.groupBy(CUSTOMER_COL, STATUS_COL)
        .agg(history.alias("history"))
        .selectExpr(
            CUSTOMER_COL,
            STATUS_COL,
            *(f"history.{field} AS {name}" for name, field in array_fields.items()),
        )
    )


def trend_input_columns(origin: date | None) -> dict[str, Column]:
    """Return columns for an order's month index ``x`` and each amount as ``<column>_micros``."""
    micros_columns = {f"{column}_micros": to_micros(column) for column in MONEY_COLUMNS}
    return {"x": month_number("order_date", origin), **micros_columns}


def trend_sum_exprs(measures: Sequence[str] = MEASURES) -> dict[str, str]:
    """Return the aggregates over :func:`trend_input_columns` that :func:`with_trends` requires.

    Monthly totals are additive, so the sums of y and xy can be computed directly from the orders.
    The only other state is the set of active months, which is bounded by the date range.
    """
    return {"months": "collect_set(x)", **_measure_sum_exprs(measures)}


def with_trends(sums: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Add ``active_months`` and each measure's slope and intercept to :func:`trend_sum_exprs` results.

    With a single point the fit is underdetermined, so y is split equally between the two terms,
    giving a slope of y/(2x) and an intercept of y/2. Any value still undefined defaults to 0.
    """
    with_x_sums = sums.selectExpr(
        "*",
        "bigint(size(months)) AS active_months",
        "aggregate(months, 0D, (total, x) -> total + x) AS x_sum",
        "aggregate(months, 0D, (total, x) -> total + double(x) * x) AS x_squares",
    )
    slopes, intercepts = {}, {}
    for measure in measures:
        fit = LinearFit(
            "active_months", "x_sum", "x_squares", f"{measure}_y", f"{measure}_xy"
        )
        slope = f"coalesce({fit.slope()}, try_divide({fit.y}, 2 * x_sum), 0)"
        intercept = f"coalesce({fit.intercept()}, {fit.y} / 2, 0)"
        slopes[f"slope_{measure}"] = _micros_to_units_sql(slope, measure)
        intercepts[f"intercept_{measure}"] = _micros_to_units_sql(intercept, measure)
    return with_x_sums.selectExpr(
        "*", *to_select_exprs(slopes), *to_select_exprs(intercepts)
    )


def compute_monthly_trends(orders: DataFrame) -> DataFrame:
    """Fit linear trends to order counts and amounts over active months, per customer and status."""
    dated_orders = filter_dated_orders(filter_customer_orders(orders)).withColumns(
        trend_input_columns(month_origin(orders))
    )
    return with_trends(
        aggregate(dated_orders, [CUSTOMER_COL, STATUS_COL], trend_sum_exprs())
    ).select(
        CUSTOMER_COL,
        STATUS_COL,
        "active_months",
        *(
            f"{coefficient}_{measure}"
            for coefficient in ("slope", "intercept")
            for measure in MEASURES
        ),
    )


def compute_zero_filled_trends(orders: DataFrame, as_of: date) -> DataFrame:
    """Fit linear trends over every month from a customer's first purchase to ``as_of``.

    Inactive months count as zero, so a churning customer gets a negative slope. No rows are
    generated for those months: they add nothing to the sums of y and xy, and the sums of x have a
    closed form. A single month gives a slope of 0.
    """
    measures = ("order", "amount_paid")
    purchases = filter_purchases(orders, as_of).withColumns(
        trend_input_columns(origin=as_of)
    )
    # Here x is 1 in the last month; adding month_count - 1 makes it 1 in the customer's first month.
    sums = aggregate(
        purchases,
        [CUSTOMER_COL],
        {"month_count": "2 - min(x)", **_measure_sum_exprs(measures)},
    )
    n = "double(month_count)"
    coefficients = {}
    for measure in measures:
        fit = LinearFit(
            n=n,
            x=f"({n} * ({n} + 1) / 2)",
            xx=f"({n} * ({n} + 1) * (2 * {n} + 1) / 6)",
            y=f"{measure}_y",
            xy=f"({measure}_xy + ({n} - 1) * {measure}_y)",
        )
        slope = f"coalesce({fit.slope()}, 0)"
        intercept = f"coalesce({fit.intercept()}, {fit.y}, 0)"
        coefficients[f"slope_{measure}"] = _micros_to_units_sql(slope, measure)
        coefficients[f"intercept_{measure}"] = _micros_to_units_sql(intercept, measure)
    return sums.selectExpr(CUSTOMER_COL, "month_count", *to_select_exprs(coefficients))


def _measure_sum_exprs(measures: Sequence[str]) -> dict[str, str]:
    sum_exprs = {}
    for measure in measures:
        value = "1D" if measure == "order" else f"{measure}_micros"
        sum_exprs[f"{measure}_y"] = f"sum(if(x IS NULL, NULL, {value}))"
        sum_exprs[f"{measure}_xy"] = f"sum(x * {value})"
    return sum_exprs


def _micros_to_units_sql(expr: str, measure: str) -> str:
    return expr if measure == "order" else f"{expr} / {MICROS_PER_UNIT}"
