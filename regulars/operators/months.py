"""The month index used by all trends: ``x`` starts at 1 in the log's first month and has no gaps."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.catalogue import FeatureSettings
from regulars.functions.dates import month_number, year_month


def get_month_bounds(orders: DataFrame) -> DataFrame:
    """Return one row with the log's first and last month, both null if no order has a date."""
    return orders.selectExpr(
        "trunc(min(order_date), 'month') AS first_month",
        "trunc(max(order_date), 'month') AS last_month",
    )


def month_origin(orders: DataFrame) -> date | None:
    """Return the first month of the log, regardless of status or customer."""
    return get_month_bounds(orders).first().first_month


def resolve_month_origin(
    settings: FeatureSettings, orders: DataFrame
) -> FeatureSettings:
    """Return settings with ``month_origin`` defaulted to the log's first month if unset."""
    return replace(settings, month_origin=settings.month_origin or month_origin(orders))


def with_month_index(orders: DataFrame, origin: date | None) -> DataFrame:
    """Add ``year_month`` and its index ``x``, computed arithmetically without a calendar join."""
    return orders.withColumns(
        {
            "year_month": year_month("order_date"),
            "x": month_number("order_date", origin),
        }
    )


def fill_missing_months(
    monthly_counts: DataFrame, end_date: date | None = None
) -> DataFrame:
    """Zero-fill the missing months in a table of counts per ``year_month``, and add ``x``.

    The range runs from the table's first month to the month of ``end_date``, which defaults to the
    table's last month.
    """
    count_cols = [column for column in monthly_counts.columns if column != "year_month"]
    end = F.lit(end_date) if end_date else F.max("year_month")
    month_range = monthly_counts.agg(
        F.sequence(F.min("year_month"), end, F.expr("INTERVAL 1 MONTH")).alias(
            "months"
        ),
        F.map_from_entries(
            F.collect_list(F.struct("year_month", F.struct(*count_cols)))
        ).alias("seen"),
    )
    return month_range.select(
        F.posexplode("months").alias("position", "year_month"), "seen"
    ).selectExpr(
        "year_month",
        "position + 1 AS x",
        *(
            f"coalesce(seen[year_month].{column}, 0) AS {column}"
            for column in count_cols
        ),
    )


def build_month_calendar(orders: DataFrame) -> DataFrame:
    """Return every month that the log spans, with its index and row count."""
    months = orders.select(year_month("order_date").alias("year_month")).dropna()
    return fill_missing_months(
        months.groupBy("year_month").agg(F.count("*").alias("order_rows"))
    )
