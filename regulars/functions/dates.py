"""Date arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def year_month(date_col: str) -> Column:
    """Truncate ``date_col`` to the first day of its month."""
    return F.trunc(date_col, "month")


def epoch_seconds(date_col: str) -> Column:
    """Convert ``date_col`` to Unix epoch seconds at midnight UTC."""
    return F.unix_date(date_col).cast("bigint") * SECONDS_PER_DAY


def month_number(date_col: str, origin: date | None) -> Column:
    """Return the calendar month index, with ``origin`` as month 1, or null without an origin."""
    if origin is None:
        return F.lit(None).cast("int")
    return F.expr(
        f"(year({date_col}) - {origin.year}) * 12 + month({date_col}) - {origin.month} + 1"
    )


def months_until(date_col: str, end_date: date) -> Column:
    """Count calendar months from ``date_col`` to ``end_date``; 0 within the same month."""
    return 1 - month_number(date_col, end_date)


def recency_days(last_date_col: str, as_of: date) -> Column:
    """Count days from ``last_date_col`` to ``as_of``; negative for dates after ``as_of``."""
    return F.datediff(F.lit(as_of), last_date_col)


def tenure_days(first_date_col: str, last_date_col: str) -> Column:
    """Count days from ``first_date_col`` to ``last_date_col``."""
    return F.datediff(last_date_col, first_date_col)


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC calendar date of a timestamp column."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / SECONDS_PER_DAY).cast("int")
    )
