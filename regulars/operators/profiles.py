"""Order profiles: timing, behaviour, spend, favourites and trends per customer or restaurant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.catalogue import ORDER_FLAGS, PROFILE_FEATURES, FeatureSettings
from regulars.functions.dates import SECONDS_PER_DAY
from regulars.functions.flags import is_promo, build_order_flags
from regulars.functions.formulas import Moments, to_select_exprs, ratio
from regulars.functions.money import MICROS_PER_UNIT
from regulars.operators.group_stats import GroupStats, aggregate
from regulars.operators.months import month_origin, resolve_month_origin
from regulars.operators.orders import filter_customer_orders, filter_status
from regulars.operators.sequences import get_log_order_columns, with_gap
from regulars.operators.skew import apply_with_skew_handling
from regulars.operators.trends import trend_input_columns, trend_sum_exprs, with_trends
from regulars.schema import (
    CATEGORY_COLUMNS,
    CUSTOMER_COL,
    MONEY_COLUMNS,
    ORDER_COLUMNS,
    STATUS_COL,
    STATUS_CODES,
    require_columns,
)

ORDER_SPAN_AGGS = {
    "order_count": "count(order_date)",
    "first_order": "min(order_date)",
    "last_order": "max(order_date)",
}
_DAY_MOMENTS = Moments("day")
_HOUR_MOMENTS = Moments("order_hour")


def build_status_profiles(
    orders: DataFrame,
    settings: FeatureSettings,
    status: str | None = None,
    customers: DataFrame | None = None,
) -> DataFrame:
    """Return the 38 profile statistics per customer and status, under their base names.

    Both statuses are computed in one pass unless ``status`` selects one. Pass distinct ids as
    ``customers`` to profile only those. Undefined numeric values default to 0; dates stay null.
    """
    require_columns(orders, ORDER_COLUMNS, "the order log")
    settings = resolve_month_origin(settings, orders)
    log_order_cols = get_log_order_columns(orders) if settings.gaps_in_log_order else []
    stats = _build_customer_stats(settings)

    def compute_stats(df: DataFrame, spread: bool) -> DataFrame:
        if settings.gaps_in_log_order:
            df = with_gap(df, "gap", log_order_cols, spread)
        return stats.compute(df, [CUSTOMER_COL, STATUS_COL], spread)

    customer_orders = filter_customer_orders(orders, status).selectExpr(
        *ORDER_COLUMNS, *log_order_cols
    )
    sums = apply_with_skew_handling(
        customer_orders, CUSTOMER_COL, compute_stats, only=customers, summarises=True
    )
    return _profiles_from_sums(sums, settings)


def build_partial_profiles(orders: DataFrame, settings: FeatureSettings) -> DataFrame:
    """Compute mergeable partial aggregates (sums, value counts) for :func:`build_status_profiles`.

    ``settings`` must specify the month origin. Gaps in log order are not supported.
    """
    customer_orders = filter_customer_orders(orders).selectExpr(*ORDER_COLUMNS)
    return _build_customer_stats(settings).tally(
        customer_orders, [CUSTOMER_COL, STATUS_COL]
    )


def merge_tallies(tallies: DataFrame, settings: FeatureSettings) -> DataFrame:
    """Merge a union of :func:`build_partial_profiles` outputs into one partial aggregate."""
    # Only restaurants have high cardinality per customer, so the other rows can share a partition.
    repartitioned = tallies.repartition(CUSTOMER_COL, "restaurant_id")
    return _build_customer_stats(settings).merge(
        repartitioned, [CUSTOMER_COL, STATUS_COL]
    )


def finalise_profiles(
    partial_profiles: DataFrame, settings: FeatureSettings
) -> DataFrame:
    """Convert partial aggregates into the output of :func:`build_status_profiles`."""
    sums = _build_customer_stats(settings).from_tally(
        partial_profiles, [CUSTOMER_COL, STATUS_COL]
    )
    return _profiles_from_sums(sums, settings)


def build_profile_for_status(
    orders: DataFrame, settings: FeatureSettings, status: str
) -> DataFrame:
    """Return each customer's ``'success'`` or ``'failed'`` profile with published feature names."""
    aliases = {feature.name(status): feature.statistic for feature in PROFILE_FEATURES}
    return build_status_profiles(orders, settings, status).selectExpr(
        CUSTOMER_COL, *to_select_exprs(aliases)
    )


def build_restaurant_profile(orders: DataFrame) -> DataFrame:
    """Compute volume, customer count, timing, revenue and order trend per restaurant and status."""
    keys = ["restaurant_id", STATUS_COL]
    stats = GroupStats(
        inputs={**trend_input_columns(month_origin(orders)), "promo": is_promo()},
        totals={
            **ORDER_SPAN_AGGS,
            "promo_orders": "count_if(promo)",
            "paid": "sum(amount_paid_micros)",
            **trend_sum_exprs(["order"]),
        },
        medians=["order_hour"],
        distinct=[CUSTOMER_COL],
        favourites=["payment_id"],
    )

    def compute_stats(df: DataFrame, spread: bool) -> DataFrame:
        return stats.compute(df, keys, spread)

    sums = apply_with_skew_handling(
        filter_status(orders), "restaurant_id", compute_stats
    )
    return with_trends(sums, ["order"]).selectExpr(
        *keys,
        *ORDER_SPAN_AGGS,
        "coalesce(median_order_hour, 0) AS median_hour",
        "promo_orders",
        f"coalesce(paid, 0) / {MICROS_PER_UNIT} AS total_amount_paid",
        "distinct_customer_id AS distinct_customers",
        "coalesce(favourite_payment_id, 0) AS favourite_payment_id",
        "slope_order",
        "intercept_order",
    )


def compute_profile_counts(orders: DataFrame) -> DataFrame:
    """Count rows, customers, and customers with imputed or single-point features per status."""
    customer_aggs, status_structs = {}, []
    for status, code in STATUS_CODES.items():
        month = f"if({STATUS_COL} = {code}, trunc(order_date, 'month'), NULL)"
        customer_aggs[f"{status}_rows"] = f"count_if({STATUS_COL} = {code})"
        customer_aggs[f"{status}_one_month"] = f"min({month}) = max({month})"
        counts = {
            STATUS_COL: str(code),
            "order_rows": f"coalesce(sum({status}_rows), 0)",
            "customers": f"count_if({status}_rows > 0)",
            "only_this_status": f"count_if({status}_rows = success_rows + failed_rows)",
            "single_month": f"count_if({status}_one_month)",
            "undated": f"count_if({status}_rows > 0 AND {status}_one_month IS NULL)",
        }
        status_structs.append(F.expr(f"struct({', '.join(to_select_exprs(counts))})"))
    customers = aggregate(filter_customer_orders(orders), [CUSTOMER_COL], customer_aggs)
    return customers.agg(F.array(*status_structs).alias("statuses")).select(
        F.inline("statuses")
    )


def _profiles_from_sums(sums: DataFrame, settings: FeatureSettings) -> DataFrame:
    derived = with_trends(
        sums.selectExpr("*", *to_select_exprs(_timing_exprs(settings) | _money_exprs()))
    )
    statistics = {feature.statistic: feature.statistic for feature in PROFILE_FEATURES}
    return derived.selectExpr(
        CUSTOMER_COL, STATUS_COL, *to_select_exprs(statistics | _favourite_exprs())
    )


def _build_customer_stats(settings: FeatureSettings) -> GroupStats:
    totals = {
        **ORDER_SPAN_AGGS,
        **_DAY_MOMENTS.sums(),
        **_HOUR_MOMENTS.sums(),
        **{f"{flag}_orders": f"count_if({flag})" for flag in ORDER_FLAGS},
        **{f"{column}_count": f"count({column}_micros)" for column in MONEY_COLUMNS},
        **{f"{column}_sum": f"sum({column}_micros)" for column in MONEY_COLUMNS},
        **trend_sum_exprs(),
    }
    if settings.gaps_in_log_order:
        totals |= {"gap_sum": "sum(gap)", "gap_count": "count(gap)"}
    return GroupStats(
        inputs={
            "day": F.unix_date("order_date"),
            **build_order_flags(settings.wrap_midnight),
            **trend_input_columns(settings.month_origin),
        },
        totals=totals,
        medians=["day", "order_hour"],
        distinct=CATEGORY_COLUMNS,
        favourites=CATEGORY_COLUMNS,
    )


def _timing_exprs(settings: FeatureSettings) -> dict[str, str]:
    # In date order the gaps sum to last_order - first_order, so their mean needs no sort.
    gap_by_date = ratio("datediff(last_order, first_order)", "order_count - 1")
    return {
        "avg_timestamp": f"{_DAY_MOMENTS.mean()} * {SECONDS_PER_DAY}",
        "stddev_timestamp": f"{_DAY_MOMENTS.stddev()} * {SECONDS_PER_DAY}",
        "median_timestamp": f"coalesce(median_day, 0) * {SECONDS_PER_DAY}",
        "avg_hour": _HOUR_MOMENTS.mean(),
        "stddev_hour": _HOUR_MOMENTS.stddev(),
        "median_hour": "coalesce(median_order_hour, 0)",
        "avg_gap": (
            ratio("gap_sum", "gap_count") if settings.gaps_in_log_order else gap_by_date
        ),
    }


def _money_exprs() -> dict[str, str]:
    exprs = {}
    for column in MONEY_COLUMNS:
        exprs[f"avg_{column}"] = ratio(
            f"{column}_sum", f"{column}_count * {MICROS_PER_UNIT}D"
        )
        exprs[f"total_{column}"] = f"coalesce({column}_sum, 0) / {MICROS_PER_UNIT}"
    return exprs


def _favourite_exprs() -> dict[str, str]:
    return {
        f"favourite_{name}": f"coalesce(favourite_{name}, 0L)"
        for name in CATEGORY_COLUMNS
    }
