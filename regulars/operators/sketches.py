"""Approximate aggregations using mergeable sketches, whose size is independent of group size."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regulars.functions.dates import epoch_seconds, month_number, year_month
from regulars.operators.group_stats import aggregate
from regulars.operators.orders import filter_customer_orders, filter_purchases
from regulars.schema import CUSTOMER_COL, STATUS_COL

# HyperLogLog with 2**14 registers has about 0.8% error; small sets stay compact and exact.
_HLL_BITS = 14
# At this accuracy, the approximate median has a rank error of at most 0.2%.
_MEDIAN_ACCURACY = 500


def estimate_customer_profile(orders: DataFrame) -> DataFrame:
    """Estimate median hour and date, and distinct restaurants, per customer and status in one pass."""
    agg_exprs = {
        "order_rows": "count(*)",
        "median_hour": f"percentile_approx(order_hour, 0.5, {_MEDIAN_ACCURACY})",
        "median_timestamp": f"percentile_approx(midnight, 0.5, {_MEDIAN_ACCURACY})",
        "distinct_restaurants": f"hll_sketch_estimate(hll_sketch_agg(restaurant_id, {_HLL_BITS}))",
    }
    customer_orders = filter_customer_orders(orders).withColumn(
        "midnight", epoch_seconds("order_date")
    )
    return aggregate(customer_orders, [CUSTOMER_COL, STATUS_COL], agg_exprs).fillna(
        0, list(agg_exprs)
    )


def estimate_active_customers(
    orders: DataFrame, as_of: date, window_months: tuple[int, ...] = (1, 3, 12)
) -> DataFrame:
    """Estimate distinct buyers over the trailing ``window_months``, per city and month with a purchase.

    One sketch is built per city and month; longer windows merge those sketches.
    """
    # Hash the IDs first because the sketch would skip an empty-string ID.
    monthly_sketches = (
        filter_purchases(orders, as_of)
        .filter("city_id IS NOT NULL")
        .groupBy("city_id", year_month("order_date").alias("year_month"))
        .agg(
            F.count("*").alias("order_count"),
            F.hll_sketch_agg(F.xxhash64(CUSTOMER_COL), _HLL_BITS).alias("buyers"),
        )
    )
    city_window = Window.partitionBy("city_id").orderBy(
        month_number("year_month", as_of)
    )
    trailing_counts = {
        f"customers_{months}m": F.hll_sketch_estimate(
            F.hll_union_agg("buyers").over(city_window.rangeBetween(1 - months, 0))
        )
        for months in window_months
    }
    return monthly_sketches.withColumns(trailing_counts).drop("buyers")


def find_heavy_hitters(orders: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the customers with at least ``min_share`` of all rows, which must be 0.0002 or more.

    A frequent-items sketch yields at most ``2 / min_share`` candidates with no false negatives.
    A second pass counts the candidates and puts all other customers in one group, which avoids a
    shuffle by customer and keeps the global window that computes the total small.
    """
    customer_ids = orders.select(CUSTOMER_COL).filter(F.isnotnull(CUSTOMER_COL))
    candidates = customer_ids.freqItems([CUSTOMER_COL], min_share / 2).selectExpr(
        f"explode({CUSTOMER_COL}_freqItems) AS candidate"
    )
    joined = customer_ids.join(
        F.broadcast(candidates), F.col(CUSTOMER_COL) == F.col("candidate"), "left"
    )
    return (
        aggregate(joined, ["candidate"], {"estimated_rows": "count(*)"})
        .selectExpr(
            f"candidate AS {CUSTOMER_COL}",
            "estimated_rows",
            "sum(estimated_rows) OVER () AS total_rows",
        )
        .filter(
            f"{CUSTOMER_COL} IS NOT NULL AND estimated_rows >= {min_share} * total_rows"
        )
    )
