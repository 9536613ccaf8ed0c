"""Each customer's most frequent restaurant, payment method, city and platform."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from regulars.operators.group_stats import GroupStats, aggregate
from regulars.operators.orders import filter_customer_orders
from regulars.operators.skew import apply_with_skew_handling
from regulars.schema import CATEGORY_COLUMNS, CUSTOMER_COL, STATUS_COL

# An order packs into under 30 bytes, but its values need about 1 KB of hash table memory.
ORDERS_PER_TASK = 150_000


def compute_favourite_values(orders: DataFrame) -> DataFrame:
    """Compute the mode, its share and the tie count per customer, status and attribute."""
    keys = [CUSTOMER_COL, STATUS_COL, "attribute"]
    stack_args = ", ".join(f"'{name}', {name}" for name in CATEGORY_COLUMNS)

    def compute_mode_stats(df: DataFrame, _spread: bool) -> DataFrame:
        # Unlike unpivot, stack lets Spark see that the rows are still partitioned by customer.
        unpivoted = df.selectExpr(
            CUSTOMER_COL,
            STATUS_COL,
            f"stack({len(CATEGORY_COLUMNS)}, {stack_args}) AS (attribute, value)",
        )
        value_counts = (
            unpivoted.filter("value IS NOT NULL").groupBy(*keys, "value").count()
        )
        ties = aggregate(
            value_counts,
            [*keys, "count"],
            {"tied": "count(*)", "smallest": "min(value)"},
        )
        agg_exprs = {
            "distinct_values": "sum(tied)",
            "favourite": "max_by(smallest, count)",
            "favourite_rows": "max(count)",
            "favourite_share": "max(count) / sum(count * tied)",
            "tied_values": "max_by(tied, count)",
        }
        return aggregate(ties, keys, agg_exprs)

    customer_orders = filter_customer_orders(orders)
    return apply_with_skew_handling(
        customer_orders, CUSTOMER_COL, compute_mode_stats, rows_per_task=ORDERS_PER_TASK
    )


def compute_success_favourites(
    orders: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Return one row per customer with the mode of each attribute across successful orders.

    Ties resolve to the smallest value. A customer without any such value gets null, or no row.
    """
    stats = GroupStats(favourites=attributes)

    def compute_modes(df: DataFrame, spread: bool) -> DataFrame:
        return stats.compute(df, [CUSTOMER_COL], spread)

    modes = apply_with_skew_handling(
        filter_customer_orders(orders, "success"),
        CUSTOMER_COL,
        compute_modes,
        summarises=True,
    )
    return modes.withColumnsRenamed({f"favourite_{name}": name for name in attributes})
