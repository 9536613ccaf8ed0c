"""Streaming customer tables: running profiles, monthly totals and returning customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.functions.dates import year_month
from regulars.functions.flags import is_promo
from regulars.functions.formulas import Moments
from regulars.functions.money import MICROS_PER_UNIT, from_micros, to_micros
from regulars.jobs.upkeep import OrderStore
from regulars.operators.feed import filter_new_orders
from regulars.operators.group_stats import aggregate, mode_from_counts_sql
from regulars.operators.orders import filter_customer_orders, filter_dated_orders
from regulars.operators.profiles import ORDER_SPAN_AGGS
from regulars.schema import CUSTOMER_COL, MONEY_COLUMNS, ORDER_COLUMNS, STATUS_COL
from regulars.sources.workspace import Workspace
from regulars.streaming.runner import (
    StreamJob,
    deduplicate_messages,
    start_foreach_batch,
)

_HIGH_UNIT = 1_000_000 * MICROS_PER_UNIT
_HOUR_MOMENTS = Moments("order_hour")
_VISIT_AGGS = {
    "visits": "count(*)",
    **_HOUR_MOMENTS.sums(),
    "promo_orders": "count_if(promo)",
    "paid": "sum(paid)",
}


def track_customer_totals(
    messages: DataFrame, workspace: Workspace, interval: str | None = None
) -> StreamJob:
    """Maintain ``customer_totals``: a running profile of new orders per customer and status.

    The streaming state is also keyed by restaurant, so distinct counts and favourites stay exact
    with fixed-size state rows. Each batch re-aggregates only the affected customers.
    """
    profile_keys = [CUSTOMER_COL, STATUS_COL]
    orders = deduplicate_messages(
        filter_customer_orders(filter_new_orders(messages)), *ORDER_COLUMNS
    ).withColumns(
        {
            "promo": is_promo(),
            "paid": to_micros("amount_paid"),
            # Table keys cannot be null, but orders without a restaurant must still be counted.
            "restaurant": F.expr("coalesce(string(restaurant_id), '')"),
        }
    )
    visit_totals = aggregate(
        orders,
        [*profile_keys, "restaurant", "restaurant_id"],
        ORDER_SPAN_AGGS | _VISIT_AGGS,
    )
    visits_table = workspace.keyed_table(
        "customer_visits", [*profile_keys, "restaurant"]
    )
    visits_table.create_empty(visit_totals.schema)
    totals_table = workspace.keyed_table("customer_totals", profile_keys)
    totals_table.create_empty(_aggregate_customer_totals(visits_table.read()).schema)

    def process_batch(batch_number: int, changed_visits: DataFrame) -> None:
        affected_customers = visits_table.apply(batch_number, changed_visits).select(
            CUSTOMER_COL
        )
        totals_table.apply(
            batch_number,
            _aggregate_customer_totals(
                visits_table.lookup(affected_customers, skewed=True)
            ),
        )

    query = start_foreach_batch(
        visit_totals, process_batch, workspace, "customer_totals", interval
    )
    return StreamJob([query], totals_table.read)


def track_monthly_activity(
    orders: DataFrame,
    messages: DataFrame,
    workspace: Workspace,
    interval: str | None = None,
) -> StreamJob:
    """Maintain ``monthly_activity``: order log and feed totals per customer, status and month.

    Each batch is merged into a stored copy of the log. Totals are updated incrementally by
    subtracting the old rows and adding their replacements, so history is never re-aggregated.
    """
    order_store = OrderStore(workspace, "monthly_activity_orders")
    order_store.create(orders)
    totals_table = workspace.totals_table(
        "monthly_activity", [CUSTOMER_COL, STATUS_COL, "year_month"], "order_count"
    )
    totals_table.create(_compute_monthly_deltas(orders.withColumn("sign", F.lit(1))))
    staging_table = workspace.table("monthly_activity_inbox")

    def process_batch(batch_number: int, batch_df: DataFrame) -> None:
        order_store.merge(
            staging_table.write(batch_df, number=batch_number), batch_number
        )
        totals_table.add(
            batch_number,
            _compute_monthly_deltas(order_store.changes(after=batch_number - 1)),
        )

    def read_totals() -> DataFrame:
        amounts = {
            column: from_micros(F.expr(f"{column}_high * {_HIGH_UNIT} + {column}_low"))
            for column in MONEY_COLUMNS
        }
        return (
            totals_table.read()
            .withColumns(amounts)
            .select(*totals_table.keys, "order_count", *amounts)
        )

    query = start_foreach_batch(
        messages, process_batch, workspace, "monthly_activity", interval
    )
    return StreamJob([query], read_totals)


def track_returns(
    orders: DataFrame,
    messages: DataFrame,
    workspace: Workspace,
    interval: str | None = None,
) -> StreamJob:
    """Maintain ``returned_customers``: each known customer's first purchase after those logged.

    Keeping the earliest message is idempotent under redelivery, so no deduplication state is needed.
    """
    known_customers_table = workspace.keyed_table("known_customers", [CUSTOMER_COL])
    logged_orders = filter_dated_orders(filter_customer_orders(orders, "success"))
    known_customers_table.create(
        aggregate(
            logged_orders, [CUSTOMER_COL], {"last_logged_order": "max(order_date)"}
        )
    )
    purchases = filter_dated_orders(
        filter_customer_orders(filter_new_orders(messages), "success")
    )
    staging_table = workspace.table("returned_customers_inbox")
    returns_table = workspace.keyed_table("returned_customers", [CUSTOMER_COL])
    returns_table.create_empty(
        _find_return_purchases(
            _get_first_purchase_per_day(purchases), known_customers_table.read()
        ).schema
    )

    def process_batch(batch_number: int, batch_df: DataFrame) -> None:
        daily_purchases = staging_table.write(
            _get_first_purchase_per_day(batch_df), number=batch_number
        )
        customer_ids = daily_purchases.select(CUSTOMER_COL)
        candidates = _find_return_purchases(
            daily_purchases, known_customers_table.lookup(customer_ids)
        ).unionByName(returns_table.lookup(customer_ids, before=batch_number))
        earliest = F.min_by(
            F.struct(*candidates.columns), F.struct("returned_at", "message_id")
        )
        first_returns = candidates.groupBy(CUSTOMER_COL).agg(earliest.alias("row"))
        returns_table.apply(batch_number, first_returns.select("row.*"))

    query = start_foreach_batch(
        purchases, process_batch, workspace, "returned_customers", interval
    )
    return StreamJob([query], returns_table.read)


def _aggregate_customer_totals(visits: DataFrame) -> DataFrame:
    aggs = {
        "order_count": "sum(order_count)",
        "first_order": "min(first_order)",
        "last_order": "max(last_order)",
        **{name: f"sum({name})" for name in _VISIT_AGGS},
        "restaurants": "count(restaurant_id)",
        "favourite": mode_from_counts_sql("restaurant_id", "visits"),
    }
    return aggregate(visits, [CUSTOMER_COL, STATUS_COL], aggs).selectExpr(
        CUSTOMER_COL,
        STATUS_COL,
        *ORDER_SPAN_AGGS,
        f"{_HOUR_MOMENTS.mean()} AS avg_hour",
        f"{_HOUR_MOMENTS.stddev()} AS stddev_hour",
        "promo_orders",
        f"coalesce(paid, 0) / {MICROS_PER_UNIT} AS total_amount_paid",
        "restaurants AS distinct_restaurants",
        "coalesce(favourite, 0) AS favourite_restaurant_id",
    )


def _compute_monthly_deltas(signed_orders: DataFrame) -> DataFrame:
    """Compute the deltas to the monthly totals from rows with a ``sign`` of 1 or -1.

    Whole millions are summed separately from the remainder. Otherwise a huge mistyped amount would
    cost the total its cent-level precision, which a later correction could not restore.
    """
    derived_columns = {"year_month": year_month("order_date")}
    aggs = {"order_count": "sum(sign)"}
    for column in MONEY_COLUMNS:
        derived_columns[column] = F.col("sign") * to_micros(column)
        aggs[f"{column}_high"] = f"sum(rint({column} / {_HIGH_UNIT}))"
        aggs[f"{column}_low"] = (
            f"sum({column} - rint({column} / {_HIGH_UNIT}) * {_HIGH_UNIT})"
        )
    prepared = filter_dated_orders(filter_customer_orders(signed_orders)).withColumns(
        derived_columns
    )
    return aggregate(prepared, [CUSTOMER_COL, STATUS_COL, "year_month"], aggs)


def _get_first_purchase_per_day(purchases: DataFrame) -> DataFrame:
    """Return the earliest message per customer and order date, to limit skew in the join."""
    return aggregate(
        purchases,
        [CUSTOMER_COL, "order_date"],
        {"message": "min((sent_at, message_id))"},
    )


def _find_return_purchases(
    daily_purchases: DataFrame, known_customers: DataFrame
) -> DataFrame:
    return (
        daily_purchases.join(known_customers, CUSTOMER_COL)
        .filter("order_date > last_logged_order")
        .selectExpr(
            CUSTOMER_COL,
            "last_logged_order",
            "message.message_id",
            "message.sent_at AS returned_at",
            "datediff(order_date, last_logged_order) AS days_away",
        )
    )
