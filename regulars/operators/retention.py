"""Customer retention, churn and reactivation over time.

Each operator takes the full order log and uses the purchases made up to ``as_of``. These are
first aggregated to one row per customer and month, or to a set of days, so the data per customer
is bounded by the date range even for the largest accounts.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regulars.functions.dates import months_until, recency_days, year_month
from regulars.operators.group_stats import aggregate
from regulars.operators.months import fill_missing_months
from regulars.operators.orders import filter_purchases
from regulars.schema import CUSTOMER_COL
from regulars.sources.tables import create_small_table


def cohort_retention(orders: DataFrame, as_of: date) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month."""
    monthly_purchases = _count_monthly_purchases(orders, as_of).withColumn(
        "cohort_month", F.min("year_month").over(Window.partitionBy(CUSTOMER_COL))
    )
    cohort_counts = aggregate(
        monthly_purchases,
        ["cohort_month", "age"],
        {"customers": "count(*)", "orders": "sum(orders)"},
    )
    cohorts = aggregate(
        cohort_counts,
        ["cohort_month"],
        {
            "span": "max(age)",
            "by_age": "map_from_entries(collect_list((age, (customers, orders))))",
        },
    )
    return (
        cohorts.selectExpr("*", "explode(sequence(0, span)) AS months_since")
        .selectExpr(
            "cohort_month",
            "months_since",
            "by_age[span].customers AS cohort_size",
            "coalesce(by_age[span - months_since].customers, 0) AS active_customers",
            "coalesce(by_age[span - months_since].orders, 0) AS order_count",
        )
        .withColumn("retention", F.expr("active_customers / cohort_size"))
    )


def compute_monthly_customer_flows(orders: DataFrame, as_of: date) -> DataFrame:
    """Count active (new, retained or reactivated) and lapsed customers per month."""
    customer_window = Window.partitionBy(CUSTOMER_COL).orderBy("year_month")
    gap_months = F.lag("age").over(customer_window) - F.col("age")
    monthly_purchases = _count_monthly_purchases(orders, as_of).withColumn(
        "pause", gap_months
    )
    flow_aggs = {
        "active_customers": "count(*)",
        "new_customers": "count_if(pause IS NULL)",
        "retained": "count_if(pause = 1)",
        "reactivated": "count_if(pause > 1)",
    }
    monthly_flows = fill_missing_months(
        aggregate(monthly_purchases, ["year_month"], flow_aggs), as_of
    ).drop("x")
    previous_active = F.lag("active_customers", default=0).over(
        Window.orderBy("year_month")
    )
    return monthly_flows.withColumn("lapsed", previous_active - F.col("retained"))


def estimate_time_to_second_order(orders: DataFrame, as_of: date) -> DataFrame:
    """Estimate the Kaplan-Meier curve of days between the first and second purchase dates.

    Customers with only one purchase date are censored at ``as_of``. Returns one row per duration.
    """
    customers = aggregate(
        filter_purchases(orders, as_of),
        [CUSTOMER_COL],
        {"days": "sort_array(collect_set(order_date))"},
    ).selectExpr("days[0] AS first_day", "get(days, 1) AS second_day")
    duration = F.coalesce(
        F.datediff("second_day", "first_day"), recency_days("first_day", as_of)
    )
    durations = aggregate(
        customers.withColumn("duration_days", duration),
        ["duration_days"],
        {"returned": "count(second_day)", "censored": "count_if(second_day IS NULL)"},
    )
    at_risk = F.expr("sum(returned + censored)").over(
        Window.orderBy(F.desc("duration_days"))
    )
    survival = F.product(F.expr("1 - returned / at_risk")).over(
        Window.orderBy("duration_days")
    )
    return durations.withColumn("at_risk", at_risk).select(
        "duration_days", "at_risk", "returned", "censored", survival.alias("still_away")
    )


def forecast_activity(
    orders: DataFrame, as_of: date, months_ahead: int = 12, max_state: int = 3
) -> DataFrame:
    """Forecast the activity of existing customers with a Markov chain.

    States are monthly order counts capped at ``max_state``, with transition probabilities estimated
    from history. A state with no observed outgoing transitions is absorbing, and no new customers
    are added. Spark counts the transitions; only the small count matrix is collected to the driver.
    """
    num_states = max_state + 1
    transition_counts, customer_counts = np.zeros((num_states, num_states)), np.zeros(
        num_states
    )
    for state, next_state, count in _count_state_transitions(
        orders, as_of, max_state
    ).collect():
        if next_state is None:
            customer_counts[state] = count
        else:
            transition_counts[state, next_state] = count
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)

    forecast = []
    for month in range(1, months_ahead + 1):
        customer_counts = customer_counts @ transition_matrix
        forecast += [
            (month, state, expected) for state, expected in enumerate(customer_counts)
        ]
    schema = "months_ahead int, state int, expected_customers double"
    return create_small_table(orders.sparkSession, forecast, schema)


def rank_restaurants_by_repeat_customers(
    orders: DataFrame, as_of: date, top_n: int = 10
) -> DataFrame:
    """Return each city's top restaurants by customers who purchased there on two or more days."""
    restaurant_keys = ["city_id", "restaurant_id"]
    restaurant_customers = aggregate(
        filter_purchases(orders, as_of).filter(
            "city_id IS NOT NULL AND restaurant_id IS NOT NULL"
        ),
        [*restaurant_keys, CUSTOMER_COL],
        {"came_back": "min(order_date) < max(order_date)"},
    )
    restaurants = aggregate(
        restaurant_customers,
        restaurant_keys,
        {"customers": "count(*)", "repeat_customers": "count_if(came_back)"},
    )
    # Spark applies the per-city top-N limit in each task before shuffling for this window.
    rank_window = Window.partitionBy("city_id").orderBy(
        F.desc("repeat_customers"), "customers", "restaurant_id"
    )
    return (
        restaurants.withColumn("city_rank", F.row_number().over(rank_window))
        .filter(F.col("city_rank") <= top_n)
        .select(*restaurant_keys, "city_rank", "customers", "repeat_customers")
        .withColumn("repeat_rate", F.expr("repeat_customers / customers"))
    )


def _count_monthly_purchases(orders: DataFrame, as_of: date) -> DataFrame:
    """Count purchases per customer and month; ``age`` is the number of months before ``as_of``."""
    return (
        filter_purchases(orders, as_of)
        .groupBy(CUSTOMER_COL, year_month("order_date").alias("year_month"))
        .agg(F.count("*").alias("orders"))
        .withColumn("age", months_until("year_month", as_of))
    )


def _count_state_transitions(
    orders: DataFrame, as_of: date, max_state: int
) -> DataFrame:
    """Count transitions from ``state`` to ``next_state``, which is null after the last month.

    Inactive months are never expanded into rows. Each active month accounts for the inactive
    period that follows it, which ends at the customer's next active month or at ``as_of``.
    """
    customer_window = Window.partitionBy(CUSTOMER_COL).orderBy("year_month")
    state = F.least("orders", F.lit(max_state))
    active_months = _count_monthly_purchases(orders, as_of).select(
        state.alias("level"),
        F.lead(state).over(customer_window).alias("next_level"),
        (F.col("age") - F.lead("age", default=-1).over(customer_window) - 1).alias(
            "silence"
        ),
    )
    # The three rows count transitions out of the active month, within the inactive period, and
    # out of the inactive period.
    transitions = active_months.selectExpr("""stack(3,
            level, if(silence = 0, next_level, 0L), 1L,
            0L, 0L, greatest(silence - 1, 0L),
            0L, next_level, least(silence, 1L)
        ) AS (state, next_state, count)""")
    return transitions.groupBy("state", "next_state").sum("count")
