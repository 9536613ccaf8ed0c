"""Customer return rate analysis, computed directly from orders and labels without a model."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regulars.functions.dates import recency_days
from regulars.functions.flags import (
    MEAL_HOURS,
    is_free_delivery,
    is_meal_order,
    is_promo,
)
from regulars.operators.favourites import compute_success_favourites
from regulars.operators.group_stats import aggregate
from regulars.operators.labels import clean_labels, get_labelled_customers
from regulars.operators.metrics import with_f1
from regulars.operators.orders import filter_customer_orders, filter_dated_orders
from regulars.schema import CATEGORY_COLUMNS, CUSTOMER_COL, LABEL_COL, STATUS_COL


def compute_return_rate_by_favourite(orders: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute return rates by favourite restaurant, payment method, city and platform (0 if none)."""
    favourites = (
        get_labelled_customers(orders, labels)
        .join(
            compute_success_favourites(orders, CATEGORY_COLUMNS), CUSTOMER_COL, "left"
        )
        .fillna(0, list(CATEGORY_COLUMNS))
        .unpivot(LABEL_COL, list(CATEGORY_COLUMNS), "attribute", "favourite")
    )
    return _with_return_rate(
        _count_returning_customers(favourites, ["attribute", "favourite"])
    )


def compute_return_rate_by_first_order(
    orders: DataFrame, labels: DataFrame
) -> DataFrame:
    """Compute return rates over a cube of first-order attributes; ``'all'`` marks a subtotal."""
    flags = {
        "failed": F.col(STATUS_COL) == 1,
        "promo": is_promo(),
        "free_delivery": is_free_delivery(),
    }
    attributes = F.struct(
        "order_hour", *(flag.alias(name) for name, flag in flags.items())
    )
    first_orders = (
        filter_dated_orders(filter_customer_orders(orders))
        .groupBy(CUSTOMER_COL)
        .agg(F.min_by(attributes, F.struct("order_date", "order_seq")).alias("first"))
        .join(clean_labels(labels), CUSTOMER_COL)
        .select(LABEL_COL, "first.*")
    )
    meals = (F.when(is_meal_order(meal), meal) for meal in MEAL_HOURS)
    dimensions = {name: F.when(F.col(name), "yes").otherwise("no") for name in flags}
    dimensions["meal"] = F.coalesce(*meals, F.lit("unknown"))
    # The cube expands its input 16x, so pre-aggregate customers into the 40 base groups.
    base_counts = _count_returning_customers(
        first_orders.withColumns(dimensions), list(dimensions)
    )
    cube = base_counts.cube(*dimensions).agg(
        *(F.sum(name).alias(name) for name in ("customers", "returners"))
    )
    return _with_return_rate(cube.fillna("all", list(dimensions)))


def evaluate_recency_rules(
    orders: DataFrame, labels: DataFrame, as_of: date, max_threshold: int = 365
) -> DataFrame:
    """Evaluate "returns if recency <= ``max_days``" for thresholds of 0 to ``max_threshold`` days.

    Each customer is counted once, at the lowest threshold that includes them. Cumulative sums over
    those ``max_threshold + 2`` buckets then give the confusion matrix for every threshold.
    """
    overflow_bucket = max_threshold + 1
    customers = aggregate(
        filter_customer_orders(orders),
        [CUSTOMER_COL],
        {"last": "max(if(is_failed = 0, order_date, NULL))"},
    ).join(clean_labels(labels), CUSTOMER_COL)
    recency = F.coalesce(recency_days("last", as_of), F.lit(overflow_bucket))
    bucketed = customers.select(
        F.least(F.greatest(recency, F.lit(0)), F.lit(overflow_bucket)).alias(
            "max_days"
        ),
        LABEL_COL,
    )
    thresholds = orders.sparkSession.range(0, overflow_bucket, 1, 1).selectExpr(
        "int(id) AS max_days"
    )
    bucket_counts = aggregate(
        bucketed.unionByName(thresholds, allowMissingColumns=True),
        ["max_days"],
        {
            "returners": f"count_if({LABEL_COL} = 1)",
            "lost": f"count_if({LABEL_COL} = 0)",
        },
    )
    confusion_counts = bucket_counts.selectExpr(
        "max_days",
        "sum(returners) OVER (ORDER BY max_days) AS tp",
        "sum(lost) OVER (ORDER BY max_days) AS fp",
        "sum(returners) OVER (ORDER BY max_days DESC) - returners AS fn",
        "sum(lost) OVER (ORDER BY max_days DESC) - lost AS tn",
    )
    rules = with_f1(confusion_counts.filter(F.col("max_days") <= max_threshold))
    return rules.withColumn(
        "is_best", F.row_number().over(Window.orderBy(F.desc("f1"), "max_days")) == 1
    )


def _count_returning_customers(
    customers: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    return aggregate(
        customers,
        group_cols,
        {"customers": "count(*)", "returners": f"count_if({LABEL_COL} = 1)"},
    )


def _with_return_rate(counts: DataFrame) -> DataFrame:
    return counts.withColumn("return_rate", F.expr("returners / customers"))
