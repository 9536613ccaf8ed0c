"""Recency, frequency and monetary value (RFM) metrics and scores per customer."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.functions.dates import recency_days
from regulars.functions.formulas import to_select_exprs
from regulars.functions.money import sum_money
from regulars.operators.orders import filter_purchases
from regulars.operators.running import with_running_totals
from regulars.schema import CUSTOMER_COL
from regulars.sources.folders import materialize

# Ranking expression for each score, signed so that higher is better.
_RFM_RANKING_EXPRS = {
    "r_score": "double(-recency_days)",
    "f_score": "double(order_count)",
    "m_score": "spend",
}


def compute_rfm_values(orders: DataFrame, as_of: date) -> DataFrame:
    """Compute ``recency_days``, ``order_count`` and ``spend`` per purchaser up to ``as_of``."""
    totals = (
        filter_purchases(orders, as_of)
        .groupBy(CUSTOMER_COL)
        .agg(
            F.max("order_date").alias("last"),
            F.count("*").alias("order_count"),
            sum_money("amount_paid").alias("spend"),
        )
    )
    recency = recency_days("last", as_of).alias("recency_days")
    return totals.select(CUSTOMER_COL, recency, "order_count", "spend")


def compute_rfm_scores(orders: DataFrame, as_of: date, num_bins: int = 5) -> DataFrame:
    """Score each metric from 1 to ``num_bins`` by the fraction of customers ranked strictly lower.

    Ties get equal scores, so each bin is defined by its lowest value. Comparing customers with
    these few thresholds avoids a skewed join to a ranking table, where the half of customers who
    ordered once would all share one join key.
    """
    customers = materialize(
        compute_rfm_values(orders, as_of).withColumn("spend", F.round("spend", 2))
    )
    metrics = customers.selectExpr(*to_select_exprs(_RFM_RANKING_EXPRS)).unpivot(
        [], list(_RFM_RANKING_EXPRS), "score", "merit"
    )
    counts = metrics.groupBy("score", "merit").count()
    thresholds = (
        with_running_totals(counts, ["score"], ["merit"], ["count"])
        .groupBy("score", F.expr(f"1 + {num_bins} * count_before DIV count_overall"))
        .min("merit")
    )
    scores = dict.fromkeys(_RFM_RANKING_EXPRS, F.lit(1))
    for score_col, score, threshold in sorted(thresholds.collect()):
        scores[score_col] = F.when(
            F.expr(_RFM_RANKING_EXPRS[score_col]) >= threshold, score
        ).otherwise(scores[score_col])
    return customers.withColumns(scores)
