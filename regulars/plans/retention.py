"""Retention reports that do not require a trained model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regulars.operators import labels, retention, return_rates, rfm, sequences
from regulars.plans.defaults import LABEL_CUTOFFS, LOG_END
from regulars.sources.tables import label_rows, order_log


def derive_return_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive 90-day return labels and days to return for existing customers at each month end."""
    return labels.derive_return_labels(order_log(spark, data_dir), LABEL_CUTOFFS)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-by-month retention for each monthly acquisition cohort."""
    return retention.cohort_retention(order_log(spark, data_dir), LOG_END)


def monthly_customer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and lapsed customers per month."""
    return retention.compute_monthly_customer_flows(order_log(spark, data_dir), LOG_END)


def time_to_second_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve for the time from first to second order."""
    return retention.estimate_time_to_second_order(order_log(spark, data_dir), LOG_END)


def activity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast existing customer counts by order frequency for each of the next 12 months."""
    return retention.forecast_activity(order_log(spark, data_dir), LOG_END)


def restaurant_repeat_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten restaurants in each city by number of repeat customers."""
    return retention.rank_restaurants_by_repeat_customers(
        order_log(spark, data_dir), LOG_END
    )


def failure_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each failed order to the customer's next successful order, if any."""
    return sequences.compute_failure_recovery(order_log(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return rfm.compute_rfm_scores(order_log(spark, data_dir), LOG_END)


def return_rate_by_favourite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return rates by favourite restaurant, payment method, city and platform."""
    return return_rates.compute_return_rate_by_favourite(*_read_inputs(spark, data_dir))


def return_rate_by_first_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return rates for every combination of first-order attributes."""
    return return_rates.compute_return_rate_by_first_order(
        *_read_inputs(spark, data_dir)
    )


def recency_rule_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the F1 score of a recency-only rule at every threshold up to one year."""
    return return_rates.evaluate_recency_rules(*_read_inputs(spark, data_dir), LOG_END)


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return order_log(spark, data_dir), label_rows(spark, data_dir)
