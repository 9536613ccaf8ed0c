"""Feature statistics and approximate aggregations over the order log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from regulars.catalogue import FeatureSettings
from regulars.operators import screening, sketches
from regulars.operators.features import customer_features
from regulars.operators.labels import clean_labels
from regulars.operators.orders import up_to
from regulars.plans.defaults import DRIFT_BASELINE, LOG_END, SETTINGS
from regulars.schema import CUSTOMER_COL
from regulars.session import run_in_parallel
from regulars.sources.tables import label_rows, order_log


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's range, standard deviation, class means and label correlation."""
    labels = clean_labels(label_rows(spark, data_dir))
    return screening.summarise_features(
        _features(spark, data_dir).join(labels, CUSTOMER_COL)
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations to identify redundant features."""
    return screening.compute_feature_correlations(_features(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles for each feature."""
    return screening.estimate_feature_quantiles(_features(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift over the last six months of the order log."""
    orders = order_log(spark, data_dir)

    def build_features_as_of(as_of_date: date) -> DataFrame:
        return customer_features(up_to(orders, as_of_date), FeatureSettings(as_of_date))

    return screening.compute_feature_drift(
        *run_in_parallel(spark, build_features_as_of, (DRIFT_BASELINE, LOG_END))
    )


def approx_customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate medians and distinct restaurant counts per customer and status."""
    return sketches.estimate_customer_profile(order_log(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active customers per city over rolling 1-, 3- and 12-month windows."""
    return sketches.estimate_active_customers(order_log(spark, data_dir), LOG_END)


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: shared and company accounts with at least 0.2% of all orders."""
    return sketches.find_heavy_hitters(order_log(spark, data_dir))


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_features(order_log(spark, data_dir), SETTINGS)
