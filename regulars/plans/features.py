"""Queries for customer features and their intermediate transformations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.catalogue import FeatureSettings
from regulars.jobs import feature_tables
from regulars.jobs.feature_tables import TrainingTable
from regulars.operators import favourites, months, orders, profiles, sequences, trends
from regulars.operators.features import pack_features
from regulars.plans.defaults import LOG_END, SETTINGS, SNAPSHOT_CUTOFFS
from regulars.schema import ORDER_COLUMNS
from regulars.session import run_in_parallel
from regulars.sources.holdouts import read_holdout, write_holdout
from regulars.sources.tables import label_rows, order_log, union_all
from regulars.sources.workspace import Workspace


def filter_status(
    spark: SparkSession, data_dir: str, status: str = "failed"
) -> DataFrame:
    """Return the orders with the given status (failed by default), excluding their notes."""
    return orders.filter_status(order_log(spark, data_dir), status).select(
        "order_seq", *ORDER_COLUMNS
    )


def order_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each order's timestamp, month index, and delivery, promotion and meal flags."""
    return orders.derive_order_flags(order_log(spark, data_dir))


def order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days since the previous order per customer and status, in date and log order."""
    return sequences.compute_order_gaps(order_log(spark, data_dir))


def month_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last month of the order log."""
    return months.get_month_bounds(order_log(spark, data_dir))


def month_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every month that the log spans, numbered from 1, including months with no orders."""
    return months.build_month_calendar(order_log(spark, data_dir))


def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, vouchers, fees and payments per customer, status and active month."""
    return trends.monthly_activity(order_log(spark, data_dir))


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's monthly history as five aligned arrays per status."""
    return trends.build_monthly_series(monthly_activity(spark, data_dir))


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit linear trends to monthly order counts and amounts per customer and status."""
    return trends.compute_monthly_trends(order_log(spark, data_dir))


def zero_filled_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit linear trends per customer, counting inactive months as zero."""
    return trends.compute_zero_filled_trends(order_log(spark, data_dir), LOG_END)


def favourite_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's favourite restaurant, payment method, city and platform."""
    return favourites.compute_favourite_values(order_log(spark, data_dir))


def profile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in each status profile."""
    return profiles.compute_profile_counts(order_log(spark, data_dir))


def restaurant_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order profile for each restaurant and status."""
    return profiles.build_restaurant_profile(order_log(spark, data_dir))


def success_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a 38-column profile of each customer's successful orders."""
    workspace = Workspace.open(spark, out_dir)
    return feature_tables.build_profile(
        order_log(spark, data_dir), SETTINGS, "success", workspace
    )


def failed_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a 38-column profile of each customer's failed orders."""
    workspace = Workspace.open(spark, out_dir)
    return feature_tables.build_profile(
        order_log(spark, data_dir), SETTINGS, "failed", workspace
    )


def customer_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: FeatureSettings = SETTINGS,
) -> DataFrame:
    """Write the wide customer feature table and return it with the profiles packed into arrays."""
    workspace = Workspace.open(spark, out_dir)
    return pack_features(
        feature_tables.build_feature_table(
            order_log(spark, data_dir), settings, workspace
        )
    )


def legacy_customer_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the wide feature table for legacy models, with gaps in log order and no supper orders."""
    return customer_features(spark, data_dir, out_dir, FeatureSettings.legacy(LOG_END))


def feature_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each customer's 76 features as named columns, with the label (null if unlabelled)."""
    return feature_tables.build_labelled_features(
        order_log(spark, data_dir),
        label_rows(spark, data_dir),
        SETTINGS,
        Workspace.open(spark, out_dir),
    )


def materialize_training_table(workspace: Workspace, data_dir: str) -> TrainingTable:
    """Build and write the training table for a data directory."""
    spark = workspace.spark
    return feature_tables.build_training_table(
        order_log(spark, data_dir), label_rows(spark, data_dir), SETTINGS, workspace
    )


def training_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each labelled customer's 76 features, label and 70/30 train/test split assignment."""
    return pack_features(
        materialize_training_table(Workspace.open(spark, out_dir), data_dir).labelled()
    )


def holdout_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export both splits of the training table as CSV and read them back."""
    workspace = Workspace.open(spark, out_dir)
    table = materialize_training_table(workspace, data_dir)

    def round_trip(split: str) -> DataFrame:
        write_holdout(table.split(split), workspace.holdout(split))
        return read_holdout(workspace.holdout(split)).withColumn("split", F.lit(split))

    return pack_features(
        union_all(run_in_parallel(spark, round_trip, ("train", "test")))
    )


def feature_snapshots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill point-in-time snapshots of the labelled features for three cutoff dates."""
    workspace = Workspace.open(spark, out_dir)
    return pack_features(
        feature_tables.backfill_snapshots(
            order_log(spark, data_dir), SNAPSHOT_CUTOFFS, workspace
        )
    )
