"""Ingestion, data quality checks and incremental updates for orders and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regulars.jobs import loading, upkeep
from regulars.jobs.feature_tables import build_labelled_features
from regulars.operators import audits
from regulars.operators.features import pack_features
from regulars.plans.defaults import FEED_BATCHES, FEED_END, LOG_END, SETTINGS
from regulars.schema import ORDER_COLUMNS
from regulars.session import run_in_parallel
from regulars.sources.csv_exports import file_report, parse_lines
from regulars.sources.tables import label_rows, order_feed, order_log, read_table
from regulars.sources.workspace import Workspace


def load_order_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the order exports into typed rows and quarantine invalid lines."""
    lines = read_table(spark, data_dir, "order_file_lines")
    return loading.load_orders(lines, Workspace.open(spark, out_dir)).drop("line_no")


def load_label_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the label exports into typed rows and quarantine invalid lines."""
    lines = read_table(spark, data_dir, "label_file_lines")
    return loading.load_labels(lines, Workspace.open(spark, out_dir)).drop("line_no")


def order_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accepted and rejected lines in each order export, by rejection reason."""
    return file_report(
        parse_lines(read_table(spark, data_dir, "order_file_lines"), ORDER_COLUMNS)
    )


def labelled_features_from_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the labelled feature matrix from the raw order and label exports."""
    workspace = Workspace.open(spark, out_dir)
    orders, labels = run_in_parallel(
        spark,
        lambda loader: loader(spark, data_dir, workspace.root),
        (load_order_files, load_label_files),
    )
    return pack_features(build_labelled_features(orders, labels, SETTINGS, workspace))


def order_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data quality issues in the order log that distort features."""
    return audits.audit_order_log(order_log(spark, data_dir), LOG_END)


def label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose labels would break or bias training."""
    return audits.audit_labels(order_log(spark, data_dir), label_rows(spark, data_dir))


def repeated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate orders in the order log."""
    return audits.find_duplicate_orders(order_log(spark, data_dir))


def merge_order_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the change feed's inserts, updates and deletes, and return the stored order log."""
    workspace = Workspace.open(spark, out_dir)
    return upkeep.merge_feed(
        order_log(spark, data_dir), order_feed(spark, data_dir), workspace, FEED_BATCHES
    )


def refresh_customer_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored feature table through the end of the change feed."""
    orders = order_log(spark, data_dir)
    feed = order_feed(spark, data_dir)
    workspace = Workspace.open(spark, out_dir)
    return pack_features(
        upkeep.refresh_features(orders, feed, SETTINGS, FEED_END, workspace)
    )
