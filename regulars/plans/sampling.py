"""Train/test splits, class balancing and cross-validation folds for labelled customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regulars.operators import sampling
from regulars.operators.labels import get_labelled_customers
from regulars.schema import CUSTOMER_COL, LABEL_COL
from regulars.sources.folders import materialize
from regulars.sources.tables import label_rows, order_log
from regulars.sources.workspace import Workspace


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 70/30 train/test split with exact sizes."""
    return sampling.holdout_split(_load_labelled_customers(spark, data_dir))


def oversample_minority(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Oversample the minority class, write the balanced set and return per-customer copy counts."""
    return _write_balanced_set(spark, data_dir, out_dir, "oversampling")


def undersample_majority(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Undersample the majority class, write the balanced set and flag the customers it includes."""
    copy_counts = _write_balanced_set(spark, data_dir, out_dir, "undersampling")
    return copy_counts.selectExpr(CUSTOMER_COL, LABEL_COL, "copies > 0 AS kept")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to five stratified folds, repeated three times."""
    return sampling.stratified_folds(_load_labelled_customers(spark, data_dir)).select(
        CUSTOMER_COL, "repeat_no", LABEL_COL, "fold"
    )


def balanced_fold_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all 15 cross-validation splits, oversampling only the training folds."""
    return sampling.fold_sets(_load_labelled_customers(spark, data_dir), "oversampling")


def _load_labelled_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        get_labelled_customers(order_log(spark, data_dir), label_rows(spark, data_dir))
    )


def _write_balanced_set(
    spark: SparkSession, data_dir: str, out_dir: str | None, sampler: str
) -> DataFrame:
    copy_counts = materialize(
        sampling.balance(_load_labelled_customers(spark, data_dir), sampler)
    )
    Workspace.open(spark, out_dir).table(f"balanced_by_{sampler}").write(
        sampling.replicate_rows(copy_counts)
    )
    return copy_counts
