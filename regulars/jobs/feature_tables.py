"""Jobs that build and write feature tables from the order log."""

from __future__ import annotations

import logging
import warnings
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from regulars.catalogue import FeatureSettings
from regulars.operators.features import (
    pivot_status_profiles,
    customer_features,
    to_feature_matrix,
)
from regulars.operators.labels import (
    RETURN_WINDOW_DAYS,
    attach_labels,
    attach_return_labels,
    get_labelled_customers,
)
from regulars.operators.months import month_origin, resolve_month_origin
from regulars.operators.orders import up_to
from regulars.operators.profiles import build_profile_for_status, build_status_profiles
from regulars.operators.sampling import DEFAULT_SEED, DEFAULT_TRAIN_SIZE, holdout_split
from regulars.schema import CUSTOMER_COL, LABEL_COL, STATUS_COL, STATUS_CODES
from regulars.session import run_in_parallel
from regulars.sources.folders import materialize
from regulars.sources.tables import union_all
from regulars.sources.workspace import Workspace

log = logging.getLogger(__name__)


def build_profile(
    orders: DataFrame, settings: FeatureSettings, status: str, workspace: Workspace
) -> DataFrame:
    """Write the profile for one status to ``<status>_profile`` and log its customer count."""
    observation = Observation()
    profile_df = build_profile_for_status(orders, settings, status).observe(
        observation, F.count("*").alias(status)
    )
    return workspace.table(f"{status}_profile").write(
        profile_df, describe=lambda _: _log_profile_counts(observation)
    )


def build_feature_table(
    orders: DataFrame, settings: FeatureSettings, workspace: Workspace
) -> DataFrame:
    """Write the wide ``customer_features`` table and log the customer count per profile."""
    observation = Observation()
    count_exprs = (
        F.count_if(F.col(STATUS_COL) == code).alias(status)
        for status, code in STATUS_CODES.items()
    )
    profiles_df = build_status_profiles(orders, settings).observe(
        observation, *count_exprs
    )
    features_df = pivot_status_profiles(profiles_df, settings.as_of)
    return workspace.table("customer_features").write(
        features_df, describe=lambda _: _log_profile_counts(observation)
    )


def _log_profile_counts(observation: Observation) -> dict:
    """Log per-profile customer counts observed during a write and return them for its manifest."""
    for status, customer_count in observation.get.items():
        log.info("%s profile: %d customers", status, customer_count)
    return {"customers": observation.get}


def build_labelled_features(
    orders: DataFrame,
    labels: DataFrame,
    settings: FeatureSettings,
    workspace: Workspace,
) -> DataFrame:
    """Write every customer's model inputs and label (null if missing) to ``labelled_features``."""
    features_df = to_feature_matrix(customer_features(orders, settings))
    return workspace.table("labelled_features").write(
        attach_labels(features_df, labels)
    )


@dataclass(frozen=True)
class TrainingTable:
    """A stored table of model inputs, label and ``split``, and the settings it was built with."""

    customers: DataFrame
    settings: FeatureSettings

    def split(self, name: str) -> DataFrame:
        """Return the ``'train'``, ``'test'`` or ``'unlabelled'`` rows using partition pruning."""
        return self.customers.filter(F.col("split") == name)

    def labelled(self) -> DataFrame:
        """Return the rows in the train and test splits."""
        return self.customers.filter("split IN ('train', 'test')")


def build_training_table(
    orders: DataFrame,
    labels: DataFrame,
    settings: FeatureSettings,
    workspace: Workspace,
    train_size: float = DEFAULT_TRAIN_SIZE,
    seed: int = DEFAULT_SEED,
) -> TrainingTable:
    """Write ``training_table``, partitioned into train, test and unlabelled customers.

    Splits are assigned using only ids and labels to avoid sorting or shuffling the wide rows.
    """
    splits_df = holdout_split(
        materialize(get_labelled_customers(orders, labels)), train_size, seed
    )
    settings = resolve_month_origin(settings, orders)
    features_df = to_feature_matrix(customer_features(orders, settings))
    training_df = features_df.join(
        splits_df.select(CUSTOMER_COL, LABEL_COL, "split"), CUSTOMER_COL, "left"
    )
    training_df = training_df.fillna("unlabelled", ["split"])
    stored_df = workspace.table("training_table").write(
        training_df, partition_by=["split"]
    )
    return TrainingTable(stored_df, settings)


def backfill_snapshots(
    orders: DataFrame,
    cutoffs: Sequence[date],
    workspace: Workspace,
    replace: bool = False,
) -> DataFrame:
    """Write point-in-time model inputs for each cutoff, with labels from the following 90 days.

    Each cutoff is a separate output under ``feature_snapshots``. Reruns skip completed snapshots
    unless ``replace`` is set. If the order log ends within a cutoff's 90-day window, its labels miss
    some returning customers. In that case a warning is emitted, and the snapshot is rebuilt
    whenever the log extends to a later date.
    """
    origin = month_origin(orders)
    last_order_date = orders.agg(F.max("order_date")).first()[0] or date.min

    def get_or_build_snapshot(cutoff: date) -> DataFrame:
        window_end = cutoff + timedelta(RETURN_WINDOW_DAYS)
        if last_order_date < window_end:
            message = f"the labels of {cutoff} are unfinished: the log ends before {window_end}"
            warnings.warn(message, stacklevel=2)
        observed_until = min(last_order_date, window_end).isoformat()
        output = workspace.table("feature_snapshots", cutoff.isoformat())
        manifest = (
            output.manifest(output.latest()) if output.exists() and not replace else {}
        )
        if manifest.get("observed_until", "") >= observed_until:
            log.info("keeping the snapshot of %s", cutoff)
            return output.read()
        features_df = customer_features(
            up_to(orders, cutoff), FeatureSettings(cutoff, origin)
        )
        labelled_df = attach_return_labels(
            to_feature_matrix(features_df), orders, cutoff
        )
        snapshot_df = labelled_df.select(F.lit(cutoff).alias("cutoff"), "*")
        return output.write(
            snapshot_df, describe=lambda _: {"observed_until": observed_until}
        )

    return union_all(
        run_in_parallel(workspace.spark, get_or_build_snapshot, sorted(set(cutoffs)))
    )
