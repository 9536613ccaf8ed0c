"""Retrain the live model and promote the new version only if it performs better."""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.catalogue import FeatureSettings
from regulars.jobs.feature_tables import backfill_snapshots
from regulars.learning.forest import ReturnModel, fit_balanced
from regulars.learning.recipe import ForestSize, Recipe
from regulars.operators.labels import RETURN_WINDOW_DAYS
from regulars.operators.metrics import compute_binary_f1
from regulars.operators.months import resolve_month_origin
from regulars.schema import CUSTOMER_COL, LABEL_COL
from regulars.sources.workspace import Workspace

log = logging.getLogger(__name__)


def fit_as_of(
    orders: DataFrame,
    cutoff: date,
    workspace: Workspace,
    forest_size: ForestSize = ForestSize(),
    config: Recipe = Recipe(),
) -> ReturnModel:
    """Fit a forest on all customers' features as of ``cutoff``, with labels from later orders."""
    snapshot_df = backfill_snapshots(orders, [cutoff], workspace)
    return fit_balanced(
        snapshot_df,
        forest_size,
        config,
        resolve_month_origin(FeatureSettings(cutoff), orders),
    )


def retrain_and_promote(
    orders: DataFrame,
    train_cutoff: date,
    eval_cutoff: date,
    workspace: Workspace,
    model_name: str,
) -> DataFrame:
    """Retrain as of ``train_cutoff`` and promote if out-of-time F1 is strictly higher.

    The new version is always saved alongside the old one. Returns the old, new and currently live
    models' predictions for each customer as of ``eval_cutoff``, and writes them to the
    ``promotion`` report.
    """
    if eval_cutoff < train_cutoff + timedelta(RETURN_WINDOW_DAYS):
        raise ValueError(
            "the judged period must start after the labels of the fit have ended"
        )
    versions = workspace.model(model_name)
    old_model = ReturnModel.load(versions)
    if old_model.settings.at(train_cutoff) != resolve_month_origin(
        FeatureSettings(train_cutoff), orders
    ):
        raise ValueError(
            "the live model's features are not built as this log's snapshots are"
        )
    new_model = fit_as_of(
        orders, train_cutoff, workspace, old_model.forest.size, old_model.recipe
    )
    new_version = new_model.save(versions, live=False)

    eval_df = backfill_snapshots(orders, [eval_cutoff], workspace)
    old_f1, new_f1 = (
        compute_binary_f1(model.predict(eval_df)).first().f1
        for model in (old_model, new_model)
    )
    log.info(
        "version %d has an F1 of %.4f against the live %.4f",
        new_version,
        new_f1,
        old_f1,
    )
    if new_f1 > old_f1:
        versions.make_live(new_version)

    for name, model in {
        "old": old_model,
        "new": new_model,
        "live": ReturnModel.load(versions),
    }.items():
        scored_df = model.predict(eval_df).drop("return_probability")
        eval_df = scored_df.withColumnRenamed("prediction", f"{name}_prediction")
    comparison_df = eval_df.select(
        CUSTOMER_COL, LABEL_COL, "old_prediction", "new_prediction", "live_prediction"
    )
    summary = {
        "old_f1": old_f1,
        "new_f1": new_f1,
        "live_version": versions.find().number,
    }
    return workspace.report(model_name, "promotion").write(
        comparison_df.withColumns(
            {name: F.lit(value) for name, value in summary.items()}
        )
    )
