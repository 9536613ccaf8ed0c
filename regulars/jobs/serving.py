"""Evaluation, batch scoring and prediction explanation jobs for saved models."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from regulars.learning.forest import ReturnModel
from regulars.learning.reasons import prediction_reasons
from regulars.operators.features import customer_features
from regulars.operators.metrics import (
    classification_report,
    confusion_matrix,
    count_outcomes,
)
from regulars.schema import LABEL_COL
from regulars.sources.folders import materialize
from regulars.sources.holdouts import read_holdout, read_supplied_holdout
from regulars.sources.workspace import Workspace

TOP_FEATURES = 20


class Evaluation(NamedTuple):
    """Holdout evaluation reports, each stored under its field name."""

    classification_report: DataFrame
    confusion_matrix: DataFrame
    top_features: DataFrame


def evaluate_model(
    workspace: Workspace, model_name: str, holdout_name: str | None = None
) -> Evaluation:
    """Evaluate a saved model on an exported holdout set, by default the one with the same name."""
    model = ReturnModel.load(workspace.model(model_name))
    holdout_df = read_holdout(workspace.holdout(holdout_name or model_name))
    return _write_reports(workspace, model_name, model, model.predict(holdout_df))


def evaluate_files(
    workspace: Workspace, model_name: str, features_path: str, labels_path: str
) -> tuple[DataFrame, Evaluation]:
    """Evaluate a saved model on feature and label CSVs that share a join key.

    Returns every feature row with its label and prediction, plus reports on the labelled rows.
    """
    model = ReturnModel.load(workspace.model(model_name))
    holdout_df = read_supplied_holdout(
        workspace.spark, features_path, labels_path, model.features
    )
    scored_df = workspace.report(model_name, "supplied_predictions").write(
        model.predict(holdout_df)
    )
    return scored_df, _write_reports(
        workspace, model_name, model, scored_df.dropna(subset=[LABEL_COL])
    )


def score_customers(
    orders: DataFrame, workspace: Workspace, model_name: str, as_of: date | None = None
) -> DataFrame:
    """Score every customer in the order log and write the result to the ``predictions`` table."""
    model = ReturnModel.load(workspace.model(model_name))
    scored_df = model.score(customer_features(orders, model.settings.at(as_of)))
    return workspace.table("predictions").write(scored_df)


def explain_predictions(
    orders: DataFrame, workspace: Workspace, model_name: str, as_of: date | None = None
) -> DataFrame:
    """Write each customer's top three contributing features to the ``prediction_reasons`` table."""
    model = ReturnModel.load(workspace.model(model_name))
    reasons_df = prediction_reasons(
        model, customer_features(orders, model.settings.at(as_of))
    )
    return workspace.table("prediction_reasons").write(reasons_df)


def _write_reports(
    workspace: Workspace, model_name: str, model: ReturnModel, scored_df: DataFrame
) -> Evaluation:
    outcome_counts_df = materialize(count_outcomes(scored_df))
    reports = {
        "classification_report": classification_report(outcome_counts_df),
        "confusion_matrix": confusion_matrix(outcome_counts_df),
        "top_features": model.importances(workspace.spark, TOP_FEATURES),
    }
    for name, report_df in reports.items():
        reports[name] = workspace.report(model_name, name).write(report_df)
    return Evaluation(**reports)
