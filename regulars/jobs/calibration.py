"""Probability calibration for random forest scores, which are inflated by class balancing.

The calibrator is an isotonic regression of the label on the score. It is saved inside the model
version it was fitted for, so a promotion or rollback never pairs it with a different forest.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame

from regulars.learning.forest import ReturnModel
from regulars.operators.group_stats import aggregate
from regulars.schema import LABEL_COL
from regulars.sources.outputs import Output
from regulars.sources.workspace import Workspace


def calibrate(holdout_df: DataFrame, workspace: Workspace, model_name: str) -> None:
    """Fit and save the live model's calibrator using labelled customers held out from training."""
    if holdout_df.isEmpty():
        raise ValueError("calibration needs labelled customers")
    model, calibration_output = _load_live_model(workspace, model_name)
    # Many customers share a score. Aggregate them into one weighted point to avoid task skew.
    agg_exprs = {"label": f"avg({LABEL_COL})", "customers": "count(*)"}
    weighted_scores_df = aggregate(
        model.predict(holdout_df), ["return_probability"], agg_exprs
    )
    regression = IsotonicRegression(
        featuresCol="return_probability",
        weightCol="customers",
        predictionCol="calibrated_probability",
    )
    with calibration_output.new_version({"method": "isotonic"}) as version_dir:
        regression.fit(weighted_scores_df).save(f"{version_dir}/curve")


def predict_calibrated_probabilities(
    features_df: DataFrame, workspace: Workspace, model_name: str
) -> DataFrame:
    """Score feature rows with the live model and add its ``calibrated_probability``."""
    model, calibration_output = _load_live_model(workspace, model_name)
    calibrator = IsotonicRegressionModel.load(
        f"{calibration_output.latest().folder}/curve"
    )
    return calibrator.transform(model.predict(features_df))


def _load_live_model(
    workspace: Workspace, model_name: str
) -> tuple[ReturnModel, Output]:
    """Return the live model and the output location of its calibrator."""
    versions = workspace.model(model_name)
    live_version = versions.find()
    calibration_output = Output(workspace.spark, f"{live_version.folder}/calibration")
    return ReturnModel.load(versions, live_version.number), calibration_output
