"""Evaluation reports on the logged predictions of all models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regulars.operators import curves, metrics, verdicts
from regulars.operators.curves import MODEL_COL
from regulars.sources.tables import label_rows, order_log, read_prediction_log


def binary_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion counts and F1 for the returning-customer class."""
    return metrics.with_f1(_count_model_outcomes(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's predictions by actual and predicted class."""
    return metrics.confusion_matrix(_count_model_outcomes(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's per-class precision, recall, F1 and support, plus accuracy and averages."""
    report = metrics.classification_report(_count_model_outcomes(spark, data_dir))
    return report.select(MODEL_COL, "row_name", "precision", "recall", "f1", "support")


def f1_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's F1, segmented by the customer's favourite city."""
    return verdicts.compute_f1_by_city(
        *_read_inputs(spark, data_dir), order_log(spark, data_dir)
    )


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models by mean daily F1."""
    return verdicts.rank_models(*_read_inputs(spark, data_dir))


def f1_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each model's F1."""
    return verdicts.compute_f1_confidence_intervals(*_read_inputs(spark, data_dir))


def champion_challenge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each challenger's accuracy with the champion's on the customers both scored."""
    return verdicts.compare_with_champion(*_read_inputs(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision-recall curve and flag the threshold with the best F1."""
    return curves.sweep_thresholds(
        verdicts.join_scores_to_labels(*_read_inputs(spark, data_dir))
    )


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC, average precision and Brier score."""
    return curves.compute_ranking_metrics(
        verdicts.join_scores_to_labels(*_read_inputs(spark, data_dir))
    )


def calibration_and_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's predicted and observed return rates per score decile."""
    return curves.compute_calibration_and_lift(
        verdicts.join_scores_to_labels(*_read_inputs(spark, data_dir))
    )


def winback_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each city's 100 highest spenders among the customers predicted to churn."""
    return verdicts.select_winback_targets(
        read_prediction_log(spark, data_dir), order_log(spark, data_dir)
    )


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_prediction_log(spark, data_dir), label_rows(spark, data_dir)


def _count_model_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.count_outcomes(
        verdicts.join_predictions_to_labels(*_read_inputs(spark, data_dir)), [MODEL_COL]
    )
