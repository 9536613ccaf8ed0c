"""Ranking metrics for customer scores, computed at every threshold without binning.

Each operator takes rows with ``model_name``, ``score`` and the label. The data may be skewed towards
one model, so all running counts use :func:`regulars.operators.running.with_running_totals`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regulars.functions.formulas import ratio
from regulars.operators.group_stats import aggregate
from regulars.operators.running import with_running_totals
from regulars.operators.skew import join_lookup
from regulars.schema import LABEL_COL

MODEL_COL = "model_name"


def sweep_thresholds(scored: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 at each distinct score, and flag each model's best F1."""
    curve = _count_labels_by_threshold(scored).selectExpr(
        MODEL_COL,
        "score AS threshold",
        "tp",
        "fp",
        "tp / (tp + fp) AS precision",
        f"{ratio('tp', 'positives_overall')} AS recall",
        "2 * tp / (tp + fp + positives_overall) AS f1",
    )
    best_thresholds = aggregate(
        curve, [MODEL_COL], {"best": "max_by(threshold, (f1, threshold))"}
    )
    return join_lookup(curve, best_thresholds, MODEL_COL).selectExpr(
        *curve.columns, "threshold = best AS is_best"
    )


def compute_ranking_metrics(scored: DataFrame) -> DataFrame:
    """Compute exact ROC AUC, average precision and Brier score per model; null where undefined."""
    concordant_pairs = "positives * (negatives_overall - fp + negatives / 2)"
    squared_errors = "positives * pow(1 - score, 2) + negatives * pow(score, 2)"
    metric_exprs = {
        "pairs": "sum(positives + negatives)",
        "positives": "sum(positives)",
        "roc_auc": f"try_divide(sum({concordant_pairs}), double(sum(positives)) * sum(negatives))",
        "average_precision": "try_divide(sum(positives * (tp / (tp + fp))), sum(positives))",
        "brier": f"sum({squared_errors}) / sum(positives + negatives)",
    }
    return aggregate(_count_labels_by_threshold(scored), [MODEL_COL], metric_exprs)


def compute_calibration_and_lift(scored: DataFrame) -> DataFrame:
    """Compare predicted and observed return rates per score decile; ``prediction_id`` breaks ties."""
    predictions = scored.selectExpr(
        MODEL_COL, "score", "prediction_id", LABEL_COL, "1 AS pair"
    )
    ranked = with_running_totals(
        predictions, [MODEL_COL], [F.desc("score"), "prediction_id"], ["pair"]
    )
    deciles = aggregate(
        ranked.withColumn(
            "decile", F.expr("int(10 * pair_before DIV pair_overall) + 1")
        ),
        [MODEL_COL, "decile"],
        {
            "pairs": "count(*)",
            "returners": f"count_if({LABEL_COL} = 1)",
            "mean_score": "avg(score)",
        },
    )
    model_window = Window.partitionBy(MODEL_COL)
    total_returners = F.sum("returners").over(model_window)
    return_rate = F.expr("returners / pairs")
    return deciles.withColumns(
        {
            "return_rate": return_rate,
            "lift": F.try_divide(
                return_rate, total_returners / F.sum("pairs").over(model_window)
            ),
            "captured": F.try_divide(
                F.sum("returners").over(model_window.orderBy("decile")), total_returners
            ),
        }
    )


def _count_labels_by_threshold(scored: DataFrame) -> DataFrame:
    """Count labels per model and distinct score, with cumulative ``tp`` and ``fp`` at or above it."""
    count_exprs = {
        "positives": f"count_if({LABEL_COL} = 1)",
        "negatives": f"count_if({LABEL_COL} = 0)",
    }
    score_counts = aggregate(scored, [MODEL_COL, "score"], count_exprs)
    return with_running_totals(
        score_counts, [MODEL_COL], [F.desc("score")], list(count_exprs)
    ).selectExpr(
        "*", "positives_before + positives AS tp", "negatives_before + negatives AS fp"
    )
