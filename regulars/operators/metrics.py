"""Binary classification metrics, overall or per group.

Scored rows are aggregated once to four counts per group, ``tp``, ``fp``, ``fn`` and ``tn``, with
class 1 as the positive class. Every report is then a projection of those counts.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regulars.functions.formulas import f1_score, to_select_exprs, ratio
from regulars.operators.group_stats import aggregate
from regulars.schema import LABEL_COL, to_ddl

# The (actual, predicted) classes of each outcome.
OUTCOMES = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
OUTCOME_SCHEMA = to_ddl(dict.fromkeys(OUTCOMES, "bigint"))


def outcome_count_exprs() -> dict[str, str]:
    """Return the SQL aggregates that count the four outcomes."""
    return {
        outcome: f"count_if({LABEL_COL} = {actual} AND prediction = {predicted})"
        for outcome, (actual, predicted) in OUTCOMES.items()
    }


def count_outcomes(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count the outcomes of rows with a label and a ``prediction``, grouped by ``group_cols``."""
    return aggregate(scored, group_cols, outcome_count_exprs())


def with_f1(counts: DataFrame) -> DataFrame:
    """Add the ``f1`` of class 1 to outcome counts."""
    return counts.withColumn("f1", F.expr(f1_score()))


def compute_binary_f1(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute outcome counts and the F1 of class 1, grouped by ``group_cols``."""
    return with_f1(count_outcomes(scored, group_cols))


def confusion_matrix(counts: DataFrame) -> DataFrame:
    """Unpivot each group's outcome counts into four confusion matrix cells, including zeros."""
    cells = [
        {
            "actual_class": str(actual),
            "predicted_class": str(predicted),
            "pairs": outcome,
        }
        for outcome, (actual, predicted) in OUTCOMES.items()
    ]
    return _explode_rows(counts, _get_group_columns(counts), cells)


def classification_report(counts: DataFrame) -> DataFrame:
    """Report precision, recall and F1 per class, plus accuracy and macro and weighted averages.

    A class is listed if it occurs as a label or as a prediction. Undefined ratios are 0.
    """
    per_class = counts.selectExpr(
        *_get_group_columns(counts),
        f"{_class_metrics_sql(correct='tn', wrongly_chosen='fn', missed='fp')} AS c0",
        f"{_class_metrics_sql(correct='tp', wrongly_chosen='fp', missed='fn')} AS c1",
    )
    count_cols = ("support", "predicted", "correct")
    metric_cols = ("precision", "recall", "f1")
    totals = {column: f"c0.{column} + c1.{column}" for column in count_cols}
    num_classes = "sign(c0.support + c0.predicted) + sign(c1.support + c1.predicted)"
    accuracy = dict(totals)
    macro = dict(totals)
    weighted = dict(totals)
    for metric in metric_cols:
        weighted_sum = f"c0.{metric} * c0.support + c1.{metric} * c1.support"
        accuracy[metric] = ratio(totals["correct"], totals["support"])
        macro[metric] = ratio(f"c0.{metric} + c1.{metric}", num_classes)
        weighted[metric] = ratio(weighted_sum, totals["support"])
    report_rows = {
        "0": {column: f"c0.{column}" for column in count_cols + metric_cols},
        "1": {column: f"c1.{column}" for column in count_cols + metric_cols},
        "accuracy": accuracy,
        "macro avg": macro,
        "weighted avg": weighted,
    }
    row_exprs = [
        {"row_name": f"'{name}'", **exprs} for name, exprs in report_rows.items()
    ]
    return _explode_rows(per_class, _get_group_columns(counts), row_exprs).where(
        "support + predicted > 0"
    )


def rank_by_mean_f1(scores: DataFrame, candidate_cols: Sequence[str]) -> DataFrame:
    """Rank candidates by their unweighted mean ``f1``, breaking ties by ``candidate_cols``.

    Means are compared to nine decimals, so floating-point summation order cannot affect the
    ranking. The ranking window processes only one row per candidate.
    """
    agg_exprs = {
        "trials": "count(*)",
        "mean_f1": "avg(f1)",
        "stddev_f1": "stddev_pop(f1)",
    }
    rank_window = Window.orderBy(F.round("mean_f1", 9).desc(), *candidate_cols)
    return aggregate(scores, candidate_cols, agg_exprs).withColumn(
        "rank", F.row_number().over(rank_window)
    )


def with_f1_interval(
    counts: DataFrame, confidence: float = 0.95, resamples: int = 20_000, seed: int = 42
) -> DataFrame:
    """Add ``f1_low`` and ``f1_high``, a bootstrap confidence interval for each group's F1.

    F1 depends only on the four counts, and resampling rows with replacement makes those counts
    multinomial. They are sampled directly, so the cost does not grow with the number of rows.
    """
    quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]

    @F.pandas_udf("array<double>")
    def interval(outcomes: pd.Series) -> pd.Series:
        def bootstrap_bounds(cell_counts: np.ndarray) -> np.ndarray:
            total = cell_counts.sum()
            samples = np.random.default_rng(seed).multinomial(
                total, cell_counts / max(total, 1), resamples
            )
            tp, fp, fn, _ = samples.T
            return np.quantile(2 * tp / np.maximum(2 * tp + fp + fn, 1), quantiles)

        return outcomes.map(bootstrap_bounds)

    return counts.withColumn("bounds", interval(F.array(*OUTCOMES))).selectExpr(
        *counts.columns, "bounds[0] AS f1_low", "bounds[1] AS f1_high"
    )


def _class_metrics_sql(correct: str, wrongly_chosen: str, missed: str) -> str:
    fields = {
        "support": f"{correct} + {missed}",
        "predicted": f"{correct} + {wrongly_chosen}",
        "correct": correct,
        "precision": ratio(correct, f"{correct} + {wrongly_chosen}"),
        "recall": ratio(correct, f"{correct} + {missed}"),
        "f1": f1_score(correct, wrongly_chosen, missed),
    }
    return f"struct({', '.join(to_select_exprs(fields))})"


def _get_group_columns(counts: DataFrame) -> list[str]:
    return [column for column in counts.columns if column not in OUTCOMES]


def _explode_rows(
    df: DataFrame, id_cols: Sequence[str], row_exprs: Sequence[dict[str, str]]
) -> DataFrame:
    """Explode each row of ``df`` into one row per set of expressions in ``row_exprs``."""
    structs = ", ".join(
        f"struct({', '.join(to_select_exprs(exprs))})" for exprs in row_exprs
    )
    return df.selectExpr(*id_cols, f"inline(array({structs}))")
