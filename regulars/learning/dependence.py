"""Partial dependence of the forest's mean return probability on each feature."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.learning.forest import ReturnModel
from regulars.learning.trees import compute_partial_dependence
from regulars.operators.features import build_feature_array
from regulars.operators.running import with_running_totals
from regulars.sources.folders import materialize


def partial_dependence(
    model: ReturnModel,
    customers: DataFrame,
    percents: Sequence[int] = (5, 25, 50, 75, 95),
) -> DataFrame:
    """Compute the mean probability over ``customers`` with each feature set to each percentile.

    ``effect`` is the difference from the mean probability on the unmodified data. Percentiles are
    exact, observed feature values. Every customer contributes to every grid value without its row
    being replicated.
    """
    inputs = customers.select(build_feature_array(model.features).alias("inputs"))
    grid = materialize(_compute_percentiles(inputs, percents))
    unique_percents = sorted(set(percents))
    grid_values = np.zeros((len(unique_percents), len(model.features)))
    # Safe to collect: one row per feature and percentile, regardless of the number of customers.
    for feature_index, pct, value in grid.collect():
        grid_values[unique_percents.index(pct), feature_index] = value
    scores = compute_partial_dependence(inputs, model.forest, grid_values)
    scores = scores.withColumn("pct", F.lit(unique_percents)[F.col("choice")])
    feature = F.lit(list(model.features))[F.col("slot")].alias("feature")
    return grid.join(scores, ["slot", "pct"]).select(
        feature, "pct", "customers", "feature_value", "mean_probability", "effect"
    )


def _compute_percentiles(inputs: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Return the ``feature_value`` at rank ceil(pct * n / 100) for each ``slot`` and ``pct``."""
    values = inputs.selectExpr("posexplode(inputs) AS (slot, feature_value)")
    counts = values.groupBy("slot", "feature_value").count()
    rank_expr = "(pct * count_overall + 99) DIV 100"
    return (
        with_running_totals(counts, ["slot"], ["feature_value"], ["count"])
        .withColumn("pct", F.explode(F.lit(list(percents))))
        .filter(f"{rank_expr} BETWEEN count_before + 1 AND count_before + count")
        .select("slot", "pct", "feature_value")
    )
