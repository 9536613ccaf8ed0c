"""Feature screening: distributions, correlations and drift of the model inputs."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regulars.catalogue import MODEL_INPUTS, MISSING_DAYS_SENTINEL, RECENCY, TENURE
from regulars.operators.features import build_feature_array
from regulars.operators.group_stats import aggregate
from regulars.schema import LABEL_COL, STATUS_CODES
from regulars.session import cached
from regulars.sources.tables import create_small_table

# A column whose standard deviation is below this counts as constant.
CONSTANT_TOLERANCE = 1e-9
# A KLL sketch of this size is exact up to this many values. Beyond that, its rank error is under
# 0.04% with 99% confidence.
_SKETCH_SIZE = 8_000
_DRIFT_QUANTILE_COUNT = 500


def summarise_features(
    df: DataFrame, features: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Compute each feature's range, standard deviation, class means and label correlation.

    The input must be labelled. ``MISSING_DAYS_SENTINEL`` values in recency or tenure columns are
    counted separately and excluded from all statistics.
    """
    day_features = {
        feature.name(status) for feature in (RECENCY, TENURE) for status in STATUS_CODES
    }
    day_indices = [index for index, name in enumerate(features) if name in day_features]
    is_sentinel = F.col("slot").isin(day_indices) & (
        F.col("value") == MISSING_DAYS_SENTINEL
    )
    values = _melt(df, features, LABEL_COL).withColumn(
        "value", F.when(~is_sentinel, F.col("value"))
    )
    moments = {
        "rows": "count(*)",
        "n": "count(value)",
        "low": "min(value)",
        "high": "max(value)",
        "mean": "if(min(value) = max(value), min(value), avg(value))",
        "scatter": "var_pop(value) * count(value)",
    }
    class_stats = aggregate(values, ["slot", LABEL_COL], moments)

    # With a 0/1 label, the squared correlation is the between-class share of the sum of squares.
    n0, n1 = (f"double(sum(if({LABEL_COL} = {label}, n, 0)))" for label in (0, 1))
    mean0, mean1 = (f"max(if({LABEL_COL} = {label}, mean, NULL))" for label in (0, 1))
    contrast = f"({mean1} - {mean0}) * sqrt(try_divide({n0} * {n1}, sum(n)))"
    sum_of_squares = f"(sum(scatter) + coalesce(pow({contrast}, 2), 0))"
    stddev = f"sqrt(try_divide({sum_of_squares}, sum(n) - 1))"
    correlation = f"try_divide({contrast}, sqrt({sum_of_squares}))"
    statistics = {
        "value_count": "sum(n)",
        "never_count": "sum(rows - n)",
        "min_value": "min(low)",
        "max_value": "max(high)",
        "stddev_value": stddev,
        "mean_returning": mean1,
        "mean_lost": mean0,
        "label_correlation": f"if({stddev} >= {CONSTANT_TOLERANCE}, {correlation}, NULL)",
    }
    summary = _with_feature_names(
        aggregate(class_stats, ["slot"], statistics), features
    )
    return summary.fillna(0, ["value_count", "never_count"])


def compute_feature_correlations(
    df: DataFrame, features: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Compute the Pearson correlation of each feature pair; null if either feature is constant.

    MLlib accumulates one covariance matrix per partition, so rows are never expanded into pairs.
    """
    names = sorted(features)
    with cached(
        df.select(array_to_vector(build_feature_array(names)).alias("inputs"))
    ) as vectors:
        matrix = _compute_correlation_matrix(vectors, len(names))
    pairs = (
        (names[a], names[b], None if np.isnan(matrix[a, b]) else matrix[a, b])
        for a, b in combinations(range(len(names)), 2)
    )
    schema = "feature_a string, feature_b string, correlation double"
    return create_small_table(df.sparkSession, pairs, schema)


def estimate_feature_quantiles(
    df: DataFrame,
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
    features: Sequence[str] = MODEL_INPUTS,
) -> DataFrame:
    """Estimate percentiles of each feature. Every estimate is a value observed in the data."""
    quantiles = _sketch_quantiles(
        df, features, [percentile / 100 for percentile in percentiles]
    )
    by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "quantiles")
    return (
        _with_feature_names(quantiles, features)
        .select(
            "feature",
            "customers",
            F.explode(by_percentile).alias("pct", "quantile_value"),
        )
        .select("feature", "pct", "customers", "quantile_value")
    )


def compute_feature_drift(
    before: DataFrame, after: DataFrame, features: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Compute each feature's mean in two tables and the Kolmogorov-Smirnov distance between them.

    The distance is computed from 500 evenly spaced quantiles of each distribution, which keeps it
    within 0.003 of the exact value without sorting any feature.
    """
    probabilities = [
        (step + 0.5) / _DRIFT_QUANTILE_COUNT for step in range(_DRIFT_QUANTILE_COUNT)
    ]
    quantiles = (
        _sketch_quantiles(before, features, probabilities)
        .withColumn("side", F.lit(1))
        .unionByName(
            _sketch_quantiles(after, features, probabilities).withColumn(
                "side", F.lit(-1)
            )
        )
    )
    points = quantiles.select(
        "slot", "side", "mean", F.explode("quantiles").alias("value")
    )
    # Round to six decimals so that values differing only by floating-point error are tied.
    cdf_window = Window.partitionBy("slot").orderBy(F.round("value", 6))
    drift_aggs = {
        "mean_before": "max(mean) FILTER (WHERE side = 1)",
        "mean_after": "max(mean) FILTER (WHERE side = -1)",
        "ks_distance": f"if(sum(side) = 0, max(abs(lead)) / {_DRIFT_QUANTILE_COUNT}, NULL)",
    }
    cdf_diffs = points.withColumn("lead", F.sum("side").over(cdf_window))
    return _with_feature_names(aggregate(cdf_diffs, ["slot"], drift_aggs), features)


def standardise(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert columns to z-scores; a constant column becomes 0.

    The mean and population standard deviation are rounded to twelve significant digits so that
    summation order does not affect the result.
    """
    column_stats = df.selectExpr(
        *(f"(avg({name}), stddev_pop({name}))" for name in columns)
    ).first()
    scaled_exprs = {
        name: (
            f"({name} - {mean:.11e}) / {stddev:.11e}"
            if stddev and stddev >= CONSTANT_TOLERANCE
            else "0D"
        )
        for name, (mean, stddev) in zip(columns, column_stats, strict=True)
    }
    return df.withColumns({name: F.expr(expr) for name, expr in scaled_exprs.items()})


def _compute_correlation_matrix(vectors: DataFrame, num_features: int) -> np.ndarray:
    """Return the correlation matrix of the ``inputs`` vectors, with NaN where undefined."""
    if vectors.count() < 2:
        return np.full((num_features, num_features), np.nan)
    non_constant = (
        vectors.select(Summarizer.std(F.col("inputs"))).first()[0].toArray()
        >= CONSTANT_TOLERANCE
    )
    matrix = Correlation.corr(vectors, "inputs").first()[0].toArray()
    return np.where(np.outer(non_constant, non_constant), matrix.clip(-1, 1), np.nan)


def _melt(df: DataFrame, features: Sequence[str], *id_cols: str) -> DataFrame:
    """Unpivot to long format, keyed by feature index (``slot``), which groups faster than a name."""
    return df.select(
        *id_cols, F.posexplode(build_feature_array(features)).alias("slot", "value")
    )


def _with_feature_names(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace ``slot`` with the feature name in a per-feature table. Missing features get nulls."""
    names = create_small_table(
        df.sparkSession, enumerate(features), "slot int, feature string"
    )
    return names.join(df, "slot", "left").drop("slot")


def _sketch_quantiles(
    df: DataFrame, features: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    probabilities_sql = ", ".join(f"{probability}D" for probability in probabilities)
    sketch = f"kll_sketch_agg_double(value, {_SKETCH_SIZE})"
    summary_aggs = {
        "customers": "count(*)",
        "mean": "avg(value)",
        "quantiles": f"kll_sketch_get_quantile_double({sketch}, array({probabilities_sql}))",
    }
    return aggregate(_melt(df, features), ["slot"], summary_aggs)
