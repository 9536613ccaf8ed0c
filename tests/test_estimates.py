"""Compare sketch estimates and confidence intervals with exact values."""

import numpy as np
import pytest

from regulars.operators.metrics import classification_report
from regulars.plans import evaluation, evaluation_sql, screening, screening_sql
from regulars.sources.tables import create_small_table
from tests.compare import run_duckdb


@pytest.fixture(params=["larger_sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def join_exact_results(estimates, data_dir, sql, join_keys):
    """Join estimates to the exact DuckDB results, asserting that the keys match one-to-one."""
    estimates = estimates.toPandas()
    exact = run_duckdb(data_dir, sql).to_pandas()
    joined = estimates.merge(
        exact, on=join_keys, suffixes=("", "_exact"), validate="one_to_one"
    )
    assert len(joined) == len(estimates) == len(exact) > 0
    return joined


def test_customer_medians_and_distinct_counts(spark, data_dir):
    estimates = screening.approx_customer_profile(spark, data_dir)
    joined = join_exact_results(
        estimates,
        data_dir,
        screening_sql.CUSTOMER_VALUE_LISTS,
        ["customer_id", "is_failed"],
    )
    assert joined.order_rows.equals(joined.order_rows_exact)
    assert np.allclose(
        joined.distinct_restaurants, joined.distinct_restaurants_exact, rtol=0.03
    )
    for row in joined.itertuples():
        for median, values in (
            (row.median_hour, row.hours),
            (row.median_timestamp, row.timestamps),
        ):
            assert median in values
            assert max(np.mean(values < median), np.mean(values > median)) <= 0.505


def test_active_customers(spark, data_dir):
    estimates = screening.approx_active_customers(spark, data_dir)
    joined = join_exact_results(
        estimates,
        data_dir,
        screening_sql.EXACT_ACTIVE_CUSTOMERS,
        ["city_id", "year_month"],
    )
    assert joined.order_count.equals(joined.order_count_exact)
    for column in ("customers_1m", "customers_3m", "customers_12m"):
        assert np.allclose(joined[column], joined[f"{column}_exact"], rtol=0.03)


def test_feature_quantiles(spark, data_dir):
    values_by_feature = dict(
        list(
            run_duckdb(data_dir, screening_sql.FEATURE_VALUES)
            .to_pandas()
            .groupby("feature")
            .value
        )
    )
    rows = screening.approx_feature_quantiles(spark, data_dir).collect()
    assert len(rows) == 76 * 7
    for row in rows:
        values = values_by_feature[row.feature].to_numpy()
        is_equal = np.isclose(values, row.quantile_value, rtol=1e-9, atol=1e-7)
        num_below = np.sum((values < row.quantile_value) & ~is_equal)
        tolerance = 0.001 * len(values) + 1
        assert row.customers == len(values) and is_equal.any()
        assert (
            num_below - tolerance
            <= row.pct / 100 * len(values)
            <= num_below + is_equal.sum() + tolerance
        )


def test_feature_drift(spark, data_dir):
    joined = join_exact_results(
        screening.feature_drift(spark, data_dir),
        data_dir,
        screening_sql.EXACT_FEATURE_DRIFT,
        ["feature"],
    )
    assert np.allclose(joined.mean_before, joined.mean_before_exact, rtol=1e-9)
    assert np.allclose(joined.mean_after, joined.mean_after_exact, rtol=1e-9)
    assert np.allclose(joined.ks_distance, joined.ks_distance_exact, rtol=0, atol=0.003)


def test_estimates_without_customers(spark, empty_dir):
    assert screening.approx_feature_quantiles(spark, empty_dir).isEmpty()
    assert [row[1:] for row in screening.feature_drift(spark, empty_dir).collect()] == [
        (None,) * 3
    ] * 76


def test_f1_intervals_match_row_level_bootstrap(spark, data_dir):
    estimates = evaluation.f1_confidence_intervals(spark, data_dir)
    joined = join_exact_results(
        estimates, data_dir, evaluation_sql.LATEST_F1, ["model_name"]
    )
    assert joined.customers.equals(joined.customers_exact) and np.allclose(
        joined.f1, joined.f1_exact
    )
    rng = np.random.default_rng(0)
    for row in joined.itertuples():
        outcomes = np.repeat([0, 1, 1, 2], [row.tp, row.fp, row.fn, row.tn])
        resamples = rng.choice(outcomes, (4000, len(outcomes)))
        tp = (resamples == 0).sum(axis=1)
        errors = (resamples == 1).sum(axis=1)
        low, high = np.percentile(2 * tp / np.maximum(2 * tp + errors, 1), [2.5, 97.5])
        assert [row.f1_low, row.f1_high] == pytest.approx(
            [low, high], abs=0.1 * (high - low) + 1e-9
        )


def test_classification_report_lists_only_observed_classes(spark):
    counts = create_small_table(
        spark, [(0, 0, 0, 4)], "tp bigint, fp bigint, fn bigint, tn bigint"
    )
    assert {
        row.row_name: tuple(row[1:]) for row in classification_report(counts).collect()
    } == {
        name: (4, 4, 4, 1.0, 1.0, 1.0)
        for name in ("0", "accuracy", "macro avg", "weighted avg")
    }
