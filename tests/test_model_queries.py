"""Consistency checks across the predefined model queries on the edge-case dataset.

Several queries fit the same forest independently, so agreement also shows training is reproducible.
"""

import numpy as np
import pytest

from regulars.catalogue import MODEL_INPUTS
from regulars.plans import features_sql, models, sampling, streams, streams_sql
from regulars.schema import LABEL_COL
from regulars.session import run_in_parallel
from tests.compare import run_duckdb

QUERIES = (
    models.grid_search_scores,
    models.grow_saved_forest,
    models.export_portable_model,
    models.learning_curve,
    models.train_return_model_undersampled,
    streams.stream_score_customers,
    models.feature_elimination,
    models.evaluate_saved_model,
    models.score_customers,
    models.prediction_reasons,
    models.out_of_fold_predictions,
    models.sampler_comparison,
    models.feature_importances,
    models.permutation_importance,
    sampling.holdout_split,
    sampling.stratified_folds,
)


@pytest.fixture(scope="module")
def results(spark, awkward_dir):
    tables = run_in_parallel(
        spark, lambda query: query(spark, awkward_dir).toPandas(), QUERIES
    )
    return {query.__name__: table for query, table in zip(QUERIES, tables, strict=True)}


@pytest.fixture(scope="module")
def holdout_outcomes(results):
    """Return confusion matrix counts (TP, FP, FN, TN) for the published scores on the test split."""
    test_scores = (
        results["holdout_split"]
        .query("split == 'test'")
        .merge(results["score_customers"])
    )
    pairs = list(zip(test_scores[LABEL_COL], test_scores.prediction, strict=True))
    return [pairs.count(cell) for cell in ((1, 1), (0, 1), (1, 0), (0, 0))]


def test_every_customer_is_scored_and_explained(results, awkward_dir):
    scores = results["score_customers"]
    reasons = results["prediction_reasons"]
    customer_ids = run_duckdb(awkward_dir, features_sql.CUSTOMER_FEATURES)[
        "customer_id"
    ].to_pylist()
    assert sorted(scores.customer_id) == sorted(customer_ids)
    assert scores.return_probability.between(0, 1).all()
    assert (scores.prediction == (scores.return_probability > 0.5)).all()
    assert len(reasons.merge(scores)) == len(reasons) == 3 * len(scores)


def test_holdout_reports_agree_on_confusion_matrix(results, holdout_outcomes):
    tp, fp, fn, tn = holdout_outcomes
    report = results["evaluate_saved_model"].set_index("row_name")
    assert list(report.loc["1", "support":"correct"]) == [tp + fn, tp + fp, tp]
    assert list(report.loc["0", "support":"correct"]) == [tn + fp, tn + fn, tn]
    trial = results["sampler_comparison"].set_index("sampler").loc["oversampling"]
    assert list(trial["tp":"tn"]) == holdout_outcomes
    assert (
        list(results["learning_curve"].set_index("pct").loc[100, "tp":"tn"])
        == holdout_outcomes
    )
    full_model = results["feature_elimination"].query("feature_count == 76")
    assert np.allclose(
        [report.f1["1"], trial.f1, *full_model.test_f1], 2 * tp / (2 * tp + fp + fn)
    )


def test_exported_model_scores_match_published_scores(results):
    exported = results["export_portable_model"]
    published = results["score_customers"]
    assert np.allclose(
        exported.fitted_probability, exported.return_probability, rtol=0, atol=1e-12
    )
    joined = exported.query("sampler == 'oversampling'").merge(
        published, on="customer_id"
    )
    assert 2 * len(joined) == len(exported) == 2 * len(published)
    assert np.allclose(
        joined.return_probability_x, joined.return_probability_y, rtol=0, atol=1e-9
    )
    class_counts = (
        results["holdout_split"].query("split == 'train'")[LABEL_COL].value_counts()
    )
    assert dict(zip(exported.sampler, exported.fit_rows, strict=True)) == {
        "oversampling": 2 * class_counts.max(),
        "undersampling": 2 * class_counts.min(),
    }


def test_warm_started_forest_probability_is_mean_of_stages(results):
    stages = results["grow_saved_forest"].pivot(index="customer_id", columns="n_trees")
    stage_probs = stages.added_probability
    assert list(stage_probs) == [100, 200, 300] and len(stage_probs) == len(
        results["score_customers"]
    )
    assert np.allclose(
        stage_probs.cumsum(axis=1) / [1, 2, 3], stages.return_probability
    )
    assert (stage_probs.nunique(axis=1) > 1).mean() > 0.5


def test_feature_importances_are_consistent_across_queries(results):
    ranking = results["feature_importances"]
    assert (
        sorted(ranking.feature) == sorted(MODEL_INPUTS)
        and ranking.is_top_20.sum() == 20
    )
    assert len(results["feature_elimination"]) == 76 + 38 + 20 + 10
    assert (
        len(results["feature_elimination"].query("feature_count == 76").merge(ranking))
        == 76
    )
    unused_features = (
        results["permutation_importance"].merge(ranking).query("importance == 0")
    )
    assert len(unused_features) and np.allclose(
        unused_features[["f1_drop", "brier_rise"]], 0
    )


def test_grid_searches_use_shared_holdout_split(results):
    split = results["holdout_split"]
    assert len(results["train_return_model_undersampled"].merge(split)) == len(split)
    scores = results["grid_search_scores"]
    counts_per_repeat = scores.groupby(["max_depth", "n_trees", "repeat_no"])[
        ["tp", "fp", "fn", "tn"]
    ].sum()
    assert (len(scores), scores.is_best.sum()) == (60, 15)
    assert set(counts_per_repeat.sum(axis=1)) == {sum(split.split == "train")}


def test_out_of_fold_predictions_use_the_first_repeat(results):
    folds = results["stratified_folds"].query("repeat_no == 0")
    assert len(results["out_of_fold_predictions"].merge(folds)) == len(folds)


def test_streaming_scores_use_historical_and_new_orders(results, awkward_dir):
    all_orders_sql = (
        f"(FROM food_orders UNION ALL BY NAME FROM {streams_sql.NEW_ORDERS})"
    )
    sql = f"""
        FROM ({features_sql.wide_features_sql(all_orders_sql, "2017-05-31", first_month_of="food_orders")})
        SEMI JOIN {streams_sql.NEW_ORDERS} USING (customer_id)"""
    expected = run_duckdb(awkward_dir, sql).to_pandas()
    actual = results["stream_score_customers"]
    assert len(actual.merge(expected)) == len(actual) == len(expected)
