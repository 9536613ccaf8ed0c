"""Model quality checks on the larger sample dataset."""

import pytest
from regulars.plans import models, streams
from regulars.session import run_in_parallel

QUERIES = (
    streams.stream_score_customers,
    models.feature_elimination,
    models.sampler_comparison,
    models.feature_importances,
)
MARGIN = 0.15


@pytest.fixture(scope="module")
def results(spark, larger_sample_dir):
    tables = run_in_parallel(
        spark, lambda query: query(spark, larger_sample_dir).toPandas(), QUERIES
    )
    return {query.__name__: table for query, table in zip(QUERIES, tables, strict=True)}


@pytest.fixture(scope="module")
def always_returning(results):
    """Return the holdout F1 of a baseline that predicts 1 for every customer."""
    trial = results["sampler_comparison"].iloc[0]
    return 2 * (trial.tp + trial.fn) / (2 * (trial.tp + trial.fn) + trial.fp + trial.tn)


def test_recency_is_among_the_ten_most_important_features(results):
    ranks = results["feature_importances"].set_index("feature").importance_rank
    assert ranks["days_since_last_success_order"] <= 10


def test_class_balancing_improves_recall(results, always_returning):
    trials = results["sampler_comparison"].set_index("sampler")
    assert trials.f1.min() > always_returning + MARGIN
    assert trials.tp["none"] < trials.tp.drop("none").min()


def test_all_feature_elimination_models_beat_baseline(results, always_returning):
    assert results["feature_elimination"].test_f1.min() > always_returning + MARGIN


def test_frequent_buyers_get_higher_streaming_scores(results):
    scores = results["stream_score_customers"]
    probabilities = scores.return_probability
    order_counts = scores.number_of_success_order
    assert (
        probabilities[order_counts >= 5].mean()
        > probabilities[order_counts <= 1].mean()
    )
