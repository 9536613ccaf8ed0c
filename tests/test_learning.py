"""Tests for forest training, tuning and explanations on synthetic data with a known label rule."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from regulars.catalogue import MODEL_INPUTS
from regulars.learning import trees
from regulars.learning.dependence import partial_dependence
from regulars.learning.experiments import (
    compare_samplers,
    eliminate_features,
    learning_curve,
    permutation_importance,
)
from regulars.learning.forest import (
    build_balanced_training_set,
    get_class_counts,
    fit_balanced,
)
from regulars.learning.reasons import prediction_reasons
from regulars.learning.recipe import ForestSize, Recipe, build_forest_grid
from regulars.operators.features import build_feature_array
from regulars.operators.metrics import compute_binary_f1
from regulars.operators.sampling import stratified_folds
from regulars.schema import LABEL_COL
from tests.compare import assert_same_rows
from tests.planted import CONSTANT_FEATURE, SIGNAL_FEATURES, make_synthetic_customers

SMALL_FOREST = ForestSize(max_depth=5, n_trees=6)


@pytest.fixture(scope="module")
def train(spark):
    return make_synthetic_customers(spark, 600, seed=1)


@pytest.fixture(scope="module")
def unseen(spark):
    return make_synthetic_customers(spark, 300, seed=2)


@pytest.fixture(scope="module", params=[6, 4], ids=["one block", "two blocks"])
def model(train, request):
    return fit_balanced(train, SMALL_FOREST, Recipe(block_trees=request.param))


def test_forest_learns_synthetic_label_rule(spark, model, unseen):
    assert compute_binary_f1(model.predict(unseen)).first().f1 > 0.8
    ranking = model.importances(spark).orderBy("importance_rank").toPandas()
    assert list(ranking.importance_rank) == list(range(1, 77))
    assert (
        ranking.importance.is_monotonic_decreasing
        and ranking.importance.sum() == pytest.approx(1)
    )
    assert set(ranking.feature[:3]) <= set(SIGNAL_FEATURES)
    assert ranking.set_index("feature").importance[CONSTANT_FEATURE] == 0


def test_training_is_independent_of_partitioning(model, train, unseen, configure):
    configure("spark.sql.shuffle.partitions", "7")
    refitted_model = fit_balanced(train.repartition(5), SMALL_FOREST, model.recipe)
    assert_same_rows(refitted_model.predict(unseen), model.predict(unseen), tolerance=0)


def test_rejects_invalid_training_data(train):
    with pytest.raises(ValueError, match="both returning and lost"):
        get_class_counts(train.where(f"{LABEL_COL} = 0"))
    with pytest.raises(ValueError, match="label of 0 or 1"):
        get_class_counts(train.withColumn(LABEL_COL, F.expr(f"nullif({LABEL_COL}, 1)")))
    with pytest.raises(ValueError, match="customer of its own"):
        get_class_counts(train.unionByName(train.limit(1)))


@pytest.mark.parametrize("mistake", [{"sampler": "over"}, {"max_bins": 1}])
def test_rejects_invalid_training_config(mistake):
    with pytest.raises(ValueError):
        Recipe(**mistake)


def test_forest_grid_preserves_order_and_caps_depth():
    assert build_forest_grid([10, 5], [3, 2]) == [(10, 3), (10, 2), (5, 3), (5, 2)]
    with pytest.warns(UserWarning, match="lowered to 30"):
        assert build_forest_grid([50, 20, 80], [300]) == [(30, 300), (20, 300)]


def test_learning_curve_final_point_matches_full_model(model, train, unseen):
    curve_df = learning_curve(
        train, unseen, (100, 7, 40), SMALL_FOREST, model.recipe
    ).orderBy("pct")
    class_counts = get_class_counts(train)
    assert [row.pct for row in curve_df.collect()] == [7, 40, 100]
    for row in curve_df.collect():
        sample_sizes = [
            math.ceil(row.pct * class_counts[label] / 100) for label in (0, 1)
        ]
        assert [row.drawn_0, row.drawn_1, row.fit_rows] == [
            *sample_sizes,
            2 * max(sample_sizes),
        ]
        assert row.test_rows == row.tp + row.fp + row.fn + row.tn == 300
    assert row[-5:] == tuple(compute_binary_f1(model.predict(unseen)).first())
    assert row.train_f1 == compute_binary_f1(model.predict(train)).first().f1


def test_partial_dependence_matches_setting_feature_to_constant(model, unseen):
    dependence = (
        partial_dependence(model, unseen).toPandas().set_index(["feature", "pct"])
    )
    feature_values = unseen.toPandas()
    assert len(dependence) == 380 and set(dependence.customers) == {300}
    for (feature, pct), value in dependence.feature_value.items():
        assert value == np.sort(feature_values[feature])[3 * pct - 1]

    def compute_mean_probability(df):
        return model.predict(df).agg(F.avg("return_probability")).first()[0]

    feature, pct = max_effect_index = dependence.effect.idxmax()
    expected = compute_mean_probability(
        unseen.withColumn(
            feature, F.lit(float(dependence.feature_value[max_effect_index]))
        )
    )
    assert feature in SIGNAL_FEATURES and pct > 50
    assert dependence.mean_probability[max_effect_index] == pytest.approx(expected)
    assert dependence.effect[max_effect_index] == pytest.approx(
        expected - compute_mean_probability(unseen)
    )
    assert set(dependence.effect[CONSTANT_FEATURE]) == {0}


def test_prediction_reasons_are_largest_absolute_contributions(model, unseen):
    scored_df = model.predict(unseen).select(
        "customer_id", "return_probability", build_feature_array().alias("inputs")
    )
    explanations = (
        trees.with_contributions(scored_df, model.forest)
        .toPandas()
        .set_index("customer_id")
    )
    base_values = explanations.return_probability - explanations.contributions.map(sum)
    assert np.ptp(base_values) < 1e-9 and base_values.mean() == pytest.approx(
        0.5, abs=0.05
    )

    reasons = prediction_reasons(model, unseen).collect()
    assert len(reasons) == 3 * len(explanations)
    for row in reasons:
        customer = explanations.loc[row.customer_id]
        feature_index = MODEL_INPUTS.index(row.feature)
        assert (
            feature_index
            == np.argsort(-np.abs(customer.contributions), kind="stable")[
                row.reason_rank - 1
            ]
        )
        assert (row.contribution, row.feature_value) == (
            customer.contributions[feature_index],
            customer.inputs[feature_index],
        )


def test_samplers_are_evaluated_on_same_holdout(train, unseen):
    n_lost, n_returning = (get_class_counts(train)[label] for label in (0, 1))
    trials = (
        compare_samplers(train, unseen, SMALL_FOREST).toPandas().set_index("sampler")
    )
    assert trials.fit_rows.to_dict() == {
        "none": 600,
        "oversampling": 2 * n_lost,
        "undersampling": 2 * n_returning,
    }
    assert set(trials[["tp", "fp", "fn", "tn"]].sum(axis=1)) == {300}
    assert (trials.tp + trials.fn).nunique() == 1 and trials.f1.min() > 0.75


def test_permutation_importance_matches_permuting_one_column_at_a_time(
    spark, model, unseen
):
    importances = permutation_importance(model, unseen).toPandas().set_index("feature")
    assert list(importances.index) == list(MODEL_INPUTS)
    assert set(importances.brier_rise.nlargest(3).index) <= set(SIGNAL_FEATURES)
    assert list(importances.loc[CONSTANT_FEATURE]) == pytest.approx([0, 0])

    hash_ordered_pdf = unseen.orderBy(
        F.xxhash64(F.lit("42:permute"), "customer_id")
    ).toPandas()

    def compute_losses(pdf):
        scored = model.predict(
            spark.createDataFrame(pa.Table.from_pandas(pdf))
        ).toPandas()
        f1 = (
            2
            * (scored[LABEL_COL] @ scored.prediction)
            / (scored[LABEL_COL] + scored.prediction).sum()
        )
        return np.array(
            [-f1, np.mean((scored.return_probability - scored[LABEL_COL]) ** 2)]
        )

    baseline_losses = compute_losses(hash_ordered_pdf)
    for feature in (MODEL_INPUTS[0], importances.brier_rise.idxmax()):
        permuted_losses = compute_losses(
            hash_ordered_pdf.assign(**{feature: np.roll(hash_ordered_pdf[feature], -1)})
        )
        assert list(importances.loc[feature]) == pytest.approx(
            permuted_losses - baseline_losses
        )


def test_elimination_keeps_the_most_important_features(train, unseen):
    report = eliminate_features(
        train, unseen, keep=(9, 3), size=SMALL_FOREST
    ).toPandas()
    fits = dict(
        list(
            report.sort_values(
                ["importance", "feature"], ascending=[False, True]
            ).groupby("feature_count")
        )
    )
    assert {count: len(rows) for count, rows in fits.items()} == {76: 76, 9: 9, 3: 3}
    assert set(fits[9].feature) == set(fits[76].feature[:9])
    assert set(fits[3].feature) == set(fits[9].feature[:3]) <= set(SIGNAL_FEATURES)
    assert np.allclose(report.groupby("feature_count").importance.sum(), 1)
    assert report.test_f1.min() > 0.75
