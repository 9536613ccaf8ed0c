"""Check that what-if tree traversal gives the same probabilities as scoring modified copies."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import functions as F

from regulars.learning.dependence import partial_dependence
from regulars.learning.experiments import permutation_importance
from regulars.learning.forest import fit_balanced
from regulars.learning.recipe import ForestSize, Recipe
from regulars.schema import LABEL_COL
from tests.planted import CONSTANT_FEATURE, SIGNAL_FEATURES, make_synthetic_customers

FEATURES = (*SIGNAL_FEATURES, CONSTANT_FEATURE)


@pytest.fixture(scope="module")
def model(spark):
    """Fit two blocks of deep trees on few features, so paths split on a feature repeatedly."""
    train_df = make_synthetic_customers(spark, 400, seed=1)
    return fit_balanced(
        train_df, ForestSize(12, 3), Recipe(block_trees=2), features=FEATURES
    )


@pytest.fixture(scope="module")
def unseen(spark):
    return make_synthetic_customers(spark, 60, seed=2)


@pytest.fixture
def without_copies(monkeypatch):
    def collect_without_transform(func, *args):
        with monkeypatch.context() as patch:
            patch.setattr(RandomForestClassificationModel, "transform", None)
            return func(*args).collect()

    return collect_without_transform


def score_copies(spark, model, copies):
    combined_pdf = pd.concat(
        [pdf.assign(number=index) for index, pdf in enumerate(copies)]
    )
    combined_df = spark.createDataFrame(
        pa.Table.from_pandas(combined_pdf, preserve_index=False)
    )
    return [pdf for _, pdf in model.predict(combined_df).toPandas().groupby("number")]


def test_partial_dependence_matches_brute_force_without_transform(
    spark, model, unseen, without_copies
):
    dependence_rows = without_copies(partial_dependence, model, unseen)
    holdout_pdf = unseen.toPandas()
    modified_pdfs = (
        holdout_pdf.assign(**{row.feature: row.feature_value})
        for row in dependence_rows
    )
    scored_pdfs = score_copies(spark, model, [holdout_pdf, *modified_pdfs])
    baseline_mean, *expected_means = (
        pdf.return_probability.mean() for pdf in scored_pdfs
    )
    assert len(dependence_rows) == 5 * len(FEATURES)
    for row, expected_mean in zip(dependence_rows, expected_means, strict=True):
        actual = row.customers, row.mean_probability, row.effect
        assert actual == pytest.approx(
            (60, expected_mean, expected_mean - baseline_mean), abs=1e-11
        )
    assert partial_dependence(model, unseen.limit(0)).isEmpty()


def test_permutation_importance_matches_brute_force_without_transform(
    spark, model, unseen, without_copies
):
    importance_rows = without_copies(permutation_importance, model, unseen)
    hash_ordered_pdf = unseen.orderBy(
        F.xxhash64(F.lit("42:permute"), "customer_id")
    ).toPandas()
    permuted_pdfs = (
        hash_ordered_pdf.assign(**{feature: np.roll(hash_ordered_pdf[feature], -1)})
        for feature in FEATURES
    )

    def compute_losses(pdf):
        f1 = (
            2
            * (pdf[LABEL_COL] @ pdf.prediction)
            / (pdf[LABEL_COL] + pdf.prediction).sum()
        )
        return np.array([-f1, np.mean((pdf.return_probability - pdf[LABEL_COL]) ** 2)])

    baseline_losses, *permuted_losses = map(
        compute_losses, score_copies(spark, model, [hash_ordered_pdf, *permuted_pdfs])
    )
    assert np.allclose(
        [row[1:] for row in importance_rows],
        permuted_losses - baseline_losses,
        rtol=0,
        atol=1e-11,
    )
    assert permutation_importance(model, unseen.limit(0)).isEmpty()
