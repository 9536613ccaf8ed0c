"""Tests that splits, folds and class balancing are exactly sized, unbiased and partition-independent."""

import math

import numpy as np
import pandas as pd
import pytest

from regulars.operators.sampling import (
    FoldScheme,
    balance,
    fold_sets,
    holdout_split,
    draw_nested_samples,
    replicate_rows,
    stratified_folds,
)
from regulars.plans import features, features_sql, sampling
from regulars.schema import LABEL_COL
from tests.compare import assert_same_rows, run_duckdb


def make_labelled_customers(spark, n_lost: int, n_returning: int):
    return spark.range(0, n_lost + n_returning, 1, 3).selectExpr(
        "lpad(string(id), 6, '0') AS customer_id", f"int(id >= {n_lost}) AS {LABEL_COL}"
    )


@pytest.mark.parametrize(
    "size, train", [(0, 0), (1, 0), (2, 1), (10, 7), (90, 62), (1001, 700)]
)
def test_split_sizes_are_exact(spark, size, train):
    split = holdout_split(make_labelled_customers(spark, size, 0)).toPandas()
    assert (
        len(split),
        split.customer_id.nunique(),
        sum(split.split == "train"),
    ) == (size, size, train)


def test_nested_samples_have_exact_sizes_and_ignore_id_order(spark):
    samples = draw_nested_samples(
        make_labelled_customers(spark, 2001, 3), [50, 10]
    ).toPandas()
    assert samples.groupby(["pct", LABEL_COL]).size().to_dict() == {
        (10, 0): 201,
        (10, 1): 1,
        (50, 0): 1001 - 201,
        (50, 1): 2 - 1,
    }
    assert samples.query("pct == 10").customer_id.astype(int).mean() == pytest.approx(
        1000, abs=150
    )
    with pytest.raises(ValueError, match="from 1 to 100"):
        draw_nested_samples(make_labelled_customers(spark, 1, 1), [0])


def test_split_depends_on_seed_but_not_id_order(spark):
    customers_df = make_labelled_customers(spark, 3000, 1000)
    first, second = (
        holdout_split(customers_df, seed=seed).orderBy("customer_id").toPandas()
        for seed in (42, 43)
    )
    train_fractions = (first.split == "train").groupby(np.arange(4000) // 1000).mean()
    assert train_fractions.between(0.65, 0.75).all()
    assert (first.split == second.split).mean() == pytest.approx(
        0.7**2 + 0.3**2, abs=0.03
    )


@pytest.mark.parametrize(
    "lost, returning, over, under",
    [(30, 7, 30, 7), (1, 25, 25, 1), (9, 9, 9, 9), (6, 0, 6, 6)],
)
def test_balanced_classes_have_equal_sizes(spark, lost, returning, over, under):
    customers_df = make_labelled_customers(spark, lost, returning)
    for sampler, class_size, min_copies in (
        ("oversampling", over, 1),
        ("undersampling", under, 0),
    ):
        balanced_df = balance(customers_df, sampler)
        assert balanced_df.toPandas().copies.min() >= min_copies
        resampled = replicate_rows(balanced_df).toPandas()
        assert list(resampled.groupby(LABEL_COL).size()) == [class_size] * (
            2 if returning else 1
        )
        assert sampler == "oversampling" or resampled.customer_id.is_unique


def test_oversampling_draws_independently(spark):
    oversampled = balance(
        make_labelled_customers(spark, 6000, 2000), "oversampling"
    ).toPandas()
    extra_copies = oversampled[oversampled[LABEL_COL] == 1].copies - 1
    assert extra_copies.var() == pytest.approx(2, rel=0.15)
    assert (extra_copies == 0).mean() == pytest.approx(math.exp(-2), abs=0.03)


def test_folds_are_stratified_and_repeats_independent(spark):
    folds = stratified_folds(make_labelled_customers(spark, 1503, 499)).toPandas()
    fold_sizes = folds.groupby(["repeat_no", LABEL_COL, "fold"]).size().unstack()
    assert fold_sizes.shape == (6, 5)
    assert (fold_sizes.max(axis=1) - fold_sizes.min(axis=1)).max() == 1
    folds_by_repeat = folds.pivot(
        index="customer_id", columns="repeat_no", values="fold"
    )
    for a, b in ((0, 1), (0, 2), (1, 2)):
        assert (
            pd.crosstab(folds_by_repeat[a], folds_by_repeat[b], normalize=True)
            .stack()
            .between(0.025, 0.055)
            .all()
        )


@pytest.mark.parametrize("lost, returning", [(53, 11), (11, 12), (20, 1)])
@pytest.mark.parametrize(
    "sampler, level", [("oversampling", max), ("undersampling", min)]
)
def test_fold_sets_balance_only_training_rows(spark, lost, returning, sampler, level):
    customers_df = make_labelled_customers(spark, lost, returning)
    assignments = stratified_folds(customers_df).toPandas()
    fold_groups = (
        fold_sets(customers_df, sampler).toPandas().groupby(["repeat_no", "fold"])
    )
    assert len(fold_groups) == 15
    for (repeat, fold), rows in fold_groups:
        assert len(rows) == rows.customer_id.nunique() == lost + returning
        validation_rows = rows[rows.fold_role == "validate"]
        train_rows = rows[rows.fold_role == "fit"]
        assert set(validation_rows.customer_id) == set(
            assignments[
                (assignments.repeat_no == repeat) & (assignments.fold == fold)
            ].customer_id
        )
        assert (validation_rows.copies == 1).all()
        assert set(train_rows.groupby(LABEL_COL).copies.sum()) == {
            level(train_rows.groupby(LABEL_COL).size())
        }


@pytest.mark.parametrize(
    "draw",
    [
        holdout_split,
        lambda df: balance(df, "undersampling"),
        lambda df: fold_sets(df, "oversampling"),
    ],
    ids=["split", "balance", "fold_sets"],
)
def test_sampling_is_independent_of_partitioning(spark, configure, draw):
    customers_df = make_labelled_customers(spark, 200, 70)
    expected = draw(customers_df).toArrow()
    configure("spark.sql.shuffle.partitions", "37")
    assert_same_rows(draw(customers_df.repartition(11)), expected)


def test_rejects_invalid_arguments(spark):
    customers_df = make_labelled_customers(spark, 3, 3)
    with pytest.raises(ValueError, match="train_size"):
        holdout_split(customers_df, 1.0)
    with pytest.raises(ValueError, match="unknown sampler"):
        balance(customers_df, "over")
    with pytest.raises(ValueError, match="two folds"):
        FoldScheme(folds=1)


def test_training_table_matches_holdout_split_and_exports(
    spark, awkward_dir, workspace
):
    training_df = features.training_table(spark, awkward_dir, workspace.root)
    assert_same_rows(
        training_df.drop("split"),
        run_duckdb(awkward_dir, features_sql.LABELLED_FEATURES),
    )
    assert_same_rows(
        training_df.select("customer_id", LABEL_COL, "split"),
        sampling.holdout_split(spark, awkward_dir),
    )
    assert_same_rows(
        features.holdout_round_trip(spark, awkward_dir), training_df, tolerance=0
    )
    unlabelled_df = (
        workspace.table("training_table").read().where("split = 'unlabelled'")
    )
    assert (
        unlabelled_df.count()
        == run_duckdb(awkward_dir, features_sql.CUSTOMER_FEATURES).num_rows
        - training_df.count()
        > 0
    )


def test_sampling_queries_cover_every_labelled_customer(spark, awkward_dir, workspace):
    labels = run_duckdb(awkward_dir, features_sql.LABELLED_FEATURES).to_pandas()[
        LABEL_COL
    ]
    minority_count, majority_count = sorted(labels.value_counts())
    oversampled = sampling.oversample_minority(
        spark, awkward_dir, workspace.root
    ).toPandas()
    undersampled = sampling.undersample_majority(
        spark, awkward_dir, workspace.root
    ).toPandas()
    assert len(oversampled) == len(undersampled) == len(labels)
    assert (
        oversampled.copies.sum()
        == workspace.table("balanced_by_oversampling").read().count()
        == 2 * majority_count
    )
    assert (
        undersampled.kept.sum()
        == workspace.table("balanced_by_undersampling").read().count()
        == 2 * minority_count
    )
    assert sampling.stratified_folds(spark, awkward_dir).count() == 3 * len(labels)
    assert sampling.balanced_fold_sets(spark, awkward_dir).count() == 15 * len(labels)
