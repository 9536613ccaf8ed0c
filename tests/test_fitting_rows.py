"""Test how wide training rows are joined, shuffled and partitioned before model fitting."""

import pytest

from regulars.catalogue import MODEL_INPUTS
from regulars.learning import experiments, forest
from regulars.learning.recipe import ForestSize, Recipe
from regulars.operators.sampling import SAMPLERS
from regulars.schema import LABEL_COL
from regulars.sources.folders import checkpointed, materialize
from tests.planted import make_synthetic_customers


@pytest.fixture(scope="module")
def train(spark):
    return materialize(make_synthetic_customers(spark, 200, seed=1))


@pytest.mark.parametrize("sampler", SAMPLERS)
def test_feature_vectors_are_never_broadcast(train, sampler, monkeypatch, capsys):
    monkeypatch.setattr(
        forest, "checkpointed", lambda df: df.explain() or checkpointed(df)
    )
    class_counts = forest.get_class_counts(train).values()
    expected = {
        "none": 200,
        "oversampling": 2 * max(class_counts),
        "undersampling": 2 * min(class_counts),
    }
    assert (
        forest.build_balanced_training_set(train, Recipe(sampler)).vectors.count()
        == expected[sampler]
    )
    plan = capsys.readouterr().out
    assert (
        "SortMergeJoin [customer_id" in plan
        and "BroadcastHashJoin [customer_id" not in plan
    )


def test_learning_curve_points_reuse_one_join(train, monkeypatch, capsys):
    def explain_and_fit(sampled_df, *args):
        sampled_df.explain()
        return forest.fit_balanced(sampled_df, *args)

    monkeypatch.setattr(experiments, "fit_balanced", explain_and_fit)
    half, full = experiments.learning_curve(
        train, train, (50, 100), ForestSize(2, 2)
    ).collect()
    assert (
        full.drawn_0 + full.drawn_1 == 200 and half.drawn_1 == (full.drawn_1 + 1) // 2
    )
    plans = capsys.readouterr().out
    assert plans.count("FileScan") == 2 and "Join" not in plans


def test_large_training_set_includes_every_customer(spark):
    customers_df = spark.range(260_000).selectExpr(
        "string(id) AS customer_id", f"int(id % 4 = 0) {LABEL_COL}"
    )
    copies_df, num_customers = forest.compute_sample_copies(customers_df, Recipe())
    sample_counts = copies_df.selectExpr("count_if(copies > 0)", "sum(copies)").first()
    assert (num_customers, *sample_counts) == (260_000, 260_000, 2 * 195_000)


def test_partition_count_plateaus_until_partition_size_limit():
    sizes = (4_000, 43_000, 100_000, 500_000, 500_001, 25_000_000)
    assert [Recipe().partitions(num_customers) for num_customers in sizes] == [
        1,
        2,
        4,
        4,
        5,
        200,
    ]


@pytest.mark.parametrize(
    "features", [MODEL_INPUTS, MODEL_INPUTS[3:5]], ids=["all", "two"]
)
@pytest.mark.parametrize("sampler", ["oversampling", "undersampling"])
def test_features_are_hash_partitioned_in_one_shuffle(
    train, sampler, features, monkeypatch, capsys
):
    monkeypatch.setattr(
        forest, "checkpointed", lambda df: df.explain() or checkpointed(df)
    )
    training_set = forest.build_balanced_training_set(
        train, Recipe(sampler, customers_per_partition=70), features
    )
    after_join, _, before_join = capsys.readouterr().out.partition("SortMergeJoin")
    assert "Exchange" not in after_join
    assert before_join.count("Exchange hashpartitioning(customer_id") == 2
    assert ("LeftSemi" in before_join) == (sampler == "undersampling")
    partition_ids_df = training_set.vectors.selectExpr(
        "spark_partition_id()", "pmod(hash(customer_id), 3)"
    )
    assert set(map(tuple, partition_ids_df.collect())) == {(0, 0), (1, 1), (2, 2)}
