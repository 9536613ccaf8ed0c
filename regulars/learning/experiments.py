"""Experiments for choosing the forest's sampler, training set size and features."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import VectorSlicer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regulars.catalogue import MODEL_INPUTS
from regulars.learning.blocks import VECTOR_COL, fit_forest
from regulars.learning.forest import (
    ReturnModel,
    build_balanced_training_set,
    fit_balanced,
)
from regulars.learning.recipe import ForestSize, Recipe
from regulars.learning.trees import with_permuted_votes
from regulars.learning.votes import votes_to_probabilities
from regulars.operators.features import build_feature_array
from regulars.operators.group_stats import aggregate
from regulars.operators.metrics import (
    OUTCOME_SCHEMA,
    compute_binary_f1,
    outcome_count_exprs,
    with_f1,
)
from regulars.operators.sampling import DEFAULT_SEED, SAMPLERS, draw_nested_samples
from regulars.schema import CUSTOMER_COL, LABEL_COL
from regulars.session import run_in_parallel
from regulars.sources.folders import materialize, scratch_tables
from regulars.sources.tables import create_small_table

_RING_SIZE = 500


def compare_samplers(
    train: DataFrame, test: DataFrame, size: ForestSize = ForestSize()
) -> DataFrame:
    """Fit one forest per sampler and report its confusion matrix and F1 on unresampled ``test``."""

    def evaluate_sampler(sampler: str) -> tuple:
        model = fit_balanced(train, size, Recipe(sampler))
        return (
            sampler,
            model.forest.fit_rows,
            *compute_binary_f1(model.predict(test)).first(),
        )

    spark = train.sparkSession
    schema = f"sampler string, fit_rows bigint, {OUTCOME_SCHEMA}, f1 double"
    return create_small_table(
        spark, run_in_parallel(spark, evaluate_sampler, SAMPLERS), schema
    )


def learning_curve(
    train: DataFrame,
    test: DataFrame,
    percents: Sequence[int] = (10, 25, 50, 100),
    size: ForestSize = ForestSize(),
    recipe: Recipe = Recipe(),
) -> DataFrame:
    """Fit a forest per nested, stratified sample of ``train`` and report its train and test F1.

    A wide gap between ``train_f1`` and ``test_f1`` indicates overfitting. If ``test_f1`` is still
    rising at the last ``pct``, more labelled data would help. Each sampled customer counts once in
    ``train_f1``, even if oversampled.
    """
    samples = materialize(
        draw_nested_samples(
            train.select(CUSTOMER_COL, LABEL_COL), percents, recipe.seed
        )
    )

    def evaluate_sample(pct: int) -> tuple:
        sample = train_with_pct.filter(F.col("_first_pct") <= pct)
        model = fit_balanced(sample, size, recipe)
        train_metrics, (*test_counts, test_f1) = (
            compute_binary_f1(model.predict(df)).first() for df in (sample, test)
        )
        sizes = (
            train_metrics.fp + train_metrics.tn,
            train_metrics.tp + train_metrics.fn,
            model.forest.fit_rows,
        )
        return (pct, *sizes, train_metrics.f1, sum(test_counts), *test_counts, test_f1)

    spark = train.sparkSession
    schema = (
        "pct int, drawn_0 bigint, drawn_1 bigint, fit_rows bigint, train_f1 double,"
        f" test_rows bigint, {OUTCOME_SCHEMA}, test_f1 double"
    )
    # Join the wide rows to the samples once, so each fit and evaluation only needs a filter.
    with scratch_tables(spark) as write_scratch:
        train_with_pct = write_scratch(
            train.join(
                samples.selectExpr(CUSTOMER_COL, "pct AS _first_pct"), CUSTOMER_COL
            )
        )
        return create_small_table(
            spark,
            run_in_parallel(spark, evaluate_sample, sorted(set(percents))),
            schema,
        )


def eliminate_features(
    train: DataFrame,
    test: DataFrame,
    keep: Sequence[int] = (38, 20, 10),
    size: ForestSize = ForestSize(),
    recipe: Recipe = Recipe(),
) -> DataFrame:
    """Run recursive feature elimination, from all features down through each count in ``keep``.

    Each round refits on the most important features of the previous fit. Returns every fit's
    importances and its F1 on ``test``, which is not used for feature selection.
    """
    results, ranking = [], list(MODEL_INPUTS)
    training_set = build_balanced_training_set(train, recipe)
    full_vectors = training_set.vectors.withColumnRenamed(VECTOR_COL, "full")
    for n_features in (len(MODEL_INPUTS), *keep):
        indices = sorted(MODEL_INPUTS.index(name) for name in ranking[:n_features])
        slicer = VectorSlicer(inputCol="full", outputCol=VECTOR_COL, indices=indices)
        reduced_set = training_set._replace(
            vectors=slicer.transform(full_vectors), width=len(indices)
        )
        features = [MODEL_INPUTS[index] for index in indices]
        model = ReturnModel(fit_forest(reduced_set, size, recipe), features)
        importances = model.ranked_features()
        test_f1 = compute_binary_f1(model.predict(test)).first().f1
        results += [
            (len(indices), name, importance, test_f1)
            for name, importance in importances
        ]
        ranking = [name for name, _ in importances]
    schema = "feature_count int, feature string, importance double, test_f1 double"
    return create_small_table(train.sparkSession, results, schema)


def permutation_importance(
    model: ReturnModel, test: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Measure the performance loss on ``test`` when each feature is permuted across customers.

    Impurity importance favours high-cardinality features, such as restaurant ids, even when they
    only fit noise; permutation importance does not. ``f1_drop`` and ``brier_rise`` are positive
    for a useful feature. Customers are hashed into small buckets and values are shifted cyclically
    by one row within each bucket, so a single shuffle permutes every feature.
    """
    customer_hash = F.xxhash64(F.lit(f"{seed}:permute"), CUSTOMER_COL)
    n_buckets = max(1, math.ceil(test.count() / _RING_SIZE))
    window = Window.partitionBy(F.pmod(customer_hash, n_buckets)).orderBy(
        customer_hash, CUSTOMER_COL
    )
    next_inputs = F.coalesce(
        F.lead("inputs").over(window), F.first("inputs").over(window)
    )
    inputs = test.select(
        CUSTOMER_COL, LABEL_COL, build_feature_array(model.features).alias("inputs")
    )
    # The slot after the last feature is unpermuted and provides the baseline scores.
    votes = with_permuted_votes(
        inputs.withColumn("donor", next_inputs), model.forest
    ).selectExpr(LABEL_COL, "posexplode_outer(votes) AS (slot, _votes)")
    metric_exprs = {
        **outcome_count_exprs(),
        "brier": f"avg(pow(return_probability - {LABEL_COL}, 2))",
    }
    scores = with_f1(
        aggregate(
            votes_to_probabilities([votes], model.forest.size.n_trees),
            ["slot"],
            metric_exprs,
        )
    )
    *permuted, baseline = scores.orderBy("slot").collect() or [None]
    importances = (
        (model.features[row.slot], baseline.f1 - row.f1, row.brier - baseline.brier)
        for row in permuted
    )
    return create_small_table(
        test.sparkSession,
        importances,
        "feature string, f1_drop double, brier_rise double",
    )
