"""Tests for block-wise forest training, persistence and scoring within a memory budget."""

import shutil
import threading
import time
import weakref
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from regulars.catalogue import MODEL_INPUTS
from regulars.jobs.feature_tables import TrainingTable
from regulars.learning import blocks, votes
from regulars.learning.blocks import BlockTrainingPlan, fit_forest
from regulars.learning.forest import ReturnModel, build_balanced_training_set
from regulars.learning.heap import (
    MEGABYTE,
    TREE_MEMORY_SETTING,
    HeapBudget,
    get_available_bytes,
)
from regulars.learning.recipe import ForestSize, Recipe, max_tree_nodes
from regulars.learning.trees import with_contributions
from regulars.operators.features import build_feature_array
from regulars.plans.defaults import SETTINGS
from regulars.schema import LABEL_COL
from regulars.session import PARALLEL_JOBS_SETTING
from regulars.sources.folders import get_shared_folder
from regulars.sources.workspace import Workspace
from tests.compare import assert_same_rows
from tests.planted import make_synthetic_customers

RECIPE = Recipe(block_trees=3)
SIZE = ForestSize(max_depth=4, n_trees=8)


@pytest.fixture(scope="module")
def table(spark):
    return TrainingTable(
        make_synthetic_customers(spark, 400, seed=1).withColumn(
            "split", F.lit("train")
        ),
        SETTINGS,
    )


@pytest.fixture(scope="module")
def rows(table):
    return build_balanced_training_set(table.customers, RECIPE)


@pytest.fixture(scope="module")
def unseen(spark):
    return make_synthetic_customers(spark, 100, seed=2)


@pytest.fixture(scope="module")
def model(rows):
    return ReturnModel(fit_forest(rows, SIZE, RECIPE), settings=SETTINGS, recipe=RECIPE)


class FitBlockSpy:
    """Spy on ``fit_block``, recording fitted tree ranges and the peak number of blocks in memory.

    Raises ``InterruptedError`` when a block starts at tree index ``stop_at``.
    """

    def __init__(self):
        self.spans = []
        self.most_held = 0
        self.stop_at = None
        self._held = weakref.WeakSet()
        self._fit = blocks.fit_block

    def __call__(self, rows, plan, span):
        if span.start == self.stop_at:
            raise InterruptedError
        block_model = self._fit(rows, plan, span)
        self.spans.append((span.start, span.stop))
        self._held.add(block_model)
        self.most_held = max(self.most_held, len(self._held))
        return block_model

    def since_last_look(self):
        spans, self.spans = self.spans, []
        return sorted(spans)


@pytest.fixture
def watch(monkeypatch):
    spy = FitBlockSpy()
    monkeypatch.setattr(blocks, "fit_block", spy)
    return spy


def predict_scores(model, customers_df):
    return model.predict(customers_df).select(
        "customer_id", "return_probability", "prediction"
    )


def list_success_markers(spark):
    return set(Path(get_shared_folder(spark)).rglob("_SUCCESS"))


def predict_block_probabilities(model, customers_df):
    """Return MLlib's probabilities as a (blocks, customers) array, ordered by customer ID."""
    vectors_df = model.vectors(customers_df).orderBy("customer_id")
    predictions = (
        block.open().transform(vectors_df).collect() for block in model.forest.blocks
    )
    return np.array(
        [[row.probability[1] for row in block_rows] for block_rows in predictions]
    )


def test_block_sizes_are_derived_from_node_limit():
    config = Recipe()
    assert [config.trees_per_block(30, n) for n in (4_000, 43_000, 250_000)] == [
        100,
        50,
        10,
    ]
    assert (
        config.trees_per_block(10, 250_000) == 100
        and config.trees_per_block(30, 10**9) == 1
    )
    plan = BlockTrainingPlan(config, 30, 100, 1)
    assert plan.spans(250) == [range(0, 100), range(100, 200), range(200, 250)]
    assert plan.spans(300, grown=150) == [range(150, 200), range(200, 300)]
    assert plan.spans(100, grown=100) == []


def test_forest_probability_is_block_mean_weighted_by_tree_count(model, unseen):
    tree_counts = [block.n_trees for block in model.forest.blocks]
    assert tree_counts == [3, 3, 2] and not any(
        block.held for block in model.forest.blocks
    )
    assert all(
        block.nodes <= block.n_trees * max_tree_nodes(4, 400)
        for block in model.forest.blocks
    )
    block_probs = predict_block_probabilities(model, unseen)
    assert not np.allclose(block_probs[0], block_probs[1])
    actual = predict_scores(model, unseen).orderBy("customer_id").toPandas()
    assert np.allclose(
        actual.return_probability,
        np.average(block_probs, 0, tree_counts),
        rtol=0,
        atol=1e-11,
    )
    assert (actual.prediction == (actual.return_probability > 0.5)).all()


def test_importances_and_depth_cover_all_trees(model):
    trees = [tree for block in model.forest.blocks for tree in block.open().trees]
    mean_importances = np.mean(
        [tree.featureImportances.toArray() for tree in trees], axis=0
    )
    assert np.allclose(model.forest.importances(), mean_importances)
    assert model.forest.deepest_leaf() == max(tree.depth for tree in trees)


def test_predict_handles_duplicates_null_keys_and_empty_input(model, unseen):
    edge_case_df = unseen.union(unseen).withColumns(
        {"customer_id": F.lit(None).cast("string"), "probability": F.lit("own")}
    )
    scored_df = model.predict(edge_case_df)
    assert scored_df.columns == [
        *edge_case_df.columns,
        "return_probability",
        "prediction",
    ]
    expected_df = (
        predict_scores(model, unseen)
        .union(predict_scores(model, unseen))
        .drop("customer_id")
    )
    assert_same_rows(scored_df.select(*expected_df.columns), expected_df, tolerance=0)
    assert model.predict(unseen.limit(0)).count() == 0


def test_score_matches_predict_and_leaves_no_intermediate_tables(spark, model, unseen):
    markers_before = list_success_markers(spark)
    scored_df = model.score(unseen, LABEL_COL)
    assert len(list_success_markers(spark) - markers_before) == 1
    assert scored_df.columns == [
        "customer_id",
        LABEL_COL,
        "return_probability",
        "prediction",
    ]
    assert_same_rows(
        scored_df, model.predict(unseen).select(scored_df.columns), tolerance=0
    )
    assert model.score(unseen.limit(0)).count() == 0


def test_multi_block_contributions_leave_no_intermediate_tables(spark, model, unseen):
    scored_df = model.predict(unseen).select(
        "return_probability", build_feature_array().alias("inputs")
    )
    markers_before = list_success_markers(spark)
    explanations = with_contributions(scored_df, model.forest).toPandas()
    assert len(list_success_markers(spark) - markers_before) == 1
    assert (
        np.ptp(explanations.return_probability - explanations.contributions.map(sum))
        < 1e-9
    )


def test_sequential_training_produces_identical_scores(
    model, rows, unseen, configure, watch
):
    configure(PARALLEL_JOBS_SETTING, "1")
    sequential_model = ReturnModel(fit_forest(rows, SIZE, RECIPE))
    assert watch.most_held == 1
    assert_same_rows(
        predict_scores(sequential_model, unseen),
        predict_scores(model, unseen),
        tolerance=0,
    )


def test_low_memory_budget_measures_tree_size_and_limits_concurrent_blocks(
    rows, configure, watch
):
    deep_size = ForestSize(30, 12)
    worst_case_plan = BlockTrainingPlan.measure(rows, deep_size, RECIPE)
    assert watch.since_last_look() == []
    configure(TREE_MEMORY_SETTING, str(worst_case_plan.need(1) / MEGABYTE))
    measured_plan = BlockTrainingPlan.measure(rows, deep_size, RECIPE)
    assert (
        measured_plan.tree_bytes < worst_case_plan.tree_bytes / 5
        and measured_plan.block_trees == worst_case_plan.block_trees
    )

    configure(TREE_MEMORY_SETTING, str(2.5 * measured_plan.need(3) / MEGABYTE))
    assert (
        fit_forest(rows, deep_size, RECIPE).size == deep_size and watch.most_held <= 2
    )
    configure(TREE_MEMORY_SETTING, str(0.9 * measured_plan.need(3) / MEGABYTE))
    with pytest.raises(MemoryError, match="block_nodes"):
        fit_forest(rows, deep_size, RECIPE)


def test_concurrent_reservations_fill_heap_budget_without_exceeding_it(
    spark, configure
):
    assert (
        0
        < get_available_bytes(spark, 2**60)
        < spark._jvm.Runtime.getRuntime().maxMemory()
    )
    configure(TREE_MEMORY_SETTING, "10")
    budget = HeapBudget()
    lock = threading.Lock()
    reservations = []
    snapshots = []

    def reserve_memory(megabytes):
        with budget.claim(spark, megabytes * MEGABYTE):
            with lock:
                reservations.append(megabytes)
                snapshots.append(list(reservations))
            time.sleep(0.2)
            with lock:
                reservations.remove(megabytes)

    with ThreadPoolExecutor(20) as pool:
        list(pool.map(reserve_memory, [9, *[2] * 16, 10]))
    assert (
        len(snapshots) == 18
        and max(map(sum, snapshots)) == 10
        and max(map(len, snapshots)) == 5
    )


def test_warm_start_does_not_fit_a_tree_to_estimate_memory(rows, configure, watch):
    initial_forest = fit_forest(rows, ForestSize(30, 3), RECIPE)
    worst_case_plan = BlockTrainingPlan.measure(rows, initial_forest.size, RECIPE)
    configure(TREE_MEMORY_SETTING, str(worst_case_plan.need(1) / MEGABYTE))
    fit_forest(rows, ForestSize(30, 6), RECIPE, grown=initial_forest.blocks)
    assert watch.since_last_look() == [(0, 3), (3, 6)]


def test_scoring_batches_blocks_up_to_node_limit(model, unseen, monkeypatch):
    vectors_df = model.vectors(unseen).select("customer_id", blocks.VECTOR_COL)
    per_block_votes = [
        votes.compute_block_votes(block.open(), vectors_df)
        for block in model.forest.blocks
    ]
    expected = votes.votes_to_probabilities(per_block_votes, SIZE.n_trees).toArrow()
    batch_sizes = []
    original_block_votes = votes.block_votes

    def spy_block_votes(rows, batch):
        batch_sizes.append(len(batch))
        return original_block_votes(rows, batch)

    monkeypatch.setattr(votes, "block_votes", spy_block_votes)
    total_nodes = sum(block.nodes for block in model.forest.blocks)
    for node_limit, expected_sizes in (
        (total_nodes, [3]),
        (total_nodes - 1, [1, 2]),
        (1, [1, 1, 1]),
    ):
        batch_sizes.clear()
        monkeypatch.setattr(votes, "NODES_PER_PASS", node_limit)
        assert_same_rows(model.score(unseen), expected, tolerance=0)
        assert sorted(batch_sizes) == expected_sizes


def test_saved_model_loads_from_copied_workspace(
    spark, model, unseen, workspace, tmp_path
):
    model.save(workspace.model("m"))
    copied_workspace = Workspace.open(
        spark, str(shutil.copytree(workspace.root, tmp_path / "copy"))
    )
    loaded_model = ReturnModel.load(copied_workspace.model("m"))
    assert all(
        block.path.startswith(copied_workspace.root)
        for block in loaded_model.forest.blocks
    )
    assert_same_rows(
        predict_scores(loaded_model, unseen), predict_scores(model, unseen), tolerance=0
    )


def test_loads_model_saved_as_single_mllib_forest(model, unseen, workspace):
    manifest = {"features": list(MODEL_INPUTS), "settings": SETTINGS.to_json()}
    block_model = model.forest.blocks[0].open()
    workspace.model("m").add(
        manifest, lambda folder: block_model.save(f"{folder}/forest"), live=True
    )
    actual = (
        predict_scores(ReturnModel.load(workspace.model("m")), unseen)
        .orderBy("customer_id")
        .toPandas()
    )
    assert np.allclose(
        actual.return_probability, predict_block_probabilities(model, unseen)[0]
    )
