"""A random forest split into blocks, each a small MLlib forest with its own seed.

MLlib keeps an entire forest on the driver heap and sends all of it to every scoring task. Because
trees are independent and their votes are additive, a large forest can instead be trained, saved and
applied one block at a time. Its size is then limited only by storage.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from itertools import pairwise
from typing import NamedTuple, TypeVar

import numpy as np
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.learning import heap
from regulars.learning.recipe import ForestSize, Recipe, max_tree_nodes
from regulars.schema import LABEL_COL
from regulars.session import run_in_parallel, get_max_parallel_jobs
from regulars.sources.folders import new_scratch_path
from regulars.sources.outputs import Output

Result = TypeVar("Result")

VECTOR_COL = "features"
# Vote units per tree. Votes are fixed-point integers, so their sum does not depend on order.
VOTE_SCALE = 1 << 40
# Size of a trained node with its split and class counts, according to Spark's SizeEstimator.
BYTES_PER_NODE = 110
# Histograms, unfinished nodes and serialised copies multiply a block's size by this while in use.
MEMORY_OVERHEAD_FACTOR = 8
# Each tree level adds its splits to the lineage of all later tasks until a checkpoint truncates it.
_LEVELS_PER_CHECKPOINT = 4
_MAX_DEPTH_WITHOUT_CHECKPOINTS = 12


class TrainingSet(NamedTuple):
    """Labelled ``vectors`` of ``width`` features, from at most ``customers`` distinct customers."""

    vectors: DataFrame
    customers: int
    width: int


@dataclass(frozen=True)
class TreeBlock:
    """Consecutive trees of a forest, with metadata that is available without loading them.

    Attributes:
        importances: Each feature's share of a tree's decrease in impurity, summed over the trees.
        path: The location of the saved MLlib model, if it has been saved.
        held: The in-memory MLlib model. Only single-block forests retain it.
    """

    first_tree: int
    n_trees: int
    nodes: int
    deepest_leaf: int
    importances: Sequence[float]
    path: str | None = None
    held: RandomForestClassificationModel | None = field(default=None, compare=False)

    @classmethod
    def holding(
        cls, model: RandomForestClassificationModel, first_tree: int = 0
    ) -> TreeBlock:
        """Create a block from ``model``, computing its metadata and keeping it in memory."""
        depths = [tree.depth() for tree in model._java_obj.trees()]
        importances = model.featureImportances.toArray() * np.count_nonzero(depths)
        metadata = len(depths), model.totalNumNodes, max(depths), importances.tolist()
        return cls(first_tree, *metadata, held=model)

    def open(self) -> RandomForestClassificationModel:
        """Return the in-memory MLlib model, or load it from ``path``.

        A loaded model is not cached, so its heap memory is freed once the caller releases it.
        """
        return self.held or RandomForestClassificationModel.load(self.path)

    def facts(self) -> dict:
        """Return the block's metadata for a manifest, excluding its path and model."""
        return {
            name: value
            for name, value in vars(self).items()
            if name not in ("path", "held")
        }


@dataclass(frozen=True)
class Forest:
    """An ordered sequence of tree blocks, all trained on the same ``fit_rows`` balanced rows."""

    max_depth: int
    blocks: Sequence[TreeBlock]
    fit_rows: int | None = None

    @property
    def size(self) -> ForestSize:
        """The configured maximum depth and the total number of trees."""
        return ForestSize(self.max_depth, sum(block.n_trees for block in self.blocks))

    def deepest_leaf(self) -> int:
        """Return the maximum leaf depth across all trees; a root has depth 0."""
        return max(block.deepest_leaf for block in self.blocks)

    def importances(self) -> list[float]:
        """Return normalised impurity-based feature importances, averaged over trees with splits."""
        totals = np.sum([block.importances for block in self.blocks], axis=0)
        return (totals / (totals.sum() or 1)).tolist()


@dataclass(frozen=True)
class BlockTrainingPlan:
    """The block size and estimated heap usage per tree for training trees of a given depth."""

    recipe: Recipe
    max_depth: int
    block_trees: int
    tree_bytes: int

    @classmethod
    def measure(
        cls,
        rows: TrainingSet,
        size: ForestSize,
        recipe: Recipe,
        grown: Sequence[TreeBlock] = (),
    ) -> BlockTrainingPlan:
        """Plan forests of up to ``size``. Block boundaries depend only on the data and config.

        Trees are usually far smaller than their worst-case size. If that bound would limit parallel
        training, the size is estimated from the existing blocks in ``grown`` or from a trial tree.
        """
        spark = rows.vectors.sparkSession
        depth = size.max_depth
        max_tree_bytes = max_tree_nodes(depth, rows.customers) * BYTES_PER_NODE
        plan = cls(
            recipe, depth, recipe.trees_per_block(depth, rows.customers), max_tree_bytes
        )
        required_bytes = plan.need(
            min(size.n_trees, plan.block_trees)
        ) * get_max_parallel_jobs(spark)
        if required_bytes <= heap.get_available_bytes(spark, required_bytes):
            return plan
        if grown:
            nodes_per_tree = max(
                math.ceil(block.nodes / block.n_trees) for block in grown
            )
            return replace(plan, tree_bytes=nodes_per_tree * BYTES_PER_NODE)
        estimator = getattr(spark._jvm, "org.apache.spark.util.SizeEstimator")
        trial_model = fit_block(rows, plan, range(1))
        return replace(
            plan,
            tree_bytes=estimator.estimate(trial_model._java_obj.trees()[0].rootNode()),
        )

    def spans(self, n_trees: int, grown: int = 0) -> list[range]:
        """Return the tree index range of each block needed to go from ``grown`` to ``n_trees``."""
        boundaries = (
            start for start in range(0, n_trees, self.block_trees) if start > grown
        )
        return [
            range(*pair)
            for pair in pairwise([grown, *boundaries, n_trees])
            if pair[0] < pair[1]
        ]

    def need(self, trees: int) -> int:
        """Return the bytes of heap to reserve for training a block with this many trees."""
        return trees * self.tree_bytes * MEMORY_OVERHEAD_FACTOR


def fit_forest(
    rows: TrainingSet,
    size: ForestSize,
    recipe: Recipe,
    output_dir: str | None = None,
    grown: Sequence[TreeBlock] = (),
) -> Forest:
    """Train a forest of the given ``size``, continuing from the existing blocks in ``grown``.

    Each block is saved to ``output_dir`` as soon as it is trained, and blocks already saved there
    are reused. The directory must therefore be dedicated to this data and config. Without a
    directory, blocks are saved to scratch space, or kept in memory if there is only one.
    """
    spark = rows.vectors.sparkSession
    plan = BlockTrainingPlan.measure(rows, size, recipe, grown)
    spans = plan.spans(size.n_trees, sum(block.n_trees for block in grown))
    is_single_block = len(grown) + len(spans) == 1
    if output_dir is None and not is_single_block:
        output_dir = new_scratch_path(spark)

    def get_output(span: range) -> Output:
        return Output(spark, f"{output_dir}/trees-{span.start}-to-{span.stop}")

    def load_block(span: range) -> TreeBlock:
        version = get_output(span).latest()
        return TreeBlock(
            **get_output(span).manifest(version), path=f"{version.folder}/forest"
        )

    def save_block(span: range, model: RandomForestClassificationModel) -> TreeBlock:
        block = TreeBlock.holding(model, span.start)
        if output_dir is None:
            return block
        with get_output(span).new_version(block.facts()) as folder:
            model.save(f"{folder}/forest")
        return replace(
            block, path=f"{folder}/forest", held=model if is_single_block else None
        )

    missing_spans = [
        span for span in spans if output_dir is None or not get_output(span).exists()
    ]
    trained_blocks = dict(
        zip(
            missing_spans,
            fit_blocks(rows, plan, missing_spans, save_block),
            strict=True,
        )
    )
    added_blocks = (trained_blocks.get(span) or load_block(span) for span in spans)
    existing_blocks = (
        replace(block, held=None) if block.path else block for block in grown
    )
    return Forest(
        size.max_depth, (*existing_blocks, *added_blocks), rows.vectors.count()
    )


def fit_blocks(
    rows: TrainingSet,
    plan: BlockTrainingPlan,
    spans: Sequence[range],
    callback: Callable[[range, RandomForestClassificationModel], Result],
) -> list[Result]:
    """Train blocks in parallel within the heap budget, releasing each after ``callback`` runs."""
    spark = rows.vectors.sparkSession

    def process_block(span: range) -> Result:
        with heap.HEAP_BUDGET.claim(spark, plan.need(len(span))):
            return callback(span, fit_block(rows, plan, span))

    return run_in_parallel(spark, process_block, spans)


def fit_block(
    rows: TrainingSet, plan: BlockTrainingPlan, span: range
) -> RandomForestClassificationModel:
    """Train Gini trees on bootstrap samples, considering floor(sqrt(width)) features per split."""
    recipe = plan.recipe
    is_shallow = plan.max_depth <= _MAX_DEPTH_WITHOUT_CHECKPOINTS
    estimator = RandomForestClassifier(
        featuresCol=VECTOR_COL,
        maxDepth=plan.max_depth,
        numTrees=len(span),
        featureSubsetStrategy=str(math.isqrt(rows.width)),
        maxBins=recipe.max_bins,
        minInstancesPerNode=recipe.min_leaf_rows,
        cacheNodeIds=recipe.cache_node_ids,
        checkpointInterval=-1 if is_shallow else _LEVELS_PER_CHECKPOINT,
        maxMemoryInMB=recipe.max_memory_mb,
        seed=recipe.block_seed(span.start),
    )
    # Declaring both classes avoids a scan and yields two probabilities even if only one occurs.
    label = F.col(LABEL_COL).alias(
        "label", metadata={"ml_attr": {"type": "nominal", "num_vals": 2}}
    )
    # Copying drops the training summary, which would serialise the session into every scoring task.
    return estimator.fit(rows.vectors.select(VECTOR_COL, label)).copy()
