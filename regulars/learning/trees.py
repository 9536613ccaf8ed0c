"""Vectorised traversal of a forest's decision paths, since MLlib exposes only the final vote."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.learning.blocks import VOTE_SCALE, VECTOR_COL, TreeBlock, Forest
from regulars.operators.group_stats import aggregate
from regulars.sources.folders import (
    materialize,
    make_rolling_materializer,
    new_scratch_path,
)
from regulars.sources.tables import union_all

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Probabilities are summed as fixed-point integers so the result is independent of summation order.
_PROBABILITY_SCALE = 10**12


class TreeArrays(NamedTuple):
    """Decision trees as parallel arrays with one element per node, plus each tree's root index.

    ``left`` and ``right`` index those arrays and are -1 at a leaf. ``chance`` is the fraction of
    returning customers among the training rows that reached the node.
    """

    roots: np.ndarray
    left: np.ndarray
    right: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    chance: np.ndarray

    def chances(self, inputs: np.ndarray) -> np.ndarray:
        """Sum each row's leaf probabilities in tree order, matching MLlib exactly."""
        flat_inputs = inputs.ravel()
        row_offsets = np.arange(len(inputs)) * inputs.shape[1]
        prob_sums = np.zeros(len(inputs))
        for root in self.roots:
            nodes = np.full(len(inputs), root)
            while (left := self.left.take(nodes)).max(initial=-1) >= 0:
                feature_values = flat_inputs.take(
                    row_offsets + self.feature.take(nodes)
                )
                right = self.right.take(nodes)
                children = right + (feature_values <= self.threshold.take(nodes)) * (
                    left - right
                )
                nodes = np.maximum(nodes, children)
            prob_sums += self.chance.take(nodes)
        return prob_sums

    def contributions(self, inputs: np.ndarray) -> np.ndarray:
        """Return each row's probability change from splits on each feature, summed over trees."""
        contributions = np.zeros_like(inputs)
        for root in self.roots:
            for rows, parents, nodes in self._walk(inputs, root):
                contributions[rows, self.feature[parents]] += (
                    self.chance[nodes] - self.chance[parents]
                )
        return contributions

    def what_if(
        self, inputs: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's summed probability and its deltas from replacing one feature at a time.

        The replacement ``values`` and the deltas have shape (choices, rows, features). A replacement
        matters only once it diverges from the row's original path, so only those branches are traversed.
        """
        baseline = np.zeros(len(inputs))
        deltas = np.zeros((len(values), inputs.size))
        replacements = values.reshape(deltas.shape)
        for root in self.roots:
            levels = list(self._walk(inputs, root))
            leaves = np.full(len(inputs), root)
            for rows, _, nodes in levels:
                leaves[rows] = nodes
            leaf_probs = self.chance[leaves]
            on_path_masks = np.ones(deltas.shape, bool)
            baseline += leaf_probs
            for rows, parents, nodes in levels:
                flat_indices = rows * inputs.shape[1] + self.feature[parents]
                threshold = self.threshold[parents]
                went_left = nodes == self.left[parents]
                siblings = self.left[parents] + self.right[parents] - nodes
                for replacement, delta, on_path in zip(
                    replacements, deltas, on_path_masks, strict=True
                ):
                    switches_branch = (
                        replacement[flat_indices] <= threshold
                    ) != went_left
                    diverged = np.flatnonzero(switches_branch & on_path[flat_indices])
                    row_idx = rows[diverged]
                    flat_idx = flat_indices[diverged]
                    new_leaves = self._descend(
                        inputs,
                        row_idx,
                        siblings[diverged],
                        flat_idx,
                        replacement[flat_idx],
                    )
                    delta[flat_idx] += self.chance[new_leaves] - leaf_probs[row_idx]
                    on_path[flat_idx] = False
        return baseline, deltas.reshape(values.shape)

    def _walk(self, inputs: np.ndarray, root: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the active row indices and their parent and child nodes at each tree level."""
        rows = np.arange(len(inputs))
        nodes = np.full(len(inputs), root)
        while (is_internal := self.left[nodes] >= 0).any():
            rows = rows[is_internal]
            parents = nodes[is_internal]
            goes_left = inputs[rows, self.feature[parents]] <= self.threshold[parents]
            nodes = np.where(goes_left, self.left[parents], self.right[parents])
            yield rows, parents, nodes

    def _descend(
        self,
        inputs: np.ndarray,
        rows: np.ndarray,
        nodes: np.ndarray,
        flat_indices: np.ndarray,
        values: np.ndarray,
    ) -> np.ndarray:
        """Return the leaves ``rows`` reach from ``nodes``, using ``values`` at ``flat_indices``."""
        flat_inputs = inputs.ravel()
        row_offsets = rows * inputs.shape[1]
        while (left := self.left.take(nodes)).max(initial=-1) >= 0:
            split_indices = row_offsets + self.feature.take(nodes)
            feature_values = np.where(
                split_indices == flat_indices, values, flat_inputs.take(split_indices)
            )
            children = np.where(
                feature_values <= self.threshold.take(nodes),
                left,
                self.right.take(nodes),
            )
            # Child indices exceed their parent's and are -1 at a leaf, so a row stays at its leaf.
            nodes = np.maximum(nodes, children)
        return nodes


@contextmanager
def block_votes(rows: DataFrame, blocks: Sequence[TreeBlock]) -> Iterator[DataFrame]:
    """Replace the feature array with ``_votes``, the total class 1 votes from ``blocks``.

    Evaluate the result inside the ``with`` block, as the tree broadcasts are destroyed on exit.
    """
    broadcasts = [_broadcast_trees(rows.sparkSession, block) for block in blocks]
    schema = rows.drop(VECTOR_COL).withColumn("_votes", F.lit(None).cast("long")).schema
    try:
        yield rows.mapInArrow(partial(_compute_batch_votes, broadcasts), schema)
    finally:
        for arrays in broadcasts:
            arrays.destroy()


def with_contributions(rows: DataFrame, forest: Forest) -> DataFrame:
    """Add ``contributions``: how much each feature in ``inputs`` adds to the forest's probability.

    Runs one pass per block and broadcasts only that block's nodes, whose count is bounded by
    ``Recipe.block_nodes`` regardless of ``rows``. Each completed pass releases its broadcast
    and intermediate input table, so memory and disk usage do not grow with the number of blocks.
    """
    contributions_fn = partial(_block_contributions, n_trees=forest.size.n_trees)
    return _sum_over_blocks(rows, forest, "contributions", contributions_fn)


def with_permuted_votes(rows: DataFrame, forest: Forest) -> DataFrame:
    """Add ``votes``: the forest's votes with each feature in ``inputs`` taken from ``donor`` in turn.

    The last element is for the unmodified row. Runs one pass per block, like :func:`with_contributions`.
    """
    return _sum_over_blocks(rows, forest, "votes", _permuted_votes)


def compute_partial_dependence(
    rows: DataFrame, forest: Forest, values: np.ndarray
) -> DataFrame:
    """Compute partial dependence by setting ``inputs[slot]`` to ``values[choice, slot]`` in all rows.

    Returns, per ``choice`` and ``slot``, the number of ``customers``, their ``mean_probability`` and
    the ``effect`` relative to the baseline mean. Like :func:`with_contributions`, this runs one pass
    per block, but each batch emits only partial sums.
    """
    group_cols, block_dfs = ["choice", "slot"], []
    schema = "choice long, slot long, customers long, own long, moved long"
    sum_exprs = {
        name: f"sum(CAST({name} AS decimal(20)))"
        for name in ("customers", "own", "moved")
    }
    for block in forest.blocks:
        arrays = _broadcast_trees(rows.sparkSession, block)
        compute_effects = partial(
            _compute_batch_effects, arrays, forest.size.n_trees, values
        )
        batch_sums_df = rows.select("inputs").mapInArrow(compute_effects, schema)
        block_dfs.append(materialize(aggregate(batch_sums_df, group_cols, sum_exprs)))
        arrays.destroy()
    mean_exprs = {
        "customers": "bigint(max(customers))",
        "mean_probability": f"double(sum(own + moved)) / max(customers) / {_PROBABILITY_SCALE}",
        "effect": f"double(sum(moved)) / max(customers) / {_PROBABILITY_SCALE}",
    }
    return aggregate(union_all(block_dfs), group_cols, mean_exprs)


def _sum_over_blocks(
    rows: DataFrame,
    forest: Forest,
    output_col: str,
    block_fn: Callable[[Broadcast], Column],
) -> DataFrame:
    """Add the array column ``output_col``, the element-wise sum of ``block_fn`` over all blocks."""
    spark = rows.sparkSession
    first_block, *remaining_blocks = forest.blocks
    checkpoint = make_rolling_materializer(spark)
    arrays = _broadcast_trees(spark, first_block)
    rows = rows.withColumn(output_col, block_fn(arrays))
    for block in remaining_blocks:
        rows = checkpoint(rows)
        arrays.destroy()
        arrays = _broadcast_trees(spark, block)
        total = F.zip_with(output_col, "_more", lambda acc, x: acc + x)
        rows = (
            rows.withColumn("_more", block_fn(arrays))
            .withColumn(output_col, total)
            .drop("_more")
        )
    return rows


def _permuted_votes(arrays: Broadcast) -> Column:
    @F.arrow_udf("array<long>")
    def compute_votes(inputs: pa.Array, donor: pa.Array) -> pa.Array:
        baseline, (deltas,) = TreeArrays(*arrays.value).what_if(
            _to_matrix(inputs), _to_matrix(donor)[None]
        )
        votes = (
            np.column_stack([baseline[:, None] + deltas, baseline]) * VOTE_SCALE + 0.5
        )
        offsets = np.arange(0, votes.size + 1, votes.shape[1], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, votes.ravel().astype(np.int64))

    return compute_votes("inputs", "donor")


def _compute_batch_votes(
    blocks: Sequence[Broadcast], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        inputs = _to_matrix(batch[VECTOR_COL])
        prob_sums = (TreeArrays(*arrays.value).chances(inputs) for arrays in blocks)
        votes = sum(
            (prob_sum * VOTE_SCALE + 0.5).astype(np.int64) for prob_sum in prob_sums
        )
        yield batch.drop_columns(VECTOR_COL).append_column("_votes", pa.array(votes))


def _compute_batch_effects(
    arrays: Broadcast,
    n_trees: int,
    values: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    choice_idx, feature_idx = np.indices(values.shape).reshape(2, -1)
    for batch in batches:
        inputs = _to_matrix(batch["inputs"])
        results = TreeArrays(*arrays.value).what_if(
            inputs, values[:, None].repeat(len(inputs), axis=1)
        )
        baseline, deltas = (
            np.rint(x * (_PROBABILITY_SCALE / n_trees)).astype(np.int64)
            for x in results
        )
        columns = np.broadcast_arrays(
            choice_idx,
            feature_idx,
            len(inputs),
            baseline.sum(),
            deltas.sum(axis=1).ravel(),
        )
        yield pa.record_batch(
            list(columns), names=["choice", "slot", "customers", "own", "moved"]
        )


def _to_matrix(arrays: pa.Array) -> np.ndarray:
    return arrays.flatten().to_numpy().reshape(len(arrays), -1)


def _broadcast_trees(spark: SparkSession, block: TreeBlock) -> Broadcast:
    return spark.sparkContext.broadcast(
        tuple(_collect_trees(_read_node_table(spark, block)))
    )


def _block_contributions(arrays: Broadcast, n_trees: int) -> Column:
    """Return one block's share of the feature contributions in a forest of ``n_trees``."""

    @F.arrow_udf("array<double>")
    def compute_contributions(inputs: pa.Array) -> pa.Array:
        matrix = _to_matrix(inputs)
        offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
        contributions = TreeArrays(*arrays.value).contributions(matrix)
        return pa.ListArray.from_arrays(offsets, contributions.ravel() / n_trees)

    return compute_contributions("inputs")


def _read_node_table(spark: SparkSession, block: TreeBlock) -> DataFrame:
    """Read the block's nodes from MLlib's Parquet model data, saving the model first if needed."""
    model_path = block.path
    if model_path is None:
        model_path = new_scratch_path(spark)
        block.open().save(model_path)
    return spark.read.parquet(f"{model_path}/data").selectExpr(
        "treeID AS tree",
        "nodeData.id",
        "nodeData.leftChild AS left",
        "nodeData.rightChild AS right",
        "nodeData.split.featureIndex AS feature",
        "get(nodeData.split.leftCategoriesOrThreshold, 0) AS threshold",
        "coalesce(try_divide(nodeData.impurityStats[1],"
        " nodeData.impurityStats[0] + nodeData.impurityStats[1]), 0) AS chance",
    )


def _collect_trees(nodes_df: DataFrame) -> TreeArrays:
    table = nodes_df.toArrow().sort_by([("tree", "ascending"), ("id", "ascending")])
    _, node_ids, left, right, feature, threshold, probability = (
        c.to_numpy() for c in table.columns
    )
    root_offsets = np.arange(len(node_ids), dtype=np.int32) - node_ids
    left, right = (
        np.where(child < 0, -1, child + root_offsets) for child in (left, right)
    )
    return TreeArrays(
        np.flatnonzero(node_ids == 0), left, right, feature, threshold, probability
    )
