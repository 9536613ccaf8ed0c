"""Random forest hyperparameters and the training configuration shared by all fits."""

from __future__ import annotations

import hashlib
import math
import warnings
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from regulars.operators.sampling import DEFAULT_SEED, check_sampler

# MLlib uses 32-bit integers as node IDs, which limits tree depth.
MAX_DEPTH = 30
# Once a fit has this many partitions, they grow up to this factor before more are added.
_BASE_PARTITIONS = 4
_PARTITION_GROWTH = 5


class ForestSize(NamedTuple):
    """The two hyperparameters tuned by a search."""

    max_depth: int = 10
    n_trees: int = 20


@dataclass(frozen=True)
class Recipe:
    """Settings shared by all fits in a run. Together with the data, they fully determine the model.

    Attributes:
        sampler: Class balancing strategy for the training rows.
        seed: Random seed for class balancing, bootstrap sampling and feature subsampling.
        max_bins: Number of candidate split thresholds per feature. Higher values are slower.
        max_customers: Optional limit on the number of training customers, sampled by hash. All
            are used by default. Validation, test and scored rows are never downsampled.
        customers_per_partition: Target partition size for small fits. MLlib seeds its sampling per
            partition, so this is independent of the cluster and of search progress.
        min_leaf_rows: Minimum number of rows per leaf. Higher values give smaller trees.
        cache_node_ids: Whether to cache each row's node ID per tree instead of recomputing it.
            This produces the same trees and trains deep forests several times faster.
        max_memory_mb: Memory budget for node histograms in one pass over the data.
        block_trees: Maximum number of trees trained, saved and applied together as a block.
        block_nodes: Limit on a block's worst-case node count. Larger trees are grouped into
            smaller blocks, down to a single tree.
    """

    sampler: str = "oversampling"
    seed: int = DEFAULT_SEED
    max_bins: int = 32
    max_customers: int | None = None
    customers_per_partition: int = 25_000
    min_leaf_rows: int = 1
    cache_node_ids: bool = True
    max_memory_mb: int = 256
    block_trees: int = 100
    block_nodes: int = 5_000_000

    def __post_init__(self) -> None:
        check_sampler(self.sampler)
        if self.max_bins < 2 or (
            self.max_customers is not None and self.max_customers < 2
        ):
            raise ValueError("max_bins and max_customers must be 2 or more")
        sizes = self.customers_per_partition, self.min_leaf_rows, self.max_memory_mb
        if min(*sizes, self.block_trees, self.block_nodes) < 1:
            raise ValueError(
                "partitions, leaves, memory and blocks must have a size of 1 or more"
            )

    def fitted(self, n_customers: int) -> int:
        """Return the number of customers used for training, capped at ``max_customers``."""
        return min(n_customers, self.max_customers or n_customers)

    def partitions(self, n_customers: int) -> int:
        """Return the number of training partitions for ``n_customers``.

        Every partition sends a histogram for every node, however few of its rows reach that node.
        This overhead dominates in small partitions, so large fits use larger partitions.
        """
        n_small_partitions = math.ceil(n_customers / self.customers_per_partition)
        return max(
            min(n_small_partitions, _BASE_PARTITIONS),
            math.ceil(n_small_partitions / _PARTITION_GROWTH),
        )

    def trees_per_block(self, max_depth: int, n_customers: int) -> int:
        """Return the largest divisor of ``block_trees`` whose trees fit within ``block_nodes``."""
        max_trees = min(
            self.block_trees, self.block_nodes // max_tree_nodes(max_depth, n_customers)
        )
        return next(
            (
                n_trees
                for n_trees in range(max_trees, 0, -1)
                if self.block_trees % n_trees == 0
            ),
            1,
        )

    def block_seed(self, first_tree: int) -> int:
        """Derive the seed for the block starting at ``first_tree``.

        MLlib adds the partition index to the seed, so consecutive seeds would share random streams.
        """
        if first_tree == 0:
            return self.seed
        return int(
            hashlib.sha256(f"{self.seed}:{first_tree}".encode()).hexdigest()[:15], 16
        )


def max_tree_nodes(max_depth: int, n_customers: int) -> int:
    """Return a tree's maximum node count, as each leaf holds all copies of at least one customer."""
    return 2 * min(2**max_depth, n_customers) - 1


def build_forest_grid(
    max_depths: Sequence[int], tree_counts: Sequence[int]
) -> list[ForestSize]:
    """Return all distinct (depth, tree count) pairs in input order, capping depths at 30."""
    for name, values in (("max_depths", max_depths), ("tree_counts", tree_counts)):
        if not values or not all(
            isinstance(value, int) and value > 0 for value in values
        ):
            raise ValueError(f"{name} must list positive whole numbers, not {values!r}")
    if max(max_depths) > MAX_DEPTH:
        warnings.warn(
            f"depths above {MAX_DEPTH} are lowered to {MAX_DEPTH}", stacklevel=2
        )
    sizes = (
        ForestSize(min(depth, MAX_DEPTH), n_trees)
        for depth in max_depths
        for n_trees in tree_counts
    )
    return list(dict.fromkeys(sizes))
