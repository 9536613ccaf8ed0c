"""Behavioural customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from datetime import date
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regulars.learning.blocks import VECTOR_COL
from regulars.learning.recipe import Recipe
from regulars.operators.features import build_feature_array
from regulars.operators.rfm import compute_rfm_values
from regulars.operators.sampling import DEFAULT_SEED
from regulars.operators.screening import standardise
from regulars.schema import CUSTOMER_COL
from regulars.session import cached, run_in_parallel
from regulars.sources.folders import materialize

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RFM_FEATURES = {
    "z_recency": "recency_days",
    "z_orders": "order_count",
    "z_spend": "greatest(spend, 0)",
}
_MAX_ITERATIONS = 300
# A k-means run has converged once none of its centroids moves further than this.
_TOLERANCE = 1e-3


def segment_customers(
    orders: DataFrame,
    as_of: date,
    n_segments: int = 5,
    starts: int = 4,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster customers with k-means on their log-transformed, standardised RFM values.

    K-means can converge to a poor local optimum, so the lowest-cost of ``starts`` runs is used.
    """
    log_exprs = (
        f"log1p({expr}) AS {feature}" for feature, expr in _RFM_FEATURES.items()
    )
    log_rfm_df = materialize(
        compute_rfm_values(orders, as_of).selectExpr(CUSTOMER_COL, *log_exprs)
    )
    scaled_df = standardise(log_rfm_df, list(_RFM_FEATURES))
    n_customers = scaled_df.count()
    if not n_customers:
        return scaled_df.withColumn("segment", F.lit(0))
    feature_vector = array_to_vector(build_feature_array(list(_RFM_FEATURES))).alias(
        VECTOR_COL
    )
    n_partitions = Recipe().partitions(n_customers)
    partitioned_df = scaled_df.repartition(
        n_partitions, CUSTOMER_COL
    ).sortWithinPartitions(CUSTOMER_COL)

    with cached(partitioned_df.select(feature_vector)) as points_df:

        def init_centroids(run_idx: int) -> np.ndarray:
            # The block solver fails when there are fewer distinct points than segments.
            kmeans = KMeans(
                featuresCol=VECTOR_COL, k=n_segments, solver="row", maxIter=0
            )
            return np.array(
                kmeans.setSeed(seed + run_idx).fit(points_df).clusterCenters()
            )

        initial_centroids = run_in_parallel(
            orders.sparkSession, init_centroids, range(starts)
        )
    n_tasks = min(n_partitions, orders.sparkSession.sparkContext.defaultParallelism)
    results = _run_kmeans(
        scaled_df.select(*_RFM_FEATURES).coalesce(n_tasks), initial_centroids
    )
    # Round costs to nine decimals so summation order cannot break ties between equal clusterings.
    centroids, _ = min(results, key=lambda result: round(result[1] / n_customers, 9))
    return scaled_df.withColumn("segment", _nearest_centroid(centroids))


def _run_kmeans(
    points_df: DataFrame, starts: Sequence[np.ndarray]
) -> list[tuple[np.ndarray, float]]:
    """Run Lloyd's algorithm from each initialisation and return its final centroids and cost.

    MLlib would run every iteration of every run over the many small partitions needed for
    deterministic initialisation, collecting results from each. Here all runs share one pass per
    iteration, with one task per core.
    """
    n_features = len(points_df.columns)
    centroids = list(starts)
    costs = [0.0] * len(starts)
    packed_rdd = points_df.mapInArrow(_pack_points, "block binary").rdd
    blocks = packed_rdd.map(
        lambda row: np.frombuffer(row.block).reshape(n_features, -1)
    )
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        active_runs = list(range(len(starts)))
        for _ in range(_MAX_ITERATIONS):
            partial_sums = blocks.map(
                partial(_compute_cluster_sums, [centroids[run] for run in active_runs])
            )
            totals = partial_sums.reduce(lambda acc, x: list(map(np.add, acc, x)))
            for run, (counts, cost, *feature_sums) in list(
                zip(active_runs, totals, strict=True)
            ):
                means = np.where(
                    counts > 0, feature_sums / np.maximum(counts, 1), centroids[run].T
                ).T
                if np.linalg.norm(means - centroids[run], axis=1).max() <= _TOLERANCE:
                    active_runs.remove(run)
                centroids[run], costs[run] = means, cost.sum()
            if not active_runs:
                break
    finally:
        blocks.unpersist()
    return list(zip(centroids, costs, strict=True))


def _pack_points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        block = np.stack([column.to_numpy() for column in batch.columns])
        yield pa.record_batch({"block": [block.tobytes()]})


def _compute_cluster_sums(
    starts: Sequence[np.ndarray], block: np.ndarray
) -> list[np.ndarray]:
    """Return each run's point counts, squared-distance sums and feature sums, a column per cluster."""
    sums = []
    for centroids in starts:
        distances = np.array(
            [np.square(block - centroid[:, None]).sum(axis=0) for centroid in centroids]
        )
        nearest, weights = distances.argmin(axis=0), (
            None,
            distances.min(axis=0),
            *block,
        )
        sums.append(
            np.array(
                [np.bincount(nearest, weight, len(centroids)) for weight in weights]
            )
        )
    return sums


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return the index of each customer's nearest centroid; ties go to the lowest index."""

    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            (F.col(feature) - value) ** 2
            for feature, value in zip(_RFM_FEATURES, centroid, strict=True)
        )

    distances = F.array(*map(squared_distance, centroids.tolist()))
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
