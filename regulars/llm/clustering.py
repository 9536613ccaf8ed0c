"""Exact k-means on integer vectors, accelerated by zone maps over a Hilbert curve ordering.

Vectors are sorted once by Hilbert index and stored in blocks, each with its minimum bounding box.
The curve preserves locality, so a box's distance bounds prune most centroids for the whole block.
Exact distances are computed only for the remaining candidates, and a block with a single candidate
uses its precomputed sums. Each iteration shuffles only per-centroid partial sums.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regulars.llm.batches import to_list_array
from regulars.llm.hilbert import hilbert_keys
from regulars.llm.neighbours import as_matrix
from regulars.sources.folders import materialize, scratch_tables
from regulars.sources.tables import create_small_table

# All centroids are sent to every task, so cap their total number of components.
MAX_CENTROID_COMPONENTS = 1 << 23

_HILBERT_BITS = 6
# The Hilbert grid spans this many standard deviations either side of the mean; outliers are clipped.
_GRID_DEVIATIONS = 3
_LONG_MAX = np.iinfo(np.int64).max


@dataclass(frozen=True)
class KMeansConfig:
    """Configuration for k-means clustering.

    Attributes:
        clusters: Number of initial centroids, capped at the number of vectors.
        dimensions: Required vector length. Vectors of other lengths are ignored.
        rounds: Maximum number of iterations. Stops early on convergence.
        seed: Initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``.
        block_rows: Maximum number of vectors per zone. Does not affect the result.
    """

    clusters: int
    dimensions: int
    rounds: int = 5
    seed: int = 0
    block_rows: int = 256

    def __post_init__(self) -> None:
        if min(self.clusters, self.dimensions, self.block_rows) < 1 or self.rounds < 0:
            raise ValueError("sizes must be 1 or more, and rounds 0 or more")
        if self.clusters * self.dimensions > MAX_CENTROID_COMPONENTS:
            raise ValueError(
                f"the centroids may have {MAX_CENTROID_COMPONENTS} components in all"
            )


@dataclass(frozen=True, eq=False)
class ClusteringResult:
    """The final ``centroids``, and each ``vec_id``'s ``cluster`` and squared ``distance``."""

    centroids: np.ndarray
    members: DataFrame

    def summary(self) -> DataFrame:
        """Return the ``size``, inertia, ``centroid`` and centroid hash of each ``cluster``."""
        inertia_sql = "try_cast(sum(CAST(distance AS decimal(19, 0))) AS long)"
        stats_df = self.members.groupBy("cluster").agg(
            F.count("*"), F.expr(f"if(count(distance) = count(*), {inertia_sql}, NULL)")
        )
        stats = {
            cluster: (size, inertia) for cluster, size, inertia in stats_df.collect()
        }
        inertias = [inertia for _, inertia in stats.values()]
        total_inertia = (
            None if None in inertias or sum(inertias) > _LONG_MAX else sum(inertias)
        )
        rows = (
            (
                cluster,
                *stats.get(cluster, (0, 0)),
                total_inertia,
                _hash_centroid(centroid),
                centroid,
            )
            for cluster, centroid in enumerate(self.centroids.tolist())
        )
        schema = (
            "cluster int, size long, cluster_inertia long, inertia long, centroid_sha256 string,"
            " centroid array<long>"
        )
        return create_small_table(self.members.sparkSession, rows, schema)


class Zone(NamedTuple):
    """A block of vectors consecutive in Hilbert order, with their bounding box and sum."""

    ids: pa.Array
    components: np.ndarray
    low: np.ndarray
    high: np.ndarray
    total: np.ndarray

    def vectors(self) -> np.ndarray:
        """Return a matrix with one vector per row."""
        return self.components.reshape(len(self.ids), -1)

    def candidates(self, centroids: np.ndarray) -> np.ndarray:
        """Return the indices of centroids that may be nearest, or tied, for a point in the box."""
        low, high, centres = _to_exact_dtype(self.low, self.high, centroids)
        min_distances = _squared_norms(np.clip(centres, low, high) - centres)
        max_distances = _squared_norms(np.maximum(centres - low, high - centres))
        indices = np.flatnonzero(min_distances <= max_distances.min())
        # A candidate must also be as close as the minimax centroid at its own most favourable corner.
        minimax = centres[max_distances.argmin()]
        candidates = centres[indices]
        corners = np.where(candidates > minimax, high, low)
        return indices[
            _squared_norms(corners - candidates) <= _squared_norms(corners - minimax)
        ]

    def assign(
        self, centroids: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each vector's nearest candidate and squared distance. Ties go to the first."""
        vectors, centres = _to_exact_dtype(self.vectors(), centroids[candidates])
        costs = _squared_norms(centres) - 2 * vectors.dot(centres.T)
        return candidates[costs.argmin(axis=1)], costs.min(axis=1) + _squared_norms(
            vectors
        )


def cluster_vectors(
    vectors: DataFrame, settings: KMeansConfig, start: np.ndarray | None = None
) -> ClusteringResult:
    """Run Lloyd's algorithm on each ``vec_id``'s integer ``embedding``, then assign final clusters.

    Each vector is assigned to the nearest centroid, with ties broken by lowest index. Each centroid
    is updated to the floor of its cluster's mean, or left unchanged if the cluster is empty. All
    arithmetic is exact at any magnitude; a distance or inertia that overflows a long is null.

    Pass a previous run's centroids as ``start`` to warm-start; their indices are preserved. With
    zero rounds, this only assigns new vectors to the existing clusters.

    Vectors that are null, contain a null or have the wrong length are dropped. All other rows are
    used, including duplicates and rows with a null id; the latter are chosen last as initial
    centroids. Other columns are ignored. Empty input yields no members and no new centroids.
    """
    element_type = vectors.select("embedding").schema[0].dataType.elementType
    if element_type.typeName() not in ("byte", "short", "integer", "long"):
        raise TypeError("exact clustering needs integer vectors; quantise them first")
    valid_df = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<long>) AS embedding"
    ).filter(
        f"size(embedding) = {settings.dimensions} AND forall(embedding, x -> x IS NOT NULL)"
    )
    if start is not None:
        start = _validate_centroids(start, settings)
    schema = "vec_id long, cluster int, distance long"
    with scratch_tables(vectors.sparkSession) as materialize_temp:
        valid_df = materialize_temp(valid_df)
        centroids = _init_centroids(valid_df, settings) if start is None else start
        if valid_df.isEmpty():
            return ClusteringResult(
                centroids, create_small_table(vectors.sparkSession, [], schema)
            )
        zones = materialize_temp(build_zone_maps(valid_df, settings.block_rows))
        for _ in range(settings.rounds):
            prev_centroids, centroids = centroids, _update_centroids(zones, centroids)
            if np.array_equal(prev_centroids, centroids):
                break
        assignments = zones.mapInArrow(partial(_assign_clusters, centroids), schema)
        return ClusteringResult(centroids, materialize(assignments))


def load_centroids(summary: DataFrame) -> np.ndarray:
    """Load the centroids from a saved :meth:`ClusteringResult.summary` for a warm start."""
    rows = summary.select("cluster", "centroid").collect()
    return np.array([centroid for _, centroid in sorted(rows)], np.int64)


def build_zone_maps(vectors: DataFrame, block_rows: int) -> DataFrame:
    """Build one :class:`Zone` per row. Ids break sort ties to spread duplicates over partitions."""
    stats = Summarizer.metrics("mean", "std").summary(array_to_vector("embedding"))
    mean, stddev = (values.toArray() for values in vectors.select(stats).first()[0])
    indexed_df = vectors.withColumn(
        "place", _hilbert_index(F.col("embedding"), mean, stddev)
    )
    sorted_df = indexed_df.repartitionByRange("place", "vec_id").sortWithinPartitions(
        "place", "vec_id"
    )
    schema = ", ".join(f"{name} array<long>" for name in Zone._fields)
    return sorted_df.drop("place").mapInArrow(partial(_pack_zones, block_rows), schema)


def _init_centroids(vectors: DataFrame, settings: KMeansConfig) -> np.ndarray:
    """Pick centroids by seeded id hash, ranking hashes first to transfer only selected vectors."""
    id_hash = F.sha2(
        F.concat(F.lit(f"{settings.seed}:"), F.col("vec_id").cast("string")), 256
    )
    hashed_df = vectors.select(
        F.coalesce(id_hash, F.lit("none")).alias("lot"), "embedding"
    )
    lowest_hashes = hashed_df.select("lot").orderBy("lot").limit(settings.clusters)
    selected_df = hashed_df.filter(
        F.col("lot") <= F.lit(lowest_hashes.agg(F.max("lot")).first()[0])
    )
    rows = selected_df.orderBy("lot", "embedding").take(settings.clusters)
    return np.array([row.embedding for row in rows], np.int64).reshape(
        -1, settings.dimensions
    )


def _validate_centroids(start: np.ndarray, settings: KMeansConfig) -> np.ndarray:
    centroids = np.asarray(start)
    if (
        centroids.shape[1:] != (settings.dimensions,)
        or not 0 < len(centroids) <= settings.clusters
    ):
        raise ValueError(
            f"start needs 1 to {settings.clusters} centroids of {settings.dimensions} components"
        )
    return centroids.astype(np.int64, casting="safe")


def _hilbert_index(embedding: Column, mean: np.ndarray, stddev: np.ndarray) -> Column:
    grid_size = 1 << _HILBERT_BITS
    cell_width = np.where(stddev > 0, 2 * _GRID_DEVIATIONS * stddev / grid_size, 1)

    @F.arrow_udf("binary")
    def encode_hilbert(embeddings: pa.Array) -> pa.Array:
        cells = np.clip(
            (as_matrix(embeddings) - mean) / cell_width + grid_size / 2,
            0,
            grid_size - 1,
        )
        return pa.array(
            map(bytes, hilbert_keys(cells.astype(np.uint8), _HILBERT_BITS)), pa.binary()
        )

    return encode_hilbert(embedding)


def _pack_zones(
    block_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors, starts = as_matrix(batch["embedding"]), np.arange(
            0, len(batch), block_rows
        )
        sizes, dim = np.diff(starts, append=len(batch)), vectors.shape[1]
        zone_stats = (
            ufunc.reduceat(vectors, starts)
            for ufunc in (np.minimum, np.maximum, np.add)
        )
        columns = [
            to_list_array(batch["vec_id"], sizes),
            to_list_array(vectors.ravel(), sizes * dim),
        ]
        columns += [
            to_list_array(stat.ravel(), [dim] * len(starts)) for stat in zone_stats
        ]
        yield pa.record_batch(columns, list(Zone._fields))


def _unpack_zones(batch: pa.RecordBatch) -> Iterator[Zone]:
    for ids, *arrays in zip(*batch.columns, strict=True):
        yield Zone(ids.values, *(array.values.to_numpy() for array in arrays))


def _update_centroids(zones: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one Lloyd iteration and return the updated centroids."""
    schema = "cluster long, axis long, size long, total decimal(38, 0)"
    partial_sums = zones.mapInArrow(partial(_tally, centroids), schema).groupBy(
        "cluster", "axis"
    )
    cluster, axis, sizes, totals = (
        partial_sums.sum("size", "total").toArrow().to_pydict().values()
    )
    updated = centroids.copy()
    updated[cluster, axis] = [
        int(total) // size for total, size in zip(totals, sizes, strict=True)
    ]
    return updated


def _tally(
    centroids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute a partition's vector count and partial sum for each cluster and axis."""
    sizes = np.zeros(len(centroids), np.int64)
    totals = np.zeros(centroids.shape, object)
    for batch in batches:
        int64_sums = np.zeros_like(centroids)
        for zone in _unpack_zones(batch):
            # Use precomputed and 64-bit sums only when they cannot overflow within a batch.
            fits_int64 = _max_abs_value(zone.low, zone.high) < 2**31
            candidates = zone.candidates(centroids)
            if fits_int64 and len(candidates) == 1:
                sizes[candidates] += len(zone.ids)
                int64_sums[candidates] += zone.total
                continue
            nearest, _ = zone.assign(centroids, candidates)
            sizes += np.bincount(nearest, minlength=len(sizes))
            sums = int64_sums if fits_int64 else totals
            np.add.at(sums, nearest, zone.vectors().astype(sums.dtype))
        totals += int64_sums.astype(object)
    cluster, axis = np.nonzero(np.broadcast_to(sizes[:, None], centroids.shape))
    total = pa.array(totals[cluster, axis].tolist(), pa.decimal128(38))
    yield pa.record_batch(
        dict(cluster=cluster, axis=axis, size=sizes[cluster], total=total)
    )


def _assign_clusters(
    centroids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        assignments = (
            zone.assign(centroids, zone.candidates(centroids))
            for zone in _unpack_zones(batch)
        )
        nearest, distances = map(np.concatenate, zip(*assignments, strict=True))
        overflows = distances > _LONG_MAX
        int64_distances = pa.array(
            np.where(overflows, 0, distances).astype(np.int64), mask=overflows
        )
        columns = [batch["ids"].flatten(), nearest.astype(np.int32), int64_distances]
        yield pa.record_batch(columns, ["vec_id", "cluster", "distance"])


def _to_exact_dtype(*arrays: np.ndarray) -> list[np.ndarray]:
    """Cast the arrays to doubles if all squared distances stay exact, else to Python integers."""
    distance_bound = 4 * arrays[0].shape[-1] * _max_abs_value(*arrays) ** 2
    return [
        array.astype(float if distance_bound < 2**53 else object) for array in arrays
    ]


def _max_abs_value(*arrays: np.ndarray) -> int:
    return max(max(int(array.max()), -int(array.min())) for array in arrays)


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return (rows * rows).sum(axis=1)


def _hash_centroid(centroid: list[int]) -> str:
    return hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
