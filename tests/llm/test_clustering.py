"""Tests for k-means (against an integer Lloyd's algorithm), the Hilbert curve and zone maps."""

import hashlib
import math
from itertools import product

import numpy as np
import pytest

from regulars.llm import queries
from regulars.llm.clustering import (
    KMeansConfig,
    Zone,
    cluster_vectors,
    load_centroids,
    build_zone_maps,
)
from regulars.llm.hilbert import hilbert_keys
from regulars.sources.tables import read_table, create_small_table
from tests.llm.corpus import sort_null_safe, with_conflicting_columns

INVALID_VECTOR_ROWS = [
    (5000, None),
    (5001, []),
    (5002, [1, None, 1]),
    (5003, [1, 2]),
    (5004, [1, 2, 3, 4]),
]


def table(spark, rows):
    schema = "vec_id long, embedding array<long>"
    return with_conflicting_columns(
        create_small_table(spark, rows, schema).repartition(3)
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_kmeans(rows, settings):
    def find_nearest_centroid(vector):
        pairs_by_centroid = (
            zip(vector, centroid, strict=True) for centroid in centroids
        )
        return min(
            (sum((a - b) ** 2 for a, b in pairs), cluster)
            for cluster, pairs in enumerate(pairs_by_centroid)
        )

    shuffled = sorted(
        (i is None, sha256(f"{settings.seed}:{i}"), vector) for i, vector in rows
    )
    centroids = [vector for *_, vector in shuffled[: settings.clusters]]
    for _ in range(settings.rounds):
        groups = [[] for _ in centroids]
        for _, vector in rows:
            groups[find_nearest_centroid(vector)[1]].append(vector)
        centroids = [
            [sum(axis) // len(group) for axis in zip(*group, strict=True)] or centroid
            for group, centroid in zip(groups, centroids, strict=True)
        ]
    return centroids, [
        (i, *reversed(find_nearest_centroid(vector))) for i, vector in rows
    ]


def assert_matches_reference_kmeans(spark, rows, settings):
    def null_on_overflow(value):
        return value if value < 2**63 else None

    centroids, assignments = reference_kmeans(rows, settings)
    result = cluster_vectors(table(spark, rows + INVALID_VECTOR_ROWS), settings)
    assert result.centroids.tolist() == centroids
    assert sort_null_safe(result.members.collect()) == sort_null_safe(
        (i, c, null_on_overflow(d)) for i, c, d in assignments
    )
    for row in result.summary().collect():
        distances = [
            distance for _, cluster, distance in assignments if cluster == row.cluster
        ]
        assert row[1:4] == (
            len(distances),
            null_on_overflow(sum(distances)),
            null_on_overflow(sum(d for *_, d in assignments)),
        )


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 5), (3, 3), (5, 2), (9, 1)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = list(map(bytes, hilbert_keys(cells, bits)))
    path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert len(set(keys)) == len(cells) and set(
        np.abs(np.diff(path, axis=0)).sum(axis=1)
    ) == {1}


@pytest.mark.parametrize("block_rows, rounds", [(1, 2), (16, 30), (1000, 0)])
def test_matches_reference_with_ties_duplicates_and_null_ids(
    spark, as_if_large, block_rows, rounds
):
    values = np.random.default_rng(1).integers(-6, 6, (600, 3))
    values[::3] = [2, -3, 1]
    rows = [
        *enumerate(values.tolist()),
        (7, [9, 9, 9]),
        (7, [9, 9, 9]),
        (None, [-9, 0, 9]),
    ]
    assert_matches_reference_kmeans(
        spark, rows, KMeansConfig(12, 3, rounds, seed=3, block_rows=block_rows)
    )


@pytest.mark.parametrize(
    "offset, outlier", [(2**62, 2**62 - 10**9), (0, -(2**63)), (0, 2**31)]
)
def test_preserves_precision_for_large_components(spark, offset, outlier):
    values = np.random.default_rng(2).integers(-50, 50, (80, 3)) + offset
    rows = [*enumerate(values.tolist()), (80, [outlier, offset, offset])]
    assert_matches_reference_kmeans(
        spark, rows, KMeansConfig(4, 3, rounds=1, block_rows=8)
    )


@pytest.mark.parametrize(
    "rows", [[], [(None, [1, 2, 3]), (4, [1, 2, 3]), (5, [0, 0, 0])]]
)
def test_handles_fewer_vectors_than_clusters(spark, rows):
    assert_matches_reference_kmeans(spark, rows, KMeansConfig(10, 3))


def test_saved_centroids_resume_training_and_assign_new_vectors(spark, workspace):
    rows = list(
        enumerate(np.random.default_rng(5).integers(-99, 99, (300, 3)).tolist())
    )
    first_run = cluster_vectors(table(spark, rows), KMeansConfig(6, 3, rounds=1))
    saved_centroids = load_centroids(
        workspace.table("clusters").write(first_run.summary())
    )
    resumed = cluster_vectors(
        table(spark, rows), KMeansConfig(6, 3, rounds=2), saved_centroids
    )
    centroids, assignments = reference_kmeans(rows, KMeansConfig(6, 3, rounds=3))
    assert resumed.centroids.tolist() == centroids != saved_centroids.tolist()
    assert sort_null_safe(resumed.members.collect()) == sort_null_safe(assignments)
    for num_rows in (2, 0):
        result = cluster_vectors(
            table(spark, rows[:num_rows] + INVALID_VECTOR_ROWS),
            KMeansConfig(6, 3, 0),
            centroids,
        )
        assert result.centroids.tolist() == centroids
        assert sort_null_safe(result.members.collect()) == sort_null_safe(
            assignments[:num_rows]
        )


@pytest.mark.parametrize("start", [[], [[1, 2]], [[1, 2, 3]] * 3, [[0.5, 1, 2]]])
def test_rejects_invalid_initial_centroids(spark, start):
    with pytest.raises((ValueError, TypeError), match="start needs|safe"):
        cluster_vectors(table(spark, []), KMeansConfig(2, 3), start)


def test_rejects_float_embeddings_and_oversized_centroids(spark):
    with pytest.raises(TypeError, match="quantise"):
        cluster_vectors(
            create_small_table(spark, [], "vec_id long, embedding array<float>"),
            KMeansConfig(1, 1),
        )
    with pytest.raises(ValueError, match="components"):
        KMeansConfig(10**6, 64)


def test_zone_maps_prune_most_centroids(spark):
    rng = np.random.default_rng(3)
    centroids = rng.integers(-1000, 1000, (40, 8))
    values = centroids[rng.integers(0, 40, 20_000)] + rng.integers(-40, 40, (20_000, 8))
    vectors = table(spark, enumerate(values.tolist())).select("vec_id", "embedding")
    zones = [
        Zone(*map(np.array, row)) for row in build_zone_maps(vectors, 64).collect()
    ]
    assert sorted(np.concatenate([zone.ids for zone in zones])) == list(range(20_000))
    for zone in zones:
        zone_values = values[zone.ids]
        assert np.array_equal(
            zone[2:],
            [zone_values.min(axis=0), zone_values.max(axis=0), zone_values.sum(axis=0)],
        )
        nearest = ((zone_values[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        assert set(nearest) <= set(zone.candidates(centroids))
    candidate_counts = np.array([len(zone.candidates(centroids)) for zone in zones])
    assert candidate_counts.mean() < 4 and (candidate_counts == 1).mean() > 0.6


def test_embedding_clusters_query_matches_reference(spark, sample_dir):
    embeddings = (
        read_table(spark, sample_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    rows = [(i, [math.floor(256 * x) for x in vector]) for i, vector in embeddings]
    centroids, assignments = reference_kmeans(
        rows, KMeansConfig(40, 64, rounds=5, seed=2)
    )
    inertia = [
        sum(d for _, assigned_cluster, d in assignments if assigned_cluster == cluster)
        for cluster in range(40)
    ]
    assert sorted(queries.embedding_clusters(spark, sample_dir).collect()) == sorted(
        (
            i,
            cluster,
            d,
            inertia[cluster],
            sum(inertia),
            sha256(",".join(map(str, centroids[cluster]))),
        )
        for i, cluster, d in assignments
    )
