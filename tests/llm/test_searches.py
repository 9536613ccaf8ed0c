"""Test cover tree and vantage-point tree vector searches against brute force."""

import math

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from regulars.llm import queries, queries_sql, vantage_tree
from regulars.llm.cover_tree import (
    cover_tree,
    dual_tree_search,
    inner_product_metric,
    max_leaf_size,
    quantise,
    radius_shrink_factor,
    top_inner_products,
)
from regulars.llm.neighbours import (
    TopKCandidates,
    Tiling,
    Vectors,
    distances,
    search_shards,
)
from regulars.llm.vantage_tree import COSINE, nearest_neighbours, recall, tree_search
from regulars.sources.tables import read_table, create_small_table
from tests.compare import assert_same_rows, run_duckdb
from tests.llm.corpus import with_conflicting_columns

SMALL_TILES = Tiling(shard_rows=250, block_rows=30)
INVALID_VECTORS = [
    (2000, None),
    (2010, []),
    (2020, [1.0, None, 1.0]),
    (2030, [1.0, math.nan, 1.0]),
    (2040, [1.0, -math.inf, 1.0]),
    (None, [9.0, 9.0, 9.0]),
]


def dot(a, b):
    return sum(x * y for x, y in zip(a, b, strict=True))


def cosine(a, b):
    return dot(a, b) / (math.sqrt(dot(a, a)) * math.sqrt(dot(b, b)))


def brute_force_neighbors(vectors, score_fn, every=10, k=5):
    neighbours = []
    for query_id, query in vectors.items():
        if query_id % every == 0:
            scored = sorted(
                (-score_fn(query, vector), vec_id)
                for vec_id, vector in vectors.items()
                if vec_id != query_id and len(vector) == len(query)
            )
            neighbours += [
                (query_id, r, v, -s) for r, (s, v) in enumerate(scored[:k], start=1)
            ]
    return sorted(neighbours)


def assert_neighbors_match(result, expected):
    rows = sorted(result.collect())
    assert [row[:3] for row in rows] == [row[:3] for row in expected]
    assert [row.score for row in rows] == pytest.approx(
        [row[3] for row in expected], rel=1e-12
    )


def table(spark, rows):
    return with_conflicting_columns(
        create_small_table(spark, rows, "vec_id long, embedding array<double>")
    )


@pytest.fixture(scope="module")
def vectors():
    """Return random 3D vectors, a third of them identical, plus two 2D vectors."""
    values = np.random.default_rng(1).normal(size=(900, 3))
    values[::3] = [2.5, -1.25, 3.0]
    return dict(enumerate(values.tolist())) | {1000: [1.0, 2.0], 1001: [-1.0, 0.25]}


def run_search(search, measure, values, k=5):
    ids = np.arange(len(values))
    data = Vectors(ids, values, measure.to_points(values))
    candidates = TopKCandidates(
        Vectors(*(column[::4] for column in data)), data, k, measure
    )
    search(candidates)
    result = candidates.to_table()
    scored_fraction = candidates.scored / (len(ids) * len(ids[::4]))
    return [
        result[name].to_numpy().reshape(-1, k) for name in ("vec_id", "score")
    ], scored_fraction


def scan(shortlists):
    shortlists.offer(
        np.arange(len(shortlists.queries.ids)), np.arange(len(shortlists.data.ids))
    )


@pytest.fixture(scope="module")
def clustered():
    rng = np.random.default_rng(2)
    return np.repeat(rng.normal(size=(30, 12)), 200, axis=0) + rng.normal(
        0, 0.1, (6000, 12)
    )


def test_integer_inner_products_are_exact(spark, vectors, as_if_large):
    valid_vectors = vectors | {
        1010: [0.0, 0.0, 0.0],
        1020: [4e6, 4e6, 1.0],
        1021: [4e6, 4e6, 1.01],
    }
    valid_vectors |= {1022: [2e7, 0.0, 0.0], 1023: [1e12, -1e12, 1.02]}
    duplicate_id_rows = [(5, valid_vectors[5]), (10, [99.0, 0.0, 0.0])]
    data = quantise(
        table(spark, [*valid_vectors.items(), *INVALID_VECTORS, *duplicate_id_rows]),
        256,
    )
    quantised = {
        i: [math.floor(256 * x) for x in vector] for i, vector in valid_vectors.items()
    }
    result = top_inner_products(data.filter("vec_id % 10 = 0"), data, 5, SMALL_TILES)
    assert sorted(map(tuple, result.collect())) == brute_force_neighbors(quantised, dot)


def test_long_overflow_raises_only_for_returned_scores(spark):
    rows = enumerate([[1.0, 0.0], [2e7, 0.0], [0.5, 0.5], [-1e16, 0.0]])
    data = quantise(table(spark, rows), 256)
    actual = top_inner_products(data.filter("vec_id = 0"), data, 2).collect()
    assert sorted(actual) == [(0, 1, 1, 1_310_720_000_000), (0, 2, 2, 32_768)]
    with pytest.raises(SparkRuntimeException, match="does not fit a long"):
        top_inner_products(data.filter("vec_id = 0"), data, 3).collect()


def test_overflowing_vector_components_raise(spark):
    data = table(spark, [(0, [1.0]), (1, [1e200])])
    with pytest.raises(SparkRuntimeException, match="too large to be quantised"):
        quantise(data, 256).collect()
    with pytest.raises(SparkRuntimeException, match="too large to be squared"):
        top_inner_products(data, data, 1)


def test_double_inner_products_match_brute_force(spark, vectors):
    data = table(spark, vectors.items())
    result = top_inner_products(data.filter("vec_id % 10 = 0"), data, 5)
    assert_neighbors_match(result, brute_force_neighbors(vectors, dot))


def test_cosine_search_is_exact_with_relaxation_factor_one(spark, vectors, as_if_large):
    data = table(
        spark,
        [*vectors.items(), *INVALID_VECTORS, (5, vectors[5]), (1010, [0.0, 0.0, 0.0])],
    )
    result = nearest_neighbours(data.filter("vec_id % 10 = 0"), data, 5, 1, SMALL_TILES)
    assert_neighbors_match(result, brute_force_neighbors(vectors, cosine))


def test_cosine_search_handles_extreme_magnitudes(spark):
    data = table(spark, [(0, [1e-300, 0.0]), (1, [3e300, 4e300])])
    assert_neighbors_match(
        nearest_neighbours(data, data, 5), [(0, 1, 1, 0.6), (1, 1, 0, 0.6)]
    )


@pytest.mark.parametrize("search", [top_inner_products, nearest_neighbours])
def test_returns_no_rows_without_candidates(spark, search):
    single_row_df = table(spark, [(0, [1.0])])
    empty_df = table(spark, [])
    for inputs in [
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ]:
        assert search(*inputs, 5).count() == 0


@pytest.mark.parametrize("spread", ["clustered", "even", "over many scales"])
def test_cover_tree_nesting_covering_and_separation_invariants(clustered, spread):
    points = {
        "clustered": clustered,
        "even": np.random.default_rng(4).normal(size=(8000, 64)),
        "over many scales": 1.2 ** np.arange(1500)[:, None] * np.ones(64),
    }[spread]
    stack = [cover_tree(points, np.arange(len(points)))]
    while stack:
        node = stack.pop()
        assert (
            distances(points, node.members, points[node.members[0]]).max()
            <= node.radius
        )
        assert bool(node.children) == (
            len(node.members) > max_leaf_size(points.shape[1])
        )
        if node.children:
            max_child_radius = node.radius / radius_shrink_factor(points.shape[1])
            centres = np.array([child.members[0] for child in node.children])
            assert centres[0] == node.members[0]
            assert all(child.radius <= max_child_radius for child in node.children)
            for centre in points[centres]:
                assert sum(distances(points, centres, centre) <= max_child_radius) == 1
            child_members = np.concatenate([child.members for child in node.children])
            assert sorted(child_members) == sorted(node.members)
            stack += node.children


def test_cover_tree_prunes_most_region_pairs_on_clustered_data(
    spark, clustered, monkeypatch
):
    probes, region_by_id = [], {}

    def search_shards_spy(routed_queries, data, **kwargs):
        region_by_id.update(data.select("vec_id", "region").collect())
        probes.extend(routed_queries.select("vec_id", "region").collect())
        return search_shards(routed_queries, data, **kwargs)

    monkeypatch.setattr("regulars.llm.cover_tree.search_shards", search_shards_spy)
    data = quantise(table(spark, enumerate(clustered.tolist())), 256)
    actual = sorted(
        top_inner_products(
            data.filter("vec_id % 4 = 0"), data, 5, Tiling(100)
        ).collect()
    )
    expected, _ = run_search(
        scan, inner_product_metric("long"), np.floor(256 * clustered).astype(np.int64)
    )
    np.testing.assert_array_equal(np.array(actual).T[2:].reshape(2, -1, 5), expected)
    n_regions = len(set(region_by_id.values()))
    region_pairs = {(region_by_id[query_id], region) for query_id, region in probes}
    assert (
        n_regions >= 50
        and len(probes) == len(set(probes))
        and len(region_pairs) < 0.25 * n_regions**2
    )


def test_dual_tree_search_prunes_most_pairs_on_clustered_data(clustered):
    quantised = np.floor(256 * clustered).astype(np.int64)
    metric = inner_product_metric("long")
    actual, scored_fraction = run_search(dual_tree_search, metric, quantised)
    np.testing.assert_array_equal(actual, run_search(scan, metric, quantised)[0])
    assert scored_fraction < 0.25


@pytest.mark.parametrize("factor, least_recall", [(1, 1), (2, 0.9)])
def test_queries_probe_few_regions_on_clustered_data(
    spark, clustered, monkeypatch, factor, least_recall
):
    probe_counts, region_counts = [], []

    def search_shards_spy(routed_queries, data, *args):
        probe_counts.append(routed_queries.count())
        region_counts.append(data.select("region").distinct().count())
        return search_shards(routed_queries, data, *args)

    monkeypatch.setattr(vantage_tree, "search_shards", search_shards_spy)
    data = table(spark, enumerate(clustered.tolist()))
    result = nearest_neighbours(
        data.filter("vec_id % 4 = 0"), data, 5, factor, Tiling(100)
    )
    ids = np.array([row.vec_id for row in sorted(result.collect())]).reshape(-1, 5)
    (true_ids, _), _ = run_search(scan, COSINE, clustered)
    assert (ids[:, :, None] == true_ids[:, None, :]).any(axis=2).mean() >= least_recall
    assert region_counts[0] >= 60 and sum(probe_counts) < 0.1 * region_counts[0] * len(
        ids
    )


def test_search_expands_beyond_region_with_fewer_than_k_vectors(spark, vectors):
    subset = {i: vectors[i] for i in range(200)}
    data = table(spark, subset.items())
    result = nearest_neighbours(
        data.filter("vec_id % 10 = 0"), data, 150, 1, Tiling(32)
    )
    assert_neighbors_match(result, brute_force_neighbors(subset, cosine, k=150))


def test_relaxation_scores_fewer_pairs_within_approximation_bound():
    values = np.random.default_rng(3).normal(size=(6000, 8))
    (true_ids, true_scores), _ = run_search(scan, COSINE, values)
    scored_fractions, recalls = [], []
    for factor in (1, 2, 8):
        (ids, scores), scored_fraction = run_search(
            lambda s, f=factor: tree_search(s, f), COSINE, values
        )
        assert (np.sqrt(1 - scores) <= factor * np.sqrt(1 - true_scores) + 1e-9).all()
        scored_fractions.append(scored_fraction)
        recalls.append((ids[:, :, None] == true_ids[:, None, :]).any(axis=2).mean())
    assert 1 > scored_fractions[0] > scored_fractions[1] > scored_fractions[2]
    assert recalls[0] == 1 and recalls[1] >= 0.9 and recalls[2] < recalls[1]


def test_exact_query_matches_reference_sql(spark, sample_dir):
    expected = run_duckdb(sample_dir, queries_sql.EXACT_NEIGHBOURS)
    assert_same_rows(queries.exact_neighbours(spark, sample_dir), expected)


def test_approximate_query_meets_recall_target(spark, sample_dir):
    embeddings = (
        read_table(spark, sample_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    schema = "query_id long, rank int, vec_id long, score double"
    exact = create_small_table(
        spark, brute_force_neighbors(dict(embeddings), cosine, every=50), schema
    )
    approximate = queries.approximate_neighbours(spark, sample_dir)
    assert approximate.dtypes == exact.dtypes
    assert recall(approximate, exact) >= 0.9
    assert recall(exact.filter("rank = 1"), exact) == pytest.approx(0.2)
