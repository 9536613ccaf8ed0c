"""Exact top-k inner-product search with two cover trees, one on the queries and one on the data.

The trees follow Beygelzimer, Kakade and Langford, "Cover trees for nearest neighbor" (2006), and
the bound follows Curtin and Ram, "Dual-tree fast exact max-kernel search" (2014).

The top-level balls of both trees partition the vectors into Spark tiles; lower levels are built
inside each task. Each query ball first searches its most promising data ball. Its lowest k-th score
then prunes other balls with the same bound used inside a task, so those tile pairs are never
shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from regulars.llm.batches import chunk_slices
from regulars.llm.neighbours import (
    ROUNDING_TOLERANCE,
    SimilarityMetric,
    TopKCandidates,
    Tiling,
    as_matrix,
    select_top_k,
    distances,
    search_shards,
    filter_valid_vectors,
)
from regulars.operators.skew import join_lookup
from regulars.sources.folders import materialize

# Approximate cap on the total vector components sampled to select the top-level centres.
SAMPLE_COMPONENTS = 1 << 21

_SAMPLES_PER_BALL = 8
# Region id of a top-level ball = vector length * this + the ball's index within that length.
_REGIONS_PER_LENGTH = 1 << 32
_LONG_MAX = np.iinfo(np.int64).max

# Top-level centres, one per row, keyed by vector length. Lengths with few vectors are omitted.
Centres = Mapping[int, np.ndarray]


class Ball(NamedTuple):
    """A cover tree node. All ``members`` lie within ``radius`` of the first, its centre."""

    members: np.ndarray
    radius: float
    children: list[Ball]


def quantise(vectors: DataFrame, scale: int) -> DataFrame:
    """Quantise each component x of ``embedding`` to floor(scale * x), as a long.

    A vector with a null or non-finite component becomes null. 64-bit overflow raises an error.
    """
    scaled = f"{scale} * double(x)"
    error = "raise_error(format_string('%s is too large to be quantised', x))"
    quantised = f"transform(embedding, x -> if(abs({scaled}) < pow(2, 63), floor({scaled}), {error}))"
    is_finite = "forall(embedding, x -> abs(double(x)) < double('inf'))"
    return vectors.withColumn(
        "embedding", F.expr(f"if({is_finite}, {quantised}, NULL)")
    )


def top_inner_products(
    queries: DataFrame, data: DataFrame, k: int, tiling: Tiling = Tiling()
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Scores are exact longs
    if both hold integers, and doubles otherwise. Ties are broken by lowest id, and a query never
    matches its own id. A query with fewer than ``k`` candidates returns all of them.

    All vectors that pass :func:`~regulars.llm.neighbours.filter_valid_vectors` are used. Integers
    may have any magnitude, but an error is raised if a returned score reaches the limits of a long,
    or if a double is too large to square. An empty input yields no rows.
    """
    element_types = (
        df.select("embedding").schema[0].dataType.elementType for df in (queries, data)
    )
    sql_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    too_large = "exists(embedding, x -> abs(double(x)) > 1e150 AND abs(double(x)) < double('inf'))"
    range_check = (
        f"if({too_large}, raise_error('a component is too large to be squared'), true)"
    )
    queries, data = (
        filter_valid_vectors(df, sql_type, range_check) for df in (queries, data)
    )
    top_k = _search_top_balls(queries, data, k, inner_product_metric(sql_type), tiling)
    if sql_type == "double":
        return top_k
    overflow = "raise_error(format_string('a score of query %d does not fit a long', query_id))"
    return top_k.withColumn(
        "score", F.expr(f"if(abs(score) < {_LONG_MAX}, score, {overflow})")
    )


def inner_product_metric(sql_type: str) -> SimilarityMetric:
    """Return the unnormalised inner-product metric for vectors with ``sql_type`` elements."""
    exact_score_fn = (
        _integer_inner_products
        if sql_type == "long"
        else lambda a, b: (a * b).sum(axis=1)
    )
    return SimilarityMetric(
        sql_type, lambda values: values.astype(float), exact_score_fn
    )


def radius_shrink_factor(dimensions: int) -> float:
    """Return the ratio of a ball's radius to the maximum radius of its children.

    Distances concentrate in high dimensions, where a large factor would produce only singletons.
    """
    return 1 + 0.8 / math.sqrt(dimensions)


def max_leaf_size(dimensions: int) -> int:
    """Return the maximum number of points per leaf. This does not affect results.

    In high dimensions a split barely shrinks a ball, so traversing small leaves would cost more
    than scoring their points.
    """
    return min(max(32, dimensions**2 // 4), 1024)


def cover_tree(points: np.ndarray, members: np.ndarray) -> Ball:
    """Build a cover tree by repeatedly splitting ``members`` into balls with separated centres.

    The first child shares its parent's centre. A leaf holds few points, or only duplicates of one.
    """
    root = Ball(members, distances(points, members, points[members[0]]).max(), [])
    stack = [root]
    while stack:
        uncovered, radius, children = stack.pop()
        if len(uncovered) <= max_leaf_size(points.shape[1]) or radius == 0:
            continue
        while len(uncovered):
            dists = distances(points, uncovered, points[uncovered[0]])
            covered = dists <= radius / radius_shrink_factor(points.shape[1])
            children.append(Ball(uncovered[covered], dists[covered].max(), []))
            uncovered = uncovered[~covered]
        stack += children
    return root


def score_upper_bounds(
    query: np.ndarray, radius: float, centres: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the score between a query ball and each data ball."""
    query_norm = np.linalg.norm(query)
    centre_norms = np.linalg.norm(centres, axis=1)
    # <q + a, c + b> exceeds <q, c> by at most (|q| + |a|)(|c| + |b|) - |q||c|.
    max_norm_products = (
        (query_norm + radius) * (centre_norms + radii) * (1 + ROUNDING_TOLERANCE)
    )
    return centres @ query + max_norm_products - query_norm * centre_norms


def dual_tree_search(shortlists: TopKCandidates) -> None:
    """Traverse both trees together, pruning data balls that cannot reach a query ball's top k."""
    queries = shortlists.queries.points
    data = shortlists.data.points

    def prune(query_ball: Ball, balls: list[Ball]) -> list[Ball]:
        """Keep balls whose upper bound reaches the query ball's lowest k-th score, best first."""
        centres = data[[ball.members[0] for ball in balls]]
        radii = [ball.radius for ball in balls]
        bounds = score_upper_bounds(
            queries[query_ball.members[0]], query_ball.radius, centres, np.array(radii)
        )
        candidates = np.flatnonzero(
            bounds >= shortlists.floor[query_ball.members].min()
        )
        return [balls[index] for index in candidates[np.argsort(-bounds[candidates])]]

    def refine(query_ball: Ball, balls: list[Ball]) -> list[Ball]:
        """Expand unpruned balls down to the query ball's scale, scoring each new centre."""
        scale = query_ball.radius if query_ball.children else 0
        while balls := prune(query_ball, balls):
            to_expand = [
                ball for ball in balls if ball.children and ball.radius >= scale
            ]
            if not to_expand:
                break
            new_centres = [
                child.members[0] for ball in to_expand for child in ball.children[1:]
            ]
            shortlists.offer(query_ball.members, np.array(new_centres))
            balls = [ball for ball in balls if not ball.children or ball.radius < scale]
            balls += [child for ball in to_expand for child in ball.children]
        return balls

    permute = np.random.default_rng(0).permutation
    query_root, data_root = (
        cover_tree(points, permute(len(points))) for points in (queries, data)
    )
    shortlists.offer(query_root.members, data_root.members[:1])
    # Invariant: each query ball has been scored against only the centres of its data balls.
    stack = [(query_root, [data_root])]
    while stack:
        query_ball, balls = stack.pop()
        if not (balls := refine(query_ball, balls)):
            continue
        stack += [(child, balls) for child in query_ball.children]
        if not query_ball.children:
            # Score the most promising leaf first to raise the pruning threshold for the rest.
            shortlists.offer(query_ball.members, balls[0].members[1:])
            if remaining := [ball.members[1:] for ball in prune(query_ball, balls[1:])]:
                shortlists.offer(query_ball.members, np.concatenate(remaining))


def _search_top_balls(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    measure: SimilarityMetric,
    tiling: Tiling,
) -> DataFrame:
    search = partial(
        search_shards, k=k, measure=measure, search=dual_tree_search, tiling=tiling
    )
    centres = _select_top_centres(data, tiling.shard_rows)
    if not centres:
        return select_top_k(search(queries, data), k)

    queries, data = (_assign_top_balls(df, centres) for df in (queries, data))
    first_pass = materialize(
        select_top_k(search(queries.withColumn("region", F.col("first")), data), k)
    )
    thresholds = first_pass.filter(F.col("rank") == k).selectExpr(
        "query_id AS vec_id", "score"
    )
    bounded_df = queries.join(thresholds, "vec_id", "left")
    bounded_df = materialize(
        bounded_df.withColumn("floor", F.coalesce("score", "floor")).drop("score")
    )
    probes = join_lookup(
        bounded_df, _find_candidate_balls(bounded_df, data, centres), "region"
    ).select("vec_id", "embedding", "floor", F.explode("partners").alias("region"))
    return select_top_k(first_pass.drop("rank").union(search(probes, data)), k)


def _select_top_centres(data: DataFrame, rows_per_ball: int) -> Centres:
    """Select about one centre per ``rows_per_ball`` vectors by farthest-first traversal of a sample."""
    num_components = data.agg(F.sum(F.size("embedding"))).first()[0] or 1
    fraction = min(
        _SAMPLES_PER_BALL / rows_per_ball, SAMPLE_COMPONENTS / num_components
    )
    uniform_hash = F.shiftrightunsigned(F.xxhash64("vec_id"), 12) / 2**52
    sample = data.filter(uniform_hash < fraction).toArrow().sort_by("vec_id")
    dims, centres = sample["region"].to_numpy(), {}
    for dim in np.unique(dims).tolist():
        points = as_matrix(sample["embedding"].filter(dims == dim)).astype(float)
        selected = []
        min_dists = np.full(len(points), np.inf)
        while len(selected) * _SAMPLES_PER_BALL < len(points) and min_dists.max() > 0:
            selected.append(min_dists.argmax())
            min_dists = np.minimum(
                min_dists, np.linalg.norm(points - points[selected[-1]], axis=1)
            )
        if len(selected) > 1:
            centres[dim] = points[selected]
    return centres


def _assign_top_balls(vectors: DataFrame, centres: Centres) -> DataFrame:
    """Materialize each vector with its nearest centre's ``region`` and distance (``away``).

    ``first`` is the region whose centre has the highest inner product with that centre.
    """
    best_match = {
        dim: np.array([(matrix @ c).argmax() for c in matrix])
        for dim, matrix in centres.items()
    }

    @F.arrow_udf("region long, first long, away double")
    def assign_region(embeddings: pa.Array) -> pa.Array:
        dims = embeddings.value_lengths().to_numpy().astype(np.int64)
        region = dims.copy()
        first_region = dims.copy()
        dists = np.zeros(len(dims))
        for dim in set(centres).intersection(dims.tolist()):
            mask, dim_centres, base = (
                dims == dim,
                centres[dim],
                dim * _REGIONS_PER_LENGTH,
            )
            points, half_sq_norms = (
                as_matrix(embeddings.filter(mask)).astype(float),
                (dim_centres**2).sum(1) / 2,
            )
            chunks = (
                (half_sq_norms - points[rows] @ dim_centres.T).argmin(axis=1)
                for rows in chunk_slices(len(points))
            )
            nearest = np.concatenate(list(chunks))
            region[mask], first_region[mask] = (
                base + nearest,
                base + best_match[dim][nearest],
            )
            dists[mask] = np.linalg.norm(points - dim_centres[nearest], axis=1)
        return pa.StructArray.from_arrays(
            [region, first_region, dists], ["region", "first", "away"]
        )

    assigned_df = vectors.select(
        "vec_id", "embedding", "floor", assign_region("embedding").alias("ball")
    )
    return materialize(assigned_df.select("*", "ball.*").drop("ball"))


def _find_candidate_balls(
    queries: DataFrame, data: DataFrame, centres: Centres
) -> DataFrame:
    """For each top-level query ball, find unsearched data balls that may reach its lowest ``floor``."""
    is_partitioned = F.col("region") >= _REGIONS_PER_LENGTH
    radii = {dim: np.zeros(len(dim_centres)) for dim, dim_centres in centres.items()}
    for region, radius in (
        data.filter(is_partitioned).groupBy("region").max("away").collect()
    ):
        dim, ball_index = divmod(region, _REGIONS_PER_LENGTH)
        radii[dim][ball_index] = radius

    def find_regions(
        region: int, first: int, radius: float, floor: float
    ) -> np.ndarray:
        dim, ball_index = divmod(region, _REGIONS_PER_LENGTH)
        bounds = score_upper_bounds(
            centres[dim][ball_index], radius, centres[dim], radii[dim]
        )
        return np.setdiff1d(
            region - ball_index + np.flatnonzero(bounds >= floor), first
        )

    @F.arrow_udf("array<long>")
    def find_regions_udf(query_balls: pa.Array) -> pa.Array:
        return pa.array(
            [find_regions(**ball) for ball in query_balls.to_pylist()],
            pa.list_(pa.int64()),
        )

    agg_exprs = F.max("away").alias("radius"), F.min("floor").alias("floor")
    query_balls = (
        queries.filter(is_partitioned).groupBy("region", "first").agg(*agg_exprs)
    )
    return query_balls.select(
        "region", find_regions_udf(F.struct("*")).alias("partners")
    )


def _integer_inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute row-wise inner products clipped to a long, using Python integers to avoid overflow."""
    scores = (a * b).sum(axis=1)
    may_overflow = np.abs(a.astype(float) * b).sum(axis=1) > 2**62
    if may_overflow.any():
        exact = (a[may_overflow].astype(object) * b[may_overflow].astype(object)).sum(
            axis=1
        )
        scores[may_overflow] = exact.clip(-_LONG_MAX, _LONG_MAX)
    return scores
