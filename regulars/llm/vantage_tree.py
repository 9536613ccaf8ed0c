"""Approximate nearest neighbours by cosine, with a vantage-point tree on each shard.

Between unit vectors the straight distance is sqrt(2 - 2 cos). It ranks as the cosine does and,
unlike it, obeys the triangle inequality that the tree prunes by (Yianilos, 1993).

One more such tree, the crown, divides space into regions, and shards are cut within regions. A
query searches its own region first. What it finds there decides which other regions it must visit,
so where vectors have clusters most shards never see it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.llm.batches import as_lists, steps
from regulars.llm.neighbours import (
    ROUNDING,
    Measure,
    Shortlists,
    Tiling,
    as_matrix,
    best_of,
    distances,
    search_shards,
    usable_vectors,
)
from regulars.sources.folders import materialize

LEAF_ROWS = 128
SAMPLE_COMPONENTS = 1 << 23

_SAMPLED_PER_REGION = 32
# A leaf's members, and the rows of the queries that come to it.
_Visits = Iterator[tuple[np.ndarray, np.ndarray]]


class Split(NamedTuple):
    """A node that halves its points at ``boundary`` from ``vantage``. Leaves are plain arrays."""

    vantage: np.ndarray
    boundary: float
    inside: Split | np.ndarray
    outside: Split | np.ndarray


def nearest_neighbours(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    relaxation: float = 2.0,
    tiling: Tiling = Tiling(),
    sample_components: int = SAMPLE_COMPONENTS,
) -> DataFrame:
    """Each query's ``k`` nearest found: ``query_id``, ``rank``, ``vec_id`` and cosine ``score``.

    A branch is skipped unless it could hold a vector ``relaxation`` times nearer than the k-th
    found so far. So 1 is an exact search, and at any factor the neighbour of each rank is at most
    that many times farther away than the true one. :func:`recall` measures what a factor costs.
    Only the borders of the regions come from a sample, of about ``sample_components`` numbers at
    most, and 64 MB by default.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored. Every vector that
    :func:`~regulars.llm.neighbours.usable_vectors` leaves is indexed, unless it is zero. Ties go to
    the smaller id, a query never finds its own id, and one with fewer than ``k`` candidates gets
    them all. An empty table gives no rows.
    """
    if not 1 <= relaxation < math.inf:
        raise ValueError(f"relaxation must be a number from 1 up, not {relaxation}")
    not_zero = "exists(embedding, x -> x != 0)"
    queries, data = (
        usable_vectors(side, "double", not_zero) for side in (queries, data)
    )
    crowns = fit_crowns(data, tiling.shard_rows, sample_components)
    queries, data = (in_own_regions(side, crowns) for side in (queries, data))
    walk = partial(tree_search, relaxation=relaxation)
    nearby = best_of(search_shards(queries, data, k, COSINE, walk, tiling), k)
    if not crowns:
        return nearby

    nearby = materialize(nearby)
    floors = nearby.filter(F.col("rank") == k).selectExpr("query_id AS vec_id", "score")
    informed = queries.join(floors, "vec_id", "left").selectExpr(
        "vec_id", "embedding", "coalesce(score, floor) AS floor"
    )
    visitors = in_other_regions(informed, crowns, relaxation)
    distant = search_shards(visitors, data, k, COSINE, walk, tiling)
    return best_of(nearby.drop("rank").union(distant), k)


def recall(found: DataFrame, exact: DataFrame) -> float:
    """The share of the ``exact`` neighbours that were ``found``; 1 if there are none."""
    hits = found.select("query_id", "vec_id", F.lit(1).alias("hit"))
    marked = exact.join(hits, ["query_id", "vec_id"], "left")
    return marked.selectExpr("coalesce(avg(zeroifnull(hit)), 1)").first()[0]


def fit_crowns(
    data: DataFrame, region_rows: int, sample_components: int
) -> dict[int, Split]:
    """A tree per vector length whose leaves are regions; none for a length with few vectors.

    Regions get up to about ``region_rows`` vectors, or more once the sample reaches its bound.
    """
    components = data.agg(F.sum(F.size("embedding"))).first()[0] or 1
    share = min(_SAMPLED_PER_REGION / region_rows, sample_components / components)
    lot = F.shiftrightunsigned(F.xxhash64("vec_id"), 12) / 2**52
    sample = (
        data.filter(lot < share)
        .select("vec_id", "embedding")
        .toArrow()
        .sort_by("vec_id")
    )
    return {
        points.shape[1]: vantage_tree(
            points, np.arange(len(points)), _SAMPLED_PER_REGION
        )
        for _, points in _by_length(sample["embedding"].combine_chunks())
        if len(points) > _SAMPLED_PER_REGION
    }


def in_own_regions(vectors: DataFrame, crowns: dict[int, Split]) -> DataFrame:
    """Store each vector with the ``region`` that it lies in."""
    if not crowns:
        return vectors

    @F.arrow_udf("long")
    def own_region(embeddings: pa.Array, undivided: pa.Array) -> pa.Array:
        regions = np.array(undivided)
        for rows, points in _by_length(embeddings):
            if crown := crowns.get(points.shape[1]):
                for leaf, arrived in own_leaves(crown, points, np.arange(len(points))):
                    regions[rows[arrived]] = _region(leaf, points)
        return pa.array(regions)

    return materialize(vectors.withColumn("region", own_region("embedding", "region")))


def in_other_regions(
    queries: DataFrame, crowns: dict[int, Split], relaxation: float
) -> DataFrame:
    """A row per query and each further ``region`` that might improve enough on its ``floor``."""

    def within_reach(embeddings: pa.Array, floors: pa.Array) -> pa.Array:
        visitors = [np.zeros(0, np.int64)]
        regions = [np.zeros(0, np.int64)]
        for rows, points in _by_length(embeddings):
            if crown := crowns.get(points.shape[1]):
                floor = floors.to_numpy()[rows] - ROUNDING
                for leaf, arrived in other_leaves(crown, points, floor, relaxation):
                    visitors.append(rows[arrived])
                    regions.append(np.full(len(arrived), _region(leaf, points)))
        visitors = np.concatenate(visitors)
        regions = np.concatenate(regions)
        return as_lists(
            regions[np.argsort(visitors)], np.bincount(visitors, minlength=len(floors))
        )

    @F.arrow_udf("array<long>")
    def other_regions(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for embeddings, floors in batches:
            yield from (
                within_reach(embeddings[rows], floors[rows])
                for rows in steps(len(floors))
            )

    routed = materialize(
        queries.withColumn("region", other_regions("embedding", "floor"))
    )
    return routed.withColumn("region", F.explode("region"))


def vantage_tree(
    points: np.ndarray, members: np.ndarray, leaf_rows: int = LEAF_ROWS
) -> Split | np.ndarray:
    """Halve ``members`` by their distance from the last of them, down to small leaves.

    That is the point farthest from the parent's vantage, and an outlying point splits best.
    """
    if len(members) <= leaf_rows:
        return members
    vantage = points[members[-1]]
    away = distances(points, members, vantage)
    nearer, farther = np.array_split(np.argsort(away, kind="stable"), 2)
    halves = (
        vantage_tree(points, members[half], leaf_rows) for half in (nearer, farther)
    )
    return Split(vantage, away[farther[0]], *halves)


def tree_search(shortlists: Shortlists, relaxation: float) -> None:
    """Send all queries down the tree: to their own leaves first, then wherever else they must."""
    queries = shortlists.queries.points
    data = shortlists.data.points
    root = vantage_tree(data, np.arange(len(data)))
    for leaf, rows in own_leaves(root, queries, np.arange(len(queries))):
        shortlists.offer(rows, leaf)
    for leaf, rows in other_leaves(root, queries, shortlists.floor, relaxation):
        shortlists.offer(rows, leaf)


def own_leaves(
    node: Split | np.ndarray, queries: np.ndarray, rows: np.ndarray
) -> _Visits:
    """The leaves under ``node`` that the queries at ``rows`` lie in."""
    if not isinstance(node, Split):
        yield node, rows
    elif len(rows):
        inside = distances(queries, rows, node.vantage) <= node.boundary
        yield from own_leaves(node.inside, queries, rows[inside])
        yield from own_leaves(node.outside, queries, rows[~inside])


def other_leaves(
    root: Split | np.ndarray, queries: np.ndarray, floor: np.ndarray, relaxation: float
) -> _Visits:
    """The further leaves within the queries' reach. Raising ``floor`` meanwhile prunes the rest."""

    def visit(node: Split | np.ndarray, rows: np.ndarray, gaps: np.ndarray) -> _Visits:
        """Nothing under ``node`` is nearer to a query than its gap, which is -1 on its own path."""
        close = gaps * relaxation <= np.sqrt(np.maximum(2 - 2 * floor[rows], 0))
        rows, gaps = rows[close], gaps[close]
        if not isinstance(node, Split):
            yield node, rows[gaps >= 0]
        elif len(rows):
            beyond = distances(queries, rows, node.vantage) - node.boundary
            crossed = np.maximum(gaps, np.abs(beyond))
            yield from visit(node.inside, rows, np.where(beyond <= 0, gaps, crossed))
            yield from visit(node.outside, rows, np.where(beyond <= 0, crossed, gaps))

    return visit(root, np.arange(len(queries)), np.full(len(queries), -1.0))


def _by_length(embeddings: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length: the rows of the vectors that have it, and their unit vectors."""
    lengths = embeddings.value_lengths().to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, _unit_vectors(as_matrix(embeddings.take(rows)))


def _region(leaf: np.ndarray, points: np.ndarray) -> int:
    """A number for a crown's leaf that no other leaf has, nor any region of another length."""
    return int(leaf[0]) << 32 | points.shape[1]


def _rescaled(values: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which changes no cosine but keeps squares in range."""
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _unit_vectors(values: np.ndarray) -> np.ndarray:
    values = _rescaled(values)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    a, b = _rescaled(a), _rescaled(b)
    return (a * b).sum(axis=1) / (np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1))


COSINE = Measure("double", _unit_vectors, _cosines)
