"""What both vector searches share: dealing blocks of queries to shards, and keeping the k best."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from regulars.operators.skew import join_lookup
from regulars.sources.folders import materialize

# Rough scores and bounds are trusted up to this share of the product of the vectors' lengths.
ROUNDING = 1e-11
# Pairs are scored in steps of this many vector components, which bounds a task's memory.
_COMPONENTS_PER_STEP = 1 << 22


@dataclass(frozen=True)
class Tiling:
    """How much one task holds: about ``shard_rows`` indexed vectors and ``block_rows`` queries."""

    shard_rows: int = 16_384
    block_rows: int = 65_536


class Vectors(NamedTuple):
    """One side of a search. Trees are built on ``points``; final scores come from ``values``."""

    ids: np.ndarray
    values: np.ndarray
    points: np.ndarray


class Measure(NamedTuple):
    """A similarity of SQL type ``kind``: the inner product of points, or ``exact`` row by row."""

    kind: str
    to_points: Callable[[np.ndarray], np.ndarray]
    exact: Callable[[np.ndarray, np.ndarray], np.ndarray]


class Shortlists:
    """The ``k`` best vectors of one shard that each query has been offered so far.

    ``data`` must be sorted by id. ``floor`` is the least rough score that can still enter a
    query's list, starting from the k-th score that it has reached ``elsewhere``. ``scored`` counts
    the pairs that were looked at.
    """

    def __init__(
        self,
        queries: Vectors,
        data: Vectors,
        k: int,
        measure: Measure,
        elsewhere: np.ndarray | float = -np.inf,
    ) -> None:
        self.queries = queries
        self.data = data
        self.k = k
        self.scored = 0
        self._exact = measure.exact
        self._nobody = len(data.ids)
        lowest = -np.iinfo(np.int64).max if measure.kind == "long" else -np.inf
        self._scores = np.full((len(queries.ids), k), lowest)
        self._members = np.full((len(queries.ids), k), self._nobody)
        longest = np.linalg.norm(data.points, axis=1).max()
        self._slack = ROUNDING * longest * np.linalg.norm(queries.points, axis=1)
        self.floor = elsewhere - self._slack

    def offer(self, rows: np.ndarray, members: np.ndarray) -> None:
        """Score the queries at ``rows`` against the data at ``members``. Offer no pair twice."""
        if not len(members):
            return
        self.scored += len(rows) * len(members)
        points = self.data.points[members]
        ids = self.data.ids[members]
        step = max(1, _COMPONENTS_PER_STEP // points.size)
        for part in (rows[start : start + step] for start in range(0, len(rows), step)):
            others = self.queries.ids[part, None] != ids
            rough = np.where(others, self.queries.points[part] @ points.T, -np.inf)
            floor = self.floor[part]
            if len(members) > self.k:
                kth = np.partition(rough, -self.k, axis=1)[:, -self.k]
                floor = np.maximum(floor, kth - self._slack[part])
            row, column = np.nonzero(others & (rough >= floor[:, None]))
            if len(row):
                self._admit(part[row], members[column])

    def to_table(self) -> pa.Table:
        """The lists as ``query_id``, ``vec_id`` and ``score``."""
        row, place = np.nonzero(self._members != self._nobody)
        found = self.data.ids[self._members[row, place]]
        columns = [self.queries.ids[row], found, self._scores[row, place]]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    def _admit(self, rows: np.ndarray, members: np.ndarray) -> None:
        # A matrix product rounds by position, so equal vectors only tie once scored row by row.
        scores = self._exact(self.queries.values[rows], self.data.values[members])
        touched = np.unique(rows)
        rows = np.concatenate([rows, np.repeat(touched, self.k)])
        members = np.concatenate([members, self._members[touched].ravel()])
        scores = np.concatenate([scores, self._scores[touched].ravel()])
        order = np.lexsort((members, -scores, rows))
        best = order[np.searchsorted(rows[order], touched)[:, None] + np.arange(self.k)]
        self._members[touched], self._scores[touched] = members[best], scores[best]
        is_full = members[best[:, -1]] != self._nobody
        reached = np.where(is_full, scores[best[:, -1]] - self._slack[touched], -np.inf)
        self.floor[touched] = np.maximum(self.floor[touched], reached)


def distances(points: np.ndarray, rows: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """How far each of ``points[rows]`` lies from ``centre``."""
    gaps = points[rows] - centre
    return np.sqrt(np.einsum("ij,ij->i", gaps, gaps))


def as_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One or more vectors of equal length, as rows."""
    return pc.list_flatten(embeddings).to_numpy().reshape(len(embeddings), -1)


def usable_vectors(vectors: DataFrame, kind: str, condition: str) -> DataFrame:
    """One ``embedding`` per ``vec_id``, as an array of ``kind``, if it meets the SQL ``condition``.

    Rows without an id, or with a null or empty vector, or a null or non-finite component, are left
    out. Of several vectors under one id the smallest is used. The result is stored, ready for
    :func:`search_shards`: the vectors of one length form a ``region``, and none has a ``floor``.
    """
    finite = "forall(embedding, x -> coalesce(abs(double(x)) < double('inf'), false))"
    return materialize(
        vectors.selectExpr(
            "bigint(vec_id) vec_id", f"CAST(embedding AS array<{kind}>) embedding"
        )
        .filter(
            f"vec_id IS NOT NULL AND size(embedding) > 0 AND {finite} AND {condition}"
        )
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
        .selectExpr("*", "bigint(size(embedding)) AS region", "double('-inf') AS floor")
    )


def search_shards(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    measure: Measure,
    search: Callable[[Shortlists], None],
    tiling: Tiling,
) -> DataFrame:
    """Let ``search`` fill the shortlists of each block of queries in each shard of their region.

    Both sides are read twice, so they should be stored. Within a region, shards and blocks are
    dealt by id: copies of one vector spread evenly, and no region is too large for its tasks.
    """
    if k < 1:
        raise ValueError(f"k must be 1 or more, not {k}")

    def count(vectors: DataFrame, rows: int, name: str) -> DataFrame:
        return vectors.groupBy("region").agg(F.ceil(F.count("*") / rows).alias(name))

    shards = count(data, tiling.shard_rows, "shards")
    tiles = count(queries, tiling.block_rows, "blocks").join(shards, "region")

    def deal(vectors: DataFrame, one: str, every: str) -> GroupedData:
        dealt = join_lookup(vectors, tiles, "region").selectExpr(
            *vectors.columns,
            f"pmod(xxhash64(vec_id), {one}s) AS {one}",
            f"explode(sequence(0, {every}s - 1)) AS {every}",
        )
        return dealt.groupBy("region", "block", "shard")

    def load(table: pa.Table) -> Vectors:
        values = as_matrix(table["embedding"])
        return Vectors(table["vec_id"].to_numpy(), values, measure.to_points(values))

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(block) or not len(shard):
            return pa.table({})
        sides = load(block), load(shard.sort_by("vec_id"))
        shortlists = Shortlists(*sides, k, measure, block["floor"].to_numpy())
        search(shortlists)
        return shortlists.to_table()

    met = deal(queries, "block", "shard").cogroup(deal(data, "shard", "block"))
    return met.applyInArrow(
        search_tile, f"query_id long, vec_id long, score {measure.kind}"
    )


def best_of(shortlisted: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` best rows of :func:`search_shards`, with their ``rank``."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = shortlisted.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)
