"""Near-duplicate document detection with SimHash and a grid index on per-segment bit counts."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regulars.llm.components import find_connected_components
from regulars.llm.documents import (
    document_key,
    join_decisions,
    key_by_document,
    deduplicate_documents,
    sanitize_text,
)
from regulars.operators.skew import fits_broadcast, skew_join
from regulars.sources.folders import materialize
from regulars.sources.tables import union_all

FINGERPRINT_BITS = 64
SHINGLE_SEED = 42

_VOTES_PER_CHUNK = 2**16 - 1
# Each small fingerprint explodes into dozens of rows, so size-based splits give too few tasks.
_FINGERPRINTS_PER_TASK = 50_000
# Expected sample count for a cell at the hot threshold. Much hotter cells are reliably detected.
_SAMPLES_PER_HOT_CELL = 16


@dataclass(frozen=True)
class SimHashConfig:
    """Similarity threshold and grid settings for near-duplicate detection.

    Attributes:
        shingle_words: Number of consecutive words per shingle.
        max_distance: Maximum Hamming distance between matching fingerprints.
        segments: Number of grid dimensions; does not affect the result. With 32, two random
            fingerprints are compared with probability about 1e-11, and each is replicated to about
            49 cells. Every two extra bits of distance multiply the cell count, so use fewer
            segments for larger distances.
        crowd: Approximate fingerprint count at which a cell is considered hot. Fingerprints in hot
            cells are compared on a finer grid, so this does not affect the result either.
    """

    shingle_words: int = 3
    max_distance: int = 2
    segments: int = 32
    crowd: int = 1_024

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.max_distance < 0:
            raise ValueError(
                "shingles need a word, and the distance cannot be negative"
            )
        if self.segments not in (4, 8, 16, 32):
            raise ValueError(f"segments must be 4, 8, 16 or 32, not {self.segments}")
        if self.crowd < 2:
            raise ValueError(
                f"a crowd needs two fingerprints or more, not {self.crowd}"
            )


def group_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    Texts are hashed in full. Null and blank texts have fingerprint 0 and are matched as usual.
    Duplicate rows are preserved. Rows with a null id are also grouped, and ``component_id`` is null
    only if every id in the group is null. Other columns are ignored; empty input returns no rows.
    """
    grouped = _with_canonical_documents(docs, config)
    return grouped.selectExpr(
        "document.doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per :func:`group_near_duplicates` group.

    The row with the smallest id is kept. Ties between equal or null ids are broken by hash.
    """
    grouped = _with_canonical_documents(docs, config)
    duplicates = grouped.filter("document != leader").select("document").distinct()
    canonical_docs = join_decisions(key_by_document(docs), duplicates, "left_anti")
    return deduplicate_documents(
        canonical_docs, grouped.filter("document = leader")
    ).select("row.*")


def fingerprint(text: Column, shingle_words: int) -> Column:
    """Compute the SimHash as a long: the bits set in over half of the shingles' XXH64 hashes.

    A-Z is lowercased first. A text with fewer than ``shingle_words`` words is a single shingle.
    """

    def hash_text(content: bytes) -> bytes:
        words = content.lower().split()
        shifted_words = (
            islice(words, start, None)
            for start in range(min(shingle_words, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted_words, strict=False))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
        )
        votes = np.zeros(FINGERPRINT_BITS, np.int64)
        for start in range(0, len(hashes), _VOTES_PER_CHUNK):
            bits = np.unpackbits(
                hashes[start : start + _VOTES_PER_CHUNK].view(np.uint8)
            )
            votes += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
        return np.packbits(votes > len(hashes) // 2).tobytes()

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(b"".join(hash_text(item.as_py()) for item in texts), np.int64)
        )

    return simhash(text.cast("binary"))


def find_similar_fingerprint_pairs(
    fingerprints: DataFrame, config: SimHashConfig
) -> DataFrame:
    """Return fingerprint pairs ``high`` > ``low`` within ``max_distance``. Pairs may be duplicated.

    A fingerprint's cell coordinates are the bit counts of its segments. Flipping a bit changes one
    coordinate by one, so the Manhattan distance between cells never exceeds the Hamming distance.
    Two cells are within that distance if and only if their half-distance neighbourhoods overlap,
    so only fingerprints with overlapping neighbourhoods are compared.

    A large cluster of near duplicates would skew the join on a few cells. Fingerprints in hot
    cells are therefore compared on a grid with twice the segments, repeating down to one-bit
    segments. At that level a cell holds only the fingerprints within half the distance of it: at
    most 65 by default, regardless of the data.
    """
    width = FINGERPRINT_BITS // config.segments
    distance = config.max_distance
    pair_dfs = []
    while True:
        nearby_cells = _enumerate_nearby_cells(fingerprints, width, distance)
        if (
            width == 1
            or (hot_cells := _estimate_hot_cells(fingerprints, width, config)).isEmpty()
        ):
            return union_all([*pair_dfs, _meetings(*nearby_cells, distance)])
        if fits_broadcast(hot_cells):
            hot_cells = F.broadcast(hot_cells)
        pair_dfs.append(
            _meetings(
                *(df.join(hot_cells, "cell", "left_anti") for df in nearby_cells),
                distance,
            )
        )
        fingerprints = _distinct_fingerprints(
            nearby_cells[0].join(hot_cells, "cell", "left_semi")
        )
        width = width // 2


def _distinct_fingerprints(rows: DataFrame) -> DataFrame:
    """Deduplicate and materialize the fingerprints, then repartition them for parallelism."""
    fingerprints = materialize(rows.select("fingerprint").distinct())
    return fingerprints.repartition(
        fingerprints.count() // _FINGERPRINTS_PER_TASK + 1, "fingerprint"
    )


def _enumerate_nearby_cells(
    fingerprints: DataFrame, width: int, distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each fingerprint's cells within ceil(distance / 2), and within floor(distance / 2)."""
    bit_count_exprs = (
        f"shiftleft(bigint(bit_count({_bit_field_expr('fingerprint', shift, width)})), {shift})"
        for shift in range(0, FINGERPRINT_BITS, width)
    )
    cells_by_radius = [
        fingerprints.selectExpr("fingerprint", f"{' | '.join(bit_count_exprs)} AS cell")
    ]
    for radius in range(distance - distance // 2):
        expanded = _expand_to_adjacent_cells(cells_by_radius[-1], width)
        cells_by_radius.append(expanded.distinct() if radius else expanded)
    return cells_by_radius[-1], cells_by_radius[distance // 2]


def _estimate_hot_cells(
    fingerprints: DataFrame, width: int, config: SimHashConfig
) -> DataFrame:
    """Estimate from a sample which cells receive at least ``config.crowd`` fingerprints."""
    fraction = min(1.0, _SAMPLES_PER_HOT_CELL / config.crowd)
    sample = fingerprints.filter(
        F.shiftrightunsigned(F.xxhash64("fingerprint"), 12) / 2**52 < fraction
    )
    cell_counts = (
        _enumerate_nearby_cells(sample, width, config.max_distance)[0]
        .groupBy("cell")
        .count()
    )
    return materialize(
        cell_counts.filter(F.col("count") >= fraction * config.crowd).select("cell")
    )


def _meetings(highs: DataFrame, lows: DataFrame, distance: int) -> DataFrame:
    """Join fingerprints on ``cell`` and keep the pairs within Hamming distance ``distance``."""
    # Force a sort-merge join. Spark estimates size from the unexploded rows and would broadcast.
    low_cells = lows.selectExpr("fingerprint AS low", "cell").hint("merge")
    candidates = highs.selectExpr("fingerprint AS high", "cell").join(low_cells, "cell")
    return candidates.filter(
        f"high > low AND bit_count(high ^ low) <= {distance}"
    ).drop("cell")


def _expand_to_adjacent_cells(cells: DataFrame, width: int) -> DataFrame:
    """Return each cell and its axis-aligned neighbours. Each coordinate uses ``width`` bits."""
    offsets = [
        f"({shift}, {delta})"
        for shift in range(0, FINGERPRINT_BITS, width)
        for delta in (-1, 1)
    ]
    coordinate = _bit_field_expr("cell", "shift", width)
    neighbour_expr = (
        f"cell ^ shiftleft({coordinate} ^ ({coordinate} + change), shift) AS cell"
    )
    return (
        cells.selectExpr(
            "*", f"inline(array((0, 0), {', '.join(offsets)})) AS (shift, change)"
        )
        .filter(f"{coordinate} + change BETWEEN 0 AND {width}")
        .selectExpr("fingerprint", neighbour_expr)
    )


def _bit_field_expr(column: str, shift: int | str, width: int) -> str:
    return f"(shiftright({column}, {shift}) & {2**width - 1})"


def _with_canonical_documents(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return each row's ``document``, ``fingerprint`` and canonical document (``leader``)."""
    fingerprint_col = fingerprint(sanitize_text(), config.shingle_words).alias(
        "fingerprint"
    )
    rows = materialize(docs.select(document_key(), fingerprint_col))
    # Deduplicate first, so documents that share a fingerprint enter the grid as one point.
    roots = find_connected_components(
        find_similar_fingerprint_pairs(_distinct_fingerprints(rows), config)
    ).toDF("fingerprint", "root")
    with_roots = skew_join(rows, roots, "fingerprint", "left")
    with_roots = materialize(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    canonical_doc = F.expr(
        "min_by(document, (isnull(document.doc_id), document)) AS leader"
    )
    return skew_join(
        with_roots, materialize(with_roots.groupBy("root").agg(canonical_doc)), "root"
    )
