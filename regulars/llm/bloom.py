"""Bloom filters for finding hashes that may be duplicated or present in another table.

All are blocked Bloom filters: a hash sets one bit in each quarter of a single 64-bit word.
Duplicate detection uses two filters: ``once`` holds the bits set at least once, and ``twice``
those set more than once. Their words are stored as DataFrame rows, so they scale with the data
and no single process holds an entire filter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.operators.skew import fits_broadcast, skew_join
from regulars.sources.folders import materialize

# At 16 bits per hash, about 1 in 200 unique hashes is a false positive.
BITS_PER_HASH = 16
# Maximum number of words in a broadcast filter (32 MB).
MAX_BROADCAST_WORDS = 1 << 22

_QUARTERS = range(4)
_MASK_EXPR = " | ".join(
    f"shiftleft(1L, {16 * q} + int(hash >> {4 * q} & 15))" for q in _QUARTERS
)
_CAN_MATCH_EXPR = " AND ".join(f"(twice >> {16 * q} & 65535) != 0" for q in _QUARTERS)
_FILTER_WORDS_SCHEMA = "word long, once long, twice long"
_WORDS_PER_SLICE = 1 << 14
_BATCHES_PER_MERGE = 100
# With fewer bits per hash, the false positive rate exceeds 1 in 6.
_MIN_BITS_PER_HASH = 4


@dataclass(frozen=True)
class DuplicateBloomFilter:
    """The ``twice`` filter of ``size`` words, stored sparsely as only the words a hash can match."""

    size: int
    words: DataFrame
    is_small: bool

    @classmethod
    def of(
        cls, rows: DataFrame, bits_per_hash: float = BITS_PER_HASH
    ) -> DuplicateBloomFilter:
        """Build a filter from the ``hash`` column, merging each task's partial filters by slice."""
        size = max(1, math.ceil(rows.count() * bits_per_hash / 64))
        masks_df = rows.selectExpr(_word(size), f"{_MASK_EXPR} AS once", "0L AS twice")
        slices = masks_df.mapInArrow(_merge_in_task, _FILTER_WORDS_SCHEMA).groupBy(
            F.col("word") % math.ceil(size / _WORDS_PER_SLICE)
        )
        merged_df = slices.applyInArrow(_merge_slice, _FILTER_WORDS_SCHEMA)
        words_df = materialize(merged_df.filter(_CAN_MATCH_EXPR).drop("once"))
        return cls(size, words_df, fits_broadcast(words_df))

    def suspects(self, rows: DataFrame) -> DataFrame:
        """Return rows whose ``hash`` may be duplicated. Shuffles only if the filter cannot be broadcast."""
        probe_df = rows.selectExpr("*", _word(self.size))
        if self.is_small:
            joined_df = probe_df.join(F.broadcast(self.words), "word")
        else:
            joined_df = skew_join(probe_df, self.words, "word")
        return joined_df.filter(
            f"bit_count(twice & ({_MASK_EXPR})) = {len(_QUARTERS)}"
        ).select(rows.columns)


def split_by_membership(
    rows: DataFrame, members_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches in ``members_df`` on ``key``.

    ``members_df`` should be materialized. ``rows`` is not shuffled and must not have a ``hash``
    column. The filter is capped at ``MAX_BROADCAST_WORDS``; if the members would saturate it, all
    rows are returned as possible matches.
    """
    n_members = members_df.count()
    size = min(MAX_BROADCAST_WORDS, n_members * BITS_PER_HASH // 64 + 1)
    if n_members * _MIN_BITS_PER_HASH > size * 64:
        return rows, rows.limit(0)
    key_hash = F.xxhash64(key).alias("hash")
    words_df = (
        members_df.select(key_hash)
        .groupBy(F.expr(_word(size)))
        .agg(F.expr(f"bit_or({_MASK_EXPR})"))
    )
    word_indices, bits = map(np.asarray, words_df.toArrow().columns)
    words = np.zeros(size, np.int64)
    words[word_indices] = bits
    broadcast_words = rows.sparkSession.sparkContext.broadcast(words)

    @F.arrow_udf("boolean")
    def might_contain(word_idx: pa.Array, mask: pa.Array) -> pa.Array:
        return pa.array(
            mask.to_numpy() & ~broadcast_words.value[word_idx.to_numpy()] == 0
        )

    probe_df = rows.select("*", key_hash)
    is_candidate = might_contain(F.expr(_word(size)), F.expr(_MASK_EXPR))
    return probe_df.filter(is_candidate).drop("hash"), probe_df.filter(
        ~is_candidate
    ).drop("hash")


def _word(size: int) -> str:
    return f"pmod(hash >> 16, {size}) AS word"


def _merge_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while batch_group := list(islice(batches, _BATCHES_PER_MERGE)):
        yield _merge(batch_group)


def _merge_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    merged = []
    for batch in _merge_in_task(batches):
        merged = [_merge([*merged, batch])]
    yield from merged


def _merge(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Merge rows with the same word index, using a segmented scan whose stride doubles each step."""
    sorted_batch = pa.concat_batches(batches).sort_by("word")
    word_idx, once, twice = (np.array(column) for column in sorted_batch.columns)
    stride = 1
    while (same_word := word_idx[stride:] == word_idx[:-stride]).any():
        twice[stride:] |= np.where(
            same_word, twice[:-stride] | (once[:-stride] & once[stride:]), 0
        )
        once[stride:] |= np.where(same_word, once[:-stride], 0)
        stride *= 2
    is_last = np.append(word_idx[1:] != word_idx[:-1], True)
    return pa.record_batch(
        [word_idx[is_last], once[is_last], twice[is_last]], sorted_batch.column_names
    )
