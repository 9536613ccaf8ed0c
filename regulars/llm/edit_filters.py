"""Find word pairs at edit distance 1 by probing Bloom filters with every possible edit.

A word has hundreds of edits, and very few are in the vocabulary, so edits are filtered before being
built as strings or shuffled. A word's hash is a sum over its positions, from which each edit's hash
is derived in constant time and tested against the filter for that word length. Only the matches are
built as strings and joined to the vocabulary, which removes the false positives.

These are blocked Bloom filters: a word sets one bit in each byte of a single 64-bit block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.llm.batches import hash_pairs
from regulars.sources.folders import materialize
from regulars.sources.tables import create_small_table, union_all

# Longer words have more edits and costlier false positives, so they get more bits. At this
# setting, the false positive rate for an eight-letter word is about one in 2,000 edits.
BITS_PER_LETTER = 4
# Maximum blocks per broadcast (32 MB). Larger filters are broadcast and probed in chunks.
MAX_BROADCAST_BLOCKS = 1 << 22

_LETTERS_PER_CHUNK = 1 << 16
# A few bytes expand to hundreds of probes, so partitioning by file size would give too few tasks.
_LETTERS_PER_TASK = 500_000
_CANDIDATE_SCHEMA = "word string, n long, other string"


class FilterShard(NamedTuple):
    """The Bloom filter metadata for one word length: block range, alphabet and word count."""

    first_block: int
    blocks: int
    alphabet: list[int]
    words: int

    def locate(self, hash_sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's block index and bit mask, given its weighted sum of code points."""
        mixed = hash_pairs(hash_sums, hash_sums >> np.uint64(32))
        block_ids = self.first_block + (mixed % np.uint64(self.blocks)).astype(np.int64)
        bit_offsets = hash_pairs(mixed, hash_sums).view(np.uint8) >> 5
        return block_ids, np.left_shift(np.uint8(1), bit_offsets).view(np.int64)


class BloomFilterBlocks(NamedTuple):
    """The ``bits`` of consecutive blocks from ``start``. Words in other blocks test negative."""

    start: int
    bits: np.ndarray

    def may_hold(self, shard: FilterShard, hash_sums: np.ndarray) -> np.ndarray:
        """Return whether each word may have been inserted into ``shard``."""
        block_ids, masks = shard.locate(hash_sums)
        in_range = (block_ids >= self.start) & (block_ids < self.start + len(self.bits))
        return in_range & (
            self.bits.take(block_ids - self.start, mode="clip") & masks == masks
        )


def find_single_edit_pairs(
    vocabulary: DataFrame, bits_per_letter: float = BITS_PER_LETTER
) -> DataFrame:
    """Return each word pair at edit distance 1 once, as ``word``, ``n``, ``other``, ``other_n``.

    ``vocabulary`` is a materialized table of distinct, non-empty words, each with a number ``n``.
    """
    other_words = vocabulary.selectExpr("word AS other", "n AS other_n")
    return probe_edits(vocabulary, bits_per_letter).join(
        other_words.hint("merge"), "other"
    )


def probe_edits(
    vocabulary: DataFrame, bits_per_letter: float = BITS_PER_LETTER
) -> DataFrame:
    """Pair each ``word`` with its edits (``other``) that pass the Bloom filters.

    Only deletions and substitutions by a higher code point are probed. The inverse edits would find
    the same pairs in reverse.
    """
    spark = vocabulary.sparkSession
    shards = _plan_shards(vocabulary, bits_per_letter)
    candidate_dfs = [create_small_table(spark, [], _CANDIDATE_SCHEMA)]
    total_blocks = sum(shard.blocks for shard in shards.values())
    for start in range(0, total_blocks, MAX_BROADCAST_BLOCKS):
        stop = min(start + MAX_BROADCAST_BLOCKS, total_blocks)
        chunk_shards = {
            length: shard
            for length, shard in shards.items()
            if start - shard.blocks < shard.first_block < stop
        }
        broadcast_bits = spark.sparkContext.broadcast(
            _build_filter_bits(vocabulary, chunk_shards, start, stop)
        )
        lengths = [
            length
            for length in shards
            if length in chunk_shards or length - 1 in chunk_shards
        ]
        n_partitions = math.ceil(
            sum(length * shards[length].words for length in lengths) / _LETTERS_PER_TASK
        )
        words = vocabulary.select("word", "n").filter(F.length("word").isin(lengths))
        probe = partial(_probe_filters, chunk_shards, start, broadcast_bits)
        partitioned = words.repartition(n_partitions, "word")
        candidate_dfs.append(
            materialize(partitioned.mapInArrow(probe, _CANDIDATE_SCHEMA))
        )
        broadcast_bits.destroy()
    return union_all(candidate_dfs)


def _plan_shards(
    vocabulary: DataFrame, bits_per_letter: float
) -> dict[int, FilterShard]:
    """Size one filter per word length and assign the filters consecutive block ranges."""
    letters = vocabulary.selectExpr(
        "length(word) AS length",
        "posexplode(array_distinct(split(word, ''))) AS (place, letter)",
    )
    length_stats = letters.groupBy("length").agg(
        F.expr("count_if(place = 0)"), F.collect_set("letter")
    )
    shards, next_block = {}, 0
    for length, n_words, alphabet in sorted(length_stats.collect()):
        n_blocks = math.ceil(n_words * length * bits_per_letter / 64)
        shards[length] = FilterShard(
            next_block, n_blocks, sorted(map(ord, alphabet)), n_words
        )
        next_block += n_blocks
    return shards


def _build_filter_bits(
    vocabulary: DataFrame, shards: Mapping[int, FilterShard], start: int, stop: int
) -> np.ndarray:
    """Build the blocks in ``[start, stop)`` by aggregating the words' masks with a bitwise OR."""

    def compute_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, code_points in _batch_by_word_length(batches):
            length = code_points.shape[1]
            locations = shards[length].locate(
                (code_points * _hash_multipliers(length)).sum(axis=1)
            )
            yield pa.record_batch(list(locations), ["block", "bits"])

    words = vocabulary.select("word").filter(F.length("word").isin(list(shards)))
    masks = words.mapInArrow(compute_masks, "block long, bits long")
    masks_in_range = masks.filter(F.col("block").between(start, stop - 1))
    block_ids, bits = map(
        np.asarray,
        masks_in_range.groupBy("block").agg(F.bit_or("bits")).toArrow().columns,
    )
    filter_bits = np.zeros(stop - start, np.int64)
    filter_bits[block_ids - start] = bits
    return filter_bits


def _probe_filters(
    shards: Mapping[int, FilterShard],
    start: int,
    bits: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    filters = BloomFilterBlocks(start, bits.value)
    for batch, code_points in _batch_by_word_length(batches):
        length, candidates = code_points.shape[1], []
        if length - 1 in shards:
            candidates += _candidate_deletions(
                code_points, partial(filters.may_hold, shards[length - 1])
            )
        if length in shards:
            shard = shards[length]
            candidates += _candidate_substitutions(
                code_points, shard.alphabet, partial(filters.may_hold, shard)
            )
        if candidates:
            words = batch["word"].to_pylist()
            edits = [
                words[row][:pos] + letter + words[row][pos + 1 :]
                for row, pos, letter in candidates
            ]
            yield batch.take([row for row, _, _ in candidates]).append_column(
                "other", pa.array(edits)
            )


def _candidate_deletions(
    code_points: np.ndarray, might_contain: Callable
) -> list[tuple[int, int, str]]:
    """Return ``(row, position, "")`` for each deletion that passes the filter."""
    weights = _hash_multipliers(code_points.shape[1] - 1)
    hash_sums = np.zeros_like(code_points)
    hash_sums[:, 1:] += np.cumsum(code_points[:, :-1] * weights, axis=1)
    hash_sums[:, :-1] += np.cumsum((code_points[:, 1:] * weights)[:, ::-1], axis=1)[
        :, ::-1
    ]
    # Deleting any letter in a run of equal letters gives the same word, so keep only the first.
    hits = might_contain(hash_sums.ravel()).reshape(hash_sums.shape)
    hits[:, 1:] &= code_points[:, 1:] != code_points[:, :-1]
    return [(row, pos, "") for row, pos in np.argwhere(hits).tolist()]


def _candidate_substitutions(
    code_points: np.ndarray, alphabet: list[int], might_contain: Callable
) -> Iterator[tuple[int, int, str]]:
    """Yield the row, position and new letter of each substitution that passes the filter."""
    weights = _hash_multipliers(code_points.shape[1])
    weighted = code_points * weights
    sums_without_pos = weighted.sum(axis=1, keepdims=True) - weighted
    for letter in alphabet:
        row, pos = np.nonzero(code_points < letter)
        hits = might_contain(
            sums_without_pos[row, pos] + np.uint64(letter) * weights[pos]
        )
        yield from zip(
            row[hits].tolist(),
            pos[hits].tolist(),
            chr(letter) * hits.sum(),
            strict=True,
        )


def _hash_multipliers(length: int) -> np.ndarray:
    """Return a pseudorandom odd multiplier for each letter position."""
    positions = np.arange(1, length + 1, dtype=np.uint64)
    return hash_pairs(hash_pairs(positions, positions), positions) | np.uint64(1)


def _batch_by_word_length(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield small batches of equal-length words, each with its matrix of code points."""
    for batch in batches:
        lengths = pc.utf8_length(batch["word"]).to_numpy()
        for length in np.unique(lengths).tolist():
            group, chunk_size = batch.filter(lengths == length), max(
                1, _LETTERS_PER_CHUNK // length
            )
            for chunk in (
                group.slice(offset, chunk_size)
                for offset in range(0, len(group), chunk_size)
            ):
                encoded = "".join(chunk["word"].to_pylist()).encode("utf-32-le")
                yield chunk, np.frombuffer(encoded, "<u4").reshape(-1, length).astype(
                    np.uint64
                )
