"""Helpers for the Arrow batches of text that tasks work on."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import wraps
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# What a row weighs besides its text, so that a block of empty texts is bounded too.
ROW_OVERHEAD_BYTES = 16
# Arrow's kernels need several times their input as scratch space, so they get few rows at a time.
ROWS_PER_CHUNK = 256


class TokenizedTexts(NamedTuple):
    """The words of several texts: each distinct word once, and the texts as indexes into those."""

    vocabulary: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Split ``texts``, none of them null, at ASCII white space."""
        trimmed = (
            pc.ascii_trim_whitespace(texts[rows]) for rows in chunk_slices(len(texts))
        )
        worded = (pc.if_else(pc.equal(part, ""), None, part) for part in trimmed)
        return cls.of_lists(map(pc.ascii_split_whitespace, worded))

    @classmethod
    def of_lists(cls, parts: Iterable[pa.Array]) -> TokenizedTexts:
        """Gather arrays that hold a list of words, or null, per text."""
        words, lengths = [], []
        for lists in parts:
            words.append(lists.flatten())
            lengths.append(pc.list_value_length(lists).fill_null(0).to_numpy())
        encoded = pa.chunked_array(words).dictionary_encode().combine_chunks()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), np.concatenate(lengths)
        )

    def spellings(self) -> list[bytes]:
        """The vocabulary as UTF-8."""
        return self.vocabulary.cast(pa.large_binary()).to_pylist()


def chunk_slices(rows: int) -> list[slice]:
    """Slices of at most ``ROWS_PER_STEP`` that cover so many ``rows``."""
    return [slice(*ends) for ends in pairwise([*range(0, rows, ROWS_PER_CHUNK), rows])]


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows, in order, into blocks that end as soon as their ``text`` reaches ``size``."""
    parts, room = [], size
    for batch in batches:
        while batch.num_rows:
            filled = np.cumsum(
                pc.binary_length(batch["text"]).to_numpy() + ROW_OVERHEAD_BYTES
            )
            rows = min(int(np.searchsorted(filled, room)) + 1, batch.num_rows)
            parts.append(batch.slice(0, rows))
            batch = batch.slice(rows)
            room = room - filled[rows - 1]
            if room <= 0:
                yield _concat_and_release(parts)
                room = size
    if parts:
        yield _concat_and_release(parts)
    pa.default_memory_pool().release_unused()


def _concat_and_release(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Join and let go of ``parts``. Arrow keeps freed memory, which NumPy could not reuse."""
    block = pa.concat_batches(parts)
    parts.clear()
    pa.default_memory_pool().release_unused()
    return block


def releases_memory(
    task: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Give back what a task has built once it ends, since its worker lives on, often idle."""

    @wraps(task)
    def run(batches: Iterator) -> Iterator:
        yield from task(batches)
        gc.collect()
        pa.default_memory_pool().release_unused()

    return run


def hashes(items: Iterable[bytes]) -> np.ndarray:
    """An unsigned 64-bit hash of each item."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, items), np.uint64)


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A hash of each ordered pair of hashes. The multipliers are those of SplitMix64."""
    mixed = first * np.uint64(0x9E3779B97F4A7C15) + second
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    return mixed


def offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where consecutive runs of these ``lengths`` start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(
    values: np.ndarray | pa.Array, lengths: Sequence[int] | np.ndarray
) -> pa.Array:
    """Cut ``values`` into consecutive lists of these ``lengths``."""
    return pa.ListArray.from_arrays(pa.array(offsets(lengths), pa.int32()), values)
