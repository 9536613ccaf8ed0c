"""Split a corpus into compressed token blocks of bounded size and extract their n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from regulars.llm.batches import (
    TokenizedTexts,
    to_list_array,
    hashes,
    offsets,
    hash_pairs,
    rebatch_by_text_size,
)

# The end-of-document token has id 0 in every block. It is also the context of each first word.
END = 0

_BLOCK_SCHEMA = (
    "block long, doc_ids array<long>, trains array<boolean>,"
    " lengths binary, vocabulary binary, tokens binary"
)
# Small enough for the hashes to stay in the CPU cache while they are combined.
_HASH_CHUNK_SIZE = 1 << 14


class Ngrams(NamedTuple):
    """A block's distinct n-grams of one order, sorted by their 64-bit hashes, ``keys``.

    ``words`` holds the last word of each n-gram. ``histories`` and ``suffixes`` index the
    (n-1)-grams formed by dropping the last word and the first word, respectively.
    """

    keys: np.ndarray
    words: np.ndarray
    histories: np.ndarray
    suffixes: np.ndarray


@dataclass(frozen=True)
class NgramCounts:
    """N-gram counts in the training texts, keyed by hash in ascending order."""

    keys: np.ndarray
    counts: np.ndarray

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Look up the counts of ``keys``, which must all be present."""
        return self.counts[self.places(keys)]

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of ``keys``, which must all be present.

        Hashes are uniformly distributed, so bucketing by leading bits leaves only a short scan.
        """
        indices = self._bucket_starts[self._buckets(keys)].astype(np.intp)
        pending = np.flatnonzero(self.keys[indices] < keys)
        while len(pending):
            indices[pending] += 1
            pending = pending[self.keys[indices[pending]] < keys[pending]]
        return indices

    def _buckets(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(64 - len(self.keys).bit_length())).view(np.int64)

    @cached_property
    def _bucket_starts(self) -> np.ndarray:
        sizes = np.bincount(self._buckets(self.keys))
        return np.cumulative_sum(sizes, dtype=np.int32, include_initial=True)


class TokenBlock(NamedTuple):
    """Documents concatenated into one stream of ``tokens``, which index the sorted word hashes."""

    doc_ids: pa.Array
    trains: np.ndarray
    lengths: np.ndarray
    vocabulary: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> TokenBlock:
        """Build a block: lowercase ASCII, split into words and append ``END`` to each document."""
        words = TokenizedTexts.of(pc.ascii_lower(batch["text"]))
        word_hashes = np.append(hashes(words.spellings()), np.uint64(END))
        vocabulary, word_ids = np.unique(word_hashes, return_inverse=True)
        tokens = np.insert(
            word_ids.astype(np.int32)[words.codes], np.cumsum(words.lengths), END
        )
        is_training = np.asarray(batch["trains"])
        return cls(batch["doc_id"], is_training, words.lengths + 1, vocabulary, tokens)

    @classmethod
    def read(cls, batch: pa.RecordBatch | pa.Table, row: int = 0) -> TokenBlock:
        """Deserialize a block from one row of :func:`build_token_blocks` output."""
        return cls(
            batch["doc_ids"][row].values,
            np.asarray(batch["trains"][row].values),
            unpack(batch["lengths"][row]),
            unpack_keys(batch["vocabulary"][row]),
            unpack(batch["tokens"][row], np.int32),
        )

    def to_row(self, block_id: int) -> pa.RecordBatch:
        """Serialize the block as one row of :func:`build_token_blocks` output."""
        return pa.record_batch(
            {
                "block": [block_id],
                "doc_ids": to_list_array(self.doc_ids, [len(self.doc_ids)]),
                "trains": to_list_array(self.trains, [len(self.trains)]),
                "lengths": [compress_ints(self.lengths.astype(np.int64))],
                "vocabulary": [compress_keys(self.vocabulary)],
                "tokens": [compress_ints(self.tokens)],
            }
        )

    def parts(self, target_tokens: int) -> Iterator[TokenBlock]:
        """Split into blocks of about ``target_tokens``, keeping documents whole and in order."""
        bounds = offsets(self.lengths)
        id_map = np.empty(len(self.vocabulary), np.intp)
        split_points = np.flatnonzero(np.diff(bounds[:-1] // target_tokens)) + 1
        for start, end in pairwise([0, *split_points, len(self.lengths)]):
            tokens = self.tokens[bounds[start] : bounds[end]]
            used_ids = _sort_and_find_runs(tokens.copy())[0]
            id_map[used_ids] = np.arange(len(used_ids))
            documents = (
                column[start:end]
                for column in (self.doc_ids, self.trains, self.lengths)
            )
            yield TokenBlock(*documents, self.vocabulary[used_ids], id_map[tokens])

    def own_keys(self, n: int) -> np.ndarray:
        """Return the sorted hashes of the block's distinct n-grams of order ``n``."""
        if n == 1:
            return self.vocabulary
        keys, within_doc = self._hashes(n)
        keys = keys[within_doc]
        return _sort_and_find_runs(keys)[0]

    def own_counts(self, n: int) -> NgramCounts:
        """Count the n-grams from :meth:`own_keys` in this block's training texts."""
        is_training = np.repeat(self.trains, self.lengths)
        if n == 1:
            counts = np.bincount(
                self.tokens[is_training], minlength=len(self.vocabulary)
            )
            return NgramCounts(self.vocabulary, counts)
        keys, within_doc = self._hashes(n)
        held_out = np.unique_counts(keys[within_doc & ~is_training])
        keys = keys[within_doc]
        keys, is_boundary = _sort_and_find_runs(keys)
        local_counts = NgramCounts(keys, np.diff(np.flatnonzero(is_boundary)))
        local_counts.counts[local_counts.places(held_out.values)] -= held_out.counts
        return local_counts

    def ngrams(self) -> Iterator[Ngrams]:
        """Yield n-grams of increasing order indefinitely, starting with unigrams."""
        words = np.arange(len(self.vocabulary))
        yield Ngrams(self.vocabulary, words, np.zeros_like(words), np.zeros_like(words))
        lower_order_ids = self.tokens.astype(int)
        for n in count(2):
            keys, within_doc = self._hashes(n)
            keys, ngram_ids = np.unique(keys[within_doc], return_inverse=True)
            ends = np.empty(len(keys), int)
            ends[ngram_ids] = np.flatnonzero(within_doc)
            yield Ngrams(
                keys,
                self.tokens[ends],
                lower_order_ids[ends - 1],
                lower_order_ids[ends],
            )
            lower_order_ids[within_doc] = ngram_ids

    def _hashes(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash the n-gram ending at each token and flag whether it lies within one document.

        The stream wraps around, so an end token also precedes the first document.
        """
        keys = np.empty(len(self.tokens), np.uint64)
        within_doc = np.ones(len(self.tokens), bool)
        for start in range(0, len(keys), _HASH_CHUNK_SIZE):
            chunk = slice(start, start + _HASH_CHUNK_SIZE)
            context = self.tokens.take(np.arange(start - n + 1, start), mode="wrap")
            tokens = np.concatenate([context, self.tokens[chunk]])
            word_hashes = self.vocabulary.take(tokens)
            keys[chunk] = word_hashes[n - 1 :]
            for lag in range(1, n):
                lagged = slice(n - 1 - lag, -lag)
                keys[chunk] = hash_pairs(keys[chunk], word_hashes[lagged])
                if lag < n - 1:
                    within_doc[chunk] &= tokens[lagged] != END
        return keys, within_doc


def _sort_and_find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort ``values`` in place and return the distinct values and a mask of run boundaries."""
    values.sort()
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return values[is_boundary[:-1]], is_boundary


def build_token_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Pack ``doc_id``, ``trains`` and ``text`` into one numbered row per :class:`TokenBlock`."""

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() << 32
        for block_id, batch in enumerate(
            rebatch_by_text_size(batches, block_bytes), first_id
        ):
            yield TokenBlock.of(batch).to_row(block_id)

    # Sort so that a task retried after executor loss produces identical blocks.
    return texts.sortWithinPartitions("doc_id", "trains", "text").mapInArrow(
        encode_blocks, _BLOCK_SCHEMA
    )


def compress_ints(values: np.ndarray) -> bytes:
    """Compress integers one byte plane at a time, so that small values take only a few bits."""
    stream = zstandard.ZstdCompressor(level=1).compressobj(size=values.nbytes)
    chunks = []
    for plane in values.view(np.uint8).reshape(-1, values.itemsize).T:
        chunks += stream.compress(plane.tobytes()), stream.flush(
            zstandard.COMPRESSOBJ_FLUSH_BLOCK
        )
    return b"".join([*chunks, stream.flush()])


def unpack(packed: pa.Scalar, dtype: type = np.int64) -> np.ndarray:
    """Decompress integers encoded by :func:`compress_ints`."""
    planes = np.frombuffer(zstandard.decompress(packed.as_buffer()), np.uint8)
    return (
        np.stack(np.split(planes, np.dtype(dtype).itemsize), axis=1).view(dtype).ravel()
    )


def compress_keys(keys: np.ndarray) -> bytes:
    """Delta-encode and compress ascending hashes."""
    return compress_ints(np.diff(keys, prepend=np.uint64(0)))


def unpack_keys(packed: pa.Scalar) -> np.ndarray:
    """Decompress hashes encoded by :func:`compress_keys`."""
    return np.cumsum(unpack(packed, np.uint64))
