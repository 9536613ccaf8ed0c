"""Store token ids in ORC files that support stripe-level reads and lookups by document id.

A store has two tables. ``tokens`` holds one file per shard, a range of ascending document ids.
Each row records its offset within the shard, and ``shards`` records each shard's global offset.
This lets the corpus be tokenised and written once, without tasks needing earlier shards' sizes.
"""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from regulars.llm.batches import (
    ROW_OVERHEAD_BYTES,
    TokenizedTexts,
    to_list_array,
    chunk_slices,
    rebatch_by_text_size,
)
from regulars.llm.documents import ASCII_WHITESPACE, sanitize_text
from regulars.llm.word_table import WordTokenCache
from regulars.operators.skew import join_lookup
from regulars.sources.outputs import Output

_TOKENS_SCHEMA = "doc_id long, shard int, offset long, n_tokens long, ids array<int>"
_SHARDS_SCHEMA = "shard int, shard_start long"
_BLOCK_BYTES = 32 << 20
_SEPARATOR = "\x01"


@dataclass(frozen=True)
class TokenFileLayout:
    """Sharding and ORC layout settings for a token store.

    Attributes:
        shard_bytes: Approximate bytes of input text per file.
        stripe_bytes: ORC stripe size. Stripes are the unit of read parallelism.
        index_rows: Number of rows per row index entry and Bloom filter.
        false_positives: Bloom filter false positive probability.
    """

    shard_bytes: int = 128 << 20
    stripe_bytes: int = 16 << 20
    index_rows: int = 1_024
    false_positives: float = 0.01

    def orc_options(self) -> dict[str, str | int | float]:
        """Return the ORC writer options. Format 0.12 uses run-length encoding v2 for integers."""
        return {
            "compression": "zstd",
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": self.index_rows,
            "orc.row.index.stride": self.index_rows,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.false_positives,
        }


def write_token_files(
    docs: DataFrame,
    output: Output,
    tokenizer_path: str,
    end_id: int,
    layout: TokenFileLayout = TokenFileLayout(),
) -> None:
    """Tokenise each text in full, append ``end_id``, and publish the ids sorted by ``doc_id``.

    ``tokenizer_path`` is a ``tokenizers`` JSON file, read only on the driver. No special tokens
    are added, and the file's truncation and padding settings are disabled.

    Duplicate rows are preserved. Null ids sort first, and equal ids are ordered by text hash. A
    null or empty text encodes to just ``end_id``, and empty input produces an empty store. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, next_offset = None, 0
        for batch in rebatch_by_text_size(batches, _BLOCK_BYTES):
            encoder = encoder or TextEncoder(tokenizer_json.value, end_id)
            for rows, ids in zip(
                chunk_slices(len(batch)), encoder.encode(batch["text"]), strict=True
            ):
                offsets = ids.offsets.to_numpy().astype(np.int64) + next_offset
                shard = np.full(len(ids), TaskContext.get().partitionId(), np.int32)
                columns = [
                    batch["doc_id"][rows],
                    shard,
                    offsets[:-1],
                    np.diff(offsets),
                    ids,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "shard", "offset", "n_tokens", "ids"]
                )
                next_offset = offsets[-1]

    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    total_bytes = (
        texts.agg(F.sum(F.octet_length("text") + ROW_OVERHEAD_BYTES)).first()[0] or 1
    )
    sort_keys = ["doc_id", F.xxhash64("text")]
    partitioned = texts.repartitionByRange(
        math.ceil(total_bytes / layout.shard_bytes), *sort_keys
    )
    tokens = partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
        encode_shard, _TOKENS_SCHEMA
    )
    with output.new_version(
        {"tokenizer": Path(tokenizer_path).name, "end_id": end_id}
    ) as folder:
        tokens.write.options(**layout.orc_options()).orc(f"{folder}/tokens")
        stored_tokens = spark.read.schema(_TOKENS_SCHEMA).orc(f"{folder}/tokens")
        shard_sizes = stored_tokens.groupBy("shard").agg(
            F.sum("n_tokens").alias("size")
        )
        shard_start = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
        shard_sizes.select("shard", shard_start.alias("shard_start")).write.orc(
            f"{folder}/shards"
        )


def read_token_files(output: Output) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    Tasks read stripes in parallel. A filter on ``doc_id`` is pushed down to skip files, stripes
    and row groups using their statistics or Bloom filters.
    """
    spark = output.spark
    folder = output.latest().folder
    tokens = spark.read.schema(_TOKENS_SCHEMA).orc(f"{folder}/tokens")
    shards = spark.read.schema(_SHARDS_SCHEMA).orc(f"{folder}/shards")
    joined = join_lookup(tokens, shards, "shard")
    return joined.selectExpr(
        "doc_id", "shard_start + offset AS start", "n_tokens", "ids"
    )


def ids_crc32(ids_col: str) -> Column:
    """Compute the unsigned CRC-32 of a list of ids serialised as little-endian 32-bit integers."""

    @F.arrow_udf("long")
    def checksum(id_lists: pa.Array) -> pa.Array:
        values = (item.values.to_numpy().astype("<u4") for item in id_lists)
        return pa.array(map(zlib.crc32, values), pa.int64())

    return checksum(ids_col)


class TextEncoder:
    """A tokenizer wrapper that caches token ids per word when that does not change the output.

    Caching is safe if the tokenizer drops whitespace and no token spans whitespace.
    """

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end = np.int32(end_id)
        (self._separator,) = self._encode([_SEPARATOR])
        sample = "".join(
            f"{space}It's{space}12,{space * 2}(é) " for space in ASCII_WHITESPACE
        )
        sample_ids, *word_ids = self._encode([sample, *sample.split()])
        added_tokens = "".join(
            map(str, self._tokenizer.get_added_tokens_decoder().values())
        )
        self.by_word = np.array_equal(sample_ids, np.hstack(word_ids)) and set(
            added_tokens
        ).isdisjoint(ASCII_WHITESPACE)
        self._known = WordTokenCache(self._encode_words, closing=[end_id])

    def encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Yield batches of token id lists, one list per text, each terminated by the end id."""
        if self.by_word:
            return self._known.ids(TokenizedTexts.of(texts))
        return (self._encode_texts(texts[rows]) for rows in chunk_slices(len(texts)))

    def _encode_texts(self, texts: pa.Array) -> pa.Array:
        id_lists = [
            np.append(ids, self._end) for ids in self._encode(texts.to_pylist())
        ]
        return to_list_array(np.concatenate(id_lists), list(map(len, id_lists)))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        ids = np.hstack(
            [
                self._marked_ids(words[rows].to_pylist())
                for rows in chunk_slices(len(words))
            ]
        )
        return to_list_array(
            ids[ids >= 0], np.diff(np.flatnonzero(ids < 0), prepend=-1) - 1
        )

    def _marked_ids(self, words: list[str]) -> np.ndarray:
        """Return each word's ids followed by -1. Encoding them as one string is twice as fast."""
        if len(self._separator) == 1:
            (ids,) = self._encode([f" {_SEPARATOR} ".join([*words, ""])])
            is_separator = ids == self._separator
            if np.count_nonzero(is_separator) == len(words):
                return np.where(is_separator, -1, ids)
        return np.concatenate(
            [np.append(ids, np.int32(-1)) for ids in self._encode(words)]
        )

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.fromiter(encoding.ids, np.int32) for encoding in encodings]
