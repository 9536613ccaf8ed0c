"""Remove lines that many documents share, such as menus, licences and other boilerplate."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regulars.llm.batches import to_list_array, hashes
from regulars.llm.bloom import BITS_PER_HASH, DuplicateBloomFilter
from regulars.llm.documents import (
    ASCII_WHITESPACE,
    document_key,
    join_decisions,
    sanitize_text,
)
from regulars.operators.skew import fits_broadcast, skew_join
from regulars.sources.folders import materialize

# Maximum memory per task for the broadcast of repeated keys. Above this, a join is used instead.
MAX_BROADCAST_KEY_BYTES = 64 << 20

# Memory overhead per broadcast key, in addition to the key's own bytes.
_BYTES_PER_KEY = 256


@dataclass(frozen=True)
class LineDedupConfig:
    """Line deduplication settings. A line's key is the line trimmed and with A-Z lowercased.

    Attributes:
        min_documents: Minimum number of documents a key must appear in for its lines to be dropped.
        min_length: Minimum key length in code points. Lines with shorter keys are always kept.
        keep_first: Whether to keep a key's first occurrence, in the document with the smallest id.
        filter_bits: Bloom filter bits per line. Fewer bits shuffle more lines for the same result.
    """

    min_documents: int = 10
    min_length: int = 1
    keep_first: bool = False
    filter_bits: float = BITS_PER_HASH

    def __post_init__(self) -> None:
        if self.min_documents < 2 or self.min_length < 1:
            raise ValueError(
                "a repeated line needs two documents and one character at least"
            )


def drop_repeated_lines(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Drop repeated lines from ``text`` according to ``config``; add ``n_lines`` and ``n_dropped``.

    Bloom filters rule out unique lines. Only the remaining candidates are shuffled and counted by
    their full keys, so a false positive or a hash collision never removes a line. If the repeated
    keys fit in a broadcast, lines are dropped map-side, however many documents contain them.
    Otherwise, the line numbers to drop are joined to their documents.

    Every row is returned, even if no line is left. A null or empty text counts as one empty line and
    is returned empty. Rows with the same id and text count as one document and get the same result.
    A null id sorts first, and ties on id are broken by a hash of the text. Other columns pass
    through, but existing ``n_lines`` and ``n_dropped`` columns are replaced. Empty input gives empty
    output. Each text is processed whole and needs about ten times its size in task memory.
    """
    candidates = materialize(_find_candidate_lines(docs, config))
    key_stats = candidates.groupBy("hash", "key").agg(
        F.count_distinct("document").alias("documents"), F.min(_place()).alias("first")
    )
    repeated_keys = materialize(
        key_stats.filter(F.col("documents") >= config.min_documents)
    )

    rows = docs.select(
        document_key(), F.struct("*").withField("text", sanitize_text()).alias("row")
    )
    annotated = _with_lines_to_drop(
        rows, candidates, repeated_keys, config.keep_first
    ).select(
        "row",
        F.split("row.text", "\n").alias("lines"),
        F.coalesce("cut", F.array()).alias("cut"),
    )
    remaining_lines = F.expr(
        "transform(array_except(sequence(0, size(lines) - 1), cut), no -> lines[no])"
    )
    output_row = (
        F.col("row")
        .withField("text", F.array_join(remaining_lines, "\n"))
        .withField("n_lines", F.size("lines").cast("long"))
        .withField("n_dropped", F.size("cut").cast("long"))
    )
    # A generator stops the optimizer from inlining the split into the lambda and rerunning it per line.
    return annotated.select(F.inline(F.array(output_row)))


def _with_lines_to_drop(
    rows: DataFrame, candidates: DataFrame, repeated_keys: DataFrame, keep_first: bool
) -> DataFrame:
    """Add ``cut``: the line numbers to drop from each text, or null or empty if there are none."""
    broadcast_bytes = (
        repeated_keys.agg(F.sum(F.octet_length("key") + _BYTES_PER_KEY)).first()[0] or 0
    )
    if broadcast_bytes <= MAX_BROADCAST_KEY_BYTES:
        return rows.withColumn("cut", _repeated_line_numbers(repeated_keys, keep_first))
    lines_to_drop = skew_join(candidates, repeated_keys, "hash", also=["key"])
    if keep_first:
        lines_to_drop = lines_to_drop.filter(_place() != F.col("first"))
    drops_by_doc = lines_to_drop.groupBy("document").agg(
        F.collect_set("line_no").alias("cut")
    )
    return join_decisions(rows, drops_by_doc, "left")


def _repeated_line_numbers(repeated_keys: DataFrame, keep_first: bool) -> Column:
    """Return the line numbers to drop from each keyed row, using a broadcast of ``repeated_keys``."""
    first_occurrences = repeated_keys.select(
        "key", F.to_json("first.document"), "first.line_no"
    ).collect()
    positions_to_keep = {
        key.encode(): tuple(position) if keep_first else None
        for key, *position in first_occurrences
    }
    broadcast_lookup = repeated_keys.sparkSession.sparkContext.broadcast(
        positions_to_keep
    )

    def find_repeated_lines(content: pa.Scalar, doc_key: str) -> list[int]:
        lookup = broadcast_lookup.value
        line_keys = enumerate(_iter_line_keys(content))
        return [
            line_no
            for line_no, key in line_keys
            if key in lookup and lookup[key] != (doc_key, line_no)
        ]

    @F.arrow_udf("array<int>")
    def find_lines_to_drop(texts: pa.Array, doc_keys: pa.Array) -> pa.Array:
        return pa.array(
            map(find_repeated_lines, texts, doc_keys.to_pylist()), pa.list_(pa.int32())
        )

    return find_lines_to_drop(F.col("row.text").cast("binary"), F.to_json("document"))


def _find_candidate_lines(docs: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Return the ``document``, ``line_no``, ``hash`` and ``key`` of each candidate for removal.

    Most duplicates fall below ``min_documents``, so Bloom filter matches are counted by hash first,
    and the line text is fetched only for frequent hashes.
    """
    texts = docs.select(
        document_key(),
        F.split(sanitize_text(), "\n").alias("lines"),
        _key_hashes(sanitize_text()).alias("hashes"),
    )
    hashed_docs = materialize(texts.drop("lines"))
    explode_expr = "posexplode(hashes) AS (line_no, hash)"
    line_hashes = hashed_docs.selectExpr("document", explode_expr).filter(
        "hash IS NOT NULL"
    )
    candidate_hashes = DuplicateBloomFilter.of(
        line_hashes, config.filter_bits
    ).suspects(line_hashes.select("hash"))
    hash_counts = candidate_hashes.groupBy("hash").count()
    frequent_hashes = materialize(
        hash_counts.filter(F.col("count") >= config.min_documents).select("hash")
    )
    if fits_broadcast(frequent_hashes):
        enumerate_expr = "transform(lines, (line, no) -> (no, hashes[no], line))"
        lines = texts.selectExpr(
            "document", f"inline({enumerate_expr}) AS (line_no, hash, line)"
        )
        candidates = lines.join(F.broadcast(frequent_hashes), "hash")
    else:
        positions_by_doc = skew_join(line_hashes, frequent_hashes, "hash").groupBy(
            "document"
        )
        positions_by_doc = positions_by_doc.agg(
            F.collect_set(F.struct("line_no", "hash")).alias("wanted")
        )
        lookup_expr = (
            "transform(wanted, it -> (it.line_no, it.hash, lines[it.line_no]))"
        )
        candidates = texts.join(materialize(positions_by_doc), "document").selectExpr(
            "document", f"inline({lookup_expr}) AS (line_no, hash, line)"
        )
    key = F.translate(
        F.btrim("line", F.lit(ASCII_WHITESPACE)), ascii_uppercase, ascii_lowercase
    )
    eligible_lines = candidates.filter(
        F.length(F.btrim("line", F.lit(ASCII_WHITESPACE))) >= config.min_length
    )
    return eligible_lines.select("document", "line_no", "hash", key.alias("key"))


def _place() -> Column:
    return F.struct("document", "line_no")


def _iter_line_keys(content: pa.Scalar) -> Iterator[bytes]:
    """Iterate over the line keys of a text. The text and keys are UTF-8 bytes."""
    return map(bytes.strip, content.as_py().lower().split(b"\n"))


def _key_hashes(text: Column) -> Column:
    """Return the hash of each line's key, or null for a blank line."""

    @F.arrow_udf("array<long>")
    def hash_keys(texts: pa.Array) -> pa.Array:
        hashes_by_text = [hashes(_iter_line_keys(content)) for content in texts]
        flat_hashes = np.concatenate(hashes_by_text)
        masked = pa.array(flat_hashes.view(np.int64), mask=flat_hashes == hashes([b""]))
        return to_list_array(masked, list(map(len, hashes_by_text)))

    return hash_keys(text.cast("binary"))
