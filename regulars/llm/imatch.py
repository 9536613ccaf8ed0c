"""I-Match fingerprints for near-duplicate detection.

Very common terms are uninformative, and very rare ones are mostly typos and serial numbers. The
lexicon therefore contains only terms with a mid-range inverse document frequency (Chowdhury et
al., "Collection statistics for fast duplicate document detection", 2002). A text's distinct lexicon
terms are sorted and hashed: once as a whole, and once for each of several random subsets of the
lexicon, so that a changed term affects only some hashes (Kolcz et al., "Improved robustness of
signature-based near-replica detection via lexicon randomization", 2004).

A term is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Terms are
identified and sorted by their 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regulars.llm.batches import (
    TokenizedTexts,
    to_list_array,
    hashes,
    offsets,
    hash_pairs,
    chunk_slices,
    rebatch_by_text_size,
)
from regulars.llm.documents import sanitize_text
from regulars.operators.skew import fits_broadcast, skew_join
from regulars.sources.folders import materialize

# A fingerprint is the hash of all selected terms, followed by a short hash for each subset.
FULL_HASH_BYTES = 8
SUBSET_HASH_BYTES = 2

_BLOCK_BYTES = 4 << 20
_TERM_BYTE_MAP = np.array(
    [
        byte if byte > 127 or chr(byte).isalnum() else 32
        for byte in bytes(range(256)).lower()
    ],
    np.uint8,
)


@dataclass(frozen=True)
class IdfBand:
    """The IDF range for lexicon terms, where IDF is ln(documents / documents with the term).

    By default a term must be in at most a tenth of the documents and at least one in ten thousand.
    The latter limits the lexicon to ten thousand times the distinct terms of an average document,
    regardless of corpus size. ``min_documents`` filters out one-off typos in a small corpus.
    """

    lowest: float = math.log(10)
    highest: float = math.log(10_000)
    min_documents: int = 2

    def __post_init__(self) -> None:
        if not 0 <= self.lowest <= self.highest:
            raise ValueError(
                "an IDF band runs from 0 or more up to a value that is no smaller"
            )


@dataclass(frozen=True)
class SubsetConfig:
    """Settings for randomly partitioning the lexicon. They must match to compare fingerprints.

    Attributes:
        count: Number of subsets. More subsets give finer-grained similarity for long texts.
        min_terms: A text with fewer lexicon terms is fingerprinted on all its terms instead.
            Otherwise unrelated short or foreign-language texts would match.
        seed: Seed for assigning terms to subsets.
    """

    count: int = 128
    min_terms: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if self.count < 1 or self.min_terms < 1 or self.seed < 0:
            raise ValueError(
                "count and min_terms must be 1 or more, and the seed 0 or more"
            )

    def of(self, terms: np.ndarray) -> np.ndarray:
        """Return the subset index of each term."""
        seeded_hashes = hash_pairs(terms.view(np.uint64), np.uint64(self.seed))
        return (seeded_hashes % np.uint64(self.count)).astype(np.int64)


@dataclass(frozen=True)
class Lexicon:
    """A materialized table of each selected ``term`` and its ``documents`` count; save it for reuse."""

    terms: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, band: IdfBand = IdfBand()) -> Lexicon:
        """Build a lexicon from ``text``. Each row is a document, even if empty or a duplicate."""
        texts = docs.select(sanitize_text().alias("text"))
        partial_counts = texts.mapInArrow(
            _count_document_frequencies, "term long, documents long"
        )
        doc_freqs = partial_counts.groupBy("term").agg(
            F.sum("documents").alias("documents")
        )
        # Allow for floating-point rounding so that terms exactly on the band's bounds are included.
        idf = F.log(docs.count() / F.col("documents"))
        in_band = idf.between(band.lowest - 1e-12, band.highest + 1e-12)
        return cls(
            materialize(
                doc_freqs.filter(in_band & (F.col("documents") >= band.min_documents))
            )
        )

    @cached_property
    def shared(self) -> Broadcast | None:
        """The sorted terms as a broadcast variable, or ``None`` if too large to broadcast."""
        if not fits_broadcast(self.terms):
            return None
        terms = self.terms.select("term").toArrow()["term"].to_numpy()
        return self.terms.sparkSession.sparkContext.broadcast(np.sort(terms))


def with_fingerprints(
    docs: DataFrame,
    lexicon: Lexicon,
    subsets: SubsetConfig = SubsetConfig(),
    text: str = "text",
    output: str = "fingerprint",
) -> DataFrame:
    """Add or replace the column ``output`` with the binary fingerprint of the column ``text``.

    Texts with the same lexicon terms, in any order and frequency, get the same fingerprint. Null and
    empty texts, and those without terms, get an all-zero fingerprint. Texts are read in full, which
    takes about twenty times the longest one's size in memory. Duplicate rows are preserved, other
    columns pass through, and empty input gives empty output.

    Nothing is shuffled unless the lexicon is too large to broadcast.
    """
    if lexicon.shared is not None:
        selected_terms = _extract_terms(
            sanitize_text(text), lexicon.shared, subsets.min_terms
        )
        return docs.withColumn(output, _fingerprint_terms(selected_terms, subsets))

    clean_text = sanitize_text(text)
    keyed_docs = docs.select(
        F.sha2(clean_text, 256).alias("key"), clean_text.alias("text"), F.struct("*")
    )
    keyed_docs = keyed_docs.toDF("key", "text", "row")
    doc_terms = materialize(
        keyed_docs.select("key", F.explode(_extract_terms(F.col("text"))).alias("term"))
    )
    matched_terms = skew_join(doc_terms, lexicon.terms, "term", "left_semi").distinct()
    term_lists = matched_terms.groupBy("key").agg(
        F.sort_array(F.collect_list("term")).alias("kept")
    )
    eligible_lists = materialize(term_lists.filter(F.size("kept") >= subsets.min_terms))
    fingerprint = _fingerprint_terms(
        F.coalesce("kept", _extract_terms(F.col("text"))), subsets
    )
    output_row = F.col("row").withField(f"`{output}`", fingerprint)
    return skew_join(keyed_docs, eligible_lists, "key", "left").select(
        F.inline(F.array(output_row))
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching subset hashes, ignoring subsets empty in both fingerprints.

    The result is 1 for equal fingerprints and near 0 for unrelated texts. For short texts it
    approximates the Jaccard similarity of their selected terms; it falls faster for long ones. It
    is null if either fingerprint is null or their lengths differ.
    """

    def compute_similarity(pair: Column) -> Column:
        def get_subset_hashes(start: Column) -> list[Column]:
            return [
                F.substring(pair[side], start, SUBSET_HASH_BYTES) for side in (0, 1)
            ]

        starts = F.sequence(
            F.lit(FULL_HASH_BYTES + 1), F.length(pair[0]), F.lit(SUBSET_HASH_BYTES)
        )
        non_empty = F.filter(
            starts,
            lambda start: F.greatest(*get_subset_hashes(start))
            != bytes(SUBSET_HASH_BYTES),
        )
        mismatches = F.filter(
            starts, lambda start: ~F.equal_null(*get_subset_hashes(start))
        )
        similarity = 1 - F.zeroifnull(
            F.try_divide(F.size(mismatches), F.size(non_empty))
        )
        return F.when(F.length(pair[0]) == F.length(pair[1]), similarity)

    # Bind the operands to a lambda variable so they are evaluated once, not once per subset.
    return F.transform(F.array(F.array(left, right)), compute_similarity)[0]


def blocking_keys(
    fingerprint: Column | str, keys: int, subsets: SubsetConfig = SubsetConfig()
) -> Column:
    """Split a fingerprint into an array of ``keys`` blocking keys, each covering a range of subsets.

    Texts that differ in fewer selected terms than there are keys share at least one key, so near
    duplicates can be found by grouping on the keys, without pairwise comparison. Keys that cover no
    terms are omitted.
    """
    if not 1 <= keys <= subsets.count:
        raise ValueError(f"keys must lie between 1 and {subsets.count}, not {keys}")
    bounds = (
        FULL_HASH_BYTES + SUBSET_HASH_BYTES * (i * subsets.count // keys)
        for i in range(keys + 1)
    )
    key_columns = []
    for start, stop in pairwise(bounds):
        segment = F.substring(fingerprint, start + 1, stop - start)
        key_columns.append(
            F.when(
                segment != F.lit(bytes(stop - start)), F.xxhash64(F.lit(start), segment)
            )
        )
    return F.array_compact(F.array(*key_columns))


class _DocumentTermMatrix(NamedTuple):
    """A sparse document-term matrix: sorted ``terms`` and sorted (document, term) index pairs."""

    terms: np.ndarray
    owners: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _DocumentTermMatrix:
        validity, value_offsets, data = texts.buffers()
        normalized = [
            validity,
            value_offsets,
            pa.py_buffer(_TERM_BYTE_MAP[np.frombuffer(data, np.uint8)]),
        ]
        tokens = TokenizedTexts.of(
            pa.Array.from_buffers(
                texts.type, len(texts), normalized, offset=texts.offset
            )
        )
        terms, term_indices = np.unique(
            hashes(tokens.spellings()).view(np.int64), return_inverse=True
        )
        doc_indices = np.repeat(np.arange(len(texts)), tokens.lengths)
        pairs = np.sort(doc_indices << 32 | term_indices[tokens.codes])
        pairs = pairs[np.diff(pairs, prepend=-1) != 0]
        return cls(terms, pairs >> 32, pairs & 0xFFFFFFFF)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in rebatch_by_text_size(batches, _BLOCK_BYTES):
        matrix = _DocumentTermMatrix.of(block["text"])
        yield pa.record_batch(
            [matrix.terms, np.bincount(matrix.codes)], ["term", "documents"]
        )


def _extract_terms(
    text: Column, lexicon: Broadcast | None = None, min_terms: int = 1
) -> Column:
    """Return each text's sorted, distinct terms, limited to ``lexicon`` if at least ``min_terms`` match."""

    def extract_block_terms(texts: pa.Array) -> pa.Array:
        terms, doc_indices, term_indices = _DocumentTermMatrix.of(texts)
        if lexicon is not None:
            left, right = (
                lexicon.value.searchsorted(terms, side) for side in ("left", "right")
            )
            in_lexicon = (left < right)[term_indices]
            keep_mask = (
                in_lexicon
                | (
                    np.bincount(doc_indices[in_lexicon], minlength=len(texts))
                    < min_terms
                )[doc_indices]
            )
            doc_indices = doc_indices[keep_mask]
            term_indices = term_indices[keep_mask]
        return to_list_array(
            terms[term_indices], np.bincount(doc_indices, minlength=len(texts))
        )

    @F.arrow_udf("array<long>")
    def extract_sorted_terms(texts: pa.Array) -> pa.Array:
        blocks = rebatch_by_text_size(
            [pa.record_batch([texts], ["text"])], _BLOCK_BYTES
        )
        return pa.concat_arrays(
            [extract_block_terms(block["text"]) for block in blocks]
        )

    return extract_sorted_terms(text)


def _fingerprint_terms(terms: Column, subsets: SubsetConfig) -> Column:
    """Return the fingerprint of each sorted list of ``terms``. A hash over no terms is zero."""

    def fingerprint_chunk(term_lists: pa.Array) -> Iterator[bytes]:
        flat_terms = term_lists.flatten().to_numpy()
        lengths = term_lists.value_lengths().to_numpy()
        bucket_ids = np.repeat(
            np.arange(len(term_lists)) * subsets.count, lengths
        ) + subsets.of(flat_terms)
        bucket_sizes = np.bincount(
            bucket_ids, minlength=len(term_lists) * subsets.count
        )
        full_hashes = _hash_term_runs(flat_terms, lengths, FULL_HASH_BYTES)
        subset_hashes = _hash_term_runs(
            flat_terms[np.argsort(bucket_ids, kind="stable")],
            bucket_sizes,
            SUBSET_HASH_BYTES,
        )
        return map(
            bytes,
            np.hstack(
                [
                    digests.reshape(len(term_lists), -1)
                    for digests in (full_hashes, subset_hashes)
                ]
            ),
        )

    @F.arrow_udf("binary")
    def compute_fingerprints(term_lists: pa.Array) -> pa.Array:
        fingerprints = [
            row
            for chunk in chunk_slices(len(term_lists))
            for row in fingerprint_chunk(term_lists[chunk])
        ]
        return pa.array(fingerprints, pa.binary())

    return compute_fingerprints(terms)


def _hash_term_runs(terms: np.ndarray, lengths: np.ndarray, width: int) -> np.ndarray:
    """Hash each consecutive run of ``terms`` to ``width`` bytes. Only empty runs hash to zero."""
    term_bytes = terms.astype("<i8").tobytes()
    non_empty = lengths > 0
    bounds = (8 * offsets(lengths[non_empty])).tolist()
    run_hashes = hashes(term_bytes[start:stop] for start, stop in pairwise(bounds))
    digests = np.zeros(len(lengths), f">u{width}")
    digests[non_empty] = run_hashes % np.uint64(256**width - 1) + np.uint64(1)
    return digests.view(np.uint8)
