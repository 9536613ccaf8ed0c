"""Select high-quality documents by importance resampling.

Two generative models of hashed n-grams are fitted, one on positive examples and one on the whole
corpus. Each document is weighted by their likelihood ratio, and Gumbel top-k samples without
replacement in proportion to that weight (Xie et al., "Data selection for language models via
importance resampling", 2023).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regulars.llm.batches import (
    TokenizedTexts,
    hashes,
    hash_pairs,
    rebatch_by_text_size,
)
from regulars.llm.documents import (
    document_key,
    join_decisions,
    key_by_document,
    sanitize_text,
)
from regulars.operators.running import with_running_totals
from regulars.sources.folders import materialize
from regulars.sources.outputs import Output
from regulars.sources.tables import create_small_table

_BLOCK_BYTES = 8 << 20
# Hold out every nth positive example to measure how unseen high-quality documents score.
_HOLDOUT_INTERVAL = 5
# A word's shape keeps its length, case and punctuation: "Tea2!" becomes "Aaa0!".
_WORD_SHAPE_TABLE = bytes.maketrans(
    (ascii_uppercase + digits + ascii_lowercase).encode() + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
)
_REPEATED_WORD_SHAPE = 1


@dataclass(frozen=True)
class ResamplingConfig:
    """Settings for importance resampling.

    Attributes:
        buckets: Number of hash buckets in each model, independent of corpus size.
        max_examples: Maximum number of labelled documents to use; larger sets are sampled by hash.
        passage_words: Length in words that each document's log weight is normalised to. ``None``
            uses the unnormalised ratio of the full text, which rejects long high-quality
            documents when there are few examples.
        sample_size: Number of documents to sample. Defaults to the number at or above the
            threshold that best separates held-out positive examples from negative ones.
        seed: Seed for example sampling and the Gumbel noise.
    """

    buckets: int = 1 << 16
    max_examples: int = 20_000
    passage_words: int | None = 128
    sample_size: int | None = None
    seed: int = 0

    def __post_init__(self) -> None:
        sizes = self.buckets, self.max_examples, self.passage_words
        if any(size is not None and size < 1 for size in sizes):
            raise ValueError(
                "buckets, max_examples and passage_words must be 1 or more"
            )


@dataclass(frozen=True, eq=False)
class ImportanceModel:
    """A fitted model for scoring later crawls without new labels.

    Attributes:
        log_ratios: Log ratio of target to raw probability for each bucket.
        passage_words: Length in words that log weights are normalised to, if any.
        cut_off: Log weight threshold that best separates positive from negative examples.
    """

    log_ratios: np.ndarray
    passage_words: int | None
    cut_off: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: ResamplingConfig = ResamplingConfig(),
    ) -> ImportanceModel:
        """Fit like :func:`resample`, but tune the threshold on examples held out of both models.

        Low-quality text that the raw model was fitted on scores lower than unseen low-quality
        text, which would bias the threshold downwards.
        """
        positive_ids, negative_ids = _sample_example_ids(docs, labels, settings)
        held_out = positive_ids[1::_HOLDOUT_INTERVAL]
        ids = F.broadcast(
            create_small_table(
                docs.sparkSession, zip(held_out + negative_ids), "doc_id long"
            )
        )
        train, validation = (
            docs.join(ids, "doc_id", how) for how in ("left_anti", "left_semi")
        )
        log_ratios = _compute_log_ratios(train, positive_ids, settings.buckets)
        weights = _compute_log_weights(validation, log_ratios, settings.passage_words)
        return cls(
            log_ratios,
            settings.passage_words,
            _find_best_threshold(weights, held_out, negative_ids),
        )

    def save(self, output: Output) -> None:
        """Publish the model as the latest version of ``output``."""
        output.write_manifest(vars(self) | {"log_ratios": self.log_ratios.tolist()})

    @classmethod
    def load(cls, output: Output) -> ImportanceModel:
        """Load the latest saved model, or raise ``FileNotFoundError`` if there is none."""
        manifest = output.manifest(output.latest())
        return cls(**manifest | {"log_ratios": np.array(manifest["log_ratios"])})


def resample(
    docs: DataFrame,
    target: DataFrame | ImportanceModel,
    settings: ResamplingConfig = ResamplingConfig(),
) -> DataFrame:
    """Return ``log_ratio``, ``log_weight``, ``gumbel_key``, ``rank`` and ``keep`` per ``doc_id``.

    ``log_ratio`` is the log-likelihood ratio of the full text under the two models.
    ``log_weight`` is that ratio normalised to ``settings.passage_words`` words.

    ``target`` is a fitted model, or labels to fit one on: a ``quality`` of 1 or 0 per ``doc_id``.
    Other values, conflicting labels and unknown or null ids are ignored. A threshold needs at
    least two positive examples and one negative; otherwise all documents with words are kept.
    With a fitted model, only the ``sample_size`` and ``seed`` settings apply.

    Texts are never truncated. A text without words has a null weight, ranks last and is never
    kept. Rows are deduplicated on id and text, even when the id is null, and ties on the Gumbel
    key are broken by id. Other columns are ignored; empty input gives empty output.
    """
    decisions = _compute_keep_decisions(docs, target, settings)
    output_cols = "log_ratio", "log_weight", "gumbel_key", "rank", "keep"
    return decisions.select("document.doc_id", *output_cols)


def filter_by_quality(
    docs: DataFrame,
    target: DataFrame | ImportanceModel,
    settings: ResamplingConfig = ResamplingConfig(),
) -> DataFrame:
    """Return the rows that :func:`resample` keeps, preserving all columns and duplicates."""
    rejected = (
        _compute_keep_decisions(docs, target, settings)
        .filter("NOT keep")
        .select("document")
    )
    return join_decisions(key_by_document(docs), rejected, "left_anti").select("row.*")


def ngram_buckets(words: TokenizedTexts, num_buckets: int) -> list[np.ndarray]:
    """Return the unigram and bigram hash buckets of each word and word shape.

    A word that repeats the previous one gets a reserved shape, to detect stuffing of any keyword.
    """
    vocabulary = words.spellings()
    tokens = hashes(vocabulary)[words.codes]
    shapes = hashes(word.translate(_WORD_SHAPE_TABLE) for word in vocabulary)[
        words.codes
    ]
    doc_starts = (np.cumsum(words.lengths) - words.lengths)[words.lengths > 0]

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[doc_starts] = 0
        return shifted

    shapes[tokens == lag(tokens)] = _REPEATED_WORD_SHAPE
    ngrams = [
        tokens,
        shapes,
        *(hash_pairs(lag(values), values) for values in (tokens, shapes)),
    ]
    return [(values % np.uint64(num_buckets)).astype(np.int32) for values in ngrams]


def _compute_weights_and_threshold(
    docs: DataFrame, target: DataFrame | ImportanceModel, settings: ResamplingConfig
) -> tuple[DataFrame, float]:
    """Return each document's log weight and the threshold that applies to those weights."""
    if isinstance(target, ImportanceModel):
        return (
            _compute_log_weights(docs, target.log_ratios, target.passage_words),
            target.cut_off,
        )
    positive_ids, negative_ids = _sample_example_ids(docs, target, settings)
    held_out = positive_ids[1::_HOLDOUT_INTERVAL]
    log_ratios = _compute_log_ratios(
        docs, sorted(set(positive_ids) - set(held_out)), settings.buckets
    )
    weights = _compute_log_weights(docs, log_ratios, settings.passage_words)
    return weights, _find_best_threshold(weights, held_out, negative_ids)


def _compute_keep_decisions(
    docs: DataFrame, target: DataFrame | ImportanceModel, settings: ResamplingConfig
) -> DataFrame:
    weights, threshold = _compute_weights_and_threshold(docs, target, settings)
    k = settings.sample_size
    if k is None:
        k = weights.filter(F.col("log_weight") >= threshold).count()

    random_bits = F.shiftrightunsigned(F.xxhash64(F.lit(settings.seed), "document"), 12)
    gumbel = -F.log(-F.log((random_bits + 0.5) / 2**52))
    keyed = weights.withColumns(
        {"gumbel_key": F.col("log_weight") + gumbel, "rank": F.lit(1)}
    )
    ranked = with_running_totals(
        keyed, [], [F.desc_nulls_last("gumbel_key"), "document"], ["rank"]
    )
    keep = (F.col("rank_before") < k) & F.isnotnull("log_weight")
    return ranked.withColumns({"rank": F.col("rank_before") + 1, "keep": keep})


def _sample_example_ids(
    docs: DataFrame, labels: DataFrame, settings: ResamplingConfig
) -> list[list[int]]:
    """Sample positive and negative ids in random order, at most ``max_examples`` in total."""
    sample = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
        .filter("quality IN (0, 1)")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64(F.lit(settings.seed), "doc_id"), "doc_id")
        .take(settings.max_examples)
    )
    return [
        [doc_id for doc_id, quality in sample if quality == label] for label in (1, 0)
    ]


def _compute_log_ratios(
    docs: DataFrame, target_ids: list[int], num_buckets: int
) -> np.ndarray:
    """Compute the log ratio of target to raw probability for each bucket."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros((2, num_buckets), np.int64)
        for batch in rebatch_by_text_size(batches, _BLOCK_BYTES):
            words = TokenizedTexts.of(batch["text"])
            is_target_doc = pc.is_in(batch["doc_id"], pa.array(target_ids, pa.int64()))
            is_target_word = np.repeat(np.asarray(is_target_doc), words.lengths)
            for bucket_ids in ngram_buckets(words, num_buckets):
                raw += np.bincount(bucket_ids, minlength=num_buckets)
                target += np.bincount(bucket_ids[is_target_word], minlength=num_buckets)
        seen = np.flatnonzero(raw)
        yield pa.record_batch(
            [seen, raw[seen], target[seen]], ["bucket", "raw", "target"]
        )

    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    counts = texts.mapInArrow(count_ngrams, "bucket long, raw long, target long")
    seen, *totals = map(
        np.asarray, counts.groupBy("bucket").sum("raw", "target").toArrow().columns
    )
    raw, target = np.zeros((2, num_buckets))
    raw[seen], target[seen] = totals
    raw_model = (raw + 1) / (raw.sum() + num_buckets)
    # Use the raw model as the target's prior, so that the log ratio is 0 without examples.
    target_model = (target + num_buckets * raw_model) / (target.sum() + num_buckets)
    return np.log(target_model / raw_model)


def _compute_log_weights(
    docs: DataFrame, log_ratios: np.ndarray, passage_words: int | None
) -> DataFrame:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _BLOCK_BYTES):
            words = TokenizedTexts.of(batch["text"])
            word_scores = sum(
                log_ratios[ids] for ids in ngram_buckets(words, len(log_ratios))
            )
            doc_indices = np.repeat(np.arange(len(batch)), words.lengths)
            ratios = np.bincount(doc_indices, word_scores, len(batch)).astype(float)
            scale = passage_words / np.maximum(words.lengths, 1) if passage_words else 1
            score_cols = (
                pa.array(x, mask=words.lengths == 0) for x in (ratios, ratios * scale)
            )
            yield pa.record_batch([batch["document"], *score_cols], schema.names)

    texts = docs.select(document_key(), sanitize_text().alias("text"))
    schema = (
        StructType([texts.schema[0]])
        .add("log_ratio", "double")
        .add("log_weight", "double")
    )
    return materialize(texts.mapInArrow(score_batches, schema).distinct())


def _find_best_threshold(
    weights: DataFrame, positive_ids: list[int], negative_ids: list[int]
) -> float:
    """Find the log weight threshold that misclassifies the fewest examples.

    The threshold is the midpoint between two adjacent weights; ties go to the widest margin.
    """
    labels = [(doc_id, True) for doc_id in positive_ids] + [
        (doc_id, False) for doc_id in negative_ids
    ]
    examples = F.broadcast(
        create_small_table(weights.sparkSession, labels, "doc_id long, good boolean")
    )
    labelled = (
        weights.select("document.doc_id", "log_weight")
        .dropna()
        .join(examples, "doc_id")
    )
    table = (
        labelled.groupBy("doc_id", "good")
        .agg(F.min("log_weight").alias("weight"))
        .toArrow()
    )
    is_positive = np.asarray(table["good"], bool)
    unique_weights, weight_indices = np.unique(
        table["weight"].to_numpy(), return_inverse=True
    )
    if is_positive.all() or not is_positive.any() or len(unique_weights) < 2:
        return -math.inf
    error_reduction = np.cumsum(
        np.bincount(weight_indices, np.where(is_positive, -1, 1))
    )[:-1]
    best = np.lexsort((np.diff(unique_weights), error_reduction))[-1]
    return (
        float(unique_weights[best : best + 2].mean())
        if error_reduction[best] > 0
        else -math.inf
    )
