"""Score documents with an n-gram language model in the form of a weighted backoff automaton.

The model is trained on the whole corpus without pruning and stays distributed: each block of
documents builds only the states and arcs that its own texts can reach.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regulars.llm.batches import ROW_OVERHEAD_BYTES, offsets
from regulars.llm.count_exchange import (
    CountExchange,
    ShardRouter,
    counts_from_responses,
)
from regulars.llm.documents import sanitize_text
from regulars.llm.ngrams import END, TokenBlock, NgramCounts, build_token_blocks
from regulars.sources.outputs import Output

ROOT_STATE = 0
BLOCK_BYTES = 16 << 20
# At that block size, counts are routed in one hop for up to 64 GB of text, or two for up to 256 TB.
FAN_OUT = 4_096

_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,"
    " base_score double, score double, token_score double"
)
# Tokens per automaton, chosen so that the automaton fits in the CPU cache.
_AUTOMATON_TOKENS = 1 << 15
_LANE_TOKENS = 16


@dataclass(frozen=True)
class SmoothingConfig:
    """Smoothing parameters for an interpolated n-gram model.

    A word has the probability (c + added) / (N + added * (V + 1)), where c is its count among N
    training tokens of V types; all out-of-vocabulary words share one extra type. Given a history h,

        p(w | h) = (c(h w) + t * p(w | h without its first word)) / (c(h) + t).

    As in Witten-Bell smoothing, t is the number of distinct words that follow h. It is estimated
    with Heaps' law, t = novelty * c(h) ** growth, so only raw counts are needed.
    """

    order: int = 3
    added: float = 0.1
    novelty: float = 10.0
    growth: float = 0.6

    def __post_init__(self) -> None:
        if self.order < 2 or self.added <= 0 or self.novelty <= 0:
            raise ValueError(
                "the order must be 2 or more, and added and novelty positive"
            )


@dataclass(frozen=True)
class BackoffAutomaton:
    """An automaton with one state per observed history and one arc per observed n-gram.

    Weights are log10 probabilities. ``arcs`` holds state * ``n_words`` + word in ascending order.
    A state without an arc for a word backs off along its failure arc, dropping the first word of
    its history. The root has an arc for every word.
    """

    order: int
    n_words: int
    arcs: np.ndarray
    arc_weights: np.ndarray
    arc_targets: np.ndarray
    failure_weights: np.ndarray
    failure_targets: np.ndarray

    @classmethod
    def build(
        cls,
        block: TokenBlock,
        counts_by_order: Sequence[NgramCounts],
        unigram_probs: np.ndarray,
        config: SmoothingConfig,
    ) -> BackoffAutomaton:
        """Build a block's automaton from corpus n-gram counts and unigram probabilities."""
        arcs = []
        failure_arcs = [(np.zeros(1), np.full(1, ROOT_STATE))]
        # Values carried over from the previous order, starting with the empty n-gram (the root).
        states = np.full(1, ROOT_STATE)
        probs = unigram_probs
        denominators = None
        backoff_weights = None
        for n, (corpus_counts, ngrams) in enumerate(
            zip(counts_by_order, block.ngrams(), strict=False), 1
        ):
            counts = corpus_counts.of(ngrams.keys)
            is_observed = counts > 0
            if n > 1:
                discounted_probs = counts / denominators[ngrams.histories]
                probs = (
                    discounted_probs
                    + backoff_weights[ngrams.histories] * probs[ngrams.suffixes]
                )
            arc_keys = states[ngrams.histories] * len(unigram_probs) + ngrams.words
            # An n-gram that is not a history transitions to the state of its longest suffix that is.
            states = states[ngrams.suffixes]
            if n < config.order:
                n_continuations = (
                    config.novelty * np.maximum(counts, 1) ** config.growth
                )
                denominators = counts + n_continuations
                backoff_weights = n_continuations / denominators
                is_history = is_observed & ((ngrams.words != END) | (n == 1))
                n_states = sum(len(weights) for weights, _ in failure_arcs)
                failure_arcs.append(
                    (np.log10(backoff_weights[is_history]), states[is_history])
                )
                states[is_history] = n_states + np.arange(is_history.sum())
            arc_indices = np.flatnonzero(is_observed | (n == 1))
            arc_indices = arc_indices[np.argsort(arc_keys[arc_indices])]
            arcs.append(
                (
                    arc_keys[arc_indices],
                    np.log10(probs[arc_indices]),
                    states[arc_indices],
                )
            )
        columns = [*zip(*arcs, strict=True), *zip(*failure_arcs, strict=True)]
        return cls(config.order, len(unigram_probs), *map(np.concatenate, columns))

    def advance(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Advance ``states`` in place by one word each, backing off as needed; return the weights."""
        arc_keys = states * self.n_words + words
        # Most histories have a single arc, so binary search only when the first arc does not match.
        arc_indices = self._first_arcs[states]
        misses = np.flatnonzero(self.arcs[arc_indices] != arc_keys)
        arc_indices[misses] = np.searchsorted(self.arcs[:-1], arc_keys[misses])
        unmatched = misses[self.arcs[arc_indices[misses]] != arc_keys[misses]]
        weights = self.arc_weights[arc_indices]
        unmatched_states = states[unmatched]
        states[:] = self.arc_targets[arc_indices]
        if len(unmatched):
            backoff_states = self.failure_targets[unmatched_states]
            weights[unmatched] = self.failure_weights[unmatched_states] + self.advance(
                backoff_states, words[unmatched]
            )
            states[unmatched] = backoff_states
        return weights

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log probability of each token in a stream of ``END``-terminated documents.

        The stream is split into lanes that advance in lockstep. A state depends on at most order - 1
        tokens, so starting each lane that many tokens early gives it the correct initial state.
        """
        lane_starts = np.arange(0, len(tokens), _LANE_TOKENS)
        states = np.full(len(lane_starts), ROOT_STATE)
        steps = range(1 - self.order, _LANE_TOKENS)
        weights = [
            self.advance(states, tokens.take(lane_starts + step, mode="wrap"))
            for step in steps
        ]
        return np.stack(weights[self.order - 1 :], axis=1).ravel()[: len(tokens)]

    @cached_property
    def _first_arcs(self) -> np.ndarray:
        arcs_per_state = np.bincount(
            self.arcs[:-1] // self.n_words, minlength=len(self.failure_targets)
        )
        return offsets(arcs_per_state)


def score_documents(
    docs: DataFrame,
    is_train: Column,
    config: SmoothingConfig = SmoothingConfig(),
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
    saved: Output | None = None,
) -> DataFrame:
    """Train on the rows where ``is_train`` is true, and score the full text of every row.

    Tokens are the words, with A-Z lowercased, and one end token. The result has ``doc_id``,
    ``held_out``, ``n_tokens``, the in-vocabulary token count (``n_known``), the corpus's
    ``train_tokens``, and two log10 probabilities: the unigram-only ``base_score``, and ``score``.
    ``token_score`` is the score per token, which is comparable across text lengths.

    A task holds the n-grams of about ``block_bytes`` of text at a time and sends them to at most
    ``fan_out`` other tasks. Neither setting affects the scores.

    The model also includes any counts ``saved`` by :func:`save_ngram_counts`. With ``is_train``
    false, documents are scored on the saved counts alone.

    A null or empty text has only the end token. Duplicate rows are each counted and scored, a null
    ``is_train`` is false, and a null id passes through. With no training data, all scores are 0.
    Other columns are ignored; empty input gives empty output. Texts are never split, so one that is
    longer than ``block_bytes`` needs about twenty times its size in task memory.
    """
    blocks, router, saved_counts, _ = _build_corpus(
        docs, is_train, config.order, block_bytes, fan_out, saved
    )
    unigram_exchange = CountExchange(blocks, range(1, 2), router, saved_counts)
    ngram_exchange = CountExchange(
        blocks, range(2, config.order + 1), router, saved_counts
    )
    corpus_stats = unigram_exchange.totals().agg(
        F.array(F.sum("occurrences"), F.sum("kinds"))
    )
    responses = (
        unigram_exchange.answers()
        .union(ngram_exchange.answers())
        .withColumn("corpus", corpus_stats.scalar())
    )

    def score_block(rows: pa.Table, block_responses: pa.Table) -> pa.Table:
        block = TokenBlock.read(rows)
        corpus_sizes = block_responses["corpus"][0].as_py()
        counts_by_order = [
            counts_from_responses(block, block_responses, n)
            for n in range(1, config.order + 1)
        ]
        chunks = block.parts(_AUTOMATON_TOKENS)
        return pa.concat_tables(
            _scores(chunk, counts_by_order, *corpus_sizes, config) for chunk in chunks
        )

    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(score_block, _SCORES_SCHEMA)
    )


def save_ngram_counts(
    docs: DataFrame,
    output: Output,
    order: int = SmoothingConfig.order,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
    saved: Output | None = None,
) -> None:
    """Write the counts of all n-grams of up to ``order`` tokens, for scoring later crawls.

    The counts work with any smoothing config up to that order. Previously ``saved`` counts, which
    may come from ``output`` itself, are merged in. Null, empty and duplicate rows are handled as in
    :func:`score_documents`; empty input adds no counts.
    """
    blocks, router, saved_counts, text_bytes = _build_corpus(
        docs, F.lit(True), order, block_bytes, fan_out, saved
    )
    totals = CountExchange(blocks, range(1, order + 1), router, saved_counts).totals()
    output.write(totals, describe=lambda _: {"order": order, "text_bytes": text_bytes})


class _Corpus(NamedTuple):
    """Blocks of new documents plus any saved counts. ``route`` and ``text_bytes`` cover both."""

    blocks: DataFrame
    route: ShardRouter
    earlier: DataFrame | None
    text_bytes: int


def _build_corpus(
    docs: DataFrame,
    is_train: Column,
    order: int,
    block_bytes: int,
    fan_out: int,
    saved: Output | None,
) -> _Corpus:
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(is_train, F.lit(False)).alias("trains"),
        sanitize_text().alias("text"),
    )
    saved_counts, text_bytes = None, 0
    if saved is not None:
        version = saved.latest()
        manifest = saved.manifest(version)
        if manifest["order"] < order:
            raise ValueError(
                f"the saved counts stop at order {manifest['order']}, below {order}"
            )
        saved_counts = saved.read(version)
        text_bytes = manifest["text_bytes"]
    text_bytes += (
        texts.agg(F.sum(F.octet_length("text") + ROW_OVERHEAD_BYTES)).first()[0] or 1
    )
    router = ShardRouter(math.ceil(text_bytes / block_bytes), fan_out)
    # All exchanges reuse this shuffle output, so the text is tokenized only once.
    blocks = build_token_blocks(texts, block_bytes).repartition(router.shards, "block")
    return _Corpus(blocks, router, saved_counts, text_bytes)


def _scores(
    block: TokenBlock,
    counts_by_order: Sequence[NgramCounts],
    train_tokens: int,
    vocab_size: int,
    config: SmoothingConfig,
) -> pa.Table:
    word_counts = counts_by_order[0].of(block.vocabulary)
    unigram_probs = (word_counts + config.added) / (
        train_tokens + config.added * (vocab_size + 1)
    )
    log_probs = BackoffAutomaton.build(
        block, counts_by_order, unigram_probs, config
    ).traverse(block.tokens)
    doc_starts = offsets(block.lengths)[:-1]
    scores = np.add.reduceat(log_probs, doc_starts)
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "held_out": ~block.trains,
            "n_tokens": block.lengths,
            "n_known": np.add.reduceat(
                (word_counts > 0)[block.tokens], doc_starts, dtype=np.int64
            ),
            "train_tokens": np.full(len(doc_starts), train_tokens),
            "base_score": np.add.reduceat(
                np.log10(unigram_probs)[block.tokens], doc_starts
            ),
            "score": scores,
            "token_score": scores / block.lengths,
        }
    )
