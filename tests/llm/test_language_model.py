"""Test backoff automaton scores against a per-token reference implementation of smoothing."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from regulars.llm import queries
from regulars.llm.count_exchange import ShardRouter, counts_from_responses
from regulars.llm.language_model import (
    BackoffAutomaton,
    SmoothingConfig,
    save_ngram_counts,
    score_documents,
)
from regulars.llm.ngrams import TokenBlock, NgramCounts, compress_ints, unpack_keys
from regulars.sources.tables import read_table, create_small_table
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    lower,
    get_physical_plan,
    generate_prose,
    words,
)

RESULT_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,"
    " base_score double, score double, token_score double"
)
ROWS = [
    *((i, generate_prose(i % 70)) for i in range(100)),
    (101, "of the " * 500),
    *EDGE_CASE_ROWS,
]
TRAIN_FILTER = "doc_id % 5 != 0"


def reference_scores(rows, is_train, config):
    def ngrams(text):
        tokens = [" start", *words(lower(text or "")), " end"]
        return [
            tuple(tokens[max(0, i - config.order) : i])
            for i in range(2, len(tokens) + 1)
        ]

    counts, context_counts = Counter(), Counter()
    for ngram in (
        ngram for doc_id, text in rows if is_train(doc_id) for ngram in ngrams(text)
    ):
        counts.update(ngram[i:] for i in range(len(ngram)))
        context_counts.update(ngram[i:-1] for i in range(len(ngram)))
    vocab_size = sum(len(ngram) == 1 for ngram in counts)

    def probability(ngram):
        context_count = context_counts[ngram[:-1]]
        if len(ngram) == 1:
            return (counts[ngram] + config.added) / (
                context_count + config.added * (vocab_size + 1)
            )
        backoff_mass = (
            config.novelty * context_count**config.growth if context_count else 1
        )
        return (counts[ngram] + backoff_mass * probability(ngram[1:])) / (
            context_count + backoff_mass
        )

    for doc_id, text in rows:
        doc_ngrams = ngrams(text)
        n_known = sum(counts[ngram[-1:]] > 0 for ngram in doc_ngrams)
        base_score, score = (
            sum(math.log10(probability(ngram[start:])) for ngram in doc_ngrams)
            for start in (-1, 0)
        )
        scores = base_score, score, score / len(doc_ngrams)
        yield doc_id, not is_train(doc_id), len(doc_ngrams), n_known, context_counts[
            ()
        ], *scores


@pytest.mark.parametrize("order, block_bytes", [(2, 1 << 20), (3, 10_000), (5, 50_000)])
def test_scores_match_reference_across_orders_and_block_sizes(
    spark, as_if_large, order, block_bytes
):
    config = SmoothingConfig(order)
    scored = score_documents(
        documents(spark, ROWS), F.expr(TRAIN_FILTER), config, block_bytes
    )
    expected = reference_scores(
        ROWS, lambda doc_id: doc_id is not None and doc_id % 5 != 0, config
    )
    assert_same_rows(scored, create_small_table(spark, expected, RESULT_SCHEMA))


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")], [(5, "nothing to learn from")]], ids=repr
)
def test_scores_match_reference_without_training_text(spark, rows):
    expected = reference_scores(rows, lambda doc_id: doc_id % 5 != 0, SmoothingConfig())
    scored = score_documents(documents(spark, rows), F.expr(TRAIN_FILTER))
    assert_same_rows(scored, create_small_table(spark, expected, RESULT_SCHEMA))


@pytest.mark.parametrize("fan_out", [3, 4], ids=["three hops", "two hops"])
def test_multi_hop_routing_preserves_scores(spark, fan_out):
    docs = documents(spark, ROWS).repartition(7)
    scored = score_documents(
        docs, F.expr(TRAIN_FILTER), block_bytes=18_000, fan_out=fan_out
    )
    expected = reference_scores(
        ROWS, lambda i: i is not None and i % 5 != 0, SmoothingConfig()
    )
    assert get_physical_plan(scored).count("_answer_as_relay") == {3: 4, 4: 2}[fan_out]
    assert_same_rows(scored, create_small_table(spark, expected, RESULT_SCHEMA))


@pytest.mark.parametrize("shards, hops", [(1, 1), (64, 1), (65, 2), (6_000_000, 4)])
def test_requests_per_block_are_bounded_by_fan_out(shards, hops):
    random_keys = np.random.default_rng(0).integers(2**64, size=20_000, dtype=np.uint64)
    keys = np.union1d(random_keys, np.array([0, 2**64 - 1], np.uint64))
    router = ShardRouter(shards, fan_out=64)
    requests = router.requests(
        0, 1, NgramCounts(keys, np.ones(len(keys), np.int64)), router.spans()[0]
    )
    assert len(router.spans()) == hops and len(requests) <= 64
    assert max(requests["shard"].to_pylist()) < shards
    assert np.array_equal(
        np.concatenate(list(map(unpack_keys, requests["keys"]))), keys
    )


def test_count_lookup_handles_skewed_keys():
    keys = np.array([*range(50), 2**63, 2**64 - 2, 2**64 - 1], np.uint64)
    counts = NgramCounts(keys, np.arange(len(keys)))
    assert np.array_equal(counts.of(keys[::-1]), counts.counts[::-1])


def test_rejects_responses_for_different_block():
    block = TokenBlock.of(
        pa.record_batch({"doc_id": [1], "trains": [True], "text": ["a b a"]})
    )

    def make_responses(size):
        return pa.table(
            {"n": [1], "shard": [0], "counts": [compress_ints(np.ones(size, np.int64))]}
        )

    assert counts_from_responses(block, make_responses(3), 1).counts.tolist() == [
        1,
        1,
        1,
    ]
    with pytest.raises(RuntimeError, match="stored table"):
        counts_from_responses(block, make_responses(4), 1)


def test_saved_counts_update_incrementally_and_score_new_crawl(spark, workspace):
    counts_table = workspace.table("ngrams")
    crawl = [(500, generate_prose(3)), (501, generate_prose(501)), (502, None)]
    save_ngram_counts(documents(spark, []), counts_table, order=4)
    save_ngram_counts(documents(spark, ROWS[:60]), counts_table, saved=counts_table)
    new_docs = documents(spark, crawl)
    with pytest.raises(ValueError, match="stop at order 3"):
        score_documents(
            new_docs, F.lit(False), SmoothingConfig(order=4), saved=counts_table
        )

    save_ngram_counts(
        documents(spark, ROWS[60:]),
        counts_table,
        3,
        50_000,
        fan_out=3,
        saved=counts_table,
    )
    scored = score_documents(
        new_docs, F.lit(False), block_bytes=70_000, saved=counts_table
    )
    expected = list(
        reference_scores(
            ROWS + crawl, lambda i: i not in dict(crawl), SmoothingConfig()
        )
    )
    assert_same_rows(
        scored, create_small_table(spark, expected[len(ROWS) :], RESULT_SCHEMA)
    )


def test_probabilities_sum_to_one_in_every_state():
    texts = ["a b c a b d", "b c a", "", "a a a b", "a unknown c"]
    columns = {"doc_id": range(5), "trains": [True] * 4 + [False], "text": texts}
    block = TokenBlock.of(pa.record_batch(columns))
    config = SmoothingConfig(order=4)
    corpus_counts = [block.own_counts(n) for n in range(1, config.order + 1)]
    unigram_counts = corpus_counts[0].counts + config.added
    automaton = BackoffAutomaton.build(
        block, corpus_counts, unigram_counts / unigram_counts.sum(), config
    )
    assert len(automaton.failure_targets) > 15
    for state in range(len(automaton.failure_targets)):
        log_probs = automaton.advance(
            np.full(len(unigram_counts), state), np.arange(len(unigram_counts))
        )
        assert (10**log_probs).sum() == pytest.approx(1)


def test_query_matches_reference_and_tokenises_once(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    expected = reference_scores(
        rows, lambda i: zlib.crc32(str(i).encode()) % 10 != 0, SmoothingConfig()
    )
    scored = queries.language_model_scores(spark, sample_dir)
    assert_same_rows(scored, create_small_table(spark, expected, RESULT_SCHEMA))
    assert get_physical_plan(scored).count("ReusedExchange") >= 3


def test_context_improves_held_out_scores(spark):
    phrases = [generate_prose(seed, 6) for seed in range(40)]
    samples = np.random.default_rng(1).choice(phrases, (300, 8))
    docs = documents(spark, [(i, " ".join(sample)) for i, sample in enumerate(samples)])
    held_out = score_documents(docs, F.expr(TRAIN_FILTER)).filter("held_out").collect()
    assert held_out and all(row.base_score < row.score < 0 for row in held_out)
