"""Test importance resampling against a pure Python reference, and check its held-out accuracy."""

import math
import re
from collections import Counter
from itertools import pairwise
from statistics import mean, stdev

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from regulars.llm import queries
from regulars.llm.quality import (
    ImportanceModel,
    ResamplingConfig,
    filter_by_quality,
    resample,
)
from regulars.sources.tables import read_table, create_small_table
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_null_safe,
    generate_prose,
    words,
)

HIGH_QUALITY_ROWS = [(i, generate_prose(i, 40 + i)) for i in range(150)]
# Synthetic low-quality text: all caps, navigation menus and a single repeated word.
TEXT_CORRUPTIONS = [
    lambda tokens: "!! ".join(tokens).upper(),
    " | ".join,
    lambda tokens: " ".join([tokens[1]] * len(tokens)),
]
LOW_QUALITY_DOCS = [
    (i, TEXT_CORRUPTIONS[i % 3](words(generate_prose(i)))) for i in range(150, 195)
]
LABELS = [
    (doc_id, int(doc_id < 150))
    for doc_id, _ in HIGH_QUALITY_ROWS + LOW_QUALITY_DOCS
    if doc_id % 2
]


def labels(spark, rows=LABELS):
    return create_small_table(spark, rows, "doc_id long, quality int")


def hash_feature_buckets(text, n_buckets):
    def word_shape(word):
        masked = re.sub(rb"[a-z\x80-\xff]", b"a", word)
        return re.sub(b"[0-9]", b"0", re.sub(b"[A-Z]", b"A", masked))

    def combine_hashes(first, second):
        mixed = (first * 0x9E3779B97F4A7C15 + second) % 2**64
        mixed = (mixed ^ mixed >> 30) * 0xBF58476D1CE4E5B9 % 2**64
        return mixed ^ mixed >> 27

    previous = 0, 0
    for word in map(str.encode, words(text)):
        token_hash = xxhash.xxh3_64_intdigest(word)
        current = token_hash, (
            1
            if token_hash == previous[0]
            else xxhash.xxh3_64_intdigest(word_shape(word))
        )
        yield from (
            value % n_buckets
            for value in (*current, *map(combine_hashes, previous, current))
        )
        previous = current


@pytest.mark.parametrize("passage_words", [None, 128])
def test_weights_threshold_and_sample_match_reference(spark, passage_words):
    texts = dict(
        HIGH_QUALITY_ROWS
        + LOW_QUALITY_DOCS
        + [(300, "one"), (302, generate_prose(302, 3000))]
    )
    n_buckets = 5000
    config = ResamplingConfig(
        buckets=n_buckets, max_examples=80, passage_words=passage_words
    )
    rows = resample(documents(spark, texts.items()), labels(spark), config).collect()

    examples = labels(spark).orderBy(F.xxhash64(F.lit(0), "doc_id")).take(80)
    positive_ids, negative_ids = (
        [doc_id for doc_id, quality in examples if quality == label] for label in (1, 0)
    )
    features = {
        doc_id: list(hash_feature_buckets(text, n_buckets))
        for doc_id, text in texts.items()
    }
    raw_counts = Counter(
        bucket for doc_features in features.values() for bucket in doc_features
    )
    target_counts = Counter(
        bucket
        for doc_id in set(positive_ids) - set(positive_ids[1::5])
        for bucket in features[doc_id]
    )
    raw_probs = {
        bucket: (count + 1) / (raw_counts.total() + n_buckets)
        for bucket, count in raw_counts.items()
    }
    target_probs = {
        b: (target_counts[b] + n_buckets * raw_probs[b])
        / (target_counts.total() + n_buckets)
        for b in raw_counts
    }
    log_ratios = {
        i: sum(math.log(target_probs[b] / raw_probs[b]) for b in features[i])
        for i in texts
    }
    log_weights = {
        i: ratio * passage_words / len(words(texts[i])) if passage_words else ratio
        for i, ratio in log_ratios.items()
    }
    assert {row.doc_id: row.log_ratio for row in rows} == pytest.approx(log_ratios)
    assert {row.doc_id: row.log_weight for row in rows} == pytest.approx(log_weights)

    def count_errors(cutoff):
        return sum(log_weights[i] < cutoff for i in positive_ids[1::5]) + sum(
            log_weights[i] >= cutoff for i in negative_ids
        )

    intervals = pairwise(
        sorted({log_weights[i] for i in positive_ids[1::5] + negative_ids})
    )
    *_, threshold = min(
        (count_errors((a + b) / 2), a - b, (a + b) / 2) for a, b in intervals
    )
    k = sum(weight >= threshold for weight in log_weights.values())
    sampled = sorted(rows, key=lambda row: -row.gumbel_key)[:k]
    assert 140 < k < 160 and set(sampled) == {row for row in rows if row.keep}


def test_rank_ties_are_broken_by_doc_id(spark):
    # With weights this large, the Gumbel noise is lost to floating-point rounding.
    model = ImportanceModel(np.full(8, 2.0**80), None, 0)
    docs = documents(spark, [(doc_id, "same") for doc_id in (7, 3, None, 9, 5)])
    rows = (
        resample(docs, model, ResamplingConfig(sample_size=3)).orderBy("rank").collect()
    )
    assert [row.doc_id for row in rows] == [None, 3, 5, 7, 9]
    assert [row.keep for row in rows] == [True, True, True, False, False]


def test_filter_drops_low_quality_rows_and_preserves_others(spark, as_if_large):
    edge_cases = [
        (None, generate_prose(1)),
        (4, generate_prose(500)),
        HIGH_QUALITY_ROWS[6],
        (900, generate_prose(900, 20_000)),
    ]
    docs = documents(
        spark,
        [*HIGH_QUALITY_ROWS, *LOW_QUALITY_DOCS, *edge_cases, (901, None), (902, " \n")],
    )
    noisy_labels = [
        (None, 1),
        (2, None),
        (4, 7),
        (150, 1),
        (150, 0),
        (5000, 0),
        LABELS[0],
    ]
    filtered = filter_by_quality(docs, labels(spark, LABELS + noisy_labels))
    assert filtered.columns == docs.columns
    assert sort_null_safe(
        filtered.select("doc_id", "text").collect()
    ) == sort_null_safe(HIGH_QUALITY_ROWS + edge_cases)


def test_samples_top_k_with_standard_gumbel_noise(spark):
    duplicates = [(2000 + i, HIGH_QUALITY_ROWS[0][1]) for i in range(2000)]
    docs = documents(
        spark, HIGH_QUALITY_ROWS + LOW_QUALITY_DOCS + duplicates + EDGE_CASE_ROWS
    )
    rows = (
        resample(docs, labels(spark), ResamplingConfig(sample_size=500))
        .orderBy("rank")
        .collect()
    )
    assert [row.rank for row in rows] == list(range(1, docs.count()))
    assert [row.keep for row in rows] == [row.rank <= 500 for row in rows]
    keys = [-math.inf if row.gumbel_key is None else row.gumbel_key for row in rows]
    assert keys == sorted(keys, reverse=True) and keys.count(-math.inf) == 4
    noise = [row.gumbel_key - row.log_weight for row in rows[:-4]]
    assert (mean(noise), stdev(noise)) == pytest.approx(
        (0.5772, math.pi / 6**0.5), abs=0.1
    )


def test_result_is_independent_of_partitioning(spark):
    docs = documents(spark, HIGH_QUALITY_ROWS + LOW_QUALITY_DOCS)
    config = ResamplingConfig(max_examples=60)
    single_partition, multi_partition = (
        resample(docs.repartition(n), labels(spark), config) for n in (1, 5)
    )
    assert_same_rows(single_partition, multi_partition, tolerance=0)


@pytest.mark.parametrize("known", [[], [(1, 1), (2, 1)], [(150, 0)]])
def test_keeps_all_nonempty_documents_when_a_label_class_is_missing(spark, known):
    predictions = resample(
        documents(spark, [*HIGH_QUALITY_ROWS, *LOW_QUALITY_DOCS, (900, "")]),
        labels(spark, known),
    )
    assert [row.doc_id for row in predictions.filter("NOT keep").collect()] == [900]


def test_saved_model_filters_unlabelled_crawl(spark, workspace):
    docs = documents(spark, HIGH_QUALITY_ROWS + LOW_QUALITY_DOCS)
    config = ResamplingConfig(buckets=50_000, passage_words=100)
    fitted_model = ImportanceModel.fit(docs, labels(spark), config)
    fitted_model.save(workspace.table("quality"))
    loaded_model = ImportanceModel.load(workspace.table("quality"))
    assert_same_rows(
        resample(docs, loaded_model), resample(docs, fitted_model), tolerance=0
    )

    high_quality = [(i, generate_prose(i, 100)) for i in range(300, 320)]
    low_quality = [
        (i, TEXT_CORRUPTIONS[i % 3](words(generate_prose(i)))) for i in range(320, 380)
    ]
    filtered = filter_by_quality(
        documents(spark, [*high_quality, *low_quality, (400, None)]), loaded_model
    )
    assert sort_null_safe(
        filtered.select("doc_id", "text").collect()
    ) == sort_null_safe(high_quality)


def test_empty_input_returns_no_rows(spark):
    assert resample(documents(spark, []), labels(spark)).count() == 0


def test_accuracy_on_held_out_labels(spark, larger_sample_dir):
    docs, labels_df = (
        read_table(spark, larger_sample_dir, name) for name in ("documents", "labels")
    )
    predictions = resample(docs, labels_df.filter("doc_id % 2 = 0"))
    held_out = predictions.join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
    keep_rates = dict(
        held_out.groupBy("quality").agg(F.expr("avg(int(keep))")).collect()
    )
    assert keep_rates[1] >= 0.98 and keep_rates[0] <= 0.1


def test_query_classifies_every_document(spark, sample_dir):
    predictions = queries.quality_verdicts(spark, sample_dir).collect()
    assert len(predictions) == read_table(spark, sample_dir, "documents").count()
    assert 0.7 < mean(row.keep for row in predictions) < 0.95
