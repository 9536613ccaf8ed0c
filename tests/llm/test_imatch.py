"""Tests that I-Match fingerprints match a reference implementation and tolerate small edits."""

import math
import random
import re
import struct
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from regulars.llm.imatch import (
    IdfBand,
    Lexicon,
    SubsetConfig,
    fingerprint_similarity,
    blocking_keys,
    with_fingerprints,
)
from regulars.operators import skew
from regulars.sources.tables import create_small_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_null_safe,
    lower,
    get_physical_plan,
    generate_prose,
)

TOPIC_WORDS = [f"topic{i}" for i in range(1500)]


def generate_article(seed: int) -> str:
    """Generate a synthetic article of 80 topic words separated by stop words."""
    return " the, of ".join(random.Random(seed).sample(TOPIC_WORDS, 80))


def terms(text):
    tokens = re.findall(r"[a-z0-9\x80-\U0010FFFF]+", lower(text or ""))
    return {
        int.from_bytes(xxhash.xxh3_64_digest(term.encode()), signed=True)
        for term in tokens
    }


def digest(term_hashes, num_bytes):
    hashed = xxhash.xxh3_64_intdigest(
        struct.pack(f"<{len(term_hashes)}q", *term_hashes)
    )
    return (hashed % (256**num_bytes - 1) + 1 if term_hashes else 0).to_bytes(num_bytes)


def reference_imatch(rows, band, subsets):
    doc_frequencies = Counter(term for _, text in rows for term in terms(text))
    lexicon = {
        term
        for term, count in doc_frequencies.items()
        if count >= band.min_documents
        and band.lowest <= math.log(len(rows) / count) <= band.highest
    }
    assert 0 < len(lexicon) < len(doc_frequencies)
    for doc_id, text in rows:
        doc_terms = terms(text) & lexicon
        doc_terms = np.array(
            sorted(doc_terms if len(doc_terms) >= subsets.min_terms else terms(text)),
            np.int64,
        )
        groups = (
            doc_terms[subsets.of(doc_terms) == subset_id].tolist()
            for subset_id in range(subsets.count)
        )
        yield doc_id, digest(doc_terms.tolist(), 8) + b"".join(
            digest(group, 2) for group in groups
        )


@pytest.fixture(scope="module")
def lexicon(spark):
    return Lexicon.of(documents(spark, [(i, generate_article(i)) for i in range(600)]))


def compare_signatures(spark, lexicon, pairs):
    df = create_small_table(spark, pairs, "one string, other string")
    for name in df.columns:
        df = with_fingerprints(df, lexicon, text=name, output=name)
    shared_keys = F.array_intersect(*(blocking_keys(name, 4) for name in df.columns))
    return df.select(
        F.col("one") == F.col("other"),
        fingerprint_similarity("one", "other"),
        shared_keys,
    ).collect()


@pytest.mark.parametrize("broadcast_rows", [10_000, 0], ids=["broadcast", "joined"])
@pytest.mark.parametrize(
    "band, subsets",
    [(IdfBand(), SubsetConfig()), (IdfBand(1, 3, 1), SubsetConfig(7, 20, seed=5))],
)
def test_fingerprints_match_reference(
    spark, as_if_large, monkeypatch, broadcast_rows, band, subsets
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    rows = (
        [(i, generate_prose(min(i, 100))) for i in range(150)]
        + EDGE_CASE_ROWS
        + [(1, "?!"), (2, "é" * 3**13)]
    )
    docs = documents(spark, rows)
    fingerprinted = with_fingerprints(docs, Lexicon.of(docs, band), subsets)
    assert fingerprinted.columns == docs.columns
    actual = [
        (row.doc_id, bytes(row.fingerprint))
        for row in fingerprinted.drop("text").collect()
    ]
    assert sort_null_safe(actual) == sort_null_safe(
        reference_imatch(rows, band, subsets)
    )


def test_fingerprint_ignores_word_order_case_stop_words_and_unknown_terms(
    spark, lexicon
):
    text = generate_article(1)
    variants = [
        " ".join(sorted(text.split())),
        text.upper(),
        text.replace("the", ""),
        text + " x",
    ]
    for is_equal, similarity, shared_keys in compare_signatures(
        spark, lexicon, [(text, variant) for variant in variants]
    ):
        assert is_equal and similarity == 1 and len(shared_keys) == 4


def test_similarity_decreases_as_more_terms_differ(spark, lexicon):
    base_terms = TOPIC_WORDS[:80]
    replacement_terms = TOPIC_WORDS[80:160]
    pairs = [
        (" ".join(base_terms), " ".join(replacement_terms[:n] + base_terms[n:]))
        for n in (1, 10, 40, 80)
    ]
    exact_matches, similarities, shared_keys = zip(
        *compare_signatures(spark, lexicon, pairs), strict=True
    )
    assert (
        not any(exact_matches)
        and 1 > similarities[0] > 0.95 > similarities[1] > 0.6 > similarities[2] > 0.1
    )
    assert similarities[3] == 0 and len(shared_keys[0]) >= 2 and not shared_keys[2]


def test_out_of_lexicon_texts_match_only_with_identical_terms(spark, lexicon):
    pairs = [
        ("alpha beta", "gamma delta"),
        ("Beta, alpha", "alpha beta"),
        (None, "?"),
        ("", "a"),
    ]
    actual = [row[:2] for row in compare_signatures(spark, lexicon, pairs)]
    assert actual == [(False, 0), (True, 1), (True, 1), (False, 0)]


def test_saved_lexicon_fingerprints_new_documents_without_shuffle(
    spark, lexicon, workspace
):
    workspace.table("lexicon").write(lexicon.terms)
    new_docs = create_small_table(spark, [(generate_article(999),)], "text string")
    fingerprinted = with_fingerprints(
        new_docs, Lexicon(workspace.table("lexicon").read())
    )
    assert fingerprinted.collect() == with_fingerprints(new_docs, lexicon).collect()
    assert (
        "Exchange" not in get_physical_plan(fingerprinted)
        and get_physical_plan(fingerprinted).count("ArrowEvalPython") == 1
    )


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert with_fingerprints(docs, Lexicon.of(docs)).collect() == []
