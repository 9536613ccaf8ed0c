"""Test line deduplication against exact line counts, and check Bloom filter error rates."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from regulars.llm import line_dedup, queries, queries_sql
from regulars.llm.bloom import DuplicateBloomFilter
from regulars.llm.line_dedup import LineDedupConfig, drop_repeated_lines
from regulars.operators import skew
from regulars.sources.folders import materialize
from tests.compare import assert_same_rows, run_duckdb
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_null_safe,
    lower,
    get_physical_plan,
    generate_prose,
)


def reference_line_dedup(rows, config):
    def normalize_line(line):
        return lower(line.strip(" \t\n\v\f\r"))

    occurrences_by_key = defaultdict(list)
    for row in sorted(set(rows), key=lambda row: (row[0] is not None, row[0] or 0)):
        for line_number, line in enumerate((row[1] or "").split("\n")):
            occurrences_by_key[normalize_line(line)].append((row, line_number))
    to_drop = {
        occurrence
        for key, occurrences in occurrences_by_key.items()
        if len(key) >= config.min_length
        and len(dict(occurrences)) >= config.min_documents
        for occurrence in occurrences[config.keep_first :]
    }
    for row in rows:
        lines = (row[1] or "").split("\n")
        kept_lines = [
            line
            for line_number, line in enumerate(lines)
            if (row, line_number) not in to_drop
        ]
        yield row[0], "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    shared_lines = [
        "Menu",
        " MENU\t\r",
        "\u00a0menu",
        "É",
        "é",
        "",
        " \v",
        "😀😀",
        "a b",
        "a  b",
    ]
    rows = [
        (i, "\n".join([generate_prose(i, 12), *rng.choices(shared_lines, k=i % 5)]))
        for i in range(20, 140)
    ]
    rows += [(200 + i, "in ten\n" + "in nine\nin nine\n" * bool(i)) for i in range(10)]
    rows += [(300, "one row repeated")] * 12 + [
        (301, "Menu\nagain\n" * 20_000),
        (None, "menu"),
    ]
    return rows + EDGE_CASE_ROWS


@pytest.mark.parametrize(
    "rule, broadcast_rows",
    [
        (LineDedupConfig(), 1000),
        (LineDedupConfig(), 0),
        (LineDedupConfig(min_documents=9, min_length=3, keep_first=True), 1000),
        (LineDedupConfig(min_documents=2, filter_bits=0.01), 1000),
    ],
    ids=["plain", "filter too large to broadcast", "first stays", "saturated filter"],
)
def test_line_dedup_matches_brute_force(
    spark, rows, as_if_large, monkeypatch, rule, broadcast_rows
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    docs = documents(spark, rows)
    cleaned = drop_repeated_lines(docs, rule)
    assert cleaned.columns == docs.columns
    actual = cleaned.select("doc_id", "text", "n_lines", "n_dropped").collect()
    assert sort_null_safe(actual) == sort_null_safe(reference_line_dedup(rows, rule))


@pytest.mark.parametrize("keep_first, broadcast_rows", [(False, 1000), (True, 0)])
def test_matches_brute_force_when_keys_exceed_broadcast_limit(
    spark, rows, as_if_large, monkeypatch, keep_first, broadcast_rows
):
    monkeypatch.setattr(line_dedup, "MAX_BROADCAST_KEY_BYTES", 0)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    config = LineDedupConfig(keep_first=keep_first)
    cleaned = drop_repeated_lines(documents(spark, rows), config)
    actual = cleaned.select("doc_id", "text", "n_lines", "n_dropped").collect()
    assert sort_null_safe(actual) == sort_null_safe(reference_line_dedup(rows, config))


def test_few_keys_in_many_documents_avoid_shuffling_text(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 5)
    docs = materialize(
        documents(spark, [(i, f"Menu\npair {i // 2}") for i in range(400)])
    )
    assert (
        line_dedup._find_candidate_lines(docs, LineDedupConfig())
        .filter("key != 'menu'")
        .isEmpty()
    )
    cleaned = drop_repeated_lines(docs)
    assert all(row.text == f"pair {row.doc_id // 2}" for row in cleaned.collect())
    assert "Exchange" not in get_physical_plan(cleaned)


def test_hash_collisions_do_not_drop_unique_lines(spark, monkeypatch):
    def constant_hashes(text):
        return F.transform(F.split(text, "\n"), lambda _: F.lit(7).cast("long"))

    monkeypatch.setattr(line_dedup, "_key_hashes", constant_hashes)
    cleaned = drop_repeated_lines(
        documents(spark, [(i, f"own {i}\nMenu") for i in range(30)])
    )
    assert dict(cleaned.select("doc_id", "text").collect()) == {
        i: f"own {i}" for i in range(30)
    }


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    values = spark.range(0, 200_000, 1, 5).selectExpr(
        "if(id % 3 = 0, -1, id % 198000) AS value"
    )
    hashed = values.selectExpr("value", "xxhash64(value) AS hash")
    candidates = DuplicateBloomFilter.of(hashed).suspects(hashed)
    assert (
        candidates.filter("value < 2000").count()
        == hashed.filter("value < 2000").count()
    )
    assert candidates.filter("value >= 2000").count() < 1000


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, larger_sample_dir):
    expected = run_duckdb(larger_sample_dir, queries_sql.DEDUPLICATED_LINES)
    assert sum(expected["n_dropped"].to_pylist()) > 0
    assert_same_rows(queries.deduplicated_lines(spark, larger_sample_dir), expected)
