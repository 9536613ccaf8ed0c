"""Check that broadcast, Bloom-filtered and shuffle joins of decisions to documents agree."""

import pytest
from pyspark.sql import functions as F

from regulars.llm import bloom
from regulars.llm.bloom import split_by_membership
from regulars.llm.documents import join_decisions, key_by_document
from regulars.operators import skew
from regulars.sources.folders import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_null_safe

ROWS = [(i, f"text {i}") for i in range(900)] + EDGE_CASE_ROWS
HAS_VERDICT = "coalesce(document.doc_id % 10 = 0, true)"


@pytest.fixture(scope="module")
def rows(spark):
    return materialize(key_by_document(documents(spark, ROWS)))


@pytest.mark.parametrize(
    "broadcast_rows, filter_words",
    [(1000, 1000), (0, 1000), (0, 8), (0, 1)],
    ids=["broadcast", "filtered", "crowded filter", "no filter"],
)
def test_join_strategies_return_same_rows(
    rows, as_if_large, monkeypatch, broadcast_rows, filter_words
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(bloom, "MAX_BROADCAST_WORDS", filter_words)
    decisions_df = (
        rows.filter(HAS_VERDICT)
        .select("document", F.lit(True).alias("judged"))
        .distinct()
    )
    expected = [
        (doc_id, text, (doc_id or 0) % 10 == 0 or None) for doc_id, text in ROWS
    ]

    joined_df = join_decisions(rows, decisions_df, "left").select(
        "row.doc_id", "row.text", "judged"
    )
    assert sort_null_safe(joined_df.collect()) == sort_null_safe(expected)
    unmatched_df = join_decisions(rows, decisions_df, "left_anti").select(
        "row.doc_id", "row.text"
    )
    assert sort_null_safe(unmatched_df.collect()) == sort_null_safe(
        row[:2] for row in expected if not row[2]
    )


def test_bloom_filter_excludes_nearly_all_documents_without_decision(rows):
    candidates_df, non_members_df = split_by_membership(
        rows, rows.filter(HAS_VERDICT), "document"
    )
    assert non_members_df.filter(HAS_VERDICT).isEmpty()
    assert candidates_df.filter(f"NOT {HAS_VERDICT}").count() < len(ROWS) / 50
    assert candidates_df.count() + non_members_df.count() == len(ROWS)


def test_empty_member_set_yields_no_candidates(rows):
    candidates_df, non_members_df = split_by_membership(rows, rows.limit(0), "document")
    assert candidates_df.isEmpty() and non_members_df.count() == len(ROWS)
