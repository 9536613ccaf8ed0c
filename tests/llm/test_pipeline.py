"""Test the output of each corpus pipeline stage, including on edge-case inputs."""

from collections import Counter
from operator import itemgetter

import pytest

import corpus_pipeline
from regulars.llm.mixing import assign_cyclic_weights, mix_sources, with_positions
from regulars.operators import skew
from regulars.sources.folders import materialize
from regulars.sources.tables import create_small_table, get_table_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    get_physical_plan,
    generate_prose,
    words,
)

LICENCE = "Restthe on an ingre."
EXTRA_COLUMNS_DDL = ", source string, n_chars long"


def run_and_collect_stages(spark, data_dir, rows):
    label_rows = [
        (doc_id, int(doc_id < 200))
        for doc_id in [*range(0, 100, 2), *range(200, 230, 2)]
    ]
    labels = create_small_table(spark, label_rows, "doc_id long, quality int")
    labels.write.parquet(get_table_path(data_dir, "labels"))
    sources = ["web", "web", "web", "web", "wiki", None]
    docs = documents(
        spark,
        [(*row, sources[(row[0] or 0) % 6], None) for row in rows],
        EXTRA_COLUMNS_DDL,
    )
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return [result.collect() for result in results[1:]]


@pytest.mark.parametrize("broadcast_rows", [10_000, 0], ids=["broadcast", "shuffled"])
def test_each_stage_produces_expected_output(
    spark, tmp_path, as_if_large, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    clean = [
        (i, generate_prose(i) + f"\n{LICENCE}" * (i >= 80)) for i in range(20, 100)
    ]
    duplicates = [
        (110, generate_prose(20)),
        (111, generate_prose(21).replace("\n", " ")),
    ]
    bulk_duplicates = [(120 + i, generate_prose(120)) for i in range(30)]
    # Synthetic low-quality documents.
    low_quality = [
        (i, "!! ".join(words(generate_prose(i))).upper()) for i in range(200, 230)
    ]
    filtered, line_deduped, near_deduped, mixed, encoded = run_and_collect_stages(
        spark, str(tmp_path), clean + duplicates + bulk_duplicates + low_quality
    )

    assert {row.doc_id for row in filtered} == set(
        dict(clean + duplicates + bulk_duplicates)
    )
    assert {row.doc_id for row in line_deduped} == set(
        dict(clean + duplicates + bulk_duplicates[:1])
    )
    assert [row.doc_id for row in line_deduped if LICENCE in row.text] == [80]
    assert all(
        row.n_chars == len(row.text) and row.n_lines == "extra" for row in line_deduped
    )
    assert sorted(row.doc_id for row in near_deduped) == sorted(
        dict(clean + bulk_duplicates[:1])
    )
    assert set(mixed) < set(near_deduped)
    source_counts = Counter(row.source for row in mixed)
    assert source_counts["web"] < source_counts["wiki"] < source_counts[None]
    assert Counter(row.doc_id for row in encoded) == Counter(
        row.doc_id for row in mixed
    )
    assert all(row.round_trip and row.n_pieces for row in encoded)


@pytest.mark.parametrize("copies", [3, 12])
def test_dedup_keeps_one_near_duplicate_intact_without_shuffling_text(
    spark, as_if_large, copies
):
    lines = generate_prose(1, 3000).split("\n")
    variants = (
        lines[:i] + [f"{lines[i]} edit{i}"] + lines[i + 1 :] for i in range(copies)
    )
    rows = [*enumerate(map("\n".join, variants)), (99, generate_prose(99))]
    docs = materialize(documents(spark, rows))
    for _, stage in corpus_pipeline.STAGES[1:3]:
        result = stage(spark, docs, "")
        assert "Exchange hashpartitioning" not in get_physical_plan(result)
        docs = materialize(result)
    assert sorted(docs.select("doc_id", "text").collect()) == [rows[0], rows[-1]]


def test_stored_output_preserves_mixing_order(spark, tmp_path, workspace, configure):
    configure("spark.sql.shuffle.partitions", "7")
    rows = [
        (i, generate_prose(i, 30 + i % 50), "abbccc"[i % 6] if i % 5 else "a", 0)
        for i in range(400)
    ]
    documents(spark, rows, EXTRA_COLUMNS_DDL).write.parquet(
        get_table_path(tmp_path, "documents")
    )
    create_small_table(spark, [], "doc_id long, quality int").write.parquet(
        get_table_path(tmp_path, "labels")
    )
    result = corpus_pipeline.run(spark, str(tmp_path), workspace).collect()
    result.sort(key=itemgetter("position"))

    deduped = workspace.table("simhash_near_dedup").read()
    draws = mix_sources(deduped, assign_cyclic_weights(deduped)).draws
    assert len(workspace.table("source_mixing").read().inputFiles()) == 7
    assert list(enumerate(row.doc_id for row in result)) == sorted(
        draws.select("position", "document.doc_id").collect()
    )
    tokens_by_source = Counter()
    for position, row in enumerate(result):
        tokens_by_source[row.source] += len(words(rows[row.doc_id][1]))
        virtual_times = [
            tokens_by_source[source] / weight
            for weight, source in enumerate("abc", start=1)
        ]
        assert (
            row.position == position and max(virtual_times) - min(virtual_times) <= 80
        )


def test_with_positions_numbers_unmaterialized_rows_in_input_order(spark):
    numbered = with_positions(
        spark.range(0, 50, 1, 12).selectExpr("id", "'own' AS position")
    )
    assert sorted(numbered.collect()) == [(i, i) for i in range(50)]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd rows", "no rows"])
def test_handles_edge_case_and_empty_inputs(spark, tmp_path, rows):
    filtered, *_, mixed, encoded = run_and_collect_stages(spark, str(tmp_path), rows)
    assert len(filtered) == sum(bool(words(text)) for _, text in rows)
    assert len(encoded) == len(mixed) and bool(mixed) == bool(rows)
    assert all(row.round_trip for row in encoded)


def test_resumes_after_interruption_and_restarts_on_new_input(
    spark, tmp_path, workspace, monkeypatch, capsys
):
    data_dir, calls = str(tmp_path), []

    def append_rows(table, *doc_ids):
        df = create_small_table(spark, zip(doc_ids), "doc_id long")
        df.write.mode("append").parquet(get_table_path(data_dir, table))

    def make_stage(name, condition):
        def filter_docs(spark, docs, sf_dir):
            calls.append(name)
            if calls == ["even", "high"]:
                raise InterruptedError
            return docs.filter(condition)

        return name, filter_docs

    def rerun():
        n_previous_calls = len(calls)
        result = corpus_pipeline.run(spark, data_dir, workspace)
        return calls[n_previous_calls:], sorted(row.doc_id for row in result.collect())

    stages = [make_stage("even", "doc_id % 2 = 0"), make_stage("high", "doc_id > 2")]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    append_rows("documents", 1, 2, 3, 4)
    append_rows("labels")
    with pytest.raises(InterruptedError):
        rerun()
    assert corpus_pipeline.get_stage_row_counts(workspace) == {"even": 2}
    assert rerun() == (["high"], [4])
    assert rerun() == ([], [4])
    append_rows("documents", 6)
    assert rerun() == (["even", "high"], [4, 6])
    append_rows("labels", 6)
    assert rerun() == (["even", "high"], [4, 6])
    corpus_pipeline.main([data_dir, workspace.root])
    assert capsys.readouterr().out == "even: 3 rows\nhigh: 2 rows\n"


def test_pipeline_end_to_end(spark, sample_dir):
    encoded = corpus_pipeline.run(spark, sample_dir).collect()
    assert len(encoded) > 100 and all(row.round_trip for row in encoded)
    assert sorted(row.position for row in encoded) == list(range(len(encoded)))
