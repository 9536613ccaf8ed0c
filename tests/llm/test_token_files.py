"""Compare token files with whole-text tokenization and verify them with PyArrow's ORC reader."""

import random
import struct
import zlib
from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow import orc
from tokenizers import Tokenizer

from regulars.llm import queries, word_table
from regulars.llm.token_files import (
    TokenFileLayout,
    TextEncoder,
    read_token_files,
    write_token_files,
)
from regulars.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_null_safe,
    get_physical_plan,
    generate_prose,
)

END = 1


def encode_documents(rows, tokenizer_name=queries.WORD_TOKENIZER):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path(tokenizer_name))
    return [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, END])
        for doc_id, text in rows
    ]


def build_encoder(tokenizer_name=queries.WORD_TOKENIZER):
    return TextEncoder(
        Path(queries.get_tokenizer_path(tokenizer_name)).read_text("utf-8"), END
    )


def write_token_output(
    workspace, rows, layout=TokenFileLayout(), tokenizer_name=queries.WORD_TOKENIZER
):
    output = workspace.table("tokens")
    docs = documents(workspace.spark, rows)
    write_token_files(
        docs, output, queries.get_tokenizer_path(tokenizer_name), END, layout
    )
    return output


@pytest.mark.parametrize(
    "name, by_word", [(queries.WORD_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_round_trip_in_order(workspace, as_if_large, name, by_word):
    rng = random.Random(1)
    fragments = [
        *" \t\n\r\v\u00a0\u0301\u0085\x1cΣİ😀1.",
        "'s",
        "'",
        "ll",
        "Word",
        "<|endoftext|>",
    ]
    rows = [
        (i, "".join(rng.choices(fragments, k=300))) for i in range(100)
    ] + EDGE_CASE_ROWS
    output = write_token_output(
        workspace, rows, TokenFileLayout(shard_bytes=40_000), name
    )
    stored = read_token_files(output).orderBy("start").collect()

    assert build_encoder(name).by_word == by_word
    assert sort_null_safe((row.doc_id, row.ids) for row in stored) == sort_null_safe(
        encode_documents(rows, name)
    )
    doc_ids = [row.doc_id for row in stored]
    assert doc_ids == sorted(
        doc_ids, key=lambda doc_id: (doc_id is not None, doc_id or 0)
    )
    offset = 0
    for row in stored:
        assert (row.start, row.n_tokens) == (offset, len(row.ids))
        offset += row.n_tokens
    assert len(list(Path(output.latest().folder, "tokens").glob("*.orc"))) > 2


@pytest.mark.parametrize("known_bytes", [0, 1 << 20])
def test_encoding_is_unaffected_by_word_cache_reuse_or_eviction(
    monkeypatch, known_bytes
):
    monkeypatch.setattr(word_table, "MAX_BYTES", known_bytes)
    encoder = build_encoder()
    for texts in (
        [generate_prose(1), generate_prose(2)],
        [""],
        [generate_prose(2)],
        [generate_prose(3), generate_prose(1)],
    ):
        (ids,) = encoder.encode(pa.array(texts))
        assert list(enumerate(ids.to_pylist())) == encode_documents(enumerate(texts))


def test_stripes_are_read_in_parallel_and_pruned(spark, workspace, configure):
    rows = [(2 * i, generate_prose(i, 150)) for i in range(3000)]
    output = write_token_output(workspace, rows, TokenFileLayout(stripe_bytes=1 << 16))
    (path,) = Path(output.latest().folder, "tokens").glob("*.orc")
    orc_file = orc.ORCFile(path)
    assert (orc_file.file_version, orc_file.row_index_stride, orc_file.nstripes) == (
        "0.12",
        1024,
        3,
    )
    stripes = (orc_file.read_stripe(index).to_pylist() for index in range(3))
    assert [
        (row["doc_id"], row["ids"]) for stripe in stripes for row in stripe
    ] == encode_documents(rows)

    def count_scanned_rows(doc_id: int) -> int:
        lookup_df = spark.read.orc(str(path)).filter(f"doc_id = {doc_id}")
        lookup_df.collect()
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    # The odd ID is within a row group's min/max range, so only a Bloom filter can prune that group.
    assert (
        count_scanned_rows(2500),
        count_scanned_rows(2501),
        count_scanned_rows(-1),
    ) == (1024, 0, 0)
    configure("spark.sql.maxMetadataStringLength", "1000")
    assert "EqualTo(doc_id,2500)" in get_physical_plan(
        read_token_files(output).filter("doc_id = 2500")
    )
    configure("spark.sql.files.maxPartitionBytes", "64k")
    assert (
        read_token_files(output).selectExpr("spark_partition_id()").distinct().count()
        == 3
    )


def test_empty_input_writes_empty_table(workspace):
    assert read_token_files(write_token_output(workspace, [])).count() == 0


def test_query_reports_offsets_and_checksums(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    expected, offset = [], 0
    for doc_id, ids in sorted(encode_documents(rows)):
        expected.append(
            (doc_id, offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        offset += len(ids)
    assert sorted(queries.stored_tokens(spark, sample_dir).collect()) == expected
