"""Test that every text operator fully processes multi-megabyte synthetic texts with no whitespace."""

import random
import tracemalloc
from pathlib import Path

import pytest
import xxhash
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from regulars.llm import queries
from regulars.llm.imatch import Lexicon, with_fingerprints
from regulars.llm.language_model import score_documents
from regulars.llm.line_dedup import LineDedupConfig, drop_repeated_lines
from regulars.llm.mixing import assign_cyclic_weights, mix_sources
from regulars.llm.quality import resample
from regulars.llm.simhash import group_near_duplicates
from regulars.llm.spelling import extract_words
from regulars.llm.token_files import read_token_files, write_token_files
from regulars.llm.transducers import Encoder
from regulars.sources.folders import materialize
from regulars.sources.tables import create_small_table

BODY = "".join(
    random.Random(1).choices("的一是不了人我在有他这中大来上国個鬱", k=1_200_000)
)
# The credential is a dummy value for testing.
TEXTS = [f"{BODY}token=hunter22", f"{BODY}token=hunter22", f"{BODY}ending"]


@pytest.fixture(scope="module")
def docs(spark):
    df = create_small_table(spark, enumerate(TEXTS), "doc_id long, text string")
    return materialize(df.withColumn("source", F.lit("web")))


def collect_sorted_by_id(df, column):
    return [value for _, value in sorted(df.select("doc_id", column).collect())]


def test_simhash_fingerprints(docs):
    hashes = [
        int.from_bytes(xxhash.xxh64_digest(text.encode(), 42), signed=True)
        for text in TEXTS
    ]
    assert collect_sorted_by_id(group_near_duplicates(docs), "fingerprint") == hashes


def test_source_mixing(docs):
    assert (
        collect_sorted_by_id(
            mix_sources(docs, assign_cyclic_weights(docs)).documents(), "text"
        )
        == TEXTS
    )


def test_token_files(docs, workspace):
    tokenizer_path = queries.get_tokenizer_path(queries.WORD_TOKENIZER)
    output = workspace.table("tokens")
    write_token_files(docs.filter("doc_id = 0"), output, tokenizer_path, 1)
    expected = (
        Tokenizer.from_file(tokenizer_path)
        .encode(TEXTS[0], add_special_tokens=False)
        .ids
    )
    assert collect_sorted_by_id(read_token_files(output), "ids") == [[*expected, 1]]


def test_quality_scoring(spark, docs):
    labels = create_small_table(spark, [(0, 1)], "doc_id long, quality int")
    original, duplicate, other = collect_sorted_by_id(
        resample(docs, labels), "log_ratio"
    )
    assert original == duplicate > other


def test_sentencepiece_round_trip(docs):
    reference_tokenizer = SentencePieceProcessor(
        queries.get_tokenizer_path(queries.PIECE_MODEL)
    )
    row = queries.verify_piece_round_trip(docs.filter("doc_id = 0")).first()
    assert row.round_trip and row.piece_ids == reference_tokenizer.encode(TEXTS[0])


def test_encoder_peak_memory_is_bounded_by_output_size():
    encoder = Encoder(
        Path(queries.get_tokenizer_path(queries.PIECE_MODEL)).read_bytes()
    )
    tracemalloc.start()
    (ids,) = encoder.shortest_paths([BODY[:400_000]])
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 20 * len(ids)


def test_line_dedup(docs):
    assert collect_sorted_by_id(
        drop_repeated_lines(docs, LineDedupConfig(min_documents=2)), "text"
    ) == ["", "", TEXTS[2]]


def test_language_model(docs):
    assert collect_sorted_by_id(
        score_documents(docs, F.col("doc_id") == 0), "n_known"
    ) == [2, 2, 1]


def test_imatch_fingerprints(docs):
    original, duplicate, other = collect_sorted_by_id(
        with_fingerprints(docs, Lexicon.of(docs)), "fingerprint"
    )
    assert original == duplicate != other


def test_word_extraction(docs):
    assert collect_sorted_by_id(extract_words(docs), "word") == [
        "hunter",
        "token",
    ] * 2 + ["ending"]
