"""Queries that run each operator on a full table in a data directory, with production settings.

Tokenizer files are loaded from the directory in the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.llm.clustering import KMeansConfig, cluster_vectors
from regulars.llm.cover_tree import quantise, top_inner_products
from regulars.llm.language_model import score_documents
from regulars.llm.line_dedup import drop_repeated_lines
from regulars.llm.mixing import assign_cyclic_weights, mix_sources
from regulars.llm.pieces import encode_and_verify
from regulars.llm.quality import resample
from regulars.llm.simhash import group_near_duplicates
from regulars.llm.token_files import ids_crc32, read_token_files, write_token_files
from regulars.llm.vantage_tree import nearest_neighbours
from regulars.sources.tables import read_table
from regulars.sources.workspace import Workspace

NUM_NEIGHBOURS = 5
IS_QUERY = "vec_id % 50 = 0"
QUANTISATION_SCALE = 256
IS_TRAINING_TEXT = "crc32(string(doc_id)) % 10 != 0"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
PIECE_MODEL = "piece_bpe_32k.model"
CLUSTERING = KMeansConfig(clusters=40, dimensions=64, rounds=5, seed=2)


def get_tokenizer_path(filename: str) -> str:
    """Return the path of a tokenizer file under ``TOKENIZER_DIR``."""
    tokenizer_dir = os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(tokenizer_dir, filename)


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 5 neighbours by inner product for every 50th quantised embedding."""
    vectors = quantise(read_table(spark, data_dir, "embeddings"), QUANTISATION_SCALE)
    return top_inner_products(vectors.filter(IS_QUERY), vectors, NUM_NEIGHBOURS)


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the quantised embeddings to 40 k-means clusters, with distances and inertia."""
    vectors = quantise(read_table(spark, data_dir, "embeddings"), QUANTISATION_SCALE)
    clusters = cluster_vectors(vectors, CLUSTERING)
    return clusters.members.join(F.broadcast(clusters.summary()), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id among its near duplicates."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 5 neighbours by cosine similarity for every 50th embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.filter(IS_QUERY), vectors, NUM_NEIGHBOURS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sampled word count per document, with source weights cycling through 1, 2, 3."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, assign_cyclic_weights(docs)).report()


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token ids to ORC files and read back each document's location and checksum."""
    docs = read_table(spark, data_dir, "documents")
    output = Workspace.open(spark).table("tokens")
    write_token_files(
        docs, output, get_tokenizer_path(WORD_TOKENIZER), END_OF_DOCUMENT_ID
    )
    return (
        read_token_files(output).withColumn("ids_crc32", ids_crc32("ids")).drop("ids")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight, fitted on the labels, and whether it is sampled."""
    return resample(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to its text."""
    return verify_piece_round_trip(read_table(spark, data_dir, "documents"))


def verify_piece_round_trip(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``doc_id``, ``piece_ids``, ``n_pieces``, ``round_trip`` and ``extra_cols`` per row."""
    encoded = encode_and_verify(docs, get_tokenizer_path(PIECE_MODEL))
    n_pieces = F.size("piece_ids").cast("long").alias("n_pieces")
    return encoded.select("doc_id", "piece_ids", n_pieces, "round_trip", *extra_cols)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in 10 or more documents.

    Return each document's total and dropped line counts and a digest of the remaining text.
    """
    cleaned = drop_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on a 90% split."""
    return score_documents(
        read_table(spark, data_dir, "documents"), F.expr(IS_TRAINING_TEXT)
    )
