"""Five-stage pipeline that turns raw documents into a source-weighted corpus of token ids.

Each stage takes the session, the previous stage's documents and the data directory. All stages
except the last preserve their input columns, regardless of name. Every stage processes text without
truncation, accepts null ids and returns an empty result for empty input.

Usage: ``spark-submit corpus_pipeline.py DATA_DIR WORKSPACE``.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.llm.documents import WORD_PATTERN, sanitize_text
from regulars.llm.line_dedup import LineDedupConfig, drop_repeated_lines
from regulars.llm.mixing import assign_cyclic_weights, mix_sources, with_positions
from regulars.llm.quality import filter_by_quality
from regulars.llm.queries import verify_piece_round_trip
from regulars.llm.simhash import drop_near_duplicates
from regulars.session import build_session
from regulars.sources.tables import read_table
from regulars.sources.workspace import Workspace

# A document retaining a smaller fraction of its bytes is just a fragment of a near duplicate.
MIN_RETENTION_RATIO = 0.2


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality using importance resampling.

    Texts that are null or have no words are dropped. Duplicate rows are kept or dropped together.
    """
    return filter_by_quality(docs, read_table(spark, sf_dir, "labels"))


def strip_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines shared by at least ten documents and recompute ``n_chars``.

    The first occurrence is kept, so frequently copied text remains once, under its smallest id.
    Documents reduced to no words or to below ``MIN_RETENTION_RATIO`` are dropped, since the next
    stage could no longer match them to their originals. Null text becomes empty, and duplicate
    rows are cleaned identically.
    """
    # Pack the input columns into a struct so the operator's count columns cannot overwrite them.
    input_struct = F.struct("*").withField("text", F.lit("")).alias("others")
    sized_df = docs.select(
        "doc_id", "text", input_struct, F.octet_length(sanitize_text()).alias("size")
    )
    deduped_df = drop_repeated_lines(sized_df, LineDedupConfig(keep_first=True))
    output_struct = F.col("others").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        output_struct = output_struct.withField(
            "n_chars", F.length("text").cast("long")
        )
    has_enough_text = (
        F.octet_length("text") >= MIN_RETENTION_RATIO * F.col("size")
    ) & F.col("text").rlike(WORD_PATTERN)
    retained_df = deduped_df.filter((F.col("n_dropped") == 0) | has_enough_text)
    return retained_df.select(output_struct.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of SimHash near duplicates.

    Ties are broken by hash, and identical rows are deduplicated. Null and empty texts form one group.
    """
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources with cyclic weights 1, 2, 3, ordering rows so every prefix matches the weights.

    Each document is sampled zero to three times, with one row per sample. The null source sorts
    last, duplicate rows count as one document, texts without words are never sampled, and ties are
    broken by hash.
    """
    return mix_sources(docs, assign_cyclic_weights(docs)).documents()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's SentencePiece ids, round-trip check result, source and ``position``.

    Training should read the rows in position order. Null or empty text produces no ids.
    """
    return verify_piece_round_trip(with_positions(docs), "source", "position")


STAGES = [
    ("quality_classifier", select_by_quality),
    ("line_dedup", strip_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("sentencepiece", encode),
]


def run(
    spark: SparkSession, sf_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result as Parquet.

    Each result records its provenance, so a run in a persistent ``workspace`` resumes after the
    last completed stage and restarts if a documents or labels file has changed. Changes to the
    stage code or the tokenizer are not detected and require a new workspace.
    """
    workspace = workspace or Workspace.open(spark)
    docs = read_table(spark, sf_dir, "documents")
    origin = [
        _hash_file_metadata(docs),
        _hash_file_metadata(read_table(spark, sf_dir, "labels")),
    ]
    for name, stage in STAGES:
        table = workspace.table(name)
        if not table.exists() or table.manifest(table.latest()).get("origin") != origin:
            table.write(
                stage(spark, docs, sf_dir), describe=partial(_build_provenance, origin)
            )
        docs = table.read()
        origin = [table.latest().folder]
    return docs


def get_stage_row_counts(workspace: Workspace) -> dict[str, int]:
    """Return the row count of each stage's latest completed output in ``workspace``."""
    tables = {name: workspace.table(name) for name, _ in STAGES}
    return {
        name: table.manifest(table.latest())["rows"]
        for name, table in tables.items()
        if table.exists()
    }


def main(arguments: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline and print each stage's row count."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "workspace", help="a shared folder for the result of each stage"
    )
    args = parser.parse_args(arguments)
    spark = build_session("corpus pipeline")
    workspace = Workspace.open(spark, args.workspace)
    run(spark, args.data_dir, workspace)
    for name, row_count in get_stage_row_counts(workspace).items():
        print(f"{name}: {row_count} rows")


def _hash_file_metadata(df: DataFrame) -> int | None:
    """Hash the source files' paths, sizes and modification times without reading data columns."""
    hash_expr = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"
    return df.selectExpr(f"bit_xor(DISTINCT {hash_expr})").first()[0]


def _build_provenance(origin: list, stored: DataFrame) -> dict:
    return {"origin": origin, "rows": stored.count()}


if __name__ == "__main__":
    main()
