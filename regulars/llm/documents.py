"""Word tokenization and document key helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regulars.llm.bloom import split_by_membership
from regulars.operators.skew import fits_broadcast
from regulars.sources.folders import materialize

ASCII_WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# A decision row takes about 200 bytes when broadcast, several times its size as text.
MAX_BROADCAST_DECISIONS = 500_000


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def word_count() -> Column:
    """Count the words in the text, delimited by ASCII whitespace."""
    return F.regexp_count(sanitize_text(), F.lit(WORD_PATTERN)).cast("long")


def document_key(*extra_cols: str) -> Column:
    """Build a composite key from the document id, a hash of its text, and any ``extra_cols``.

    Unlike the id alone, the key is never null and distinguishes different texts that share an id.
    """
    # Materialized keys are read back with nullable fields. Match that type, or a join with them
    # would add a cast and reshuffle rows that are already correctly partitioned.
    text_hash = F.nullif(F.xxhash64(sanitize_text()), F.lit(None)).alias("text_hash")
    return F.struct("doc_id", text_hash, *extra_cols).alias("document")


def key_by_document(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Key each row by ``document``, nesting its columns in ``row`` to avoid name collisions."""
    return docs.select(document_key(*extra_cols), F.struct("*").alias("row"))


def deduplicate_documents(keyed_df: DataFrame, keys: DataFrame) -> DataFrame:
    """Deterministically keep one row per document from the output of :func:`key_by_document`.

    ``keys`` is a narrow DataFrame with the ``document`` key of each row. The text is shuffled only
    if ``keys`` contains duplicates.
    """
    if keys.groupBy("document").count().filter("count > 1").isEmpty():
        return keyed_df
    window = Window.partitionBy("document").orderBy(
        F.xxhash64(F.col("row").cast("string"))
    )
    return (
        keyed_df.withColumn("copy", F.row_number().over(window))
        .filter("copy = 1")
        .drop("copy")
    )


def join_decisions(
    keyed_df: DataFrame, decisions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the output of :func:`key_by_document` to a narrow table of per-``document`` decisions.

    The decisions are materialized and, if small enough, broadcast to avoid shuffling the text.
    Otherwise, left and anti joins use a Bloom filter to shuffle only the rows that may have a
    match. Other join types drop unmatched rows and use only built-in operators.
    """
    decisions = materialize(decisions)
    if decisions.count() <= MAX_BROADCAST_DECISIONS and fits_broadcast(decisions):
        return keyed_df.join(F.broadcast(decisions), "document", how)
    if how not in ("left", "left_anti"):
        return keyed_df.join(decisions, "document", how)
    candidate_df, unmatched_df = split_by_membership(keyed_df, decisions, "document")
    passthrough_df = unmatched_df.join(decisions.limit(0), "document", how)
    return candidate_df.join(decisions, "document", how).unionByName(passthrough_df)
