"""Map the spelling variants in a corpus to their more frequent forms."""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.llm.documents import sanitize_text
from regulars.llm.edit_filters import BITS_PER_LETTER, find_single_edit_pairs
from regulars.operators.skew import skew_join
from regulars.sources.folders import materialize, make_rolling_materializer

LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"


@dataclass(frozen=True)
class VariantRule:
    """Thresholds for building the vocabulary and identifying spelling variants.

    Attributes:
        min_length: Minimum word length in code points.
        min_count: Minimum number of occurrences of a word.
        ratio: Minimum frequency ratio of a form to its variant. Must exceed 1 to prevent cycles.
        filter_bits: Bloom filter bits per letter. Lower values shuffle more candidate edits but do
            not affect the result.
    """

    min_length: int = 5
    min_count: int = 3
    ratio: float = 2
    filter_bits: float = BITS_PER_LETTER

    def __post_init__(self) -> None:
        if self.min_length < 1 or self.ratio <= 1 or self.filter_bits <= 0:
            raise ValueError(
                "words need a letter, the ratio must exceed 1 and filters need bits"
            )


def extract_words(
    docs: DataFrame, min_length: int = 1, letter_pattern: str = LETTER_PATTERN
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of letters, with A-Z lowercased.

    ``letter_pattern`` is a regular expression matching one letter. Texts are read in full; null
    and empty texts produce no rows.
    """
    matches = F.regexp_extract_all(
        sanitize_text(), F.lit(f"{letter_pattern}{{{min_length},}}"), 0
    )
    lowercased = F.translate("run", ascii_uppercase, ascii_lowercase)
    # translate is slow, so apply it only to the few matches that contain uppercase letters.
    word = F.when(F.col("run").rlike("[A-Z]"), lowercased).otherwise(F.col("run"))
    return docs.select("doc_id", F.explode(matches).alias("run")).select(
        "doc_id", word.alias("word")
    )


def group_spellings(
    occurrences: DataFrame, rule: VariantRule = VariantRule()
) -> DataFrame:
    """Return ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each distinct ``word``.

    ``n`` is the word's row count, and ``n_near`` is the number of words at edit distance 1 (one
    code point inserted, deleted or substituted). The most frequent of those, with ties broken by
    code-point order, is the ``form`` if it meets ``rule.ratio``. Otherwise ``form`` and ``form_n``
    are null. ``root`` is the end of the chain of forms, or the word itself if it has no form.

    Null words and other columns are ignored. Word length is unlimited, and cost grows linearly
    with it. Empty input returns no rows.
    """
    words = occurrences.select(sanitize_text("word").alias("word"))
    counts = words.groupBy("word").agg(F.count("*").alias("n"))
    # One predicate on both columns prevents pushdown, so it runs per word, not per occurrence.
    is_eligible = (
        F.when(F.col("n") >= rule.min_count, F.length("word")) >= rule.min_length
    )
    vocabulary = materialize(counts.filter(is_eligible))

    symmetric_pair_exprs = (
        "named_struct('word', word, 'rival', (-other_n AS rarity, other AS form))",
        "named_struct('word', other, 'rival', (-n AS rarity, word AS form))",
    )
    neighbours = (
        find_single_edit_pairs(vocabulary, rule.filter_bits)
        .selectExpr(f"inline(array({', '.join(symmetric_pair_exprs)}))")
        .groupBy("word")
        .agg(F.count("*").alias("n_near"), F.min("rival").alias("rival"))
    )
    is_variant = -F.col("rival.rarity") >= rule.ratio * F.col("n")
    variants = materialize(
        vocabulary.join(neighbours.hint("merge"), "word", "left").select(
            "word",
            F.when(is_variant, F.col("rival.form")).alias("form"),
            "n",
            F.zeroifnull("n_near").alias("n_near"),
            F.when(is_variant, -F.col("rival.rarity")).alias("form_n"),
        )
    )
    return variants.join(
        _resolve_roots(variants).hint("merge"), "word", "left"
    ).selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def _resolve_roots(variants: DataFrame) -> DataFrame:
    """Find each variant's ``root`` by pointer jumping, halving the chains on every iteration."""
    links = variants.filter("form IS NOT NULL").selectExpr(
        "word", "form AS root", "true AS moved"
    )
    checkpoint = make_rolling_materializer(variants.sparkSession)
    while not links.filter("moved").isEmpty():
        next_hops = links.selectExpr("word AS root", "root AS beyond")
        updated_links = skew_join(
            links.filter("moved"), next_hops, "root", "left"
        ).selectExpr(
            "word", "coalesce(beyond, root) AS root", "beyond IS NOT NULL AS moved"
        )
        links = checkpoint(links.filter("NOT moved").unionByName(updated_links))
    return links.drop("moved")
