"""Small synthetic corpora and pure-Python reference implementations for the operator tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.sources.tables import create_small_table

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "document row copy size weight queue position count hash key word lines cut first others"
    " fingerprint root leader rank keep log_weight block shard width score trains start ids"
    " n_lines n_dropped secrets piece_ids decoded quality"
).split() + ["a.b c"]


def generate_prose(seed: int, num_words: int = 60, words_per_line: int = 12) -> str:
    """Generate synthetic sentences with a skewed word frequency distribution."""
    rng = random.Random(seed)
    syllables = "the an re on st ing er tion é ß".split()
    tokens = [
        "".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 3])))
        for _ in range(num_words)
    ]
    lines = (
        tokens[start : start + words_per_line]
        for start in range(0, num_words, words_per_line)
    )
    return "\n".join(" ".join(line).capitalize() + "." for line in lines)


EDGE_CASE_ROWS = [
    (1000, None),
    (1001, ""),
    (1002, " \t\n\v\f\r "),
    (1003, "one"),
    (1004, "Two  WORDS"),
    (1005, "ÉCOLE école İstanbul ΟΔΟΣ 😀𐍈"),
    (1011, "a\u00a0b\u2003c\u0085d\x1ce \x00 \x01 e\u0301 日本語"),
    (1006, "\n\nwindows\r\nlines\r\n\n"),
    (1007, generate_prose(7, 20_000)),
    (1008, "x" * 30_000),
    (1009, generate_prose(9)),
    (1009, generate_prose(9)),
    (1010, generate_prose(10)),
    (1010, generate_prose(11)),
    (None, generate_prose(12)),
    (None, None),
    (-(2**63), generate_prose(13)),
    (2**63 - 1, generate_prose(13)),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in ``CONFLICTING_COLUMNS``."""
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_ddl: str = ""
) -> DataFrame:
    """Create a multi-partition DataFrame with id, text, ``extra_ddl`` and conflicting columns."""
    return with_conflicting_columns(
        create_small_table(
            spark, rows, f"doc_id long, text string{extra_ddl}"
        ).repartition(3)
    )


def lower(text: str) -> str:
    """Lowercase ASCII letters only."""
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text)


def words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sort_null_safe(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by ``repr`` so that rows containing nulls are comparable."""
    return sorted(map(tuple, rows), key=repr)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final plan if ``df`` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()
