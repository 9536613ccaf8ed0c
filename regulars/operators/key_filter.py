"""Pre-filter a join input so that rows that cannot match are not shuffled.

The other side's join keys are hashed into a Bloom filter, a table of 64-bit words in which each key
sets three bits of one word. It can be broadcast even when the key set itself is far too large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# This load gives a false positive rate of about 4%, which rises once MAX_FILTER_WORDS is reached.
_KEYS_PER_WORD = 8
MAX_FILTER_WORDS = 2_000_000


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, by whether their ``key`` may be in ``keys``.

    The first result holds every match plus a few false positives, so an exact join must follow.
    ``keys`` is read more than once; materialise it first if it is expensive to compute.
    """
    cast_keys = keys.select(F.col(key).try_cast(rows.schema[key].dataType).alias(key))
    num_words = min(cast_keys.count() // _KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
    *bit_hashes, word_hash = (
        f"shiftright(xxhash64({key}), {shift})" for shift in (0, 6, 12, 18)
    )
    word_index = F.expr(f"pmod({word_hash}, {num_words})")
    bitmask = F.expr(
        " | ".join(f"shiftleft(1L, int({bit_hash} & 63))" for bit_hash in bit_hashes)
    )
    bloom = F.broadcast(
        cast_keys.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bitmask).alias("_bits")
        )
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return rows.join(bloom, might_contain, "left_semi"), rows.join(
        bloom, might_contain, "left_anti"
    )
