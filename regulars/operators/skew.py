"""Handle data skew so that hot keys, such as a shared guest account, do not overload one task.

Which keys are classified as hot affects only the execution plan, never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.operators.key_filter import split_by_bloom_filter
from regulars.sources.folders import materialize

HOT_KEY_ROWS_SETTING = "spark.regulars.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000
MAX_HOT_KEYS = 10_000
MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 200_000_000

# Expected sample count for a key at the threshold; enough not to miss a key twice that size.
_SAMPLED_ROWS_PER_HOT_KEY = 100


def find_hot_keys(rows: DataFrame, key: str) -> list:
    """Return the values of ``key`` with too many rows for one task, most frequent first.

    The threshold is the larger of the hot-key setting and the row count divided by
    ``MAX_HOT_KEYS``, which bounds the list. Counts are estimated from a sample of the key column.
    """
    threshold = int(
        rows.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    sample = rows.select(key).sample(fraction, seed=0)
    key_counts = sample.filter(F.isnotnull(key)).rollup(key).count()
    candidates = key_counts.filter(F.col("count") >= fraction * threshold)
    # The first row is the rollup's grand total.
    top_counts = candidates.orderBy(F.desc("count"), F.asc_nulls_first(key)).take(
        MAX_HOT_KEYS + 1
    )
    return [
        value
        for value, count in top_counts[1:]
        if count * MAX_HOT_KEYS >= top_counts[0]["count"]
    ]


def apply_with_skew_handling(
    rows: DataFrame,
    key: str,
    transform: Callable[[DataFrame, bool], DataFrame],
    *,
    only: DataFrame | None = None,
    summarises: bool = False,
    rows_per_task: int | None = None,
) -> DataFrame:
    """Apply ``transform(df, spread)`` to normal and hot keys separately, and union the results.

    Normal keys are passed partitioned by ``key`` with ``spread=False``, so all of their aggregations
    and windows reuse one shuffle. Hot keys keep their input partitioning and get ``spread=True``;
    ``transform`` must keep them distributed across tasks. Rows with a null key are dropped.

    Args:
        only: A table of distinct keys to keep. Other rows are dropped, nearly all before any shuffle.
        summarises: Whether ``transform`` returns only a few rows per key. If so, the result stays
            partitioned by ``key``, which avoids a shuffle in the next aggregation or join.
        rows_per_task: Approximate maximum rows per task for normal keys. Spark sizes tasks by
            compressed bytes, which makes them too large if ``transform`` uses a lot of memory per row.
    """
    rows = rows.filter(f"{key} IS NOT NULL")
    hot_keys = find_hot_keys(rows, key)
    is_hot = F.col(key).isin(hot_keys)
    normal_rows = rows.filter(~is_hot)
    hot_rows = rows.filter(is_hot)
    if only is None:
        partitioned = _repartition_by_key(normal_rows, key, rows_per_task)
    else:
        candidates, _ = split_by_bloom_filter(normal_rows, only, key)
        # A semi join would be pushed below this repartition and require an extra shuffle.
        partitioned = _repartition_by_key(candidates, key, rows_per_task).join(
            only.select(key).distinct(), key
        )
        hot_rows = hot_rows.join(F.broadcast(only.filter(is_hot)), key, "left_semi")
    normal_result = transform(partitioned, False)
    if not hot_keys:
        return normal_result
    hot_result = transform(hot_rows, True)
    return normal_result.unionByName(
        hot_result.repartition(key) if summarises else hot_result
    )


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    also: Sequence[str] = (),
) -> DataFrame:
    """Join ``rows`` to a table with at most one row per ``key``, using an inner, left or semi join.

    Hot keys avoid a shuffle through a broadcast join with their lookup rows, of which there are at
    most ``MAX_HOT_KEYS``. AQE skew join optimization does not apply when ``lookup`` comes directly
    from an aggregation. If ``key`` is a hash, ``also`` lists its source columns as extra join keys.
    """
    hot_keys = find_hot_keys(rows, key)
    join_keys = [key, *also]
    if not hot_keys:
        return rows.join(lookup, join_keys, how)
    is_hot = F.col(key).isin(hot_keys)
    normal_result = rows.filter(~is_hot | F.isnull(key)).join(lookup, join_keys, how)
    hot_lookup = F.broadcast(lookup.filter(is_hot))
    return normal_result.unionByName(
        rows.filter(is_hot).join(hot_lookup, join_keys, how)
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame is within the broadcast row and byte limits."""
    row_count, size_bytes = df.selectExpr(
        "count(*)", "sum(octet_length(string(struct(*))))"
    ).first()
    return row_count <= MAX_BROADCAST_ROWS and (size_bytes or 0) <= MAX_BROADCAST_BYTES


def join_lookup(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a lookup table on a key that usually has low cardinality, such as a file or model name.

    The lookup is materialized and broadcast if it is small enough; otherwise :func:`skew_join` is used.
    """
    lookup = materialize(lookup)
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), key, how)
    return skew_join(rows, lookup, key, how)


def _repartition_by_key(
    rows: DataFrame, key: str, rows_per_task: int | None
) -> DataFrame:
    if rows_per_task is None:
        return rows.repartition(key)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(parallelism, rows.count() // rows_per_task + 1), key)
