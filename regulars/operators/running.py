"""Running sums, minima and maxima over groups that may be too large for one window task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from regulars.sources.folders import materialize

_BLOCK_COL = "_block"


class Aggregator(NamedTuple):
    """An aggregate function and a null-safe function that merges two of its partial results."""

    aggregate: Callable[[str], Column]
    combine: Callable[[str, str], Column]


SUM = Aggregator(F.sum, lambda a, b: F.expr(f"coalesce({a} + {b}, {a}, {b})"))
MIN = Aggregator(F.min, F.least)
MAX = Aggregator(F.max, F.greatest)


def with_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str | Column],
    aggregators: Mapping[str, Aggregator],
    spread: bool = True,
) -> DataFrame:
    """Add running aggregates for each column in ``aggregators``.

    Adds ``<column>_before``, the aggregate of the group's preceding rows (null for its first row),
    and ``<column>_overall``, the aggregate of the whole group. ``order_by`` must be unique within
    a group, and ``group_cols`` must not contain nulls.

    Without ``spread`` this is a plain window. With it, rows are range-partitioned into equal-sized
    blocks; each block's window result is then merged with the aggregate of the preceding blocks.
    """
    if not spread:
        return _with_window_aggregates(
            df, Window.partitionBy(*group_cols).orderBy(*order_by), aggregators
        )

    # Range boundaries are sampled, so materialize the blocks to keep both reads consistent.
    range_partitioned = df.repartitionByRange(*group_cols, *order_by)
    blocks = materialize(
        range_partitioned.withColumn(_BLOCK_COL, F.spark_partition_id())
    )
    # Give each block its own partition; hash partitioning would put several in the same one.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = blocks.repartitionById(num_partitions, _BLOCK_COL)
    local_aggs = _with_window_aggregates(
        repartitioned,
        Window.partitionBy(*group_cols, _BLOCK_COL).orderBy(*order_by),
        aggregators,
    )
    combined = {}
    for column, aggregator in aggregators.items():
        combined[f"{column}_before"] = aggregator.combine(
            f"{column}_carried", f"{column}_before"
        )
        combined[f"{column}_overall"] = F.coalesce(
            f"{column}_whole", f"{column}_overall"
        )
    return (
        local_aggs.join(
            F.broadcast(_carried(blocks, group_cols, aggregators)),
            [*group_cols, _BLOCK_COL],
            "left",
        )
        .withColumns(combined)
        .select(*df.columns, *combined)
    )


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str | Column],
    columns: Sequence[str],
) -> DataFrame:
    """Add :func:`with_running_aggregates` sums for groups of any size, starting each group at 0."""
    summed = with_running_aggregates(
        df, group_cols, order_by, dict.fromkeys(columns, SUM)
    )
    return summed.fillna(0, [f"{column}_before" for column in columns])


def _with_window_aggregates(
    df: DataFrame, window: WindowSpec, aggregators: Mapping[str, Aggregator]
) -> DataFrame:
    frames = {
        "before": window.rowsBetween(Window.unboundedPreceding, -1),
        "overall": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return df.withColumns(
        {
            f"{column}_{suffix}": aggregator.aggregate(column).over(frame)
            for column, aggregator in aggregators.items()
            for suffix, frame in frames.items()
        }
    )


def _carried(
    blocks: DataFrame, group_cols: Sequence[str], aggregators: Mapping[str, Aggregator]
) -> DataFrame:
    """Compute preceding-block and overall aggregates for groups that span multiple blocks.

    Only a block's first and last group can cross a block boundary, so the result has at most two
    rows per shuffle partition, regardless of the number of rows and groups.
    """
    per_block = blocks.groupBy(*group_cols, _BLOCK_COL).agg(
        *(
            aggregator.aggregate(column).alias(column)
            for column, aggregator in aggregators.items()
        )
    )
    group_window = Window.partitionBy(*group_cols)
    return (
        _with_window_aggregates(
            per_block, group_window.orderBy(_BLOCK_COL), aggregators
        )
        .withColumn("blocks", F.count("*").over(group_window))
        .filter("blocks > 1")
        .selectExpr(
            *group_cols,
            _BLOCK_COL,
            *(f"{column}_before AS {column}_carried" for column in aggregators),
            *(f"{column}_overall AS {column}_whole" for column in aggregators),
        )
    )
