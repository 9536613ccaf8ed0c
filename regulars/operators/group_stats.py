"""Exact medians, distinct counts and modes for groups of any size."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regulars.functions.formulas import to_select_exprs

# Maps each aggregate function to the function that merges its partial results.
_MERGE_FUNCTIONS = {
    "count": "sum",
    "count_if": "sum",
    "sum": "sum",
    "min": "min",
    "max": "max",
}


def aggregate(
    df: DataFrame, keys: Sequence[str], agg_exprs: Mapping[str, str]
) -> DataFrame:
    """Group by ``keys`` and compute ``agg_exprs``, a mapping of output name to SQL aggregate."""
    return df.groupBy(*keys).agg(*map(F.expr, to_select_exprs(agg_exprs)))


def unbounded_window_clause(keys: Sequence[str], order_by: str) -> str:
    """Build a SQL window clause whose frame spans the whole group, sorted by ``order_by``."""
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by} {frame})"


def select_first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, exprs: Mapping[str, str]
) -> DataFrame:
    """Select ``exprs``, which may use :func:`unbounded_window_clause`, for each group's first row."""
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by}) AS _place"
    return (
        df.selectExpr(*keys, *to_select_exprs(exprs), row_number_expr)
        .filter("_place = 1")
        .drop("_place")
    )


def mode_from_counts_sql(value_col: str, count_col: str) -> str:
    """Build a SQL aggregate for the non-null mode from value counts, taking the smallest on ties."""
    return f"min_by({value_col}, (-{count_col}, {value_col})) FILTER (WHERE {value_col} IS NOT NULL)"


@dataclass(frozen=True)
class GroupStats:
    """A set of statistics to compute per group. All of them ignore nulls.

    Attributes:
        inputs: Derived columns that the statistics can reference.
        totals: SQL aggregates by output name. Each is a single call to ``count``, ``count_if``,
            ``sum``, ``min`` or ``max``, or the ``collect_set`` of a low-cardinality column.
        medians: Columns that get an interpolated ``median_<column>``. They must have low
            cardinality, such as days or hours.
        distinct: Columns that get a ``distinct_<column>`` count.
        favourites: Columns that get their mode as ``favourite_<column>``. Ties resolve to the
            smallest value.
    """

    inputs: Mapping[str, Column] = field(default_factory=dict)
    totals: Mapping[str, str] = field(default_factory=dict)
    medians: Sequence[str] = ()
    distinct: Sequence[str] = ()
    favourites: Sequence[str] = ()

    def compute(self, df: DataFrame, keys: Sequence[str], spread: bool) -> DataFrame:
        """Return one row per group. Set ``spread`` unless every group fits in a task's memory."""
        if spread:
            return self.from_tally(self.tally(df, keys), keys)
        return self._directly(df, keys)

    def _directly(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Aggregate over an unbounded window and keep one row per group.

        The rows are already co-located, but ``groupBy`` would still run a partial and a final
        aggregation and serialise every buffer in between. A window takes one step and a third less time.

        Most groups have one or two rows, too few to justify the hash tables that ``percentile``,
        ``mode`` and ``collect_set`` each build. One sorted array per column replaces all three.
        """
        window_clause = unbounded_window_clause(keys, keys[-1])
        window_exprs = {
            name: f"{expr} {window_clause}" for name, expr in self.totals.items()
        }
        for column in (*self.medians, *self.favourites, *self.distinct):
            window_exprs[f"_all_{column}"] = (
                f"sort_array(collect_list({column}) {window_clause})"
            )
        stat_exprs = {
            **{
                f"median_{column}": _median_sql(f"_all_{column}")
                for column in self.medians
            },
            **{
                f"favourite_{column}": _mode_sql(f"_all_{column}")
                for column in self.favourites
            },
            **{
                f"distinct_{column}": _count_distinct_sql(f"_all_{column}")
                for column in self.distinct
            },
        }
        # Sort for the window before deriving the inputs to keep the sorted rows narrow.
        sorted_df = df.sortWithinPartitions(*keys, keys[-1]).withColumns(
            dict(self.inputs)
        )
        groups = select_first_per_group(sorted_df, keys, keys[-1], window_exprs)
        return groups.selectExpr(*keys, *self.totals, *to_select_exprs(stat_exprs))

    def tally(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Compute partial aggregates in one scan: a totals row per group and a ``count`` per value.

        This shuffles by group and value, so no task holds a whole group. Partial aggregates from
        several inputs can be unioned.
        """
        value_cols = self._counted()
        exploded = df.withColumns(dict(self.inputs)).selectExpr(
            "*", f"explode(sequence(0, {len(value_cols)})) AS slot"
        )
        value_exprs = {
            name: f"if(slot = {slot}, {name}, NULL)"
            for slot, name in enumerate(value_cols, 1)
        }
        total_exprs = {
            name: f"{self.totals[name]} FILTER (WHERE slot = 0)"
            for name in self._mergers()
        }
        group_cols = [*keys, "slot", *map(F.expr, to_select_exprs(value_exprs))]
        return aggregate(exploded, group_cols, {"count": "count(*)", **total_exprs})

    def merge(self, partial_aggs: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Merge unioned partial aggregates that share the same group and value."""
        merge_exprs = {"count": "sum(count)", **self._mergers()}
        return aggregate(partial_aggs, [*keys, "slot", *self._counted()], merge_exprs)

    def from_tally(self, partial_aggs: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Reduce partial aggregates to one row per group. Each value must occur once per group."""
        agg_exprs = {
            **self.totals,
            **self._mergers(),
            **{
                f"median_{column}": f"percentile({column}, 0.5, count)"
                for column in self.medians
            },
            **{f"distinct_{column}": f"count({column})" for column in self.distinct},
            **{
                f"favourite_{column}": mode_from_counts_sql(column, "count")
                for column in self.favourites
            },
        }
        return aggregate(partial_aggs, keys, agg_exprs)

    def _counted(self) -> list[str]:
        """Return the columns that need value counts. ``collect_set`` is derived from these too."""
        set_cols = re.findall(r"collect_set\((\w+)\)", " ".join(self.totals.values()))
        return list(
            dict.fromkeys([*self.medians, *self.distinct, *self.favourites, *set_cols])
        )

    def _mergers(self) -> dict[str, str]:
        functions = {name: expr.partition("(")[0] for name, expr in self.totals.items()}
        return {
            name: f"{_MERGE_FUNCTIONS[function]}({name})"
            for name, function in functions.items()
            if function != "collect_set"
        }


def _median_sql(values: str) -> str:
    """Build SQL for the interpolated median of a sorted array; null if the array is empty."""
    size = f"size({values})"
    return (
        f"0.5D * get({values}, ({size} - 1) >> 1) + 0.5D * get({values}, {size} >> 1)"
    )


def _count_distinct_sql(values: str) -> str:
    """Build SQL for the number of distinct values in a sorted array."""
    all_equal = f"get({values}, 0) = try_element_at({values}, -1)"
    return f"bigint(if({all_equal}, 1, size(array_distinct({values}))))"


def _mode_sql(values: str) -> str:
    """Build SQL for the mode of a sorted array: the smallest on ties, null if the array is empty.

    A run from either end to the middle is the mode, so the scan is skipped. Otherwise the scan
    updates the mode whenever the value at ``i`` equals the value at ``i - best.length``.
    """
    middle = f"get({values}, (size({values}) - 1) >> 1)"
    longest_run = f"""aggregate(
        sequence(1, size({values}) - 1),
        struct(1 AS length, 0 AS place),
        (best, i) -> if(
            {values}[i] = {values}[i - best.length],
            struct(best.length + 1 AS length, i AS place),
            best))"""
    middle_is_mode = (
        f"{middle} <=> get({values}, 0) OR {middle} = try_element_at({values}, -1)"
    )
    return f"if({middle_is_mode}, {middle}, {values}[{longest_run}.place])"
