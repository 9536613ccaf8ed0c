"""Tests for medians, modes and distinct counts computed from each group's sorted values."""

import re
from itertools import combinations_with_replacement

from regulars.operators.group_stats import GroupStats, aggregate
from regulars.sources.tables import create_small_table
from tests.compare import assert_same_rows


def test_group_stats_match_builtin_aggregates_with_one_collect_list(spark, capsys):
    choices = [7, None, -3, 2, 0]
    groups = (
        group
        for size in range(1, 8)
        for group in combinations_with_replacement(choices, size)
    )
    records = [(key, value) for key, group in enumerate(groups) for value in group]
    df = create_small_table(spark, records, "key int, value int")
    stats = GroupStats(medians=["value"], distinct=["value"], favourites=["value"])
    builtin_aggregates = {
        "median_value": "percentile(value, 0.5)",
        "favourite_value": "mode(value, true)",
        "distinct_value": "count(DISTINCT value)",
    }
    actual_df = stats.compute(df, ["key"], spread=False)
    actual_df.explain()
    plan = capsys.readouterr().out
    assert re.findall(r"(collect_\w+|percentile|mode)\(", plan) == ["collect_list"]
    assert_same_rows(actual_df, aggregate(df, ["key"], builtin_aggregates), tolerance=0)
