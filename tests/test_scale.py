"""Tests for physical query plans and the skew handling that distributes large groups across tasks."""

import random
import re

import pytest
from pyspark.sql import functions as F

from regulars.operators import favourites, skew
from regulars.operators.features import customer_features
from regulars.operators.running import MAX, MIN, SUM, with_running_aggregates
from regulars.plans import evaluation, features, retention
from regulars.plans.defaults import SETTINGS
from regulars.schema import CATEGORY_COLUMNS
from regulars.sources.tables import order_log, create_small_table
from tests.compare import assert_same_rows


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", "1000")

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark):
    """Return one million rows, a third of which share a single hot key."""
    return spark.range(0, 1_000_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, -1, id DIV 7) AS key"
    )


def test_feature_plan_has_one_shuffle_one_sort_and_no_python_udfs(
    spark, sample_dir, plan_of
):
    plan = plan_of(customer_features(order_log(spark, sample_dir), SETTINGS))
    assert (plan.count("Exchange"), plan.count("Sort ["), plan.count("FileScan")) == (
        1,
        1,
        1,
    )
    assert not re.search("Join|Python|order_note", plan)
    assert "In(is_failed, [0,1])" in plan


def test_hot_key_handling_adds_one_scan_and_no_joins(
    spark, sample_dir, plan_of, configure
):
    configure(skew.HOT_KEY_ROWS_SETTING, "100")
    plan = plan_of(customer_features(order_log(spark, sample_dir), SETTINGS))
    assert (plan.count("Exchange"), plan.count("FileScan")) == (4, 2)
    assert not re.search("Join|Python", plan)


def test_selecting_features_prunes_scanned_columns(spark, sample_dir, plan_of):
    counts_df = customer_features(order_log(spark, sample_dir), SETTINGS).select(
        "number_of_failed_order"
    )
    assert (
        "ReadSchema: struct<customer_id:string,order_date:date,is_failed:int>"
        in plan_of(counts_df)
    )


@pytest.mark.parametrize(
    "query", [evaluation.winback_targets, retention.restaurant_repeat_ranking]
)
def test_top_n_queries_apply_limit_before_shuffle(spark, sample_dir, plan_of, query):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(query(spark, sample_dir)))


@pytest.mark.parametrize(
    "query",
    [
        features.order_gaps,
        retention.failure_recovery,
        retention.derive_return_labels,
        evaluation.threshold_sweep,
    ],
)
def test_large_queries_avoid_single_partition_and_cross_joins(
    spark, awkward_dir, as_if_large, plan_of, query
):
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop",
        plan_of(query(spark, awkward_dir)),
    )


@pytest.mark.parametrize("size", [2_000, 8_000])
def test_favourite_values_partition_size_stays_bounded_as_input_grows(
    spark, monkeypatch, size
):
    monkeypatch.setattr(favourites, "ORDERS_PER_TASK", 200)
    category_exprs = (f"id % 7 AS {name}" for name in CATEGORY_COLUMNS)
    orders_df = spark.range(size).selectExpr(
        "string(id) AS customer_id", "0 AS is_failed", *category_exprs
    )
    partition_counts = (
        favourites.compute_favourite_values(orders_df)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    customers_per_partition = [
        row_count / len(CATEGORY_COLUMNS) for _, row_count in partition_counts
    ]
    assert sum(customers_per_partition) == size and max(customers_per_partition) < 260


def test_hot_keys_are_detected_by_sampling(skewed):
    assert skew.find_hot_keys(skewed, "key") == [-1]
    assert skew.find_hot_keys(skewed, "id") == []


def test_hot_key_threshold_scales_with_table_size(skewed, configure):
    configure(skew.HOT_KEY_ROWS_SETTING, "2")
    assert skew.find_hot_keys(skewed, "key") == [-1]


def test_windows_and_joins_distribute_hot_key_across_partitions(
    skewed, as_if_large, configure
):
    configure(skew.HOT_KEY_ROWS_SETTING, "50000")
    configure("spark.sql.shuffle.partitions", "32")

    def get_max_partition_fraction(df) -> float:
        hot_key_df = df.withColumn("task", F.spark_partition_id()).filter("key = -1")
        partition_sizes = [
            row[1]
            for row in hot_key_df.groupBy("task").agg(F.count(df.columns[-1])).collect()
        ]
        return max(partition_sizes) / sum(partition_sizes)

    running_totals_df = skew.apply_with_skew_handling(
        skewed,
        "key",
        lambda df, spread: with_running_aggregates(
            df, ["key"], ["id"], {"id": SUM}, spread
        ),
    )
    joined_df = skew.skew_join(skewed, skewed.groupBy("key").count(), "key")
    assert get_max_partition_fraction(running_totals_df) < 0.2
    assert get_max_partition_fraction(joined_df) < 0.2


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_joins_match_standard_joins(spark, as_if_large, monkeypatch, how):
    keys = [1] * 40 + [2] * 30 + [None] * 30 + [3, 4, 4]
    df = create_small_table(spark, enumerate(keys), "id int, key int")
    lookup_df = create_small_table(
        spark,
        [(1, "one"), (4, "four"), (5, "five"), (None, "none")],
        "key int, name string",
    )
    expected = df.join(lookup_df, "key", how).toArrow()
    assert_same_rows(skew.skew_join(df, lookup_df, "key", how), expected)
    assert_same_rows(skew.join_lookup(df, lookup_df, "key", how), expected)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 2)
    assert_same_rows(skew.join_lookup(df, lookup_df, "key", how), expected)


@pytest.mark.parametrize("descending", [False, True])
def test_blockwise_running_aggregates_match_standard_windows(
    spark, as_if_large, configure, descending
):
    configure("spark.sql.shuffle.partitions", "9")
    rng = random.Random(5)
    records = [
        (
            rng.choice("aaaaaabcd"),
            i,
            rng.choice([None, None, rng.randrange(-9, 9)]),
        )
        for i in range(300)
    ]
    records += [("nulls", i, None) for i in range(90)] + [("single", 0, 1)]
    df = create_small_table(spark, records, "key string, place int, a int").selectExpr(
        "*", "a AS b", "a AS c"
    )
    order_by = [F.desc("place") if descending else "place"]
    aggregates = {"a": SUM, "b": MIN, "c": MAX}
    assert_same_rows(
        with_running_aggregates(df, ["key"], order_by, aggregates),
        with_running_aggregates(df, ["key"], order_by, aggregates, spread=False),
    )
