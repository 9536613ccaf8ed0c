"""Tests that joins against a small key set avoid shuffling unmatched rows."""

import pytest

from regulars.jobs.upkeep import merge_feed, refresh_features
from regulars.operators import key_filter
from regulars.plans.defaults import FEED_END, SETTINGS
from regulars.sources.outputs import Output
from tests.samples import make_dataframe, message, order

ORDER_LOG = [order(seq, f"c{seq % 1000}", "2016-01-05") for seq in range(3000)]
CHANGE_FEED = [
    message(seq, 50, "void", {"order_seq": seq}) for seq in range(0, 3000, 150)
]


def count_shuffled_rows(df) -> int:
    """Execute ``df`` and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        children = node.children()
        is_shuffle = node.nodeName() == "Exchange"
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value() if is_shuffle else 0
        )
        return records_written + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize(
    ("words", "most_passed"), [(key_filter.MAX_FILTER_WORDS, 500), (1, 5001)]
)
def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(
    spark, monkeypatch, words, most_passed
):
    monkeypatch.setattr(key_filter, "MAX_FILTER_WORDS", words)
    df = spark.range(5001).selectExpr("int(nullif(id, 5000)) AS key")
    keys_df = spark.range(0, 5000, 25).selectExpr(
        "if(id = 25, 1e12, id)::bigint AS key"
    )
    splits = key_filter.split_by_bloom_filter(df, keys_df, "key")
    candidate_keys, unmatched_keys = (
        [row.key for row in split_df.collect()] for split_df in splits
    )
    assert (
        set(range(0, 5000, 25)) - {25} <= set(candidate_keys)
        and len(candidate_keys) <= most_passed
    )
    assert (
        len(candidate_keys + unmatched_keys)
        == len({*candidate_keys, *unmatched_keys})
        == 5001
    )


def test_orders_absent_from_change_feed_are_not_shuffled(spark, workspace, as_if_large):
    orders_df = make_dataframe(spark, "food_orders", ORDER_LOG)
    feed_df = make_dataframe(spark, "order_feed", CHANGE_FEED)
    merged_df = merge_feed(orders_df, feed_df, workspace)
    assert 0 < count_shuffled_rows(merged_df) < len(ORDER_LOG) / 10
    expected_seqs = [seq for seq in range(len(ORDER_LOG)) if seq % 150]
    assert sorted(row.order_seq for row in merged_df.collect()) == expected_seqs
    orders_table = workspace.keyed_table("orders", ["order_seq"])
    matched_df = orders_table.lookup(feed_df.select("order_seq"), before=1)
    assert count_shuffled_rows(matched_df) < len(
        ORDER_LOG
    ) / 10 and matched_df.count() == len(CHANGE_FEED)


def test_feature_refresh_shuffles_only_affected_customers(
    spark, workspace, as_if_large, monkeypatch
):
    shuffle_counts, original_write = [], Output.write

    def spy_write(output, rows, *args, **kwargs):
        if "current_features" in output.path:
            shuffle_counts.append(count_shuffled_rows(rows))
        return original_write(output, rows, *args, **kwargs)

    monkeypatch.setattr(Output, "write", spy_write)
    orders_df = make_dataframe(spark, "food_orders", ORDER_LOG)
    feed_df = make_dataframe(spark, "order_feed", CHANGE_FEED)
    features = refresh_features(
        orders_df, feed_df, SETTINGS, FEED_END, workspace
    ).collect()
    assert sum(row.number_of_success_order for row in features) == len(ORDER_LOG) - len(
        CHANGE_FEED
    )
    initial_count, incremental_count, date_update_count = shuffle_counts
    assert (
        initial_count == len(ORDER_LOG)
        and incremental_count < len(ORDER_LOG) / 4
        and date_update_count < len(features) / 4
    )
