"""Tests for the state the rescoring stream keeps for ordinary customers and hot keys."""

from datetime import date

from regulars.catalogue import FeatureSettings
from regulars.learning.forest import fit_balanced
from regulars.learning.recipe import ForestSize
from regulars.operators.features import customer_features
from regulars.plans.defaults import FEED_END
from regulars.schema import FEED_COLUMNS
from regulars.streaming.models import rescore_customers
from regulars.streaming.runner import read_stream
from tests.compare import assert_same_rows
from tests.planted import make_synthetic_customers
from tests.samples import make_dataframe, message, order


def test_only_hot_keys_are_preaggregated(spark, workspace, as_if_large, tmp_path):
    settings = FeatureSettings(FEED_END, date(2016, 1, 1))
    model = fit_balanced(
        make_synthetic_customers(spark, 200, seed=1),
        ForestSize(4, 3),
        settings=settings,
    )
    model.save(workspace.model("small"))
    customer_ids = ["guest"] * 40 + ["a", "a", "b", "silent"]
    orders = [
        order(seq, customer_id, f"2016-0{seq % 9 + 1}-05")
        for seq, customer_id in enumerate(customer_ids)
    ]
    orders_df = make_dataframe(spark, "food_orders", orders)
    inbox = str(tmp_path / "inbox")

    for batch_customer_ids in (["guest", "a", "new"], ["guest", "a", "b"]):
        new_orders = [
            order(seq, customer_id, "2017-03-03")
            for seq, customer_id in enumerate(batch_customer_ids, len(orders))
        ]
        orders += new_orders
        messages = [message(row["order_seq"], 40, "new", row) for row in new_orders]
        make_dataframe(spark, "order_feed", messages).coalesce(1).write.parquet(
            inbox, mode="append"
        )
        stream_df = read_stream(spark, inbox, FEED_COLUMNS, files_per_batch=1)
        actual_df = rescore_customers(
            orders_df, stream_df, workspace, "small", FEED_END
        ).finish()
        orders_df = orders_df.filter("raise_error('the log was read again') IS NULL")

    expected_df = model.predict(
        customer_features(make_dataframe(spark, "food_orders", orders), settings)
    )
    assert_same_rows(
        actual_df,
        expected_df.filter("customer_id != 'silent'").select(actual_df.columns),
    )
    aggregates_df = workspace.growing_table(
        "customer_scores_tally", ["customer_id"]
    ).read()
    assert {row.customer_id for row in aggregates_df.collect()} == {"guest"}
