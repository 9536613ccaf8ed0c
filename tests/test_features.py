"""Compare customer features with hand-computed values and independent NumPy results."""

import random
import warnings
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from regulars.catalogue import (
    FEATURE_COLUMNS,
    MODEL_INPUTS,
    MISSING_DAYS_SENTINEL,
    FeatureSettings,
)
from regulars.jobs.feature_tables import (
    backfill_snapshots,
    build_feature_table,
    build_profile,
)
from regulars.operators import skew
from regulars.operators.features import customer_features, to_feature_matrix
from regulars.operators.orders import derive_order_flags
from regulars.operators.trends import compute_monthly_trends
from regulars.sources.tables import order_log
from tests.compare import assert_same_rows
from tests.samples import SCHEMAS, make_dataframe, order

SETTINGS = FeatureSettings(date(2017, 2, 28))

GOLDEN_LOG = [
    (1, "a", date(2016, 11, 5), 5, 0, 0.0, 0.0, 10.0, 7, 1, 100, 1),
    (2, "a", date(2016, 11, 20), 10, 0, 2.0, 1.0, 20.0, 7, 2, 100, 1),
    (3, "a", date(2016, 12, 10), 11, 0, 0.0, 0.0, 30.0, 8, 2, 100, 1),
    (4, "a", date(2017, 2, 1), 23, 0, 0.0, 2.0, 60.0, 9, 1, 101, 1),
    (5, "a", date(2017, 2, 2), 16, 1, 0.0, 0.0, 10.0, 7, 1, 100, 1),
    (6, "b", date(2016, 12, 31), 17, 1, 1.0, 1.0, 8.0, 5, 1, 200, 2),
    (7, "c", date(2017, 2, 28), 22, 0, None, None, 12.0, 6, 3, 300, 2),
    (8, "c", date(2017, 2, 18), 4, 0, 0.0, 0.0, 4.0, None, 3, 300, 2),
]
PROFILES = [("a", "success"), ("a", "failed"), ("b", "failed"), ("c", "success")]
GOLDEN_VALUES = {
    "number_of_{}_order": [4, 1, 1, 2],
    "avg_{}_order_timestamp": [1481284800, 1485993600, 1483142400, 1487808000],
    "stddev_{}_order_timestamp": [3321253.1611, 0, 0, 610940.2589],
    "median_{}_order_timestamp": [1480464000, 1485993600, 1483142400, 1487808000],
    "avg_{}_order_hour": [12.25, 16, 17, 13],
    "stddev_{}_order_hour": [7.6322, 0, 0, 12.7279],
    "median_{}_order_hour": [10.5, 16, 17, 13],
    "avg_days_between_{}_order": [29.3333, 0, 0, 10],
    "total_free_delivery_{}_order": [2, 1, 0, 1],
    "total_promo_{}_order": [1, 0, 1, 1],
    "total_breakfast_{}_order": [2, 0, 0, 0],
    "total_lunch_{}_order": [1, 1, 0, 0],
    "total_dinner_{}_order": [0, 0, 1, 1],
    "total_supper_{}_order": [1, 0, 0, 1],
    "avg_voucher_amount_{}_order": [0.5, 0, 1, 0],
    "total_delivery_fee_{}_order": [3, 0, 1, 0],
    "avg_amount_paid_{}_order": [30, 10, 8, 8],
    "total_amount_paid_{}_order": [120, 10, 8, 16],
    "number_distinct_restaurant_id_{}_order": [3, 1, 1, 1],
    "most_favourite_restaurant_id_{}_order": [7, 7, 5, 6],
    "most_favourite_payment_id_{}_order": [1, 1, 1, 3],
    "slope_{}_order": [-0.2857, 0.125, 0.25, 0.25],
    "intercept_order_{}_order": [2, 0.5, 0.5, 1],
    "slope_amount_paid_{}_order": [10.7143, 1.25, 2, 2],
    "intercept_amount_paid_{}_order": [15, 5, 4, 8],
    "days_since_last_{}_order": [27, 26, 59, 0],
    "days_days_between_first_last_{}_order": [88, 0, 0, 10],
}


@pytest.fixture(scope="module")
def golden_log(spark):
    return make_dataframe(
        spark,
        "food_orders",
        [dict(zip(SCHEMAS["food_orders"], row)) for row in GOLDEN_LOG],
    )


@pytest.fixture(scope="module")
def golden(golden_log):
    return {
        row.customer_id: row
        for row in customer_features(golden_log, SETTINGS).collect()
    }


@pytest.mark.parametrize("pattern", GOLDEN_VALUES)
def test_features_match_hand_computed_values(golden, pattern):
    values = [golden[customer][pattern.format(status)] for customer, status in PROFILES]
    assert values == pytest.approx(GOLDEN_VALUES[pattern], rel=0, abs=1e-4)


def test_missing_status_is_filled_with_defaults(golden):
    for name, data_type in FEATURE_COLUMNS.items():
        if "success" in name:
            expected = (
                None
                if data_type == "date"
                else MISSING_DAYS_SENTINEL if name.startswith("days_") else 0
            )
            assert golden["b"][name] == expected, name


def test_schema_matches_catalogue(golden_log):
    features_df = customer_features(golden_log, SETTINGS)
    assert features_df.dtypes == [("customer_id", "string"), *FEATURE_COLUMNS.items()]
    assert to_feature_matrix(features_df).columns == ["customer_id", *MODEL_INPUTS]
    assert len(MODEL_INPUTS) == 76


def test_legacy_settings_change_only_order_gaps_and_supper_counts(golden_log, golden):
    changed = {
        (row.customer_id, name): value
        for row in customer_features(
            golden_log, FeatureSettings.legacy(SETTINGS.as_of)
        ).collect()
        for name, value in row.asDict().items()
        if value != golden[row.customer_id][name]
    }
    assert changed == {
        ("a", "total_supper_success_order"): 0,
        ("c", "total_supper_success_order"): 0,
        ("c", "avg_days_between_success_order"): -10,
    }


def test_missing_columns_raise_value_error(golden_log):
    with pytest.raises(ValueError, match="delivery_fee, city_id"):
        customer_features(golden_log.drop("city_id", "delivery_fee"), SETTINGS)


def test_job_writes_feature_columns_and_logs_profile_counts(
    golden_log, workspace, caplog
):
    with caplog.at_level("INFO", "regulars"):
        build_feature_table(golden_log, SETTINGS, workspace)
    assert caplog.messages == [
        "success profile: 2 customers",
        "failed profile: 2 customers",
    ]
    assert workspace.table("customer_features").read().columns == [
        "customer_id",
        *FEATURE_COLUMNS,
    ]


def test_settings_round_trip_through_json():
    for settings in (
        SETTINGS,
        FeatureSettings(date(2020, 1, 2), date(2014, 3, 1), False, True),
    ):
        assert FeatureSettings.from_json(settings.to_json()) == settings


def test_each_hour_maps_to_one_meal_and_future_dates_do_not_overflow(spark):
    hours = [*range(-1, 25), None]
    orders_df = make_dataframe(
        spark,
        "food_orders",
        [order(i, "a", "2140-01-01", order_hour=h) for i, h in enumerate(hours)],
    )
    rows = derive_order_flags(orders_df).orderBy("order_seq").collect()
    meals = [
        "".join(
            meal[0] * row[f"is_{meal}_order"]
            for meal in ("breakfast", "lunch", "dinner", "supper")
        )
        for row in rows
    ]
    assert meals == [*"s" * 6, *"b" * 6, *"l" * 6, *"d" * 6, *"s" * 2, ""]
    assert (
        rows[0].order_timestamp == (date(2140, 1, 1) - date(1970, 1, 1)).total_seconds()
    )


def test_trends_match_least_squares_solver(spark):
    rng = random.Random(3)
    series = {
        f"c{size}": {
            x: round(rng.uniform(-5, 90), 2) for x in rng.sample(range(1, 13), size)
        }
        for size in range(1, 13)
    }
    orders = [
        order(0, customer_id, f"2016-{x:02d}-15", amount_paid=y)
        for customer_id, points in series.items()
        for x, y in points.items()
    ]
    rows = compute_monthly_trends(
        make_dataframe(spark, "food_orders", orders)
    ).collect()
    assert len(rows) == len(series)
    for row in rows:
        points = series[row.customer_id]
        with warnings.catch_warnings():
            warnings.simplefilter("ignore", np.exceptions.RankWarning)
            expected = np.polyfit(list(points), list(points.values()), 1)
        assert [row.slope_amount_paid, row.intercept_amount_paid] == pytest.approx(
            expected
        )


def test_features_are_bit_identical_across_partitionings(
    spark, sample_dir, configure, monkeypatch
):
    orders_df = order_log(spark, sample_dir)
    baseline = customer_features(orders_df, SETTINGS).toArrow()
    shuffled_df = orders_df.repartition(7).sortWithinPartitions(F.desc("amount_paid"))
    configure(skew.HOT_KEY_ROWS_SETTING, "10")
    assert_same_rows(customer_features(shuffled_df, SETTINGS), baseline, tolerance=0)
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 2)
    assert_same_rows(customer_features(shuffled_df, SETTINGS), baseline, tolerance=0)


def test_backfill_ignores_future_orders_and_skips_completed_cutoffs(spark, workspace):
    early_cutoff = date(2016, 5, 31)
    late_cutoff = date(2016, 8, 31)
    initial_orders = [order(1, "a", "2016-05-31"), order(2, "b", "2016-01-01")]
    new_orders = [
        order(3, "a", "2016-08-29"),
        order(4, "b", "2016-08-30"),
        order(5, "c", "2016-06-01"),
    ]
    initial_orders.append(order(6, None, "2016-12-31"))
    initial_df = backfill_snapshots(
        make_dataframe(spark, "food_orders", initial_orders), [early_cutoff], workspace
    )

    orders_df = make_dataframe(spark, "food_orders", initial_orders + new_orders)
    resumed_df = backfill_snapshots(orders_df, [early_cutoff, late_cutoff], workspace)
    assert_same_rows(resumed_df.filter(F.col("cutoff") == early_cutoff), initial_df)
    assert resumed_df.filter(F.col("cutoff") == late_cutoff).count() == 3

    rebuilt_df = backfill_snapshots(orders_df, [early_cutoff], workspace, replace=True)
    assert dict(
        rebuilt_df.select("customer_id", "is_returning_customer").collect()
    ) == {"a": 1, "b": 0}
    assert_same_rows(
        rebuilt_df.drop("is_returning_customer"),
        initial_df.drop("is_returning_customer"),
    )


def test_incomplete_labels_warn_and_are_recomputed_after_new_orders(spark, workspace):
    cutoff = date(2016, 5, 31)
    orders = [order(1, "a", "2016-05-31")]
    for _ in range(2):
        with pytest.warns(UserWarning, match="unfinished"):
            backfill_snapshots(
                make_dataframe(spark, "food_orders", orders), [cutoff], workspace
            )
    assert workspace.table("feature_snapshots", "2016-05-31").latest().number == 1
    updated_df = make_dataframe(
        spark, "food_orders", [*orders, order(2, "a", "2016-08-29")]
    )
    assert (
        backfill_snapshots(updated_df, [cutoff], workspace)
        .first()
        .is_returning_customer
        == 1
    )


def test_profile_counts_are_recorded_in_manifests(spark, workspace):
    rows = [
        order(1, "a", "2016-05-31"),
        order(2, "b", None),
        order(3, "b", None, is_failed=1),
    ]
    build_feature_table(make_dataframe(spark, "food_orders", rows), SETTINGS, workspace)
    build_profile(
        make_dataframe(spark, "food_orders", rows), SETTINGS, "failed", workspace
    )
    feature_table = workspace.table("customer_features")
    failed_table = workspace.table("failed_profile")
    assert feature_table.manifest(feature_table.latest())["customers"] == {
        "success": 2,
        "failed": 1,
    }
    assert failed_table.manifest(failed_table.latest())["customers"] == {"failed": 1}
