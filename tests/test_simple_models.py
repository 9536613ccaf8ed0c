"""Tests for the logistic baseline and customer segmentation against NumPy references."""

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from regulars.catalogue import MISSING_DAYS_SENTINEL
from regulars.learning.recipe import Recipe
from regulars.learning.segments import segment_customers
from regulars.plans import features_sql, models, retention_sql
from regulars.plans.defaults import LOG_END
from regulars.schema import LABEL_COL
from tests.compare import assert_same_rows, run_duckdb
from tests.samples import make_dataframe, order


def log_standardise(*columns) -> np.ndarray:
    values = np.log1p(np.column_stack(columns).astype(float))
    return (values - values.mean(axis=0)) / values.std(axis=0)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_logistic_coefficients_match_newtons_method(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = f"FROM ({features_sql.wide_features_sql()}) JOIN {features_sql.LABELS} USING (customer_id)"
    train_pdf = run_duckdb(data_dir, sql).to_pandas()
    scaled_features = log_standardise(
        train_pdf.number_of_success_order,
        train_pdf.number_of_failed_order,
        train_pdf.total_promo_success_order,
        train_pdf.days_since_last_success_order.clip(0, 1000),
        train_pdf.days_days_between_first_last_success_order.replace(
            MISSING_DAYS_SENTINEL, 0
        ),
    )
    x = np.column_stack([scaled_features, np.ones(len(train_pdf))])
    y = train_pdf[LABEL_COL].to_numpy()
    l2_penalty = np.diag([0.01] * 5 + [0])
    weights = np.zeros(6)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = (x.T * p * (1 - p)) @ x / len(y) + l2_penalty
        weights -= np.linalg.solve(
            hessian, x.T @ (p - y) / len(y) + l2_penalty @ weights
        )
    terms = ["successes", "failures", "promos", "recency", "tenure", "intercept"]
    coefficients = dict(models.logistic_baseline(spark, data_dir).collect())
    assert coefficients == pytest.approx(
        dict(zip(terms, weights, strict=True)), abs=2e-4
    )


def test_segmentation_converges_and_is_deterministic(spark, larger_sample_dir):
    segments = models.customer_segments(spark, larger_sample_dir).toArrow()
    customers_pdf = segments.to_pandas().merge(
        run_duckdb(larger_sample_dir, retention_sql.RFM_SCORES).to_pandas(), how="outer"
    )
    points = customers_pdf[["z_recency", "z_orders", "z_spend"]]
    assert np.allclose(
        points,
        log_standardise(
            customers_pdf.recency_days,
            customers_pdf.order_count,
            customers_pdf.spend.clip(0),
        ),
        atol=1e-7,
    )

    centroids = points.groupby(customers_pdf.segment).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert np.mean(squared_distances.argmin(axis=1) == customers_pdf.segment) > 0.995
    assert squared_distances.min(axis=1).sum() < 0.27 * 3 * len(customers_pdf)
    assert_same_rows(
        models.customer_segments(spark, larger_sample_dir), segments, tolerance=0
    )


def test_segmentation_matches_mllib_with_at_most_one_task_per_core(spark, monkeypatch):
    num_cores = spark.sparkContext.defaultParallelism
    task_counts = []
    original_reduce = RDD.reduce

    def reduce_spy(rdd, func):
        task_counts.append(rdd.getNumPartitions())
        return original_reduce(rdd, func)

    monkeypatch.setattr(Recipe, "partitions", lambda *_: 2 * num_cores)
    monkeypatch.setattr(RDD, "reduce", reduce_spy)
    orders = [
        order(
            n, str(n * n % 397), f"2016-0{n % 9 + 1}-1{n % 7}", amount_paid=n % 53 + 1.0
        )
        for n in range(500)
    ]
    segments_df = segment_customers(
        make_dataframe(spark, "food_orders", orders), LOG_END, starts=1, seed=3
    )
    assert len(task_counts) > 1 and max(task_counts) <= num_cores

    repartitioned_df = segments_df.repartition(
        2 * num_cores, "customer_id"
    ).sortWithinPartitions("customer_id")
    feature_vector = array_to_vector(F.array("z_recency", "z_orders", "z_spend"))
    features_df = repartitioned_df.withColumn("features", feature_vector)
    reference_model = KMeans(k=5, solver="row", maxIter=300, tol=1e-3, seed=3).fit(
        features_df
    )
    assert (
        reference_model.transform(features_df).where("segment != prediction").isEmpty()
    )


@pytest.mark.parametrize("months", [[1], [1, 2], [1, 1, 2, 3]])
def test_small_input_yields_one_segment_per_distinct_point(spark, months):
    orders = [
        order(seq, str(seq), f"2016-0{month}-01") for seq, month in enumerate(months)
    ]
    segments_pdf = segment_customers(
        make_dataframe(spark, "food_orders", orders), LOG_END
    ).toPandas()
    assert len(segments_pdf) == len(months)
    assert (
        segments_pdf.segment.nunique()
        == len(segments_pdf.groupby(["z_recency", "segment"]))
        == len(set(months))
    )


def test_empty_input_returns_empty_results(spark, empty_dir):
    assert models.logistic_baseline(spark, empty_dir).isEmpty()
    assert models.customer_segments(spark, empty_dir).isEmpty()
