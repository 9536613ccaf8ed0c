"""Logistic regression on whether customers return, as an interpretable baseline for the forest."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.catalogue import MISSING_DAYS_SENTINEL
from regulars.learning.blocks import VECTOR_COL
from regulars.operators.features import build_feature_array
from regulars.operators.screening import standardise
from regulars.schema import LABEL_COL
from regulars.session import cached
from regulars.sources.folders import materialize
from regulars.sources.tables import create_small_table

# Each model input is one of these expressions, log1p-transformed and then standardised.
TERMS = {
    "successes": "number_of_success_order",
    "failures": "number_of_failed_order",
    "promos": "total_promo_success_order",
    "recency": "least(greatest(days_since_last_success_order, 0), 1000)",
    "tenure": f"coalesce(nullif(days_days_between_first_last_success_order, {MISSING_DAYS_SENTINEL}), 0)",
}
_SCHEMA = "term string, coefficient double"


def fit_logistic_baseline(df: DataFrame, l2_penalty: float = 0.005) -> DataFrame:
    """Fit an L2-regularised logistic regression and return its coefficients.

    The objective is the mean logistic loss plus ``l2_penalty`` times the sum of squared weights.
    Customers with identical inputs and label are aggregated into one weighted row, which makes each
    iteration much cheaper than a full table scan. The result is empty unless both classes occur.
    """
    spark = df.sparkSession
    log_exprs = (f"log1p({expr}) AS {term}" for term, expr in TERMS.items())
    inputs = materialize(df.selectExpr(LABEL_COL, *log_exprs))
    weighted_df = standardise(inputs, list(TERMS)).groupBy(LABEL_COL, *TERMS).count()
    with cached(
        weighted_df.withColumn(
            VECTOR_COL, array_to_vector(build_feature_array(list(TERMS)))
        )
    ) as train:
        if train.select(F.count_distinct(LABEL_COL)).first()[0] < 2:
            return create_small_table(spark, [], _SCHEMA)
        model = LogisticRegression(
            featuresCol=VECTOR_COL,
            labelCol=LABEL_COL,
            weightCol="count",
            regParam=2 * l2_penalty,
            standardization=False,
            tol=1e-8,
        ).fit(train)
    terms = [
        *zip(TERMS, model.coefficients.toArray(), strict=True),
        ("intercept", model.intercept),
    ]
    return create_small_table(spark, terms, _SCHEMA)
