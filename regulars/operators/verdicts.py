"""Evaluate logged predictions across models and select win-back targets from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regulars.functions.dates import utc_date
from regulars.functions.money import MICROS_PER_UNIT, to_micros
from regulars.operators.curves import MODEL_COL
from regulars.operators.favourites import compute_success_favourites
from regulars.operators.group_stats import aggregate, mode_from_counts_sql
from regulars.operators.labels import clean_labels
from regulars.operators.metrics import (
    compute_binary_f1,
    rank_by_mean_f1,
    with_f1_interval,
)
from regulars.operators.orders import filter_customer_orders
from regulars.operators.skew import skew_join
from regulars.schema import CUSTOMER_COL, LABEL_COL


def filter_binary_predictions(predictions: DataFrame) -> DataFrame:
    """Keep rows with a customer ID and a predicted class of 0 or 1, renamed to ``prediction``."""
    valid_predictions = predictions.filter(
        f"predicted_class IN (0, 1) AND {CUSTOMER_COL} IS NOT NULL"
    )
    return valid_predictions.withColumnRenamed("predicted_class", "prediction")


def join_predictions_to_labels(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Join each binary prediction to its customer's label, keeping repeated predictions."""
    return skew_join(
        filter_binary_predictions(predictions), clean_labels(labels), CUSTOMER_COL
    )


def join_scores_to_labels(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Join each score in [0, 1] to its customer's label, keeping repeated predictions."""
    return skew_join(
        predictions.filter("score BETWEEN 0 AND 1"), clean_labels(labels), CUSTOMER_COL
    )


def compute_f1_by_city(
    predictions: DataFrame, labels: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute confusion counts and F1 per model and customer's favourite city (0 if unknown)."""
    customers = clean_labels(labels).join(
        compute_success_favourites(orders, ["city_id"]), CUSTOMER_COL, "left"
    )
    labelled = skew_join(
        filter_binary_predictions(predictions),
        customers.fillna(0, ["city_id"]),
        CUSTOMER_COL,
    )
    return compute_binary_f1(labelled, [MODEL_COL, "city_id"])


def rank_models(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Rank the models by the unweighted mean of their daily F1 scores."""
    labelled = join_predictions_to_labels(predictions, labels).withColumn(
        "day", utc_date("scored_at")
    )
    return rank_by_mean_f1(
        compute_binary_f1(labelled, [MODEL_COL, "day"]), [MODEL_COL]
    ).withColumnsRenamed({"trials": "scored_days", "rank": "model_rank"})


def compute_f1_confidence_intervals(
    predictions: DataFrame, labels: DataFrame
) -> DataFrame:
    """Compute each model's F1 and 95% confidence interval from its latest prediction per customer."""
    f1_scores = compute_binary_f1(
        _get_latest_labelled_predictions(predictions, labels), [MODEL_COL]
    )
    return with_f1_interval(f1_scores).selectExpr(
        MODEL_COL, "tp + fp + fn + tn AS customers", "f1", "f1_low", "f1_high"
    )


def compare_with_champion(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Compare each challenger with the top model from :func:`rank_models` on customers both scored.

    Models that scored different customers can differ in F1 through sampling noise, so this runs a
    paired test on their latest predictions. McNemar's ``z_score`` is above 1.96 if the challenger
    is significantly more accurate, below -1.96 if the champion is, and null if they never disagree.
    """
    best_model = rank_models(predictions, labels).filter("model_rank = 1").first()
    champion_name = F.lit(best_model and best_model.model_name).cast("string")
    latest_predictions = _get_latest_labelled_predictions(
        predictions, labels
    ).withColumn("hit", F.expr(f"prediction = {LABEL_COL}"))
    champion_predictions = latest_predictions.filter(
        F.col(MODEL_COL) == champion_name
    ).selectExpr(CUSTOMER_COL, f"{MODEL_COL} AS champion", "hit AS champion_hit")
    paired = latest_predictions.filter(F.col(MODEL_COL) != champion_name).join(
        champion_predictions, CUSTOMER_COL
    )
    agg_exprs = {
        "customers": "count(*)",
        "wins": "count_if(hit AND NOT champion_hit)",
        "losses": "count_if(champion_hit AND NOT hit)",
    }
    return aggregate(paired, [MODEL_COL, "champion"], agg_exprs).selectExpr(
        "*", "try_divide(wins - losses, sqrt(wins + losses)) AS z_score"
    )


def select_winback_targets(
    predictions: DataFrame, orders: DataFrame, max_per_city: int = 100
) -> DataFrame:
    """Select each city's highest-spending customers whose latest prediction is churn."""
    latest_predictions = aggregate(
        filter_binary_predictions(predictions),
        [CUSTOMER_COL],
        {
            "verdict": "max_by(prediction, prediction_id)",
            "prediction_id": "max(prediction_id)",
        },
    )
    customer_city_totals = (
        filter_customer_orders(orders, "success")
        .groupBy(CUSTOMER_COL, "city_id")
        .agg(
            F.count("*").alias("visits"), F.sum(to_micros("amount_paid")).alias("paid")
        )
    )
    customer_spend = aggregate(
        customer_city_totals,
        [CUSTOMER_COL],
        {
            "city_id": f"coalesce({mode_from_counts_sql('city_id', 'visits')}, 0)",
            "spend": f"round(coalesce(sum(paid), 0) / {MICROS_PER_UNIT}, 2)",
        },
    )
    # Spark applies the per-city rank limit within each task before shuffling for this window.
    spend_window = Window.partitionBy("city_id").orderBy(F.desc("spend"), CUSTOMER_COL)
    return (
        customer_spend.join(latest_predictions.filter("verdict = 0"), CUSTOMER_COL)
        .withColumn("city_rank", F.row_number().over(spend_window))
        .filter(F.col("city_rank") <= max_per_city)
        .select(CUSTOMER_COL, "city_id", "city_rank", "spend", "prediction_id")
    )


def _get_latest_labelled_predictions(
    predictions: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return each model's latest binary prediction for each labelled customer."""
    latest_predictions = aggregate(
        filter_binary_predictions(predictions),
        [MODEL_COL, CUSTOMER_COL],
        {"prediction": "max_by(prediction, prediction_id)"},
    )
    return latest_predictions.join(clean_labels(labels), CUSTOMER_COL)
