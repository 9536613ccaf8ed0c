"""Streaming model jobs: customer rescoring on new orders and live prediction evaluation."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regulars.catalogue import FeatureSettings
from regulars.functions.dates import utc_date
from regulars.learning.forest import ReturnModel
from regulars.operators.features import pivot_status_profiles
from regulars.operators.feed import filter_new_orders
from regulars.operators.group_stats import aggregate
from regulars.operators.labels import clean_labels
from regulars.operators.metrics import OUTCOMES, with_f1
from regulars.operators.orders import filter_customer_orders
from regulars.operators.profiles import (
    merge_tallies,
    build_partial_profiles,
    finalise_profiles,
    build_status_profiles,
)
from regulars.operators.skew import find_hot_keys
from regulars.schema import (
    CUSTOMER_COL,
    LABEL_COL,
    ORDER_COLUMNS,
    to_ddl,
    require_columns,
)
from regulars.sources.outputs import Output
from regulars.sources.workspace import Workspace
from regulars.streaming.runner import (
    StreamJob,
    deduplicate_messages,
    start_foreach_batch,
)

_SCORE_COLUMNS = {
    CUSTOMER_COL: "string",
    "number_of_success_order": "bigint",
    "number_of_failed_order": "bigint",
    "days_since_last_success_order": "int",
    "return_probability": "double",
    "prediction": "int",
}


class _CustomerHistory:
    """Stored state for rebuilding any customer's profile, initialised from ``order_log``.

    Most customers have few orders, which take far less space than their sums and value counts, so
    the raw orders are stored. Hot keys in the log are pre-aggregated so that batches need not rescan
    their long history. Gaps in log order cannot be pre-aggregated, so ``gaps_in_log_order``
    disables hot key handling.
    """

    def __init__(
        self, order_log: DataFrame, settings: FeatureSettings, workspace: Workspace
    ) -> None:
        keys = [CUSTOMER_COL, "restaurant_id"]
        merge_fn = partial(merge_tallies, settings=settings)
        self._tally = workspace.summary_table("customer_scores_tally", keys, merge_fn)
        keys = (
            [CUSTOMER_COL, "order_seq"]
            if settings.gaps_in_log_order
            else [CUSTOMER_COL]
        )
        self._orders = workspace.growing_table("customer_scores_orders", keys)
        hot_keys_table = workspace.table("customer_scores_hot_accounts")
        if not hot_keys_table.exists():
            if self._tally.exists():
                raise ValueError(
                    "the stream was started with tallies only; use a new workspace"
                )
            hot_keys = (
                []
                if settings.gaps_in_log_order
                else find_hot_keys(order_log, CUSTOMER_COL)
            )
            hot_keys_table.write_manifest({"accounts": hot_keys})
        self._settings = settings
        self._hot = hot_keys_table.manifest(hot_keys_table.latest())["accounts"]
        is_hot = F.col(CUSTOMER_COL).isin(self._hot)
        self._orders.create(order_log.filter(~is_hot))
        if self._hot:
            self._tally.create(
                build_partial_profiles(order_log.filter(is_hot), settings)
            )

    def add(self, batch_number: int, batch_df: DataFrame) -> DataFrame:
        """Store a batch of orders and return the status profiles of the affected customers."""
        settings = self._settings
        is_hot = F.col(CUSTOMER_COL).isin(self._hot)
        stored_batch = self._orders.add(batch_number, batch_df)
        non_hot_orders = self._orders.lookup(
            stored_batch.filter(~is_hot).select(CUSTOMER_COL), skewed=True
        )
        profiles = build_status_profiles(non_hot_orders, settings)
        if not self._hot:
            return profiles
        updated_partials = self._tally.add(
            batch_number, build_partial_profiles(stored_batch.filter(is_hot), settings)
        )
        partial_profiles = self._tally.lookup(updated_partials.select(CUSTOMER_COL))
        return profiles.unionByName(finalise_profiles(partial_profiles, settings))


def rescore_customers(
    orders: DataFrame,
    messages: DataFrame,
    workspace: Workspace,
    model_name: str,
    as_of: date,
    interval: str | None = None,
) -> StreamJob:
    """Maintain ``customer_scores``: a saved model's score for each customer with a new order.

    The order log is read only on the first run and stored by customer. Each batch appends its
    orders and looks up only the affected customers. The model is never retrained.
    """
    model = ReturnModel.load(workspace.model(model_name))
    settings = model.settings.at(as_of)
    columns = list(ORDER_COLUMNS)
    _ensure_compatible_settings(workspace.table("customer_scores_settings"), settings)
    if settings.gaps_in_log_order:
        columns = ["order_seq", *columns]
    require_columns(orders, columns, "the order log")
    history = _CustomerHistory(
        filter_customer_orders(orders.select(*columns)), settings, workspace
    )
    scores_table = workspace.keyed_table("customer_scores", [CUSTOMER_COL])
    scores_table.create_empty(StructType.fromDDL(to_ddl(_SCORE_COLUMNS)))

    def process_batch(batch_number: int, batch_df: DataFrame) -> None:
        features = pivot_status_profiles(
            history.add(batch_number, batch_df), settings.as_of
        )
        scores_table.apply(
            batch_number, model.predict(features).select(*_SCORE_COLUMNS)
        )

    stream = deduplicate_messages(
        filter_customer_orders(filter_new_orders(messages)), *columns
    ).drop("message_id")
    query = start_foreach_batch(
        stream, process_batch, workspace, "customer_scores", interval
    )
    return StreamJob([query], scores_table.read)


def track_model_quality(
    predictions: DataFrame,
    labels: DataFrame,
    workspace: Workspace,
    interval: str | None = None,
) -> StreamJob:
    """Maintain ``model_quality``: prediction count, confusion matrix and F1 per model and UTC day.

    Labels are snapshotted on the first run so that all batches are evaluated consistently.
    Predictions are pre-aggregated per customer before the label join, to limit skew from frequently
    scored accounts. Each batch reads only the label files that contain its customers.
    """
    labels_table = workspace.keyed_table("model_quality_labels", [CUSTOMER_COL])
    labels_table.create(clean_labels(labels))
    staging_table = workspace.table("model_quality_inbox")
    quality_table = workspace.totals_table(
        "model_quality", ["model_name", "scored_date"], "calls"
    )
    quality_table.create_empty(
        _judge(_count_predictions(predictions), labels_table.read()).schema
    )

    def process_batch(batch_number: int, batch_df: DataFrame) -> None:
        prediction_counts = staging_table.write(
            _count_predictions(batch_df), number=batch_number
        )
        quality_table.add(
            batch_number,
            _judge(
                prediction_counts,
                labels_table.lookup(prediction_counts.select(CUSTOMER_COL).dropna()),
            ),
        )

    query = start_foreach_batch(
        predictions, process_batch, workspace, "model_quality", interval
    )
    return StreamJob([query], lambda: with_f1(quality_table.read()))


def _ensure_compatible_settings(
    settings_table: Output, settings: FeatureSettings
) -> None:
    """Save the feature settings on the first run, and raise if they differ on a later one.

    Stored aggregates are valid only for the same feature settings, ignoring the as-of date.
    """
    if not settings_table.exists():
        settings_table.write_manifest(settings.to_json())
    elif (
        FeatureSettings.from_json(settings_table.manifest(settings_table.latest())).at(
            settings.as_of
        )
        != settings
    ):
        raise ValueError(
            "the stream was started for other feature settings; use a new workspace"
        )


def _count_predictions(predictions: DataFrame) -> DataFrame:
    scored_date = utc_date("scored_at").alias("scored_date")
    return predictions.groupBy(
        "model_name", scored_date, CUSTOMER_COL, "predicted_class"
    ).count()


def _judge(calls: DataFrame, labels: DataFrame) -> DataFrame:
    outcome_aggs = {
        outcome: f"sum(if({LABEL_COL} = {actual} AND predicted_class = {predicted}, count, 0))"
        for outcome, (actual, predicted) in OUTCOMES.items()
    }
    count_aggs = {
        "calls": "sum(count)",
        "unjudged": " - ".join(["sum(count)", *outcome_aggs.values()]),
    }
    return aggregate(
        calls.join(labels, CUSTOMER_COL, "left"),
        ["model_name", "scored_date"],
        count_aggs | outcome_aggs,
    )
