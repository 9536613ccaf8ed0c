"""Entry points that run each streaming job over a stored feed and return its final table.

Calling a job again with the same ``out_dir`` resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regulars.plans.defaults import FEED_BATCHES, FEED_END, MODEL_NAME
from regulars.plans.models import workspace_with_model
from regulars.schema import FEED_COLUMNS, PREDICTION_COLUMNS
from regulars.sources.tables import label_rows, order_log, get_table_path
from regulars.sources.workspace import Workspace
from regulars.streaming import checkout, customers, landing, models
from regulars.streaming.runner import replay_as_stream


def stream_land_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest each feed message with a recognised ``message_kind`` exactly once."""
    workspace = Workspace.open(spark, out_dir)
    return landing.land_orders(
        _replay_order_feed(workspace, data_dir), workspace
    ).finish()


def stream_failure_rates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the order failure rate per payment method over sliding 24-hour windows."""
    workspace = Workspace.open(spark, out_dir)
    return checkout.track_failure_rates(
        _replay_order_feed(workspace, data_dir), workspace
    ).finish()


def stream_retry_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find checkout sessions with a failure and flag whether the final attempt succeeded."""
    workspace = Workspace.open(spark, out_dir)
    return checkout.track_retry_sessions(
        _replay_order_feed(workspace, data_dir), workspace
    ).finish()


def stream_customer_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain running aggregates of new orders per customer and status."""
    workspace = Workspace.open(spark, out_dir)
    return customers.track_customer_totals(
        _replay_order_feed(workspace, data_dir), workspace
    ).finish()


def stream_monthly_activity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update monthly totals from new, corrected and voided orders."""
    orders = order_log(spark, data_dir)
    workspace = Workspace.open(spark, out_dir)
    return customers.track_monthly_activity(
        orders, _replay_order_feed(workspace, data_dir), workspace
    ).finish()


def stream_returned_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Record when each existing customer first returned with a successful order."""
    orders = order_log(spark, data_dir)
    workspace = Workspace.open(spark, out_dir)
    return customers.track_returns(
        orders, _replay_order_feed(workspace, data_dir), workspace
    ).finish()


def stream_score_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return a saved model's latest score for each customer who placed a new order."""
    orders = order_log(spark, data_dir)
    workspace = workspace_with_model(spark, data_dir, out_dir)
    job = models.rescore_customers(
        orders, _replay_order_feed(workspace, data_dir), workspace, MODEL_NAME, FEED_END
    )
    return job.finish()


def stream_model_quality(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute daily confusion matrix counts and F1 for each model."""
    workspace = Workspace.open(spark, out_dir)
    predictions = _replay_table(
        workspace, data_dir, "past_predictions", PREDICTION_COLUMNS
    )
    return models.track_model_quality(
        predictions, label_rows(spark, data_dir), workspace
    ).finish()


def _replay_order_feed(workspace: Workspace, data_dir: str) -> DataFrame:
    return _replay_table(workspace, data_dir, "order_feed", FEED_COLUMNS)


def _replay_table(
    workspace: Workspace, data_dir: str, name: str, columns: dict[str, str]
) -> DataFrame:
    replay_output = workspace.table("replays", name)
    return replay_as_stream(
        replay_output, get_table_path(data_dir, name), columns, FEED_BATCHES
    )
