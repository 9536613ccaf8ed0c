"""Streaming checkout failure metrics, per payment method and per customer session."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regulars.operators.feed import filter_new_orders
from regulars.operators.group_stats import aggregate
from regulars.operators.orders import filter_customer_orders
from regulars.schema import CUSTOMER_COL, STATUS_COL
from regulars.sources.workspace import Workspace
from regulars.streaming.runner import (
    StreamJob,
    deduplicate_messages,
    start_foreach_batch,
)

_ATTEMPT_AGGS = {"attempts": "count(*)", "failures": "count_if(is_failed = 1)"}


def track_failure_rates(
    messages: DataFrame,
    workspace: Workspace,
    length: str = "24 hours",
    slide: str = "6 hours",
    interval: str | None = None,
) -> StreamJob:
    """Maintain ``failure_rates``: the failure rate of new orders per payment method and window."""
    attempts = filter_new_orders(messages).filter("payment_id IS NOT NULL")
    deduplicated = deduplicate_messages(attempts, "sent_at", "payment_id", STATUS_COL)
    windowed = deduplicated.withColumn(
        "window_start", F.window("sent_at", length, slide).start
    )
    keys = ["window_start", "payment_id"]
    rates = aggregate(
        windowed, keys, {**_ATTEMPT_AGGS, "failure_rate": "avg(is_failed)"}
    )
    table = workspace.keyed_table("failure_rates", keys)
    table.create_empty(rates.schema)
    query = start_foreach_batch(
        rates, table.apply, workspace, "failure_rates", interval
    )
    return StreamJob([query], table.read)


def track_retry_sessions(
    messages: DataFrame,
    workspace: Workspace,
    gap_minutes: int = 30,
    interval: str | None = None,
) -> StreamJob:
    """Maintain ``retry_sessions``: checkout sessions with a failure, and whether they recovered.

    A gap of more than ``gap_minutes`` starts a new session. Each batch is pre-aggregated into time
    slots of that length. A slot cannot contain a session boundary, and even the busiest account is
    reduced to a few dozen rows a day. Each slot is then merged with the adjacent stored sessions,
    so a late message can bridge two of them. All other sessions are unchanged.
    """
    gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")
    attempts = deduplicate_messages(
        filter_customer_orders(filter_new_orders(messages)),
        "sent_at",
        CUSTOMER_COL,
        STATUS_COL,
    )
    staging_table = workspace.table("retry_sessions_inbox")
    sessions_table = workspace.keyed_table(
        "checkout_sessions", [CUSTOMER_COL, "first_sent_at"]
    )
    sessions_table.create_empty(_aggregate_by_time_slot(attempts, gap_minutes).schema)
    retries_table = workspace.keyed_table("retry_sessions", sessions_table.keys)
    retries_table.create_empty(
        _select_sessions_with_failures(sessions_table.read()).schema
    )

    def process_batch(batch_number: int, batch_df: DataFrame) -> None:
        slots = staging_table.write(
            _aggregate_by_time_slot(batch_df, gap_minutes), number=batch_number
        )
        slot_bounds = slots.select(
            F.col(CUSTOMER_COL).alias("owner"),
            (F.col("first_sent_at") - gap).alias("since"),
            (F.col("last.sent_at") + gap).alias("till"),
        )
        overlap_condition = f"{CUSTOMER_COL} = owner AND last.sent_at >= since AND first_sent_at <= till"
        existing = sessions_table.lookup(
            slots.select(CUSTOMER_COL), before=batch_number
        )
        adjacent = existing.join(slot_bounds, F.expr(overlap_condition), "left_semi")
        merged = sessions_table.apply(
            batch_number, _merge(adjacent.unionByName(slots), gap), deletes=adjacent
        )
        retries_table.apply(
            batch_number,
            _select_sessions_with_failures(merged),
            deletes=_select_sessions_with_failures(adjacent),
        )

    query = start_foreach_batch(
        attempts, process_batch, workspace, "retry_sessions", interval
    )
    return StreamJob([query], retries_table.read)


def _aggregate_by_time_slot(attempts: DataFrame, gap_minutes: int) -> DataFrame:
    slotted = attempts.withColumn(
        "slot", F.window("sent_at", f"{gap_minutes} minutes").start
    )
    boundary_aggs = {
        "first_sent_at": "min(sent_at)",
        "last": f"max((sent_at, message_id, {STATUS_COL}))",
    }
    return aggregate(
        slotted, [CUSTOMER_COL, "slot"], boundary_aggs | _ATTEMPT_AGGS
    ).drop("slot")


def _merge(intervals: DataFrame, gap: Column) -> DataFrame:
    """Merge each customer's time intervals that overlap or are at most ``gap`` apart."""
    customer_window = Window.partitionBy(CUSTOMER_COL).orderBy("first_sent_at")
    max_previous_end = F.max("last.sent_at").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessionised = intervals.withColumn(
        "opens", F.col("first_sent_at") > max_previous_end + gap
    ).withColumn("session", F.count_if("opens").over(customer_window))
    boundary_aggs = {"first_sent_at": "min(first_sent_at)", "last": "max(last)"}
    sum_aggs = {name: f"sum({name})" for name in _ATTEMPT_AGGS}
    return aggregate(
        sessionised, [CUSTOMER_COL, "session"], boundary_aggs | sum_aggs
    ).drop("session")


def _select_sessions_with_failures(sessions: DataFrame) -> DataFrame:
    return sessions.filter("failures > 0").selectExpr(
        CUSTOMER_COL,
        "first_sent_at",
        "last.sent_at AS last_sent_at",
        *_ATTEMPT_AGGS,
        f"last.{STATUS_COL} = 0 AS recovered",
    )
