"""Apply a change feed of new, corrected and voided orders to the order log.

Each stored order records the revision that last changed it, and a voided order is kept as a
tombstone. An older message can therefore never overwrite a newer one, and the result does not depend
on how the feed is batched, ordered or redelivered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regulars.operators.orders import filter_status
from regulars.schema import ORDER_COLUMNS, to_ddl

MESSAGE_KINDS = ("new", "fix", "void")


def is_known_kind() -> Column:
    """Check that ``message_kind`` exactly matches one of ``MESSAGE_KINDS``. Never null."""
    return F.expr(f"(message_kind IN {MESSAGE_KINDS}) IS TRUE")


def filter_new_orders(messages: DataFrame) -> DataFrame:
    """Return the messages that create an order of known status."""
    return filter_status(messages).filter("message_kind = 'new'")


def to_tracked_orders(orders: DataFrame) -> DataFrame:
    """Convert the order log to the change-tracking schema that :func:`merge_messages` expects."""
    return orders.selectExpr(
        "order_seq",
        *ORDER_COLUMNS,
        "'log' AS origin",
        "false AS voided",
        "CAST(NULL AS struct<sent_at: timestamp, message_id: bigint>) AS revision",
        f"CAST(NULL AS struct<{to_ddl(ORDER_COLUMNS)}>) AS replaced",
    )


def merge_messages(tracked_orders: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the rows to upsert for ``messages``, given the tracked orders they reference.

    The last message sent for each order is used, with ties broken by the highest ``message_id``.
    Each row carries its before image in ``replaced``, so consumers need not rescan the log.
    """
    payload_fields = ", ".join(
        ["message_kind = 'void' AS voided", "revision", *ORDER_COLUMNS]
    )
    latest_messages = (
        messages.filter(is_known_kind())
        .withColumn("revision", F.struct("sent_at", "message_id"))
        .groupBy("order_seq")
        .agg(F.expr(f"max_by(struct({payload_fields}), revision) AS winner"))
    )
    existing_orders = tracked_orders.selectExpr(
        "order_seq",
        "origin",
        "revision",
        f"if(voided, NULL, struct({', '.join(ORDER_COLUMNS)})) AS replaced",
    )
    return (
        latest_messages.join(existing_orders, "order_seq", "left")
        .filter("revision IS NULL OR winner.revision > revision")
        .selectExpr(
            "order_seq",
            *(f"winner.{column}" for column in ORDER_COLUMNS),
            "if(origin IN ('log', 'updated'), 'updated', 'inserted') AS origin",
            "winner.voided",
            "winner.revision",
            "replaced",
        )
    )


def filter_active_orders(tracked_orders: DataFrame) -> DataFrame:
    """Return the orders that have not been voided, each with its ``origin``."""
    return tracked_orders.filter("NOT voided").selectExpr(
        "order_seq", *ORDER_COLUMNS, "origin"
    )


def to_signed_changes(upserts: DataFrame) -> DataFrame:
    """Convert :func:`merge_messages` output to retractions (``sign`` -1) and additions (1)."""
    retractions = upserts.filter("replaced IS NOT NULL").selectExpr(
        "replaced.*", "-1 AS sign"
    )
    return retractions.unionByName(
        upserts.filter("NOT voided").selectExpr(*ORDER_COLUMNS, "1 AS sign")
    )
