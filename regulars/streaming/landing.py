"""Exactly-once ingestion of the order feed into a landing table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.functions.dates import utc_date
from regulars.operators.feed import is_known_kind
from regulars.schema import ORDER_COLUMNS
from regulars.sources.workspace import Workspace
from regulars.streaming.runner import StreamJob, deduplicate_messages, start


def land_orders(
    messages: DataFrame, workspace: Workspace, interval: str | None = None
) -> StreamJob:
    """Append deduplicated messages to ``tables/landed_orders``, partitioned by ``sent_date``.

    Messages of unknown kind go to ``quarantine/landed_orders``. Spark's file sink logs the files of
    each committed batch, so readers never see partial output from an interrupted batch.
    """
    valid_messages = deduplicate_messages(messages.filter(is_known_kind())).select(
        "message_id",
        "sent_at",
        utc_date("sent_at").alias("sent_date"),
        "message_kind",
        "order_seq",
        *ORDER_COLUMNS,
    )
    table_path = workspace.folder("tables", "landed_orders")
    # Group each day's rows into files by id range. Ids are unique here, so busy days cause no skew.
    repartitioned = valid_messages.repartition(
        "sent_date", F.shiftright("message_id", 20)
    )
    unknown_messages = deduplicate_messages(messages.filter(~is_known_kind()))
    quarantine_path = workspace.folder("quarantine", "landed_orders")
    writers = {
        "landed_orders": repartitioned.writeStream.partitionBy("sent_date").option(
            "path", table_path
        ),
        "unknown_messages": unknown_messages.writeStream.option(
            "path", quarantine_path
        ),
    }
    queries = [
        start(writer.format("parquet"), workspace, name, interval)
        for name, writer in writers.items()
    ]

    def read_landed_orders() -> DataFrame:
        return (
            workspace.spark.read.schema(valid_messages.schema)
            .parquet(table_path)
            .selectExpr(*valid_messages.columns)
        )

    return StreamJob(queries, read_landed_orders)
