"""Helpers for reading tables as streams and running streaming queries that write to tables."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from regulars.schema import to_ddl
from regulars.session import apply_default_settings
from regulars.sources.outputs import Output
from regulars.sources.workspace import Workspace

# Deduplication state holds every message id, which outgrows the default on-heap state store.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A running streaming job. ``read`` returns its output table as of the last completed batch."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for all queries to terminate and return the output table."""
        try:
            for query in self.queries:
                query.awaitTermination()
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        """Stop the job. Restarting it in the same workspace resumes from the checkpoint."""
        for query in self.queries:
            query.stop()


def read_stream(
    spark: SparkSession, path: str, columns: Mapping[str, str], files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files that arrive in ``path``, using ``columns`` as the schema."""
    reader = spark.readStream.schema(to_ddl(columns)).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def replay_as_stream(
    staging_table: Output, path: str, columns: Mapping[str, str], num_batches: int
) -> DataFrame:
    """Stream the Parquet table at ``path`` in about ``num_batches`` batches, for backfills.

    Batches consist of whole files, so a table with too few is first rewritten to ``staging_table``
    as smaller files. This happens only once, because a resumed stream needs the same input files.
    """
    spark = staging_table.spark
    df = spark.read.schema(to_ddl(columns)).parquet(path)
    if len(df.inputFiles()) < max(num_batches, 2):
        if not staging_table.exists():
            staging_table.write(df, rows_per_file=math.ceil(df.count() / num_batches))
        path = staging_table.latest().folder
        df = staging_table.read()
    return read_stream(
        spark, path, columns, math.ceil(len(df.inputFiles()) / num_batches)
    )


def deduplicate_messages(messages: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by ``message_id``. If ``columns`` are given, select only those and the id.

    There is no watermark, so arbitrarily late duplicates are dropped and the state holds one id
    per message.
    """
    projected = messages.select("message_id", *columns) if columns else messages
    return projected.dropDuplicates(["message_id"])


def start(
    writer: DataStreamWriter, workspace: Workspace, name: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query that triggers every ``interval``, such as ``'1 minute'``.

    Without an interval, the query processes all available data and stops. State is kept in RocksDB
    unless the session already configures a state store.
    """
    apply_default_settings(workspace.spark, STATE_STORE_SETTINGS)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint_path = workspace.folder("checkpoints", name)
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )


def start_foreach_batch(
    stream: DataFrame,
    handler: Callable[[int, DataFrame], object],
    workspace: Workspace,
    name: str,
    interval: str | None,
) -> StreamingQuery:
    """Call :func:`start` with a sink that runs ``handler(batch_number, batch_df)`` on each batch.

    ``batch_df`` holds the new or changed rows. Batches are numbered from 1 to match live tables. A
    handler that needs its rows twice should write them to storage first, which also gives its joins
    size statistics and adaptive query execution.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(batch_id + 1, batch_df)

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    return start(writer, workspace, name, interval)
