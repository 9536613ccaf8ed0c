"""Incrementally updated, merge-on-read Parquet tables.

Each batch writes only its changes, which readers merge with the latest snapshot. A snapshot is a
list of files with their key ranges. Lookups use these ranges to skip files, and periodic
compaction creates a new snapshot by rewriting only the affected files.
"""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from regulars.operators.key_filter import split_by_bloom_filter
from regulars.operators.skew import skew_join
from regulars.sources.outputs import Output, Version

BATCHES_PER_SNAPSHOT = 20
ROWS_PER_FILE = 1_000_000

MergeFunction = Callable[[DataFrame], DataFrame]


class FileKeyRange(NamedTuple):
    """A snapshot file with the min and max values of its first key column."""

    file: str
    low: int | str
    high: int | str


class LiveTable:
    """A table written in batches numbered from 1 and clustered by ``keys``.

    The first key column must not be null. Replaying a batch after a failure is idempotent, because
    the retry supersedes the earlier write. This requires the batch to derive its changes from the
    table state ``before`` that batch.

    Disable ``clustered`` for tables that are always read in full. Snapshots are then written
    without a shuffle, but a lookup would scan every file.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        clustered: bool = True,
    ) -> None:
        self.keys, self._clustered = list(keys), clustered
        self._snapshots = Output(spark, f"{path}/snapshots")
        self._changes = Output(spark, f"{path}/changes")

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table state, or its state prior to batch ``before``."""
        snapshot, batches = self._layers(before)
        snapshot_df = self._read_files(snapshot, self._files(snapshot))
        return (
            self._overlay(snapshot_df, self._changes.read(*batches))
            if batches
            else snapshot_df
        )

    def lookup(
        self, keys: DataFrame, before: int | None = None, skewed: bool = False
    ) -> DataFrame:
        """Return the rows of :meth:`read` that match ``keys`` on the first key column.

        A Bloom filter is applied before any shuffle, so few non-matching rows are shuffled.
        Set ``skewed`` if a single key value may account for a large share of the rows.
        """
        snapshot, batches = self._layers(before)
        rows = self._as_changes(
            self._read_files(snapshot, self._files_for(snapshot, keys))
        )
        if batches:
            rows = rows.unionByName(self._changes.read(*batches))
        rows, _ = split_by_bloom_filter(rows, keys, self.keys[0])
        if skewed:
            matched_df = skew_join(rows, keys.distinct(), self.keys[0], "left_semi")
        else:
            matched_df = rows.join(keys.distinct(), self.keys[0], "left_semi")
        return self._resolve(matched_df.selectExpr(*rows.columns))

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._snapshots.exists()

    def create(self, rows: DataFrame, batch_id: int = 0) -> None:
        """Write the initial snapshot as of ``batch_id`` if the table does not exist."""
        if not self.exists():
            self._write_snapshot(rows, batch_id)

    def create_empty(self, schema: StructType) -> None:
        """Create an empty table with ``schema`` if the table does not exist."""
        if not self.exists():
            self._snapshots.write_manifest(
                {"schema": schema.jsonValue(), "files": []}, number=0
            )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows`` as of its latest batch."""
        self._write_snapshot(rows, self.last_batch())

    def last_batch(self) -> int:
        """Return the ID of the latest batch applied to the table."""
        snapshot, batches = self._layers()
        return max([snapshot, *batches]).number

    def add(self, batch_id: int, changes: DataFrame) -> DataFrame:
        """Write a batch and return the stored rows. Only the latest batch may be replayed."""
        snapshot, batches = self._layers()
        if batch_id < max([snapshot, *batches]).number:
            raise ValueError(
                f"{self._changes.path} is already past batch {batch_id}; "
                "a stream must keep the checkpoint that it wrote its tables with"
            )
        stored_df = self._changes.write(changes, number=batch_id)
        uncompacted_ids = {batch_id, *(version.number for version in batches)}
        if len(uncompacted_ids) >= BATCHES_PER_SNAPSHOT or snapshot.number == batch_id:
            self._compact(batch_id)
        return stored_df

    def _as_changes(self, snapshot_df: DataFrame) -> DataFrame:
        """Convert snapshot rows to the change record schema."""
        return snapshot_df

    def _resolve(self, changes: DataFrame) -> DataFrame:
        """Resolve change records into the resulting table rows."""
        return changes

    def _overlay(self, snapshot_df: DataFrame, changes: DataFrame) -> DataFrame:
        return self._resolve(self._as_changes(snapshot_df).unionByName(changes))

    def _layers(self, before: int | None = None) -> tuple[Version, list[Version]]:
        snapshot = next(self._snapshots.versions(before=before), None)
        if snapshot is None:
            raise FileNotFoundError(
                f"no table has been created at {self._snapshots.path}"
            )
        return snapshot, list(self._changes.versions(snapshot.number, before))

    def _compact(self, batch_id: int) -> None:
        snapshot, _ = self._layers(before=batch_id)
        changes = self._changes.read(*self._changes.versions(snapshot.number))
        affected_files = self._files_for(snapshot, changes)
        merged_df = self._overlay(self._read_files(snapshot, affected_files), changes)
        self._write_snapshot(
            merged_df,
            batch_id,
            kept=sorted(set(self._files(snapshot)) - set(affected_files)),
        )

    def _write_snapshot(
        self, rows: DataFrame, batch_id: int, kept: Sequence[FileKeyRange] = ()
    ) -> None:
        def collect_file_stats(df: DataFrame) -> dict:
            file = F.substring_index("_metadata.file_path", "/", -2)
            key = self._first_key(df)
            return {
                "files": [
                    *kept,
                    *df.groupBy(file).agg(F.min(key), F.max(key)).collect(),
                ]
            }

        if self._clustered:
            rows = rows.repartitionByRange(*self.keys).sortWithinPartitions(*self.keys)
        self._snapshots.write(rows, (), batch_id, ROWS_PER_FILE, collect_file_stats)

    def _files(self, snapshot: Version) -> list[FileKeyRange]:
        return [
            FileKeyRange(*entry)
            for entry in self._snapshots.manifest(snapshot)["files"]
        ]

    def _files_for(self, snapshot: Version, rows: DataFrame) -> list[FileKeyRange]:
        """Return the files whose key range contains a key from ``rows``.

        Keys are bucketed by the range boundaries of all files. A bucket's minimum key falls in
        every range that any of its keys falls in, so at most two keys per file are collected.
        """
        files = self._files(snapshot)
        if len(files) < 2:
            return files
        keys = rows.select(self._first_key(rows).alias("key")).dropna()
        bounds_json = json.dumps(
            sorted({bound for file in files for bound in (file.low, file.high)})
        )
        bucket = _bisect_right(
            F.from_json(F.lit(bounds_json), f"array<{keys.dtypes[0][1]}>"), keys.key
        )
        min_keys = sorted(
            row[1] for row in keys.groupBy(bucket).agg(F.min("key")).collect()
        )
        return [
            file
            for file in files
            if bisect_left(min_keys, file.low) < bisect_right(min_keys, file.high)
        ]

    def _read_files(
        self, snapshot: Version, files: Sequence[FileKeyRange]
    ) -> DataFrame:
        schema = StructType.fromJson(self._snapshots.manifest(snapshot)["schema"])
        reader = self._snapshots.spark.read.schema(schema)
        if not files:
            # limit(0) lets the planner eliminate joins and unions with the empty table.
            return reader.parquet(snapshot.folder).limit(0)
        return reader.parquet(
            *(f"{self._snapshots.path}/{entry.file}" for entry in files)
        )

    def _first_key(self, rows: DataFrame) -> Column:
        """Cast the first key column to string or long so it can be stored in a JSON manifest."""
        key_field = rows.schema[self.keys[0]]
        return F.col(key_field.name).cast(
            "string" if key_field.dataType == StringType() else "long"
        )


class SummaryTable(LiveTable):
    """A table of partial aggregates, combined by ``merge`` on read and during compaction."""

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], merge: MergeFunction
    ) -> None:
        super().__init__(spark, path, keys)
        self._merge = merge

    def _resolve(self, changes: DataFrame) -> DataFrame:
        return self._merge(changes)


class KeyedTable(LiveTable):
    """A table with one row per key, updated by full-row upserts and deletes."""

    def apply(
        self, batch_id: int, upserts: DataFrame, deletes: DataFrame | None = None
    ) -> DataFrame:
        """Write a batch of upserts and deletes, and return the stored upserts.

        Upserts take precedence for keys in both inputs, so ``deletes`` may list all recomputed keys.
        """
        changes = upserts.selectExpr("*", "true AS _present")
        if deletes is not None:
            tombstones = deletes.selectExpr(*self.keys, "false AS _present")
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        return _filter_upserts(
            self.add(batch_id, changes.selectExpr("*", f"{batch_id}L AS _batch"))
        )

    def upserts(self, after: int) -> DataFrame:
        """Return all upserts from batches later than ``after``. At least one batch must qualify."""
        return _filter_upserts(self._changes.read(*self._changes.versions(after)))

    def _as_changes(self, snapshot_df: DataFrame) -> DataFrame:
        return snapshot_df.selectExpr("*", "true AS _present", "0L AS _batch")

    def _overlay(self, snapshot_df: DataFrame, changes: DataFrame) -> DataFrame:
        candidates_df, unmatched_df = split_by_bloom_filter(
            snapshot_df, changes, self.keys[0]
        )
        false_positives_df = candidates_df.join(changes, self.keys, "left_anti")
        return (
            self._resolve(changes)
            .unionByName(false_positives_df)
            .unionByName(unmatched_df)
        )

    def _resolve(self, changes: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy(*self.keys).orderBy(
            F.desc("_batch"), F.desc("_present")
        )
        ranked_df = changes.withColumn("_age", F.row_number().over(newest_first))
        return _filter_upserts(ranked_df.filter("_age = 1").drop("_age"))


class TotalsTable(LiveTable):
    """A table of sums, updated by appending signed deltas without reading the stored totals.

    A key is deleted once its ``count`` column drops to 0.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], count: str
    ) -> None:
        super().__init__(spark, path, keys)
        self._count = count

    def _resolve(self, changes: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name) for name in changes.columns if name not in self.keys
        )
        return changes.groupBy(*self.keys).agg(*sums).filter(F.col(self._count) > 0)


def _bisect_right(ascending: Column, value: Column) -> Column:
    """Count the elements of a sorted array that are at most ``value``, using binary search."""

    def advance(count: Column, exponent: Column) -> Column:
        next_count = count + F.pow(2, exponent).cast("int")
        return F.when(F.get(ascending, next_count - 1) <= value, next_count).otherwise(
            count
        )

    return F.aggregate(
        F.sequence(F.floor(F.log2(F.size(ascending))), F.lit(0)), F.lit(0), advance
    )


def _filter_upserts(changes: DataFrame) -> DataFrame:
    return changes.filter("_present").drop("_present", "_batch")
