"""Storage layout for job outputs."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from regulars.sources.folders import new_scratch_path
from regulars.sources.live_tables import (
    KeyedTable,
    LiveTable,
    MergeFunction,
    SummaryTable,
    TotalsTable,
)
from regulars.sources.outputs import ModelVersions, Output


def check_name(name: str) -> str:
    """Return ``name`` if it is a valid single path segment; otherwise raise ``ValueError``."""
    if not isinstance(name, str) or not re.fullmatch(r"[A-Za-z0-9][\w.-]*", name):
        raise ValueError(
            f"{name!r} is no valid name; use letters, digits, '_', '-' and '.'"
        )
    return name


@dataclass(frozen=True)
class Workspace:
    """A root folder for tables, models, holdouts and reports shared between jobs."""

    spark: SparkSession
    root: str

    @classmethod
    def open(cls, spark: SparkSession, root: str | None = None) -> Workspace:
        """Open the workspace at ``root``, or a temporary one deleted on application exit."""
        return cls(spark, str(root).rstrip("/") if root else new_scratch_path(spark))

    def folder(self, *names: str) -> str:
        """Return the path of a folder inside the workspace."""
        return "/".join([self.root, *map(check_name, names)])

    def table(self, *names: str) -> Output:
        """Return a table that is fully replaced on each run."""
        return Output(self.spark, self.folder("tables", *names))

    def growing_table(self, name: str, keys: Sequence[str]) -> LiveTable:
        """Return an incrementally appended table clustered by ``keys``."""
        return LiveTable(self.spark, self.folder("tables", name), keys)

    def summary_table(
        self, name: str, keys: Sequence[str], merge: MergeFunction
    ) -> SummaryTable:
        """Return a table of partial aggregates combined by ``merge``."""
        return SummaryTable(self.spark, self.folder("tables", name), keys, merge)

    def keyed_table(
        self, name: str, keys: Sequence[str], clustered: bool = True
    ) -> KeyedTable:
        """Return a table updated by upserts and deletes."""
        return KeyedTable(self.spark, self.folder("tables", name), keys, clustered)

    def totals_table(self, name: str, keys: Sequence[str], count: str) -> TotalsTable:
        """Return a table of sums updated by signed deltas."""
        return TotalsTable(self.spark, self.folder("tables", name), keys, count)

    def quarantine(self, name: str) -> Output:
        """Return the output for a job's rejected input records."""
        return Output(self.spark, self.folder("quarantine", name))

    def model(self, name: str) -> ModelVersions:
        """Return the saved versions of a model."""
        return ModelVersions(self.spark, self.folder("models", name))

    def export(self, name: str) -> Output:
        """Return the output for an exported model that can be loaded without this library."""
        return Output(self.spark, self.folder("exports", name))

    def holdout(self, name: str) -> Output:
        """Return the output for a holdout set's feature and label exports."""
        return Output(self.spark, self.folder("holdouts", name))

    def report(self, model_name: str, name: str) -> Output:
        """Return the output for a model report."""
        return Output(self.spark, self.folder("reports", model_name, name))
