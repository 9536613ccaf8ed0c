"""Versioned job outputs with atomic commits, so readers never see partial results.

Each write goes to a new folder, ``<path>/v<number>-<attempt>-<token>``, and is committed by writing
its manifest. Readers use the latest committed version. A failed run therefore leaves the previous
result in place, and no job needs to delete anything.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from regulars.sources import folders

_MANIFEST_FILE = "_manifest.json"
_VERSION_NAME_PATTERN = re.compile(r"v(\d+)(?:-(\d+))?-[0-9a-f]+")


class Version(NamedTuple):
    """A single write attempt of an output version."""

    number: int
    attempt: int
    folder: str


@dataclass(frozen=True)
class Output:
    """A versioned job output: a table, a pair of CSV exports or a model."""

    spark: SparkSession
    path: str

    def versions(self, after: int = -1, before: int | None = None) -> Iterator[Version]:
        """Yield committed versions strictly between ``after`` and ``before``, newest first.

        If a batch replay rewrote a version, only its latest committed attempt is yielded.
        """
        for version in sorted(self._writes(), reverse=True):
            in_range = after < version.number and (
                before is None or version.number < before
            )
            if in_range and folders.exists(
                self.spark, f"{version.folder}/{_MANIFEST_FILE}"
            ):
                before = version.number
                yield version

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return next(self.versions(), None) is not None

    def latest(self) -> Version:
        """Return the latest committed version, or raise ``FileNotFoundError`` if none exists."""
        version = next(self.versions(), None)
        if version is None:
            raise FileNotFoundError(f"nothing has been saved at {self.path}")
        return version

    def manifest(self, version: Version) -> dict:
        """Read the manifest of ``version``."""
        return json.loads(
            folders.read_text(self.spark, f"{version.folder}/{_MANIFEST_FILE}")
        )

    @contextmanager
    def new_version(self, manifest: dict, number: int | None = None) -> Iterator[str]:
        """Yield the folder path for a new version and commit it if the ``with`` block succeeds."""
        if number is None:
            number = next((version.number for version in self.versions()), 0) + 1
        prior_attempts = (
            write.attempt for write in self._writes() if write.number == number
        )
        folder = f"{self.path}/v{number:06d}-{max(prior_attempts, default=0) + 1}-{uuid4().hex[:12]}"
        yield folder
        folders.write_text(
            self.spark, f"{folder}/{_MANIFEST_FILE}", json.dumps(manifest)
        )

    def write(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        number: int | None = None,
        rows_per_file: int | None = None,
        describe: Callable[[DataFrame], dict] = lambda stored_df: {},
    ) -> DataFrame:
        """Commit ``rows`` as a Parquet table and return a DataFrame backed by the written files.

        ``describe`` receives the stored rows and returns extra metadata for the manifest.
        """
        writer = rows.write
        manifest = {"schema": rows.schema.jsonValue()}
        if rows_per_file:
            writer = writer.option("maxRecordsPerFile", rows_per_file)
        with self.new_version(manifest, number) as folder:
            writer.parquet(folder, partitionBy=list(partition_by) or None)
            stored_df = self.spark.read.schema(rows.schema).parquet(folder)
            manifest.update(describe(stored_df))
        return stored_df

    def write_manifest(self, manifest: dict, number: int | None = None) -> None:
        """Commit a version that has a manifest but no data files."""
        with self.new_version(manifest, number):
            pass

    def read(self, *versions: Version) -> DataFrame:
        """Read the given table versions, defaulting to the latest."""
        versions = versions or (self.latest(),)
        manifest = self.manifest(versions[0])
        reader = self.spark.read.schema(StructType.fromJson(manifest["schema"]))
        return reader.parquet(*(version.folder for version in versions))

    def _writes(self) -> list[Version]:
        """List all write attempts, including uncommitted ones."""
        matches = map(
            _VERSION_NAME_PATTERN.fullmatch,
            folders.list_child_names(self.spark, self.path),
        )
        return [
            Version(int(m[1]), int(m[2] or 0), f"{self.path}/{m[0]}")
            for m in matches
            if m
        ]


class ModelVersions(Output):
    """The saved versions of a model, one of which is live.

    The pointer to the live version is itself a versioned output, so an interrupted job always
    leaves one complete live model, and the model can be rolled back to any version.
    """

    def add(
        self, manifest: dict, write_model: Callable[[str], None], live: bool
    ) -> int:
        """Save a new version by calling ``write_model`` with its folder, and return its number."""
        if not live and not self._pointer().exists():
            self.make_live(self.latest().number)
        with self.new_version(manifest) as folder:
            write_model(folder)
        number = self.latest().number
        if live:
            self.make_live(number)
        return number

    def find(self, number: int | None = None) -> Version:
        """Return a version (the live one by default), or raise ``FileNotFoundError`` if missing."""
        pointer = self._pointer()
        if number is None and pointer.exists():
            number = pointer.manifest(pointer.latest())["version"]
        version = next((v for v in self.versions() if number in (None, v.number)), None)
        if version is None:
            error_prefix = "no model" if number is None else f"no version {number}"
            raise FileNotFoundError(f"{error_prefix} has been saved at {self.path}")
        return version

    def make_live(self, number: int) -> None:
        """Promote version ``number`` to be the live model."""
        self._pointer().write_manifest({"version": self.find(number).number})

    def _pointer(self) -> Output:
        return Output(self.spark, f"{self.path}/live")
