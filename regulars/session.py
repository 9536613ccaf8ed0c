"""Spark session setup and helpers for running jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

PARALLEL_JOBS_SETTING = "spark.regulars.parallelJobs"
DEFAULT_PARALLEL_JOBS = 12

RECOMMENDED_SETTINGS = {
    # An 80-column projection runs faster as many small generated methods than as one fused loop.
    "spark.sql.codegen.hugeMethodLimit": "3000",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session and apply any recommended settings that are not already set."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=dict(settings or {}))
        .getOrCreate()
    )
    apply_default_settings(spark, RECOMMENDED_SETTINGS)
    return spark


def apply_default_settings(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply ``settings`` to the session without overriding explicitly configured values."""
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def get_max_parallel_jobs(spark: SparkSession) -> int:
    """Return the session's limit on concurrent model fits or writes."""
    return int(spark.conf.get(PARALLEL_JOBS_SETTING, str(DEFAULT_PARALLEL_JOBS)))


def run_in_parallel(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int | None = None,
) -> list[Result]:
    """Run ``func`` on each item in a thread pool and return the results in input order.

    A single model fit or small write rarely saturates a cluster, so independent Spark jobs are
    submitted concurrently. ``max_workers`` defaults to the session's parallel job limit.
    """
    with ThreadPoolExecutor(max_workers or get_max_parallel_jobs(spark)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
