"""Budget the driver heap, where MLlib keeps its trees, across concurrent fits.

The budget only controls when a block of trees is trained or loaded; it never affects the results.
"""

from __future__ import annotations

import os
import threading
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from pathlib import Path

from pyspark.sql import SparkSession

from regulars.session import get_max_parallel_jobs

TREE_MEMORY_SETTING = "spark.regulars.treeMemoryMb"
MEGABYTE = 1 << 20

# The rest of the free heap is headroom for query plans and garbage collection.
_FREE_HEAP_FRACTION = 0.75
# Container memory limit files for Linux cgroups v2 and v1.
_CONTAINER_LIMITS = (
    "/sys/fs/cgroup/memory.max",
    "/sys/fs/cgroup/memory/memory.limit_in_bytes",
)


def raise_default_heap() -> None:
    """Default the driver heap to a quarter of the machine's memory, if the JVM has not started.

    Spark's 1 GB default fits so few blocks of deep trees that most cores would be idle. A size set
    in the Spark config, its arguments or the environment takes precedence.
    """
    if not hasattr(os, "sysconf"):
        return
    memory_bytes = os.sysconf("SC_PHYS_PAGES") * os.sysconf("SC_PAGE_SIZE")
    for limit_path in _CONTAINER_LIMITS:
        with suppress(OSError, ValueError):
            memory_bytes = min(memory_bytes, int(Path(limit_path).read_text()))
    os.environ.setdefault(
        "SPARK_DRIVER_MEMORY", f"{max(1024, memory_bytes // 4 // MEGABYTE)}m"
    )


def get_available_bytes(spark: SparkSession, wanted: int) -> int:
    """Return the bytes available for trees: the configured limit, or else most of the free heap.

    If the measured amount is below ``wanted``, run garbage collection and measure again.
    """
    if configured_mb := spark.conf.get(TREE_MEMORY_SETTING, None):
        return int(float(configured_mb) * MEGABYTE)
    runtime = getattr(spark._jvm, "java.lang.Runtime").getRuntime()

    def measure_usable_bytes() -> int:
        free_bytes = runtime.maxMemory() - runtime.totalMemory() + runtime.freeMemory()
        return int(free_bytes * _FREE_HEAP_FRACTION)

    if measure_usable_bytes() < wanted:
        runtime.gc()
    return measure_usable_bytes()


class HeapBudget:
    """Admission control that blocks a job until its memory fits alongside the running jobs."""

    def __init__(self) -> None:
        self._next_in_line = threading.Lock()
        self._changed = threading.Condition()
        self._claims: list[int] = []
        self._capacity = 0

    @contextmanager
    def claim(self, spark: SparkSession, need: int) -> Iterator[None]:
        """Reserve ``need`` bytes for a ``with`` block; raise ``MemoryError`` if they can never fit.

        Capacity is remeasured whenever there are no active reservations. No request can overtake
        one that is waiting, so small requests cannot starve a large one.
        """
        max_jobs = get_max_parallel_jobs(spark)

        def has_capacity() -> bool:
            return (
                len(self._claims) < max_jobs
                and sum(self._claims) + need <= self._capacity
            )

        with self._next_in_line, self._changed:
            self._changed.wait_for(lambda: not self._claims or has_capacity())
            if not self._claims:
                self._capacity = get_available_bytes(spark, need * max_jobs)
            if need > self._capacity:
                raise MemoryError(
                    f"a block of trees needs {need / MEGABYTE:.0f} MB, but only"
                    f" {self._capacity / MEGABYTE:.0f} MB are available; enlarge the heap,"
                    " lower the recipe's block_nodes, or raise its min_leaf_rows"
                )
            self._claims.append(need)
        try:
            yield
        finally:
            with self._changed:
                self._claims.remove(need)
                self._changed.notify_all()


# A process has one JVM, so all its jobs share one budget.
HEAP_BUDGET = HeapBudget()
