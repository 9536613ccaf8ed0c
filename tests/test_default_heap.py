"""Test the default heap size that the CLI uses when driver memory is not configured."""

import os
import subprocess
import sys
from pathlib import Path

import pytest

from regulars.learning import heap

GIGABYTE = 1 << 30
REPORT_HEAP_SCRIPT = """
import sys
from regulars.learning.heap import raise_default_heap
from regulars.session import build_session

raise_default_heap()
settings = {"spark.master": "local[1]", "spark.ui.enabled": "false"}
spark = build_session("heap", settings | dict(it.split("=") for it in sys.argv[1:]))
print(spark._jvm.Runtime.getRuntime().maxMemory())
"""


@pytest.fixture
def environment(monkeypatch):
    clean_env = {
        name: value
        for name, value in os.environ.items()
        if name != "SPARK_DRIVER_MEMORY"
    }
    monkeypatch.setattr(os, "environ", clean_env)
    return clean_env


@pytest.mark.parametrize(
    "limit, expected", [("max", "16384m"), (8 * GIGABYTE, "2048m"), (GIGABYTE, "1024m")]
)
def test_default_heap_scales_with_host_or_container_memory(
    environment, monkeypatch, tmp_path, limit, expected
):
    (tmp_path / "limit").write_text(f"{limit}\n")
    monkeypatch.setattr(
        heap, "_CONTAINER_LIMITS", (tmp_path / "absent", tmp_path / "limit")
    )
    monkeypatch.setattr(
        os, "sysconf", {"SC_PHYS_PAGES": 64, "SC_PAGE_SIZE": GIGABYTE}.get
    )
    heap.raise_default_heap()
    assert environment["SPARK_DRIVER_MEMORY"] == expected


@pytest.mark.parametrize(
    "chosen", [[], ["spark.driver.memory=1g"]], ids=["default", "chosen"]
)
def test_new_session_uses_default_heap_unless_overridden(environment, chosen):
    command = [sys.executable, "-c", REPORT_HEAP_SCRIPT, *chosen]
    repo_root = Path(__file__).parents[1]
    reported_bytes = int(
        subprocess.check_output(command, cwd=repo_root, env=environment).split()[-1]
    )
    heap.raise_default_heap()
    default_bytes = (
        int(environment["SPARK_DRIVER_MEMORY"].removesuffix("m")) * heap.MEGABYTE
    )
    assert reported_bytes == pytest.approx(
        GIGABYTE if chosen else default_bytes, rel=0.15
    )
