"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and
``sf0.1``; it must be set.
"""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parent))
sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

def data_dir() -> Path:
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return Path(value)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tickline-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tickline-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.local.dir", scratch)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoint")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(data_dir() / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """Small tables with NULLs, repeated rows and repeated keys, beside the scale folders."""
    odd = data_dir().parent / "odd" if not (data_dir() / "odd").exists() else data_dir() / "odd"
    if not odd.exists():
        pytest.skip("no odd tables next to TEST_DATA_DIR")
    return str(odd)
