"""Shared fixtures: a local Spark session and the test table folders.

TEST_DATA_DIR names the folder holding the sf0.001, sf0.01 and sf0.1 table
folders; the odd-rows folder sits beside them as ``odd``.
"""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

DATA_DIR = Path(os.environ["TEST_DATA_DIR"])


def tables(name: str) -> str:
    return str(DATA_DIR / name)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tripwise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tripwise-tests-"))
    return session


@pytest.fixture(scope="session")
def sf001() -> str:
    return tables("sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return tables("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(DATA_DIR / "odd")
