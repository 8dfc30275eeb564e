"""Shared fixtures: one local Spark session and the folder of test tables.

The tables live under the folder named by the TEST_DATA_DIR environment
variable, which holds sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tabreg-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="tabreg-test-checkpoints-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf0001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


def normalize(value, digits: int = 9):
    """Comparable form of a cell: doubles rounded to ``digits`` significant digits."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if value == 0:
            return 0.0
        return float(f"{value:.{digits}g}")
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, digits) for v in value)
    return value


def as_multiset(rows, digits: int = 9) -> list:
    out = [tuple(normalize(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))
