"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import math
import os
import tempfile

import pandas as pd
import pytest

from tarmac.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "tarmac-tests",
                            {"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tarmac-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="tarmac-test-")


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tolist"):
        return tuple(_norm(v) for v in value.tolist())
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime()
    return value


def as_bag(rows) -> list:
    """Rows as a sorted list of normalised tuples, for order-free comparison."""
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)
