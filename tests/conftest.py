"""Shared fixtures: one local Spark session and the test table folders.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01``, ``sf0.1``
and ``odd`` (the small copy with nulls, repeated rows and repeated keys).
"""

from __future__ import annotations

import os
import tempfile

import pytest

from qasieve.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="qasieve-test-")
    s = build_session("local[4]", "qasieve-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": scratch + "/checkpoints",
        "spark.sql.warehouse.dir": scratch + "/warehouse",
    })
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_root() + "/sf0.01"


@pytest.fixture(scope="session")
def tiny() -> str:
    return data_root() + "/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    return data_root() + "/odd"
