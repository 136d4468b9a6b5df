"""Snapshot tables and the JDBC round trip: reruns replace, nothing is appended twice."""

from __future__ import annotations

import tempfile

import pytest
from qasieve.sources import storage


def test_snapshots_replace_on_rerun(spark):
    table = tempfile.mkdtemp(prefix="table-") + "/t"
    storage.write_snapshot(spark.range(3), table)
    storage.write_snapshot(spark.range(5), table)
    assert storage.read_latest(spark, table).count() == 5
    assert len([n for n in storage.list_names(spark, table) if n.startswith("snapshot=")]) == 2


def test_an_interrupted_attempt_is_ignored_not_deleted(spark):
    import os
    base = tempfile.mkdtemp(prefix="once-") + "/part"
    # A folder left by an attempt that never committed (no _SUCCESS marker).
    os.makedirs(base + "/attempt=000000000000001-dead")
    open(base + "/attempt=000000000000001-dead/part-0.parquet", "wb").close()
    assert storage.write_once(spark.range(3), base)
    assert not storage.write_once(spark.range(9), base)
    assert storage.read_once(spark, base).count() == 3
    assert os.path.exists(base + "/attempt=000000000000001-dead/part-0.parquet")
