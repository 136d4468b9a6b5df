"""Parquet outputs that reruns replace without deleting earlier files.

A table is a folder of snapshots, ``{table}/snapshot=<time>-<id>``.  A run
writes a new snapshot through Spark's commit protocol (which leaves
``_SUCCESS`` only when every task committed) and readers take the newest
committed snapshot, so a rerun replaces what readers see, a failed run leaves
the previous snapshot in place, and no job ever deletes a folder it did not
create itself.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

SNAPSHOT_PREFIX = "snapshot="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty when it is missing)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def find(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that match a glob pattern, in order."""
    fs, p = _fs(spark, pattern)
    return sorted(s.getPath().toString() for s in fs.globStatus(p) or [])


def fingerprint(spark: SparkSession, path: str) -> str:
    """A name for the present state of a file or folder, from its files' paths, lengths and times."""
    fs, p = _fs(spark, path)
    files = sorted(f"{s.getPath()} {s.getLen()} {s.getModificationTime()}" for s in fs.listStatus(p))
    return hashlib.sha256("\n".join(files).encode()).hexdigest()[:16]


def new_snapshot_name() -> str:
    """A snapshot folder name that sorts after every earlier one."""
    return f"{SNAPSHOT_PREFIX}{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def write_snapshot(df: DataFrame, table: str, partition_by: list[str] | None = None,
                   sort_by: list[str] | None = None) -> str:
    """Write ``df`` as the table's newest snapshot and return its folder.

    A partitioned write is rebalanced on the partition columns first:
    adaptive execution then sizes the write tasks, so a small partition value
    gets one file while a hot one (a tag holding a third of the rows) is split
    over several tasks instead of one.  ``sort_by`` orders rows inside each
    file, so Parquet row-group statistics can skip them on a filter.
    """
    path = f"{table.rstrip('/')}/{new_snapshot_name()}"
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    if sort_by:
        df = df.sortWithinPartitions(*(partition_by or []), *sort_by)
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def latest_snapshot(spark: SparkSession, table: str) -> str | None:
    """The newest committed snapshot folder of ``table``, or None."""
    names = sorted(n for n in list_names(spark, table) if n.startswith(SNAPSHOT_PREFIX))
    for name in reversed(names):
        path = f"{table.rstrip('/')}/{name}"
        if committed(spark, path):
            return path
    return None


def read_latest(spark: SparkSession, table: str) -> DataFrame:
    """Read the newest committed snapshot of ``table``."""
    path = latest_snapshot(spark, table)
    if path is None:
        raise FileNotFoundError(f"no committed snapshot below {table}")
    return spark.read.parquet(path)


ATTEMPT_PREFIX = "attempt="


def committed_attempt(spark: SparkSession, path: str) -> str | None:
    """The committed attempt folder below ``path`` (see :func:`write_once`), or None."""
    names = sorted(n for n in list_names(spark, path) if n.startswith(ATTEMPT_PREFIX))
    for name in names:
        candidate = f"{path.rstrip('/')}/{name}"
        if committed(spark, candidate):
            return candidate
    return None


def write_once(df: DataFrame, path: str, partition_by: list[str] | None = None) -> bool:
    """Write ``df`` below ``path`` unless an earlier attempt already committed it.

    Each attempt writes its own ``attempt=<time>-<id>`` folder through Spark's
    commit protocol, so an attempt cut short leaves an uncommitted folder
    that readers ignore and nothing is ever deleted or overwritten.  Returns
    True when it wrote.  Read the result with :func:`read_once`.
    """
    spark = df.sparkSession
    if committed_attempt(spark, path) is not None:
        return False
    attempt = f"{path.rstrip('/')}/{ATTEMPT_PREFIX}{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(attempt)
    return True


def read_once(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read what :func:`write_once` committed at ``path``."""
    attempt = committed_attempt(spark, path)
    if attempt is None:
        raise FileNotFoundError(f"nothing committed below {path}")
    r = spark.read if schema is None else spark.read.schema(schema)
    return r.parquet(attempt)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path`` with an explicit save mode.

    ``append`` adds files next to earlier ones, so running an appending job
    twice stores its rows twice; jobs that must replace their output use
    :func:`write_snapshot` instead.
    """
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write an intermediate result to a fresh ``path`` and continue from the written copy."""
    write_table(df, path, mode="errorifexists")
    return df.sparkSession.read.parquet(path)
