"""Batch-numbered output folders: exactly-once micro-batch sinks and their readers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from qasieve.sources import storage

BATCH_COLUMN = "_batch"


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH_COLUMN}={batch_id:012d}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows, unless this batch already committed."""
    storage.write_once(df, batch_path(root, batch_id))


def _committed(spark: SparkSession, root: str) -> dict[int, str]:
    """The committed attempt folder of each batch below ``root``."""
    found: dict[int, str] = {}
    for marker in storage.find(spark, f"{root.rstrip('/')}/{BATCH_COLUMN}=*/{storage.ATTEMPT_PREFIX}*/_SUCCESS"):
        attempt = marker.rsplit("/", 1)[0]
        found.setdefault(int(attempt.rsplit("/", 2)[1].split("=", 1)[1]), attempt)
    return found


def _read(spark: SparkSession, root: str, paths: list[str], schema: StructType) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema).option("basePath", root).parquet(*paths)
            .select(*schema.fieldNames()))


def read_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All committed batch folders as one scan, with the batch number in ``_batch``."""
    full = StructType(list(schema.fields) + [StructField(BATCH_COLUMN, LongType())])
    return _read(spark, root, list(_committed(spark, root).values()), full)


RANGE_COLUMN = "_range"


def _ranges(spark: SparkSession, root: str, before: int | None = None) -> dict[str, str]:
    """The newest folder of each id range, of batches earlier than ``before`` if given."""
    done = {a: n for n, a in _committed(spark, root).items() if before is None or n < before}
    newest: dict[str, tuple[int, str]] = {}
    for path in storage.find(spark, f"{root.rstrip('/')}/{BATCH_COLUMN}=*/*/{RANGE_COLUMN}=*"):
        attempt, name = path.rsplit("/", 1)
        if attempt in done:
            newest[name] = max(newest.get(name, (-1, "")), (done[attempt], path))
    return {name: path for name, (_, path) in newest.items()}


def range_number(key: str, ids_per_range: int) -> Column:
    """The id range that a row belongs to; rows without an id have one of their own."""
    return F.coalesce(F.floor(F.col(key) / ids_per_range), F.lit(-1)).cast("long")


def present_rows(rows: DataFrame, root: str, batch_id: int, ids_per_range: int, schema: StructType,
                 key: str = "_Id") -> DataFrame:
    """What the table at ``root`` held before this batch in the id ranges that ``rows`` touch."""
    spark = rows.sparkSession
    touched = {f"{RANGE_COLUMN}={r[0]}" for r in rows.select(range_number(key, ids_per_range)).distinct().collect()}
    return _read(spark, root, [p for name, p in _ranges(spark, root, batch_id).items() if name in touched], schema)


def merge_batch(rows: DataFrame, root: str, batch_id: int, merge: Callable[[DataFrame, DataFrame], DataFrame],
                ids_per_range: int, schema: StructType | None = None, key: str = "_Id") -> None:
    """Merge one micro-batch into the table at ``root``, unless this batch already committed.

    The table is split into ranges of ``key``.  Those that the batch touches are
    written anew, as ``merge`` of their present rows and the batch's; the others
    stay as they are.  Posts mostly change while they are new, so a batch touches
    few ranges.  ``schema`` is the table's, if ``rows`` have another one.
    """
    present = present_rows(rows, root, batch_id, ids_per_range, schema or rows.schema, key)
    merged = merge(present, rows).withColumn(RANGE_COLUMN, range_number(key, ids_per_range))
    # Without this, every task would write a small file into every range.
    storage.write_once(merged.hint("rebalance", RANGE_COLUMN), batch_path(root, batch_id), [RANGE_COLUMN])


def next_batch(spark: SparkSession, root: str) -> int:
    """The number of the batch after the last one that committed."""
    return max(_committed(spark, root), default=-1) + 1


def read_merged(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The table that :func:`merge_batch` maintains."""
    return _read(spark, root, list(_ranges(spark, root).values()), schema)


def latest_by_batch(df: DataFrame, key: list[str]) -> DataFrame:
    """Rows of the newest batch that wrote each key (a key's rows are replaced as a group).

    The newest batch per key is found with a partial aggregate and joined
    back, so a key written by many batches never gathers in one task.
    """
    newest = df.groupBy(*key).agg(F.max(BATCH_COLUMN).alias("_newest"))
    j = df.join(newest, key)
    return j.where(F.col(BATCH_COLUMN) == F.col("_newest")).drop("_newest")


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are, single files as a glob."""
    fs, p = storage._fs(spark, path)
    if fs.exists(p) and not fs.getFileStatus(p).isDirectory():
        return path + "*"
    return path

