"""Shared steps of the corpus jobs: reading, staging and Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qasieve.session import scratch_path


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``{root}/{name}.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and continue from the written copy.

    It cuts the lineage, so a lost executor repeats at most one stage, and it fixes values such as row
    numbers that a second evaluation could change.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def staged(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """A written copy as of ``stage`` for use inside the block, after which its files are removed."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def map_batches(df: DataFrame, schema: str, start: Callable[[], Callable]) -> DataFrame:
    """Apply a function of columns to every Arrow batch of ``df``.

    ``start`` runs once in each task and returns the function.  That one gets the columns of a batch as
    Arrow arrays and returns one list or array for each column of ``schema``.
    """
    target = df.sparkSession.createDataFrame([], schema).schema
    names = target.names

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(target)
        step = start()
        for batch in batches:
            if batch.num_rows:
                out = step(*batch.columns)
                arrays = [x if isinstance(x, pa.Array) and x.type == t else pa.array(x, type=t)
                          for x, t in zip(out, arrow.types)]
                yield pa.RecordBatch.from_arrays(arrays, names=names)

    return df.mapInArrow(run, target)


def text_or_empty(name: str = "text") -> Column:
    """The text column with null read as the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def row_key(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> list[Column]:
    """Two hashes, 128 bits together, that identify a document row by its id and its text.

    Rows that agree in both are one document repeated, and every decision holds for each copy.
    """
    return [F.xxhash64(F.lit(i), docs[id_col], docs[text_col]).alias(f"__k{i}") for i in (0, 1)]


def with_rows(docs: DataFrame, *more: Column) -> DataFrame:
    """``docs`` as one struct column ``__row`` beside its key and ``more``, so that no column name can clash."""
    return docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("__row"), *row_key(docs), *more)


def only_rows(docs: DataFrame, keep: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose key is in ``keep``, each repeated row once."""
    found = with_rows(docs).join(keep.select("__k0", "__k1"), ["__k0", "__k1"], "left_semi")
    return found.groupBy("__k0", "__k1").agg(F.first("__row").alias("__row")).select("__row.*")
