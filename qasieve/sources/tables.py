"""Read the dump tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from qasieve import schemas


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet`` with the table's declared schema.

    Declaring the schema skips footer-based inference and fixes the column
    types, so a file written with a narrower type fails loudly instead of
    silently changing every downstream plan.
    """
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{name}.parquet")
