"""XML dump files read straight from storage.

``xml_scan`` reads row-oriented XML files into one record per row element.
With a schema it reads in *line mode*: ``spark.read.text`` splits large files
across tasks and ``from_xml`` parses each row line, so a malformed row lands
in ``_corrupt_record`` instead of failing the file.  Without a schema it uses
Spark's XML reader, which infers column types (one file is then read by one
task).  ``read_xml_lines`` turns files into the ``file_key, line_no, line``
table the dump jobs work on.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qasieve.sources.dump_xml import XML_OPTIONS, row_text


def xml_scan(spark: SparkSession, path: str, schema: T.StructType | None = None,
             row_tag: str = "row") -> DataFrame:
    """One record per ``row_tag`` element; attributes become ``_Name`` columns."""
    if schema is None:
        return (spark.read.format("xml").option("rowTag", row_tag)
                .option("ignoreSurroundingSpaces", "false").load(path))
    fields = list(schema.fields)
    if "_corrupt_record" not in schema.fieldNames():
        fields.append(T.StructField("_corrupt_record", T.StringType(), True))
    full = T.StructType(fields)
    lines = spark.read.text(path).select(row_text(F.col("value")).alias("_text"))
    rows = lines.where(F.col("_text").startswith(f"<{row_tag}"))
    parsed = rows.select(F.from_xml("_text", full, XML_OPTIONS).alias("r"))
    return parsed.select("r.*")


def read_xml_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of the files below ``root`` as ``file_key, line_no, line``.

    ``file_key`` is the file's path relative to ``root``.  Large files are read
    by many tasks, none of which knows how many lines come before its own.  So
    the lines of each split are counted first; a line's number is its place in
    its split plus the lines of the file's earlier splits.  Lines end with a line
    feed, and a carriage return before it stays in ``line``.
    """
    base = root.rstrip("/")
    # Row ids count up within a task, and a task reads a split from its start to its end.
    text = (spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(base)
            .select(F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_start"),
                    F.monotonically_increasing_id().alias("_row"), F.col("value").alias("line")))
    splits = text.groupBy("_path", "_start").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("_path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    key = F.regexp_replace(F.col("_path"), r"^.*?" + re.escape(base.split("://")[-1]) + "/", "")
    return text.join(splits, ["_path", "_start"]).select(
        key.alias("file_key"), (F.col("_row") - F.col("_first") + F.col("_before") + 1).alias("line_no"), "line")
