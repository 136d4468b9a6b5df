"""The streaming jobs over posts and dump lines.

Each ``run_*`` function starts one streaming query with a checkpoint folder
and runs it until the available input is consumed (``availableNow``); run it
again with the same folders to pick up new input or to resume after a stop.
Each ``read_*`` function returns the maintained result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qasieve import schemas
from qasieve.functions.dates import utc_date
from qasieve.functions.text import with_parsed_tags
from qasieve.operators import current, facts, validation
from qasieve.operators.facts import FACT_COLUMNS
from qasieve.schemas import QUESTION
from qasieve.sources import dump_xml, storage
from qasieve.streaming.batches import (BATCH_COLUMN, batch_path, latest_by_batch, merge_batch, present_rows,
                                       read_batches, read_merged, stream_source_path, write_batch)


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                files_per_batch: int | None = None) -> DataFrame:
    """A file stream of Parquet rows with a declared schema."""
    r = spark.readStream.schema(schema)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", str(files_per_batch))
    return r.parquet(stream_source_path(spark, path))


def _run(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
         output_mode: str = "append", cache_batch: bool = True) -> None:
    def cached_sink(batch: DataFrame, batch_id: int) -> None:
        if not cache_batch:
            sink(batch, batch_id)
            return
        # Sinks read their batch more than once; keep it for the batch's duration.
        batch.persist()
        try:
            sink(batch, batch_id)
        finally:
            batch.unpersist()

    q = (stream.writeStream.outputMode(output_mode).foreachBatch(cached_sink)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


# Current posts ---------------------------------------------------------------

def run_current_posts(posts: DataFrame, out_root: str, checkpoint: str,
                      ids_per_range: int = 1_000_000) -> None:
    """Merge arriving posts into the current posts table.

    Each micro-batch rewrites the ranges of ``ids_per_range`` ids that it
    touches and keeps, per post, the row with the greatest
    ``_LastActivityDate``, so an older version arriving late never replaces a
    newer one and exact copies change nothing.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, f"{out_root}/table", batch_id,
                    lambda present, rows: current.current_posts(present.unionByName(rows)), ids_per_range)

    _run(posts, sink, checkpoint)


def read_current_posts(spark: SparkSession, out_root: str) -> DataFrame:
    return read_merged(spark, f"{out_root}/table", schemas.POSTS)


# Questions per tag and day -------------------------------------------------------

DAILY = T.StructType([T.StructField("tag", T.StringType()), T.StructField("day", T.DateType()),
                      T.StructField("questions", T.LongType())])


def run_daily_tag_questions(posts: DataFrame, out_root: str, checkpoint: str) -> None:
    """Count distinct questions per tag and UTC creation day as posts arrive.

    A stateful streaming aggregation: (tag, day, question) keys are
    deduplicated in state so versions and copies count once, and the counts
    are emitted in update mode; with no watermark a late row still updates
    its day.
    """
    q = with_parsed_tags(posts.where(F.col("_PostTypeId") == QUESTION).select("_Id", "_Tags", "_CreationDate"))
    rows = q.select(F.explode(F.array_distinct("tags")).alias("tag"),
                    utc_date("_CreationDate").alias("day"), "_Id")
    counts = rows.dropDuplicates(["tag", "day", "_Id"]).groupBy("tag", "day").agg(
        F.count(F.lit(1)).alias("questions"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_root}/counts", batch_id)

    _run(counts, sink, checkpoint, output_mode="update", cache_batch=False)


def read_daily_tag_questions(spark: SparkSession, out_root: str) -> DataFrame:
    log = read_batches(spark, f"{out_root}/counts", DAILY)
    return latest_by_batch(log, ["tag", "day"]).drop(BATCH_COLUMN)


# Recomputed results keyed by post -------------------------------------------------

def _narrow(columns: list[str]) -> T.StructType:
    fields = {f.name: f for f in schemas.POSTS.fields}
    return T.StructType([fields[c] for c in columns])


# What validation reads of each post version (never the bodies).
CHECK_LOG = _narrow(["_Id", "_PostTypeId", "_ParentId", "_CreationDate", "_OwnerUserId",
                     "_LastActivityDate", "_Tags"])


def _with_marker(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Result rows plus one marker row per recomputed key, so a key's old rows are replaced."""
    cols = [c for c in rows.columns if c not in keys.columns]
    marks = keys.select(*keys.columns, *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in cols])
    return (rows.withColumn("_marker", F.lit(False))
            .unionByName(marks.withColumn("_marker", F.lit(True))))


# The facts table of a stream keeps every post, so that a late older version is known to be older:
# ``_known`` is false for posts of unknown authors, which have no facts.
FACTS_TABLE = T.StructType(list(schemas.FACTS.fields) + [
    T.StructField(current.POSTS_VERSION, T.TimestampType()), T.StructField("_known", T.BooleanType())])
FACT_CHANGES = T.StructType(list(FACTS_TABLE.fields) + [T.StructField("_sign", T.IntegerType())])


def facts_sink(tags: DataFrame, users: DataFrame, out_root: str, k: int = 100,
               ids_per_range: int = 1_000_000) -> Callable[[DataFrame, int], DataFrame]:
    """A sink that merges the facts of arriving posts into the table at ``out_root``.

    It returns what the micro-batch changed: the old facts of each post that got a newer version, with
    ``_sign`` -1, and its new ones, with 1.  These are written before the table, and both only once for
    each batch, so a restart repeats neither.
    """
    cur_users = current.current_users(users, ["_Id", "_Reputation", "_LastAccessDate"]).select(
        F.col("_Id").alias("_OwnerUserId"), F.col("_Reputation").alias("_UserReputation"), F.lit(True).alias("_found"))

    def sink(batch: DataFrame, batch_id: int) -> DataFrame:
        latest = current.current_posts(batch, facts.FACT_POST_COLUMNS)
        present = present_rows(batch, f"{out_root}/facts", batch_id, ids_per_range, FACTS_TABLE)
        before = present.groupBy("_Id").agg(F.max(current.POSTS_VERSION).alias("_before"))
        newer = latest.join(before, "_Id", "left").where(
            F.col("_before").isNull() | (F.col(current.POSTS_VERSION) > F.col("_before"))).drop("_before")
        rows = facts.tagged_posts(newer, tags, k, carry=(current.POSTS_VERSION,)).join(cur_users, "_OwnerUserId", "left")
        rows = rows.withColumn("_known", F.col("_found").isNotNull()).select(*FACTS_TABLE.fieldNames())
        old = present.join(newer.select("_Id"), "_Id", "left_semi").select(*FACTS_TABLE.fieldNames())
        write_batch(old.withColumn("_sign", F.lit(-1)).unionByName(rows.withColumn("_sign", F.lit(1))),
                    f"{out_root}/changes", batch_id)
        changes = storage.read_once(batch.sparkSession, batch_path(f"{out_root}/changes", batch_id), FACT_CHANGES)

        def replaced(table: DataFrame, changes: DataFrame) -> DataFrame:
            new = changes.where("_sign = 1").drop("_sign")
            return table.join(new.select("_Id").distinct(), "_Id", "left_anti").select(*new.columns).unionByName(new)

        merge_batch(changes, f"{out_root}/facts", batch_id, replaced, ids_per_range, FACTS_TABLE)
        return changes

    return sink


def run_post_facts(posts: DataFrame, tags: DataFrame, users: DataFrame, out_root: str,
                   checkpoint: str, k: int = 100) -> None:
    """Keep the facts table current as posts arrive.

    Each micro-batch builds the facts of the posts to which it brings a newer
    version (tags and users are read whole) and rewrites only the id ranges
    that hold them.  Bodies are never read.
    """
    sink = facts_sink(tags, users, out_root, k)
    _run(posts.select(*facts.FACT_POST_COLUMNS), sink, checkpoint)


def read_post_facts(spark: SparkSession, out_root: str) -> DataFrame:
    return read_merged(spark, f"{out_root}/facts", FACTS_TABLE).where("_known").select(*FACT_COLUMNS)


FINDINGS_OUT = T.StructType([T.StructField("_Id", T.LongType()), T.StructField("_LastActivityDate", T.TimestampType()),
                             T.StructField("reason", T.StringType()), T.StructField("_marker", T.BooleanType())])


def run_posts_quarantine(posts: DataFrame, users: DataFrame, out_root: str, checkpoint: str) -> None:
    """Validate arriving posts; route offending versions to quarantine, clean ones on.

    A micro-batch re-examines its own versions and the answers whose parent
    question it brings (an orphan finding is withdrawn once the parent
    arrives; a copy arriving later adds ``duplicate_copy``).  Only those
    versions are validated: the narrow log is filtered by semi joins to
    their copies, to the questions they name as parents and to their
    owners' user rows, so no aggregate or lookup runs over the history.
    Versions are kept with all their columns, so one whose finding is
    withdrawn later is then in the clean posts like any other.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_root}/posts", batch_id)
        log = read_batches(batch.sparkSession, f"{out_root}/posts", CHECK_LOG).drop(BATCH_COLUMN)
        key = ["_Id", "_LastActivityDate"]
        own = batch.select(*key).distinct()
        new_q = batch.where(F.col("_PostTypeId") == QUESTION).select(F.col("_Id").alias("_ParentId")).distinct()
        orphans = log.join(new_q, "_ParentId", "left_semi").select(*key)
        touched = own.unionByName(orphans).distinct()
        versions = log.join(touched, key, "left_semi").persist()
        parents = versions.select(F.col("_ParentId").alias("_Id")).where(F.col("_Id").isNotNull()).distinct()
        questions = log.where(F.col("_PostTypeId") == QUESTION).select("_Id").join(parents, "_Id", "left_semi")
        owners = versions.select(F.col("_OwnerUserId").alias("_Id")).where(F.col("_Id").isNotNull()).distinct()
        found = validation.posts_quarantine(versions, users.join(owners, "_Id", "left_semi"),
                                            questions)
        try:
            write_batch(_with_marker(found, touched), f"{out_root}/quarantine", batch_id)
        finally:
            versions.unpersist()

    _run(posts, sink, checkpoint)


def read_posts_quarantine(spark: SparkSession, out_root: str) -> DataFrame:
    log = read_batches(spark, f"{out_root}/quarantine", FINDINGS_OUT)
    rows = latest_by_batch(log, ["_Id", "_LastActivityDate"])
    return rows.where(~F.col("_marker")).select("_Id", "_LastActivityDate", "reason")


def read_clean_posts(spark: SparkSession, out_root: str) -> DataFrame:
    """The current posts among the versions without a finding, however they came in batches."""
    log = read_batches(spark, f"{out_root}/posts", schemas.POSTS).drop(BATCH_COLUMN)
    found = read_posts_quarantine(spark, out_root).select("_Id", "_LastActivityDate").distinct()
    same = log["_Id"].eqNullSafe(found["_Id"]) & log["_LastActivityDate"].eqNullSafe(found["_LastActivityDate"])
    return current.current_posts(log.join(found, same, "left_anti"))


# Dump lines -------------------------------------------------------------------

POSTS_ROWS = ["_Id", "_PostTypeId", "_ParentId", "_CreationDate", "_Score", "_Body",
              "_OwnerUserId", "_Title", "_Tags", "_AnswerCount"]


def run_dump_ingest(lines: DataFrame, out_root: str, checkpoint: str) -> None:
    """Parse arriving dump lines into typed post rows; bad row lines go to quarantine.

    Parsing is per line and stateless; each micro-batch writes its good
    Posts rows and its rejected lines to their own batch folders once.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        parsed = dump_xml.parse_lines(batch).persist()
        try:
            write_batch(dump_xml.typed_rows(parsed, "Posts", POSTS_ROWS), f"{out_root}/rows", batch_id)
            write_batch(dump_xml.rejected_rows(parsed), f"{out_root}/quarantine", batch_id)
        finally:
            parsed.unpersist()

    _run(lines, sink, checkpoint)


def _posts_rows_schema() -> T.StructType:
    fields = {f.name: f for f in schemas.POSTS.fields}
    return T.StructType([T.StructField("file_key", T.StringType()), T.StructField("line_no", T.LongType())]
                        + [fields[c] for c in POSTS_ROWS])


def read_dump_rows(spark: SparkSession, out_root: str) -> DataFrame:
    return read_batches(spark, f"{out_root}/rows", _posts_rows_schema()).drop(BATCH_COLUMN)


def read_dump_quarantine(spark: SparkSession, out_root: str) -> DataFrame:
    schema = T.StructType([T.StructField("file_key", T.StringType()), T.StructField("line_no", T.LongType()),
                           T.StructField("line", T.StringType()), T.StructField("reason", T.StringType())])
    return read_batches(spark, f"{out_root}/quarantine", schema).drop(BATCH_COLUMN)
