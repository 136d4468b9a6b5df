"""Streaming queries over a folder of tables: each streams the table in, then
returns the maintained result.  Output and checkpoints go to a fresh folder
below the shared folder on every call."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from qasieve import schemas
from qasieve.session import scratch_path
from qasieve.sources.tables import read_table
from qasieve.streaming import answer_scores, jobs


def _posts(spark, root):
    return jobs.read_stream(spark, f"{root}/posts.parquet", schemas.POSTS)


def stream_current_posts(spark: SparkSession, root: str) -> DataFrame:
    """The current posts table maintained from the posts stream."""
    out = scratch_path(spark, "stream-current-posts")
    jobs.run_current_posts(_posts(spark, root), out, out + "/_checkpoint")
    return jobs.read_current_posts(spark, out)


def stream_daily_tag_questions(spark: SparkSession, root: str) -> DataFrame:
    """Questions per tag and UTC day, counted as posts stream in."""
    out = scratch_path(spark, "stream-daily-tags")
    jobs.run_daily_tag_questions(_posts(spark, root), out, out + "/_checkpoint")
    return jobs.read_daily_tag_questions(spark, out)


def post_facts_stream(spark: SparkSession, root: str) -> DataFrame:
    """The facts table kept current while posts stream in."""
    out = scratch_path(spark, "stream-facts")
    jobs.run_post_facts(_posts(spark, root), read_table(spark, root, "tags"),
                        read_table(spark, root, "users"), out, out + "/_checkpoint")
    return jobs.read_post_facts(spark, out)


def stream_tag_answer_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per top tag and question, the mean answer score kept current."""
    out = scratch_path(spark, "stream-scores")
    answer_scores.run_answer_scores(_posts(spark, root), read_table(spark, root, "tags"),
                                    read_table(spark, root, "users"), out)
    return answer_scores.read_answer_scores(spark, out)


def stream_posts_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine findings of posts validated as they stream in."""
    out = scratch_path(spark, "stream-quarantine")
    jobs.run_posts_quarantine(_posts(spark, root), read_table(spark, root, "users"), out,
                              out + "/_checkpoint")
    return jobs.read_posts_quarantine(spark, out)


def dump_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed post rows parsed from dump lines as they stream in."""
    out = scratch_path(spark, "stream-dumps")
    lines = jobs.read_stream(spark, f"{root}/dump_lines.parquet", schemas.DUMP_LINES)
    jobs.run_dump_ingest(lines, out, out + "/_checkpoint")
    return jobs.read_dump_rows(spark, out)
