"""Queries of validation and tag statistics, each a function of (spark, root folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from qasieve.operators import current, facts, tag_stats, validation
from qasieve.session import ensure_checkpoint_dir
from qasieve.sources.tables import read_table

QA_COLUMNS = ["_Id", "_PostTypeId", "_ParentId", "_AcceptedAnswerId", "_CreationDate", "_Score",
              "_OwnerUserId", "_Tags", "_AnswerCount", "_LastActivityDate"]


def _cur(spark, root, cols=QA_COLUMNS):
    return current.current_posts(read_table(spark, root, "posts"), cols)


def _cur_staged(spark, root, cols=QA_COLUMNS):
    """Current posts (narrow columns) materialised once for queries that read them on several sides.

    Without it each side repeats the posts scan and the version shuffle,
    because the sides prune different columns and Spark cannot share them.
    """
    ensure_checkpoint_dir(spark)
    return _cur(spark, root, cols).checkpoint(eager=True)


def _users(spark, root):
    return current.current_users(read_table(spark, root, "users"), ["_Id", "_Reputation", "_LastAccessDate"])


def posts_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every rule each distinct post version breaks."""
    return validation.posts_quarantine(read_table(spark, root, "posts"), read_table(spark, root, "users"))


def link_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Every rule each distinct post link breaks."""
    return validation.link_integrity(read_table(spark, root, "post_links"), read_table(spark, root, "posts"))


def unlisted_tags(spark: SparkSession, root: str) -> DataFrame:
    """Tags used on current posts that the tags table does not list."""
    tag_rows = facts.post_tags(_cur(spark, root, ["_Id", "_Score", "_Tags", "_LastActivityDate"]))
    return tag_stats.unlisted_tags(tag_rows, read_table(spark, root, "tags"))


def tag_count_drift(spark: SparkSession, root: str) -> DataFrame:
    """Stored against actual tag use."""
    cur = _cur(spark, root, ["_Id", "_Tags", "_LastActivityDate"])
    return tag_stats.tag_count_drift(read_table(spark, root, "tags"), cur)


def tag_usage_top(spark: SparkSession, root: str) -> DataFrame:
    """The 100 tags on the most current posts."""
    return tag_stats.tag_usage_top(_cur(spark, root, ["_Id", "_Tags", "_LastActivityDate"]))


def question_answer_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per question: answers present and stored-figure checks."""
    return tag_stats.question_answer_stats(_cur_staged(spark, root))


def accepted_answer_removed(spark: SparkSession, root: str) -> DataFrame:
    """Questions whose accepted answer the cleaning rule would remove."""
    return tag_stats.accepted_answer_removed(_cur_staged(spark, root), _users(spark, root))


def user_cleanup_impact(spark: SparkSession, root: str) -> DataFrame:
    """Per answer author: answers and how many cleaning removes."""
    return tag_stats.user_cleanup_impact(_cur(spark, root), _users(spark, root))


def unanswered_by_tag(spark: SparkSession, root: str) -> DataFrame:
    """Per top tag: questions without an answer present."""
    return tag_stats.unanswered_by_tag(_cur_staged(spark, root), read_table(spark, root, "tags"))


def answer_latency_by_tag(spark: SparkSession, root: str) -> DataFrame:
    """Per top tag: how long questions wait for their first answer."""
    return tag_stats.answer_latency_by_tag(_cur_staged(spark, root), read_table(spark, root, "tags"))


def monthly_tag_activity(spark: SparkSession, root: str) -> DataFrame:
    """Monthly questions and answers per top tag."""
    return tag_stats.monthly_tag_activity(_cur_staged(spark, root), read_table(spark, root, "tags"))


def tag_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """How often two top tags share a post."""
    cur = _cur(spark, root, ["_Id", "_Tags", "_LastActivityDate"])
    return tag_stats.tag_cooccurrence(cur, read_table(spark, root, "tags"))
