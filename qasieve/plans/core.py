"""Queries of the facts pipeline, each a function of (spark, root folder).

Each function reads the tables it needs from ``root`` with their declared
schemas and returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qasieve.functions.text import decode_html, with_parsed_tags
from qasieve.operators import current, facts, quality, reports
from qasieve.session import ensure_checkpoint_dir
from qasieve.sources.tables import read_table

QUESTION_BASE = "https://forum.example.net/questions/"


def current_posts(spark: SparkSession, root: str) -> DataFrame:
    """Latest version of every post, all sixteen columns."""
    return current.current_posts(read_table(spark, root, "posts"))


def current_users(spark: SparkSession, root: str) -> DataFrame:
    """Latest version of every account, all twelve columns."""
    return current.current_users(read_table(spark, root, "users"))


def _cur_posts(spark, root, cols):
    return current.current_posts(read_table(spark, root, "posts"), cols)


def decode_entities(spark: SparkSession, root: str) -> DataFrame:
    """Titles and bodies of current posts with character references decoded once."""
    cur = _cur_posts(spark, root, ["_Id", "_Title", "_Body", "_LastActivityDate"])
    return cur.select("_Id", decode_html("_Title").alias("_Title"), decode_html("_Body").alias("_Body"))


def parse_tags_query(spark: SparkSession, root: str) -> DataFrame:
    """Each current post's packed tags as an array."""
    cur = _cur_posts(spark, root, ["_Id", "_Tags", "_LastActivityDate"])
    return with_parsed_tags(cur, "_Tags", "tags").select("_Id", "tags")


def post_tags(spark: SparkSession, root: str) -> DataFrame:
    """One row per tag occurrence of every current post."""
    cur = _cur_posts(spark, root, ["_Id", "_Score", "_Tags", "_LastActivityDate"])
    return facts.post_tags(cur)


def top_tags(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The k most popular tags by stored usage figure, with rank."""
    return facts.top_tags(read_table(spark, root, "tags"), k)


def top_tag_posts(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """Tag occurrences restricted to the top tags."""
    return facts.top_tag_posts(post_tags(spark, root), top_tags(spark, root, k))


def tagged_posts(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """Every current post with each of its top-tag occurrences, or once untagged."""
    cur = _cur_posts(spark, root, facts.FACT_POST_COLUMNS)
    return facts.tagged_posts(cur, read_table(spark, root, "tags"), k)


def post_facts(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The facts table: posts, their top tags and their authors' reputation."""
    posts, tags, users = (read_table(spark, root, n) for n in ("posts", "tags", "users"))
    return facts.post_facts(posts, tags, users, k)


def tag_slice(spark: SparkSession, root: str, tag: str = reports.DEFAULT_TAG) -> DataFrame:
    """The facts of one tag."""
    return facts.tag_slice(post_facts(spark, root), tag)


def staged_facts(spark: SparkSession, root: str) -> DataFrame:
    """The facts, materialised once in the shared checkpoint folder.

    Answer-side and question-side reads of the facts would otherwise each
    repeat the posts scan, the version shuffle, the tag decoding and the
    users join; the checkpoint also ends the lineage, so a lost executor
    re-reads the facts instead of recomputing them.
    """
    ensure_checkpoint_dir(spark)
    return post_facts(spark, root).checkpoint(eager=True)


def answers_by_tag(spark: SparkSession, root: str) -> DataFrame:
    """Each answer fact with the distinct top tags of its question."""
    return quality.answers_by_tag(staged_facts(spark, root))


def avg_score_before(spark: SparkSession, root: str) -> DataFrame:
    """Mean answer score per tag and question before cleaning."""
    return quality.avg_score_before(answers_by_tag(spark, root))


def clean_answers(spark: SparkSession, root: str) -> DataFrame:
    """Answers that survive the low-quality rule."""
    return quality.clean_answers(answers_by_tag(spark, root))


def avg_score_after(spark: SparkSession, root: str) -> DataFrame:
    """Mean answer score per tag and question after cleaning."""
    return quality.avg_score_after(answers_by_tag(spark, root))


def score_improvement(spark: SparkSession, root: str) -> DataFrame:
    """Questions whose mean answer score rises after cleaning."""
    return tag_quality(spark, root).where(F.col("improvement").isNotNull()).select(
        "_PostTag", "_ParentId", F.col("improvement").alias("_improvement"))


def tag_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per tag and question: before, after, improvement, answers and removed."""
    return quality.tag_quality_by_question(staged_facts(spark, root))


def tag_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per tag: how much cleaning removes and how much it raises mean scores."""
    return quality.tag_quality_summary(tag_quality(spark, root))


def reputation_band_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per tag and author reputation band: answers, mean score, low scores."""
    return quality.reputation_band_scores(answers_by_tag(spark, root))


def quality_of_tag(spark: SparkSession, root: str, tag: str, k: int = 100) -> DataFrame:
    """The rows of :func:`tag_quality` for one tag, from its own questions and their answers alone.

    The tag picks the questions first.  Only answers to those meet their authors; the facts of other tags
    are never built.
    """
    posts = _cur_posts(spark, root, facts.FACT_POST_COLUMNS)
    users = current.current_users(read_table(spark, root, "users"), ["_Id", "_Reputation", "_LastAccessDate"])
    tags = read_table(spark, root, "tags")
    questions = facts.questions_with_tag(posts, tags, users, tag, k)
    answers = posts.where("_PostTypeId = 2 AND _ParentId IS NOT NULL").join(
        questions.select(F.col("_Id").alias("_ParentId")), "_ParentId", "left_semi")
    return quality.tag_quality_of_one(facts.with_reputation(facts.tagged_posts(answers, tags, k), users), tag)


def _series(rows: DataFrame, value: str) -> DataFrame:
    return rows.select("_PostTag", "_ParentId", F.col(value).alias("_avgscore"))


def before_series(spark: SparkSession, root: str, tag: str = reports.DEFAULT_TAG) -> DataFrame:
    """One tag's first 1000 per-question means before cleaning."""
    return reports.before_series(_series(quality_of_tag(spark, root, tag), "avg_before"), tag)


def after_series(spark: SparkSession, root: str, tag: str = reports.DEFAULT_TAG) -> DataFrame:
    """One tag's first 1000 per-question means after cleaning."""
    rows = quality_of_tag(spark, root, tag).where("answers > removed")
    return reports.after_series(_series(rows, "avg_after"), tag)


def cleanup_candidates(spark: SparkSession, root: str, tag: str = reports.DEFAULT_TAG) -> DataFrame:
    """The seven questions of one tag that gain most from cleaning."""
    rows = quality_of_tag(spark, root, tag).where(F.col("improvement").isNotNull())
    return reports.cleanup_candidates(rows.withColumnRenamed("improvement", "_improvement"), tag)


def score_comparison(spark: SparkSession, root: str, tag: str = reports.DEFAULT_TAG) -> DataFrame:
    """Before and after series of one tag, labelled."""
    ensure_checkpoint_dir(spark)
    rows = quality_of_tag(spark, root, tag).checkpoint(eager=True)  # read for both series
    return reports.score_comparison(
        _series(rows, "avg_before"), _series(rows.where(F.col("avg_after").isNotNull()), "avg_after"), tag)


def question_links(spark: SparkSession, root: str, tag: str = reports.DEFAULT_TAG,
                   base: str = QUESTION_BASE) -> DataFrame:
    """Links to the cleanup candidates' questions."""
    return reports.question_links(cleanup_candidates(spark, root, tag), base)


def tag_report(spark: SparkSession, root: str, tag: str = reports.DEFAULT_TAG,
               base: str = QUESTION_BASE) -> DataFrame:
    """Dashboard rows of one tag: series Before, After and Posts, with links."""
    ensure_checkpoint_dir(spark)
    rows = quality_of_tag(spark, root, tag).checkpoint(eager=True)  # read for three series
    return reports.tag_report(rows, tag, base)


def cleanup_candidates_by_tag(spark: SparkSession, root: str, base: str = QUESTION_BASE) -> DataFrame:
    """For every top tag, the seven questions gaining most from cleaning, with links."""
    return reports.cleanup_candidates_by_tag(score_improvement(spark, root), base=base)


def tag_quality_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per top tag and question-creation month: removed share and mean improvement."""
    questions = _cur_posts(spark, root, ["_Id", "_PostTypeId", "_CreationDate", "_LastActivityDate"]).where(
        F.col("_PostTypeId") == 1)
    return quality.tag_quality_trend(tag_quality(spark, root), questions)
