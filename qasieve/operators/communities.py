"""Answer scores of many communities at once, each with its own posts, users and top tags.

Ids start anew in every community, so ``community`` is part of every key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qasieve.functions.text import with_parsed_tags
from qasieve.operators.quality import MAX_SCORE, MIN_REPUTATION, low_quality
from qasieve.schemas import ANSWER

POST_COLUMNS = ["_ParentId", "_Score", "_PostTypeId", "_OwnerUserId", "_Tags"]


def last_rows(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Per community and ``_Id`` the row with the largest ``line_no``; rows without an ``_Id`` are left out."""
    last = F.max_by(F.struct(*columns), "line_no").alias("_last")
    return rows.where("_Id IS NOT NULL").groupBy("community", "_Id").agg(last).select("community", "_Id", "_last.*")


def top_tags(tags: DataFrame, k: int = 100) -> DataFrame:
    """``community, top``: the names of each community's k tags with the largest ``_Count``.

    NULL counts come last, and ties go to the smaller ``_Id``.
    """
    order = Window.partitionBy("community").orderBy(F.col("_Count").desc_nulls_last(), "_Id")
    ranked = tags.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= k)
    return ranked.groupBy("community").agg(F.collect_set("_TagName").alias("top"))


def post_facts(posts: DataFrame, tags: DataFrame, users: DataFrame, k: int = 100) -> DataFrame:
    """Every post once for each of its community's top tags, or once without a tag, with its author's reputation.

    The top tags are at most k names a community; they filter each post's tags in place.  Posts of unknown
    authors are left out.
    """
    tagged = with_parsed_tags(posts, "_Tags", "_tags_").join(top_tags(tags, k), "community", "left")
    kept = F.filter("_tags_", lambda t: F.array_contains("top", t))
    tagged = tagged.select("community", "_Id", "_ParentId", "_Score", "_PostTypeId", "_OwnerUserId",
                           F.explode_outer(kept).alias("_PostTag"))
    authors = users.select("community", F.col("_Id").alias("_OwnerUserId"), F.col("_Reputation").alias("_UserReputation"))
    return tagged.join(authors, ["community", "_OwnerUserId"])


def answer_scores(facts: DataFrame, max_score: int = MAX_SCORE, min_reputation: int = MIN_REPUTATION) -> DataFrame:
    """Per community and tag: answers, how many the low-quality rule removes, and the mean score before and after.

    Every answer weighs the same.  Means skip NULL scores.  Answers are added up by question before they
    meet the question's tags, so a popular tag never gathers single answers.
    """
    low = low_quality(max_score=max_score, min_reputation=min_reputation)
    stays = F.when(~low, F.col("_Score"))
    answers = facts.where((F.col("_PostTypeId") == ANSWER) & F.col("_ParentId").isNotNull())
    questions = answers.groupBy("community", "_ParentId").agg(
        F.count(F.lit(1)).alias("answers"), F.count(F.when(low, 1)).alias("removed"),
        F.sum("_Score").alias("before"), F.count("_Score").alias("n_before"),
        F.sum(stays).alias("after"), F.count(stays).alias("n_after"))
    tags = facts.where("_PostTag IS NOT NULL").select(
        "community", F.col("_Id").alias("_ParentId"), F.col("_PostTag").alias("tag")).distinct()
    found = questions.join(tags, ["community", "_ParentId"]).groupBy("community", "tag").agg(
        *[F.sum(c).alias(c) for c in ("answers", "removed", "before", "n_before", "after", "n_after")])
    return found.select("community", "tag", "answers", "removed", F.try_divide("before", "n_before").alias("avg_before"),
                        F.try_divide("after", "n_after").alias("avg_after"))
