"""Question pages without their low-quality answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qasieve.operators.quality import low_quality
from qasieve.schemas import ANSWER, QUESTION


def page_order(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Each question at position 0 and its remaining answers behind it: ``question_id, position, _Id, _Score``.

    The accepted answer comes first, then higher scores, then smaller ids.  Answers by unknown authors
    stay; those to no current question have no page.  Only ids and numbers are sorted here, so that a
    question with very many answers stays cheap.
    """
    questions = posts.where(F.col("_PostTypeId") == QUESTION).select(
        F.col("_Id").alias("question_id"), F.col("_AcceptedAnswerId").alias("accepted"), F.col("_Score").alias("score"))
    authors = users.select(F.col("_Id").alias("_OwnerUserId"), F.col("_Reputation").alias("reputation"))
    answers = posts.where(F.col("_PostTypeId") == ANSWER).select("_Id", "_ParentId", "_Score", "_OwnerUserId")
    kept = answers.join(authors, "_OwnerUserId", "left").where(~low_quality("_Score", "reputation"))
    placed = kept.join(questions, F.col("_ParentId") == F.col("question_id"))
    first = F.coalesce(F.col("_Id") == F.col("accepted"), F.lit(False))
    order = Window.partitionBy("question_id").orderBy(first.desc(), F.col("_Score").desc(), "_Id")
    placed = placed.select("question_id", F.row_number().over(order).cast("long").alias("position"), "_Id", "_Score")
    heads = questions.select("question_id", F.lit(0).cast("long").alias("position"),
                             F.col("question_id").alias("_Id"), F.col("score").alias("_Score"))
    return heads.unionByName(placed)


def cleaned_pages(order: DataFrame, texts: DataFrame) -> DataFrame:
    """The posts of :func:`page_order` with their ``_Title`` and ``_Body``."""
    return order.join(texts.select("_Id", "_Title", "_Body"), "_Id").select(
        "question_id", "position", "_Id", "_Title", "_Body", "_Score")


def merged_order(order: DataFrame, redirects: DataFrame, questions: DataFrame) -> DataFrame:
    """The rows of :func:`page_order` after each duplicate's answers moved to its canonical question.

    ``redirects (_Id, canonical_id)`` names the duplicates; those that lead nowhere keep their page.
    Returns ``question_id, position, _Id, source_id, _Score``, where ``source_id`` is the question that an
    answer was written for.  On every page the question's own accepted answer (in ``questions``) comes
    first, then higher scores, then smaller ids.
    """
    moved = redirects.where(F.col("canonical_id").isNotNull()).select(F.col("_Id").alias("source_id"), "canonical_id")
    rows = order.withColumnRenamed("question_id", "source_id").join(moved, "source_id", "left")
    heads = rows.where("position = 0 AND canonical_id IS NULL").select(
        F.col("source_id").alias("question_id"), "position", "_Id", "source_id", "_Score")
    accepted = questions.select(F.col("_Id").alias("question_id"), F.col("_AcceptedAnswerId").alias("accepted"))
    answers = rows.where("position > 0").withColumn("question_id", F.coalesce("canonical_id", "source_id"))
    first = F.coalesce(F.col("_Id") == F.col("accepted"), F.lit(False))
    place = Window.partitionBy("question_id").orderBy(first.desc(), F.col("_Score").desc(), "_Id")
    answers = answers.join(accepted, "question_id").withColumn("position", F.row_number().over(place).cast("long"))
    return heads.unionByName(answers.select(*heads.columns))


def merged_pages(order: DataFrame, texts: DataFrame) -> DataFrame:
    """The posts of :func:`merged_order` with their ``_Title`` and ``_Body``."""
    return order.join(texts.select("_Id", "_Title", "_Body"), "_Id").select(
        "question_id", "position", "_Id", "source_id", "_Title", "_Body", "_Score")
