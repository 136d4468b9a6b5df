"""Answer-quality analytics over the facts table.

The facts carry a tag only on question rows, so an answer learns its tags
from its question (``answers_by_tag``).  The low-quality rule is a parameter:
an answer is removed when its score is at most ``max_score`` and its author's
reputation below ``min_reputation``; a row the rule cannot decide stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from qasieve.functions.dates import utc_month
from qasieve.schemas import ANSWER

MAX_SCORE = 0
MIN_REPUTATION = 100


def low_quality(score: Column | str = "_Score", reputation: Column | str = "_UserReputation",
                max_score: int = MAX_SCORE, min_reputation: int = MIN_REPUTATION) -> Column:
    """TRUE only when the rule decides the answer is low quality (NULLs give FALSE)."""
    s = F.col(score) if isinstance(score, str) else score
    r = F.col(reputation) if isinstance(reputation, str) else reputation
    return F.coalesce((s <= F.lit(max_score)) & (r < F.lit(min_reputation)), F.lit(False))


def answers_by_tag(facts: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Each answer fact once per distinct tag its question carries in the facts.

    Question tags are deduplicated before the join so a repeated tag never
    multiplies answers; repeated answer fact rows stay repeated.  The join is a
    shuffle on the question id; adaptive execution splits a question with a
    huge answer count.
    """
    answers = facts.where((F.col("_PostTypeId") == ANSWER) & F.col("_ParentId").isNotNull()).select(
        "_ParentId", "_Id", "_Score", "_UserReputation", *carry)
    question_tags = facts.where(F.col("_PostTag").isNotNull()).select(
        F.col("_Id").alias("_QId"), "_PostTag").distinct()
    j = answers.join(question_tags, answers["_ParentId"] == question_tags["_QId"], "inner")
    return j.select("_PostTag", "_ParentId", "_Id", "_Score", "_UserReputation", *carry)


def avg_score_before(answers: DataFrame) -> DataFrame:
    """Mean answer score per tag and question, every answer row counted."""
    return answers.groupBy("_PostTag", "_ParentId").agg(F.avg("_Score").alias("_avgscore"))


def clean_answers(answers: DataFrame, max_score: int = MAX_SCORE,
                  min_reputation: int = MIN_REPUTATION) -> DataFrame:
    """Answers the low-quality rule keeps (undecidable rows stay)."""
    return answers.where(~low_quality(max_score=max_score, min_reputation=min_reputation))


def avg_score_after(answers: DataFrame, max_score: int = MAX_SCORE,
                    min_reputation: int = MIN_REPUTATION) -> DataFrame:
    """Mean answer score per tag and question over the answers that stay."""
    return avg_score_before(clean_answers(answers, max_score, min_reputation))


def tag_quality_tables(answers: DataFrame, max_score: int = MAX_SCORE,
                       min_reputation: int = MIN_REPUTATION) -> DataFrame:
    """Before, after, improvement and counts per tag and question, in one pass.

    One hash aggregate with map-side partial results computes both means, so
    the before and after tables never need to be joined back together.
    """
    return _quality(answers, ["_PostTag", "_ParentId"], max_score, min_reputation)


def tag_quality_by_question(facts: DataFrame, max_score: int = MAX_SCORE,
                            min_reputation: int = MIN_REPUTATION) -> DataFrame:
    """:func:`tag_quality_tables` of all answers in ``facts``, aggregated before they meet their tags.

    Answers shrink to one row per question, with partial results before the shuffle, and only those rows
    are repeated for the question's tags.
    """
    answers = facts.where((F.col("_PostTypeId") == ANSWER) & F.col("_ParentId").isNotNull())
    scores = _quality(answers, ["_ParentId"], max_score, min_reputation)
    tags = facts.where(F.col("_PostTag").isNotNull()).select(F.col("_Id").alias("_ParentId"), "_PostTag").distinct()
    return scores.join(tags, "_ParentId").select("_PostTag", *scores.columns)


def tag_quality_of_one(answers: DataFrame, tag: str, max_score: int = MAX_SCORE,
                       min_reputation: int = MIN_REPUTATION) -> DataFrame:
    """:func:`tag_quality_tables` of one tag, from the answer facts of its questions."""
    scores = _quality(answers, ["_ParentId"], max_score, min_reputation)
    return scores.select(F.lit(tag).alias("_PostTag"), *scores.columns)


def _quality(answers: DataFrame, keys: list[str], max_score: int, min_reputation: int) -> DataFrame:
    low = low_quality(max_score=max_score, min_reputation=min_reputation)
    agg = answers.groupBy(*keys).agg(
        F.avg("_Score").alias("avg_before"),
        F.avg(F.when(~low, F.col("_Score"))).alias("avg_after"),
        F.count(F.lit(1)).alias("answers"),
        F.count(F.when(low, F.lit(1))).alias("removed"),
    )
    rise = F.col("avg_after") - F.col("avg_before")
    return agg.select(*keys, "avg_before", "avg_after",
                      F.when(rise > 0, rise).alias("improvement"), "answers", "removed")


def score_improvement(answers: DataFrame, max_score: int = MAX_SCORE,
                      min_reputation: int = MIN_REPUTATION) -> DataFrame:
    """Questions whose mean answer score rises after cleaning, with the rise."""
    t = tag_quality_tables(answers, max_score, min_reputation)
    return t.where(F.col("improvement").isNotNull()).select(
        "_PostTag", "_ParentId", F.col("improvement").alias("_improvement"))


def tag_quality_summary(quality: DataFrame) -> DataFrame:
    """Per tag: questions, answers, removed, removed share, improved, mean improvement."""
    agg = quality.groupBy("_PostTag").agg(
        F.count(F.lit(1)).alias("questions"),
        F.sum("answers").alias("answers"),
        F.sum("removed").alias("removed"),
        F.count("improvement").alias("improved"),
        F.avg("improvement").alias("mean_improvement"),
    )
    return agg.select("_PostTag", "questions", "answers", "removed",
                      (F.col("removed") / F.col("answers")).alias("removed_share"),
                      "improved", "mean_improvement")


REPUTATION_BANDS = ["1", "2-99", "100-999", "1000-9999", "10000+"]


def reputation_band(rep: Column) -> Column:
    """Band label of a reputation: '1', '2-99', '100-999', '1000-9999', '10000+'."""
    return (F.when(rep <= 1, "1").when(rep < 100, "2-99").when(rep < 1000, "100-999")
            .when(rep < 10000, "1000-9999").when(rep >= 10000, "10000+"))


def reputation_band_scores(answers: DataFrame) -> DataFrame:
    """Per tag and reputation band: answers, mean score and low-score count."""
    b = answers.withColumn("band", reputation_band(F.col("_UserReputation")))
    return b.groupBy("_PostTag", "band").agg(
        F.count(F.lit(1)).alias("answers"),
        F.avg("_Score").alias("avg_score"),
        F.count(F.when(F.col("_Score") <= 0, F.lit(1))).alias("low_score"),
    )


def tag_quality_trend(quality: DataFrame, questions: DataFrame) -> DataFrame:
    """Per tag and month of question creation: how much cleaning removes and gains.

    ``questions`` carries ``_Id`` and ``_CreationDate`` of current questions;
    it is joined one-to-one to the per-question quality rows.
    """
    q = questions.select(F.col("_Id").alias("_QId"), utc_month("_CreationDate").alias("month"))
    j = quality.join(q, F.col("_ParentId") == F.col("_QId"), "inner")
    g = j.groupBy("_PostTag", "month").agg(
        F.count(F.lit(1)).alias("questions"), F.sum("answers").alias("answers"),
        F.sum("removed").alias("removed"), F.count("improvement").alias("improved"),
        F.avg("improvement").alias("mean_improvement"))
    return g.select("_PostTag", "month", "questions", "answers", "removed",
                    (F.col("removed") / F.col("answers")).alias("removed_share"),
                    "improved", "mean_improvement")


TOP_AUTHOR_PERCENT = 1


def author_concentration(answers: DataFrame, percent: int = TOP_AUTHOR_PERCENT) -> DataFrame:
    """Per tag: the share of its answers written by its most active ``percent``% of authors.

    ``answers`` holds one row per answer and tag with ``_OwnerUserId``.  The
    top group is the ``ceil(authors * percent / 100)`` authors with the most
    answers in the tag; its answer total does not depend on how ties at the
    boundary are broken.  Authors are counted per tag and author with a
    partial aggregate, then folded into a histogram of how many authors wrote
    each answer count, so the per-tag window runs over distinct counts (at
    most about the square root of twice the tag's answers), never over every
    author of a hot tag.
    """
    per_author = answers.groupBy("_PostTag", "_OwnerUserId").agg(F.count(F.lit(1)).alias("n"))
    hist = per_author.groupBy("_PostTag", "n").agg(F.count(F.lit(1)).alias("at_n"))
    tag = Window.partitionBy("_PostTag")
    higher = tag.orderBy(F.col("n").desc()).rowsBetween(Window.unboundedPreceding, -1)
    h = hist.select(
        "_PostTag", "n", "at_n",
        F.sum("at_n").over(tag).alias("authors"),
        F.sum(F.col("n") * F.col("at_n")).over(tag).alias("answers"),
        F.coalesce(F.sum("at_n").over(higher), F.lit(0)).alias("above"))
    top = ((F.col("authors") * F.lit(percent) + F.lit(99)) / F.lit(100)).cast("long")
    h = h.withColumn("top_authors", top)
    taken = F.greatest(F.lit(0), F.least(F.col("at_n"), F.col("top_authors") - F.col("above")))
    g = h.groupBy("_PostTag").agg(
        F.first("authors").cast("long").alias("authors"),
        F.first("answers").cast("long").alias("answers"),
        F.first("top_authors").alias("top_authors"),
        F.sum(taken * F.col("n")).cast("long").alias("top_answers"))
    return g.withColumn("top_share", F.col("top_answers") / F.col("answers"))
