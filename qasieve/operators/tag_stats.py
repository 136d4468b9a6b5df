"""Tag usage and per-question statistics over current posts.

Joins here are between one-row-per-key tables wherever possible: answers are
aggregated per question (or per author) before they meet the question (or
user) side, so a question with a huge number of answers or the community
account owning a tenth of all posts never concentrates rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qasieve.functions.dates import utc_month
from qasieve.operators.facts import top_tag_names, top_tags, with_tag_arrays
from qasieve.operators.order_stats import lower_median
from qasieve.operators.quality import low_quality
from qasieve.schemas import ANSWER, QUESTION
from qasieve.session import ensure_checkpoint_dir


def distinct_post_tags(cur_posts: DataFrame) -> DataFrame:
    """Distinct (``_PostId``, ``tag``) pairs: a tag repeated in one post counts once."""
    t = with_tag_arrays(cur_posts.select("_Id", "_Tags"))
    return t.select(F.col("_Id").alias("_PostId"), F.explode(F.array_distinct("tags")).alias("tag"))


def unlisted_tags(tag_rows: DataFrame, tags: DataFrame) -> DataFrame:
    """Tags used on posts but absent from the tags table (exact comparison)."""
    names = tags.select(F.col("_TagName").alias("_PostTag"))
    unknown = tag_rows.join(names, "_PostTag", "left_anti")
    return unknown.groupBy(F.col("_PostTag").alias("tag")).agg(
        F.countDistinct("_PostId").alias("posts"), F.count(F.lit(1)).alias("uses"))


def tag_post_counts(cur_posts: DataFrame) -> DataFrame:
    """Distinct current posts per tag string: ``tag``, ``posts``."""
    return distinct_post_tags(cur_posts).groupBy("tag").agg(F.count(F.lit(1)).alias("posts"))


def tag_count_drift(tags: DataFrame, cur_posts: DataFrame) -> DataFrame:
    """Each tags row's stored ``_Count`` against its actual use on current posts."""
    actual = tag_post_counts(cur_posts)
    j = tags.join(actual, tags["_TagName"] == actual["tag"], "left")
    a = F.coalesce(F.col("posts"), F.lit(0))
    return j.select("_Id", "_TagName", F.col("_Count").alias("stored"), a.alias("actual"),
                    (a - F.col("_Count")).alias("drift"))


def tag_usage_top(cur_posts: DataFrame, k: int = 100) -> DataFrame:
    """The k tags on the most current posts, ties by tag in binary order."""
    order = [F.col("posts").desc(), F.col("tag").asc()]
    top = tag_post_counts(cur_posts).orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def _answers(cur_posts: DataFrame) -> DataFrame:
    return cur_posts.where((F.col("_PostTypeId") == ANSWER) & F.col("_ParentId").isNotNull())


def _questions(cur_posts: DataFrame) -> DataFrame:
    return cur_posts.where(F.col("_PostTypeId") == QUESTION)


def question_answer_stats(cur_posts: DataFrame) -> DataFrame:
    """Per current question: answers present, their scores, and stored-figure checks."""
    answers = _answers(cur_posts)
    per_q = answers.groupBy("_ParentId").agg(
        F.count(F.lit(1)).alias("answers"), F.avg("_Score").alias("avg_score"),
        F.max("_Score").alias("max_score"))
    q = _questions(cur_posts).select("_Id", "_AnswerCount", "_AcceptedAnswerId")
    accepted = answers.select(F.col("_Id").alias("_AId"), F.col("_ParentId").alias("_AParent"),
                              F.lit(True).alias("is_answer"))
    j = (q.join(per_q, F.col("_Id") == F.col("_ParentId"), "left")
         .join(accepted, (F.col("_AcceptedAnswerId") == F.col("_AId"))
               & (F.col("_Id") == F.col("_AParent")), "left"))
    n = F.coalesce(F.col("answers"), F.lit(0))
    acc = (F.when(F.col("_AcceptedAnswerId").isNull(), "none")
           .when(F.col("is_answer"), "present").otherwise("missing"))
    return j.select("_Id", n.alias("answers"), "avg_score", "max_score",
                    F.col("_AnswerCount").alias("stored"),
                    (F.col("_AnswerCount") != n).alias("count_mismatch"), acc.alias("accepted"))


def accepted_answer_removed(cur_posts: DataFrame, cur_users: DataFrame) -> DataFrame:
    """Questions whose accepted answer the low-quality rule would remove."""
    q = _questions(cur_posts).select("_Id", "_AcceptedAnswerId")
    a = _answers(cur_posts).select(F.col("_Id").alias("answer_id"), F.col("_ParentId").alias("_AParent"),
                                   F.col("_Score").alias("answer_score"),
                                   F.col("_OwnerUserId").alias("_AOwner"))
    u = cur_users.select(F.col("_Id").alias("_UserId"), F.col("_Reputation").alias("author_reputation"))
    j = (q.join(a, (F.col("_AcceptedAnswerId") == F.col("answer_id"))
                & (F.col("_Id") == F.col("_AParent")), "inner")
         .join(u, F.col("_AOwner") == F.col("_UserId"), "inner"))
    return j.where(low_quality("answer_score", "author_reputation")).select(
        "_Id", "answer_id", "answer_score", "author_reputation")


def user_cleanup_impact(cur_posts: DataFrame, cur_users: DataFrame) -> DataFrame:
    """Per answer author: answers, how many the rule removes, mean score, reputation.

    Answers are counted per author first (a partial aggregate absorbs the
    heavy community account), then joined one-to-one with the users.  Answers
    whose question is unknown count too.
    """
    answers = cur_posts.where((F.col("_PostTypeId") == ANSWER) & F.col("_OwnerUserId").isNotNull())
    per_owner = answers.groupBy("_OwnerUserId").agg(
        F.count(F.lit(1)).alias("answers"),
        F.count(F.when(F.col("_Score") <= 0, 1)).alias("low_score"),
        F.avg("_Score").alias("avg_score"))
    u = cur_users.select(F.col("_Id").alias("_UserId"), F.col("_Reputation").alias("reputation"))
    j = per_owner.join(u, per_owner["_OwnerUserId"] == u["_UserId"], "inner")
    removed = F.when(F.col("reputation") < 100, F.col("low_score")).otherwise(F.lit(0))
    return j.select("_OwnerUserId", "reputation", "answers", removed.cast("bigint").alias("removed"),
                    "avg_score")


def question_top_tags(cur_posts: DataFrame, tags: DataFrame, k: int = 100,
                      carry: tuple[str, ...] = ()) -> DataFrame:
    """Distinct (question ``_Id``, top ``tag``) pairs of current questions, with ``carry`` columns."""
    arr = top_tag_names(tags, k)
    q = with_tag_arrays(_questions(cur_posts).select("_Id", "_Tags", *carry)).withColumn("_top", arr)
    top = F.array_distinct(F.filter("tags", lambda x: F.array_contains(F.col("_top"), x)))
    return q.select("_Id", *carry, F.explode(top).alias("tag"))


def unanswered_by_tag(cur_posts: DataFrame, tags: DataFrame, k: int = 100) -> DataFrame:
    """Per top tag: questions, those with no answer present, and their share."""
    qt = question_top_tags(cur_posts, tags, k)
    answered = _answers(cur_posts).select(F.col("_ParentId").alias("_QId")).distinct().withColumn(
        "answered", F.lit(True))
    j = qt.join(answered, F.col("_Id") == F.col("_QId"), "left")
    g = j.groupBy("tag").agg(F.count(F.lit(1)).alias("questions"),
                             F.count(F.when(F.col("answered").isNull(), 1)).alias("unanswered"))
    return g.select("tag", "questions", "unanswered",
                    (F.col("unanswered") / F.col("questions")).alias("share"))


def answer_latency_by_tag(cur_posts: DataFrame, tags: DataFrame, k: int = 100) -> DataFrame:
    """Per top tag: answered questions, lower-median and mean seconds to the first answer."""
    first = _answers(cur_posts).groupBy("_ParentId").agg(F.min("_CreationDate").alias("_first"))
    qt = question_top_tags(cur_posts, tags, k, carry=("_CreationDate",))
    j = qt.join(first, F.col("_Id") == F.col("_ParentId"), "inner")
    micros = F.unix_micros("_first") - F.unix_micros("_CreationDate")
    # Whole seconds, fractions truncated toward zero (also for negative waits).
    secs = F.when(micros >= 0, F.floor(micros / 1_000_000)).otherwise(-F.floor(-micros / 1_000_000))
    ensure_checkpoint_dir(cur_posts.sparkSession)
    # The counts and the exact median both read the waits: compute them once.
    wait = j.select("tag", secs.cast("bigint").alias("wait")).checkpoint(eager=True)
    stats = wait.groupBy("tag").agg(F.count(F.lit(1)).alias("answered"), F.avg("wait").alias("mean_wait"))
    med = lower_median(wait, ["tag"], "wait").withColumnRenamed("wait", "median_wait")
    return stats.join(med, "tag", "inner").select("tag", "answered", "median_wait", "mean_wait")


def _month(c: str):
    return utc_month(c)


def monthly_tag_activity(cur_posts: DataFrame, tags: DataFrame, k: int = 100) -> DataFrame:
    """Per top tag and month: questions, answers to its questions, mean answer score."""
    # Question rows and the answers' tag lookup both read the question tags.
    ensure_checkpoint_dir(cur_posts.sparkSession)
    qt = question_top_tags(cur_posts, tags, k, carry=("_CreationDate",)).checkpoint(eager=True)
    q_rows = qt.select("tag", _month("_CreationDate").alias("month"), F.lit(1).alias("q"),
                       F.lit(None).cast("bigint").alias("score"))
    a = _answers(cur_posts).select(F.col("_ParentId").alias("_QId"), "_CreationDate", "_Score")
    a_rows = a.join(qt.select("_Id", "tag"), F.col("_QId") == F.col("_Id"), "inner").select(
        "tag", _month("_CreationDate").alias("month"), F.lit(0).alias("q"), F.col("_Score").alias("score"))
    rows = q_rows.unionByName(a_rows)
    g = rows.groupBy("tag", "month").agg(
        F.sum("q").cast("bigint").alias("questions"),
        F.count("score").alias("answers"), F.avg("score").alias("avg_answer_score"))
    return g.where((F.col("questions") > 0) | (F.col("answers") > 0))


def tag_cooccurrence(cur_posts: DataFrame, tags: DataFrame, k: int = 100) -> DataFrame:
    """Per pair of different top tags (``tag_a < tag_b``): distinct posts carrying both.

    Pairs are formed inside each post's own (deduplicated, sorted) top-tag
    array, so the work grows with tags per post, never with posts per tag.
    """
    arr = top_tag_names(tags, k)
    t = with_tag_arrays(cur_posts.select("_Id", "_Tags")).withColumn("_top", arr)
    top = F.array_sort(F.array_distinct(F.filter("tags", lambda x: F.array_contains(F.col("_top"), x))))
    t = t.select("_Id", top.alias("t"))
    n = F.size("t")
    pairs = F.flatten(F.transform(
        F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
        lambda i: F.transform(F.slice("t", i + 1, F.greatest(n - i, F.lit(1))),
                              lambda b: F.struct(F.element_at("t", i).alias("tag_a"), b.alias("tag_b")))))
    p = t.where(n >= 2).select(F.explode(pairs).alias("p"))
    return p.groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b")).agg(
        F.count(F.lit(1)).alias("posts"))
