"""Row validation: every broken rule of every distinct version, for quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qasieve.schemas import ANSWER, QUESTION


def _findings(rules: list[tuple[str, Column]]) -> Column:
    """The names of the rules whose condition is TRUE, as an array."""
    return F.filter(F.array(*[F.when(c, F.lit(name)) for name, c in rules]),
                    lambda x: x.isNotNull())


def posts_quarantine(posts: DataFrame, users: DataFrame,
                     question_ids: DataFrame | None = None) -> DataFrame:
    """One row per post version (``_Id``, ``_LastActivityDate``) and rule it breaks.

    Rules: ``duplicate_copy`` (the row occurs more than once),
    ``missing_owner``, ``unknown_owner`` (no users row has the id),
    ``orphan_answer`` (no question has the parent id, NULL parent included),
    ``untagged_question`` and ``time_order`` (last activity before creation).
    Copies collapse in one partial aggregate; both lookups are joins against
    distinct id lists, so no row is multiplied.  Parents are looked up in
    ``question_ids`` (an ``_Id`` column) when given, else in ``posts``' own
    questions; a caller checking a few versions passes only the questions
    those versions point to.
    """
    versions = posts.groupBy("_Id", "_LastActivityDate").agg(
        F.count(F.lit(1)).alias("copies"),
        F.any_value("_PostTypeId").alias("_PostTypeId"),
        F.any_value("_ParentId").alias("_ParentId"),
        F.any_value("_OwnerUserId").alias("_OwnerUserId"),
        F.any_value("_CreationDate").alias("_CreationDate"),
        F.any_value(F.col("_Tags").isNull() | (F.col("_Tags") == "")).alias("untagged"),
    )
    user_ids = users.select(F.col("_Id").alias("_UserId"), F.lit(True).alias("known_user")).distinct()
    if question_ids is None:
        question_ids = posts.where(F.col("_PostTypeId") == QUESTION)
    parents = question_ids.select(F.col("_Id").alias("_QId"), F.lit(True).alias("known_parent")).distinct()
    v = (versions.join(user_ids, versions["_OwnerUserId"] == user_ids["_UserId"], "left")
         .join(parents, versions["_ParentId"] == parents["_QId"], "left"))
    rules = [
        ("duplicate_copy", F.col("copies") > 1),
        ("missing_owner", F.col("_OwnerUserId").isNull()),
        ("unknown_owner", F.col("_OwnerUserId").isNotNull() & F.col("known_user").isNull()),
        ("orphan_answer", (F.col("_PostTypeId") == ANSWER) & F.col("known_parent").isNull()),
        ("untagged_question", (F.col("_PostTypeId") == QUESTION) & F.col("untagged")),
        ("time_order", F.col("_LastActivityDate") < F.col("_CreationDate")),
    ]
    return v.select("_Id", "_LastActivityDate", F.explode(_findings(rules)).alias("reason"))


LINK_TYPES = (1, 3)


def link_integrity(links: DataFrame, posts: DataFrame) -> DataFrame:
    """One row per link id and rule it breaks.

    Rules: ``duplicate_copy``, ``missing_post``, ``missing_related``,
    ``self_link`` and ``unknown_type`` (not 1 related or 3 duplicate).
    """
    distinct = links.groupBy("_Id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.any_value("_PostId").alias("_PostId"),
        F.any_value("_RelatedPostId").alias("_RelatedPostId"),
        F.any_value("_LinkTypeId").alias("_LinkTypeId"),
    )
    ids = posts.select("_Id").distinct()
    a = ids.select(F.col("_Id").alias("_P1"), F.lit(True).alias("has_post"))
    b = ids.select(F.col("_Id").alias("_P2"), F.lit(True).alias("has_related"))
    j = (distinct.join(a, distinct["_PostId"] == a["_P1"], "left")
         .join(b, distinct["_RelatedPostId"] == b["_P2"], "left"))
    rules = [
        ("duplicate_copy", F.col("copies") > 1),
        ("missing_post", F.col("has_post").isNull()),
        ("missing_related", F.col("has_related").isNull()),
        ("self_link", F.col("_PostId") == F.col("_RelatedPostId")),
        ("unknown_type", ~F.coalesce(F.col("_LinkTypeId").isin(*LINK_TYPES), F.lit(False))),
    ]
    return j.select("_Id", F.explode(_findings(rules)).alias("reason"))
