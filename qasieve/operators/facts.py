"""The facts table: current posts with their popular tags and authors' reputation.

Plan shape at scale: the posts scan reads only the seven columns it needs
(never ``_Body``), one shuffle on ``_Id`` keeps the latest version of each
post, the top-k tag names travel to every task as one scalar-subquery array
(at most k names), and a single join adds the author's reputation.  Adaptive
execution splits the partitions of hot owners (the community account owns a
tenth of all posts) at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qasieve.functions.text import decode_html, with_parsed_tags
from qasieve.operators.current import current_posts, current_users

FACT_POST_COLUMNS = ["_Id", "_ParentId", "_Score", "_PostTypeId", "_OwnerUserId", "_Tags",
                     "_LastActivityDate"]
FACT_COLUMNS = ["_Id", "_ParentId", "_Score", "_PostTypeId", "_PostTag", "_OwnerUserId",
                "_UserReputation"]


PREPARED_POST_COLUMNS = ["_Id", "_ParentId", "_Score", "_PostTypeId", "_Title", "_Body", "_Tags",
                         "_AcceptedAnswerId", "_AnswerCount", "_OwnerUserId"]


def prepare_posts(posts: DataFrame, decode_text: bool = False) -> DataFrame:
    """The ten post columns the pipeline uses, with ``_Tags`` parsed into an array.

    ``decode_text`` also decodes character references in ``_Title`` and ``_Body``.
    """
    p = with_parsed_tags(posts.select(*PREPARED_POST_COLUMNS), "_Tags", "_Tags")
    if decode_text:
        p = p.withColumn("_Title", decode_html("_Title")).withColumn("_Body", decode_html("_Body"))
    return p.select(*PREPARED_POST_COLUMNS)


def prepare_tags(tags: DataFrame) -> DataFrame:
    """``_Id, _TagName, _Count``."""
    return tags.select("_Id", "_TagName", "_Count")


def prepare_users(users: DataFrame) -> DataFrame:
    """``_UserId, _Reputation``."""
    return users.select(F.col("_Id").alias("_UserId"), "_Reputation")


def row_count(df: DataFrame) -> DataFrame:
    """One row holding the number of rows (as a table, not collected)."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def top_tags(tags: DataFrame, k: int = 100) -> DataFrame:
    """The k tags with the largest stored ``_Count`` (NULL last, ties by smaller ``_Id``).

    ``orderBy`` + ``limit`` plans as a per-partition top-k merged on one task
    (``TakeOrderedAndProject``), so no full sort happens; the rank window then
    runs over at most k rows.
    """
    order = [F.col("_Count").desc_nulls_last(), F.col("_Id").asc()]
    top = tags.select("_Id", "_TagName", "_Count").orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def top_tag_names(tags: DataFrame, k: int = 100):
    """The top-k tag names as one array column (a scalar subquery, at most k values)."""
    return top_tags(tags, k).select(F.collect_set("_TagName")).scalar()


def with_tag_arrays(posts: DataFrame) -> DataFrame:
    """Add ``tags``, the parsed array of each post's packed ``_Tags`` string."""
    return with_parsed_tags(posts, "_Tags", "tags")


def post_tags(cur_posts: DataFrame) -> DataFrame:
    """One row per tag occurrence: ``_PostId``, ``_PostTag``, ``_Score``.

    A NULL tag array gives no rows, a repeated tag repeated rows.
    """
    t = with_tag_arrays(cur_posts.select("_Id", "_Score", "_Tags"))
    return t.select(F.col("_Id").alias("_PostId"), F.explode("tags").alias("_PostTag"), "_Score")


def top_tag_posts(tag_rows: DataFrame, top: DataFrame) -> DataFrame:
    """Tag occurrences whose tag is a top tag (exact, case-sensitive).

    A semi join against the broadcast top tags: left repeats stay, a name
    listed twice adds nothing.  The broadcast side is bounded by k rows.
    """
    names = top.select(F.col("_TagName").alias("_PostTag"))
    return (tag_rows.join(F.broadcast(names), "_PostTag", "left_semi")
            .select("_PostId", "_PostTag", F.col("_Score").alias("_PostScore")))


def _top_tag_occurrences(cur_posts: DataFrame, tags: DataFrame, k: int) -> DataFrame:
    """Each post's tag array reduced to its top-tag elements (order and repeats kept)."""
    arr = top_tag_names(tags, k)
    t = with_tag_arrays(cur_posts).withColumn("_top", arr)
    return t.withColumn(
        "top_tags", F.filter("tags", lambda x: F.array_contains(F.col("_top"), x))
    ).drop("_top")


def tagged_posts(cur_posts: DataFrame, tags: DataFrame, k: int = 100, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every post once per top-tag occurrence, or once with NULL tag; ``carry`` names more columns to keep.

    A post with n top-tag occurrences gives max(1, n) rows.  The filter runs
    inside each row's array and ``explode_outer`` keeps untagged posts, so
    this needs no join and no shuffle beyond the one that made ``cur_posts``.
    """
    t = _top_tag_occurrences(cur_posts, tags, k)
    e = t.select("_Id", "_ParentId", "_Score", "_PostTypeId", "_OwnerUserId",
                 F.explode_outer("top_tags").alias("_PostTag"), *carry)
    return e.select("_Id", "_ParentId", "_Score", "_PostTypeId", "_OwnerUserId",
                    F.when(F.col("_PostTag").isNotNull(), F.col("_Id")).alias("_PostId"),
                    "_PostTag", *carry)


def with_reputation(tagged: DataFrame, cur_users: DataFrame) -> DataFrame:
    """Inner join on the author: NULL or unknown owners vanish.

    The users side is one row per id; Spark broadcasts it only when its
    measured size is under the broadcast threshold and otherwise plans a
    sort-merge join, whose hot owner partitions adaptive execution splits.
    """
    users = cur_users.select(F.col("_Id").alias("_UserId"), F.col("_Reputation").alias("_UserReputation"))
    j = tagged.join(users, tagged["_OwnerUserId"] == users["_UserId"], "inner")
    return j.select(*FACT_COLUMNS)


def post_facts(posts: DataFrame, tags: DataFrame, users: DataFrame, k: int = 100) -> DataFrame:
    """The facts table from raw appended loads of posts, tags and users."""
    cur = current_posts(posts, FACT_POST_COLUMNS)
    cur_u = current_users(users, ["_Id", "_Reputation", "_LastAccessDate"])
    return with_reputation(tagged_posts(cur, tags, k), cur_u)


def questions_with_tag(cur_posts: DataFrame, tags: DataFrame, cur_users: DataFrame, tag: str,
                       k: int = 100) -> DataFrame:
    """The ids of posts with ``tag`` in the facts table, without building the facts of other tags.

    Tag strings that can't hold the tag are left out before any is decoded.  A tag outside the top k has
    no facts, and so no questions here.
    """
    packed = F.col("_Tags")
    likely = cur_posts.where(packed.contains(tag) | packed.contains("&")).select("_Id", "_OwnerUserId", "_Tags")
    tagged = with_tag_arrays(likely).withColumn("_top", top_tag_names(tags, k))
    tagged = tagged.where(F.array_contains("tags", tag) & F.array_contains("_top", tag))
    return tagged.join(cur_users.select(F.col("_Id").alias("_OwnerUserId")), "_OwnerUserId", "left_semi").select("_Id")


def tag_slice(facts: DataFrame, tag: str = "java") -> DataFrame:
    """The facts of one tag, compared exactly (``'Java'`` matches nothing for ``java``)."""
    return facts.where(F.col("_PostTag") == F.lit(tag))
