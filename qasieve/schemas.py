"""Declared schemas of the dump tables.

Column names keep the dump's attribute names with a leading underscore, as the
XML reader produces them.  Integers are BIGINT and times TIMESTAMP (UTC).
"""

from pyspark.sql import types as T

L, S, TS = T.LongType(), T.StringType(), T.TimestampType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


POSTS = _struct(
    ("_Id", L), ("_PostTypeId", L), ("_ParentId", L), ("_AcceptedAnswerId", L),
    ("_CreationDate", TS), ("_Score", L), ("_ViewCount", L), ("_Body", S),
    ("_OwnerUserId", L), ("_LastActivityDate", TS), ("_Title", S), ("_Tags", S),
    ("_AnswerCount", L), ("_CommentCount", L), ("_FavoriteCount", L), ("_ClosedDate", TS),
)

USERS = _struct(
    ("_Id", L), ("_Reputation", L), ("_CreationDate", TS), ("_DisplayName", S),
    ("_LastAccessDate", TS), ("_WebsiteUrl", S), ("_Location", S), ("_AboutMe", S),
    ("_Views", L), ("_UpVotes", L), ("_DownVotes", L), ("_AccountId", L),
)

TAGS = _struct(("_Id", L), ("_TagName", S), ("_Count", L))

POST_LINKS = _struct(
    ("_Id", L), ("_CreationDate", TS), ("_PostId", L), ("_RelatedPostId", L), ("_LinkTypeId", L),
)

DUMP_LINES = _struct(("file_key", S), ("line_no", L), ("line", S))

INDEX_PAGES = _struct(("page_id", L), ("base_url", S), ("fetched_at", TS), ("html", S))

POST_HISTORY = _struct(
    ("_Id", L), ("_PostHistoryTypeId", L), ("_PostId", L), ("_CreationDate", TS), ("_UserId", L),
    ("_Comment", S), ("_OriginalQuestionId", L),
)

TABLES = {
    "posts": POSTS,
    "users": USERS,
    "tags": TAGS,
    "post_links": POST_LINKS,
    "dump_lines": DUMP_LINES,
    "community_dump_lines": DUMP_LINES,
    "index_pages": INDEX_PAGES,
    "post_history": POST_HISTORY,
}

# The columns the facts table carries, in order.
FACTS = _struct(
    ("_Id", L), ("_ParentId", L), ("_Score", L), ("_PostTypeId", L),
    ("_PostTag", S), ("_OwnerUserId", L), ("_UserReputation", L),
)

# Post types of the dump.
QUESTION, ANSWER = 1, 2
