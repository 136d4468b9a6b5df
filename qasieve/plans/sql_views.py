"""The facts job written in Spark SQL over named views.

Registering DataFrames as temporary views lets SQL and DataFrame steps mix;
Catalyst plans both the same way.  The tag parsing and the current-version
choice stay DataFrame operators (registered as views); the joins are SQL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qasieve.operators import current, facts
from qasieve.session import ensure_checkpoint_dir
from qasieve.sources.tables import read_table

FACTS_SQL = """
WITH top AS (
  SELECT _TagName FROM tags ORDER BY _Count DESC NULLS LAST, _Id LIMIT {k}
),
occurrences AS (
  SELECT _Id AS _PostId, _PostTag FROM (SELECT _Id, explode(tags) AS _PostTag FROM posts_parsed)
  WHERE _PostTag IN (SELECT _TagName FROM top)
),
tagged AS (
  SELECT p._Id, p._ParentId, p._Score, p._PostTypeId, p._OwnerUserId, o._PostTag
  FROM posts_parsed p LEFT JOIN occurrences o ON p._Id = o._PostId
)
SELECT t._Id, t._ParentId, t._Score, t._PostTypeId, t._PostTag, t._OwnerUserId,
       u._Reputation AS _UserReputation
FROM tagged t JOIN users_current u ON t._OwnerUserId = u._Id
"""


def register_views(spark: SparkSession, **tables: DataFrame) -> None:
    """Register each DataFrame as a temporary view under its keyword name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def post_facts_sql(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The facts table through SQL; equal to :func:`qasieve.plans.core.post_facts`."""
    posts = current.current_posts(read_table(spark, root, "posts"), facts.FACT_POST_COLUMNS)
    register_views(spark, posts_parsed=facts.with_tag_arrays(posts),
                   tags=read_table(spark, root, "tags"),
                   users_current=current.current_users(read_table(spark, root, "users"),
                                                       ["_Id", "_Reputation", "_LastAccessDate"]))
    return spark.sql(FACTS_SQL.format(k=int(k)))


VIEWS = ["pF", "pF1", "pF2", "pF3", "pF4", "pF6"]

FACTS_FROM_VIEWS = """
SELECT p._Id, p._ParentId, p._Score, p._PostTypeId, p._PostTag, p._OwnerUserId,
       u._Reputation AS _UserReputation
FROM pF4 p JOIN pF6 u ON p._OwnerUserId = u._UserId
"""


def register_facts_views(spark: SparkSession, root: str, k: int = 100) -> None:
    """Register the steps of the facts job as views for analysts.

    ``pF`` holds the current posts with parsed tags, ``pF1`` their tag occurrences, ``pF2`` the top tags,
    ``pF3`` the occurrences of top tags, ``pF4`` the posts with their top tags and ``pF6`` the users'
    reputations.  Several views read the current posts, so those are materialised once.
    """
    ensure_checkpoint_dir(spark)
    posts = current.current_posts(read_table(spark, root, "posts"), facts.FACT_POST_COLUMNS).checkpoint(eager=True)
    users = current.current_users(read_table(spark, root, "users"), ["_Id", "_Reputation", "_LastAccessDate"])
    tags = read_table(spark, root, "tags")
    occurrences, top = facts.post_tags(posts), facts.top_tags(tags, k)
    register_views(spark, pF=facts.with_tag_arrays(posts), pF1=occurrences, pF2=top,
                   pF3=facts.top_tag_posts(occurrences, top), pF4=facts.tagged_posts(posts, tags, k),
                   pF6=facts.prepare_users(users))


def query_views(spark: SparkSession, root: str, sql: str) -> DataFrame:
    """The result of an analyst's ``sql`` over the views of the tables below ``root``."""
    register_facts_views(spark, root)
    return spark.sql(sql)


def view_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """The number of rows of each view, and of the facts (``df7``) selected from them in SQL."""
    found = {"df7": query_views(spark, root, FACTS_FROM_VIEWS)} | {name: spark.table(name) for name in VIEWS}
    counts = [facts.row_count(rows).select(F.lit(name).alias("name"), "rows") for name, rows in found.items()]
    return reduce(DataFrame.unionByName, counts)
