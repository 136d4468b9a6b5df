"""Properties: results do not depend on how the input is split, and no post is lost."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from qasieve.operators import current, facts, quality, tag_stats
from qasieve.sources.tables import read_table
from tests.compare import rows_of


@pytest.mark.parametrize("parts", [1, 7])
def test_facts_and_quality_ignore_partitioning(spark, odd, parts):
    posts = read_table(spark, odd, "posts")
    tags, users = read_table(spark, odd, "tags"), read_table(spark, odd, "users")
    base = facts.post_facts(posts, tags, users)
    split = facts.post_facts(posts.repartition(parts, "_OwnerUserId"), tags.repartition(parts),
                             users.repartition(parts))
    assert rows_of(split.collect()) == rows_of(base.collect())
    q1 = quality.tag_quality_tables(quality.answers_by_tag(base))
    q2 = quality.tag_quality_tables(quality.answers_by_tag(split))
    assert rows_of(q1.collect()) == rows_of(q2.collect())


def test_every_current_post_is_tagged_at_least_once(spark, odd):
    posts = read_table(spark, odd, "posts")
    cur = current.current_posts(posts, facts.FACT_POST_COLUMNS)
    tagged = facts.tagged_posts(cur, read_table(spark, odd, "tags"))
    assert tagged.select("_Id").distinct().count() == cur.count()
    untagged = tagged.where(F.col("_PostTag").isNull())
    assert untagged.count() == untagged.select("_Id").distinct().count()
    assert tagged.where(F.col("_PostTag").isNull() != F.col("_PostId").isNull()).count() == 0


def test_latency_median_ignores_partitioning(spark, odd):
    posts = read_table(spark, odd, "posts")
    cols = ["_Id", "_PostTypeId", "_ParentId", "_CreationDate", "_Tags", "_LastActivityDate"]
    tags = read_table(spark, odd, "tags")
    a = tag_stats.answer_latency_by_tag(current.current_posts(posts, cols), tags)
    b = tag_stats.answer_latency_by_tag(current.current_posts(posts.repartition(5), cols), tags)
    assert rows_of(a.collect()) == rows_of(b.collect())
