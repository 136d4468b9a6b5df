"""A hand-sized case whose every step is worked out by hand.

Made-up posts, tags and users: fan-out over two top tags, a tag outside the
top list, NULL and unknown owners, an entity-encoded tag string, an empty tag
string, a tie at the top-k cut, and both low-quality boundaries.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from qasieve import schemas
from qasieve.operators import current, facts, quality

T0 = dt.datetime(2020, 1, 1)

POSTS = [  # _Id, _PostTypeId, _ParentId, _Score, _OwnerUserId, _Tags
    (1, 1, None, 10, 10, "<java><git>"),
    (2, 1, None, 3, 20, "<python>"),
    (3, 1, None, 1, 10, "<rare>"),
    (4, 1, None, 2, None, "<java>"),
    (5, 1, None, 0, 30, "&lt;java&gt;"),
    (6, 1, None, 0, 30, ""),
    (11, 2, 1, 9, 10, None),
    (12, 2, 1, -3, 20, None),
    (13, 2, 1, 0, 30, None),
    (21, 2, 2, 0, 20, None),
    (22, 2, 2, 7, 99, None),
    (31, 2, 3, 4, 10, None),
    (41, 2, 4, 5, 10, None),
    (51, 2, 5, 1, 20, None),
    (61, 2, 999, 2, 10, None),
]


@pytest.fixture(scope="module")
def tables(spark):
    rows = []
    for i, t, p, s, o, tags in POSTS:
        r = dict.fromkeys(schemas.POSTS.fieldNames())
        r.update(_Id=i, _PostTypeId=t, _ParentId=p, _Score=s, _OwnerUserId=o, _Tags=tags,
                 _LastActivityDate=T0, _CreationDate=T0, _CommentCount=0)
        rows.append(r)
    posts = spark.createDataFrame(rows, schemas.POSTS)
    tags = spark.createDataFrame([(1, "java", 50), (2, "python", 40), (3, "git", 30), (4, "rare", 30)],
                                 schemas.TAGS)
    urows = []
    for i, rep in [(10, 5000), (20, 1), (30, 100)]:
        r = dict.fromkeys(schemas.USERS.fieldNames())
        r.update(_Id=i, _Reputation=rep, _LastAccessDate=T0, _CreationDate=T0)
        urows.append(r)
    users = spark.createDataFrame(urows, schemas.USERS)
    return posts, tags, users


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_each_step(tables):
    posts, tags, users = tables
    top = facts.top_tags(tags, 3)
    assert _rows(top, "_TagName", "rank") == [("git", 3), ("java", 1), ("python", 2)]
    cur = current.current_posts(posts)
    pt = facts.post_tags(cur)
    assert pt.count() == 6
    assert facts.top_tag_posts(pt, top).count() == 5
    tagged = facts.tagged_posts(cur, tags, 3)
    assert tagged.count() == 16
    assert tagged.select("_Id").distinct().count() == 15
    f = facts.post_facts(posts, tags, users, 3)
    assert f.count() == 14
    assert f.where(F.col("_Id").isin(4, 22)).count() == 0
    a = quality.answers_by_tag(f)
    assert _rows(a, "_PostTag", "_Id") == sorted(
        [("java", 11), ("java", 12), ("java", 13), ("java", 51), ("git", 11), ("git", 12),
         ("git", 13), ("python", 21)])
    assert _rows(quality.avg_score_before(a), "_PostTag", "_ParentId", "_avgscore") == sorted(
        [("java", 1, 2.0), ("git", 1, 2.0), ("java", 5, 1.0), ("python", 2, 0.0)])
    clean = quality.clean_answers(a)
    assert sorted(r["_Id"] for r in clean.select("_Id").distinct().collect()) == [11, 13, 51]
    assert clean.count() == 5
    assert _rows(quality.avg_score_after(a), "_PostTag", "_ParentId", "_avgscore") == sorted(
        [("java", 1, 4.5), ("git", 1, 4.5), ("java", 5, 1.0)])
    assert _rows(quality.score_improvement(a), "_PostTag", "_ParentId", "_improvement") == sorted(
        [("java", 1, 2.5), ("git", 1, 2.5)])


def test_undecidable_rows_stay(spark):
    rows = [("t", 1, 1, None, 5), ("t", 1, 2, -1, None), ("t", 1, 3, 0, 99), ("t", 1, 4, 0, 100)]
    a = spark.createDataFrame(rows, "_PostTag string, _ParentId bigint, _Id bigint, _Score bigint, "
                                    "_UserReputation bigint")
    assert sorted(r["_Id"] for r in quality.clean_answers(a).collect()) == [1, 2, 4]


def test_quality_table_agrees_with_separate_tables(tables):
    posts, tags, users = tables
    a = quality.answers_by_tag(facts.post_facts(posts, tags, users, 3))
    t = quality.tag_quality_tables(a)
    assert _rows(t, "_PostTag", "_ParentId", "answers", "removed") == sorted(
        [("java", 1, 3, 1), ("git", 1, 3, 1), ("java", 5, 1, 0), ("python", 2, 1, 1)])
    python = t.where(F.col("_PostTag") == "python").first()
    assert python["avg_after"] is None and python["improvement"] is None


def test_facts_scan_never_reads_bodies(spark, tiny):
    from qasieve.plans import core
    plan = core.post_facts(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "posts.parquet" in line]
    assert scans and all("_Body" not in line for line in scans)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
