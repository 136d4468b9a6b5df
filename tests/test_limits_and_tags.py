"""Unfinished graph results raise, any tag has its database report, and answers without a question count."""

from __future__ import annotations

import pytest

from qasieve.operators import graph
from qasieve.operators.tag_stats import user_cleanup_impact
from qasieve.plans import core


def test_components_raise_when_rounds_run_out(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)], "src long, dst long")
    with pytest.raises(RuntimeError, match="after 1 rounds"):
        graph.connected_components(chain, max_rounds=1)
    assert {r["component"] for r in graph.connected_components(chain).collect()} == {0}


def test_pagerank_raises_when_rounds_run_out(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (1, 3)], "src long, dst long")
    with pytest.raises(RuntimeError, match="after 1 rounds"):
        graph.pagerank(edges, max_rounds=1)


def test_answers_without_a_question_count_for_their_author(spark):
    posts = spark.createDataFrame([(1, 2, None, 7, -1), (2, 2, 5, 7, 3), (3, 1, None, 7, 0), (4, 2, 5, None, 1)],
                                  "_Id long, _PostTypeId long, _ParentId long, _OwnerUserId long, _Score long")
    users = spark.createDataFrame([(7, 50)], "_Id long, _Reputation long")
    assert [tuple(r) for r in user_cleanup_impact(posts, users).collect()] == [(7, 50, 2, 1, 1.0)]


def test_one_tag_is_read_without_the_facts_of_others(spark, tiny):
    rows = core.quality_of_tag(spark, tiny, "java")
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert "LogicalRDD" not in plan  # nothing was written before the tag was applied
    joins = [line for line in plan.splitlines() if "Join" in line]
    # From the top: answers with their authors, answers of the questions, questions with known authors.
    assert "Join Inner" in joins[0] and "Join LeftSemi" in joins[1] and "_ParentId" in joins[1]
    wanted = core.tag_quality(spark, tiny).where("_PostTag = 'java'").select(*rows.columns)
    assert sorted(map(tuple, rows.collect()), key=str) == sorted(map(tuple, wanted.collect()), key=str)
