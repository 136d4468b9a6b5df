"""Cleaned pages, redirects, rule accuracy and named views, with results worked out by hand."""

from __future__ import annotations

import collections
import datetime as dt
import html
import math
import random

import regex

from qasieve.operators import pages
from qasieve.plans import core, sql_views
from qasieve.schemas import POST_HISTORY


def _history(spark, events):
    """Made-up events ``(id, type, post, day, original)``."""
    return spark.createDataFrame(
        [(i, kind, post, dt.datetime(2020, 1, day), None, None, original) for i, kind, post, day, original in events],
        POST_HISTORY)


def test_pages_keep_good_answers_in_reading_order(spark):
    posts = spark.createDataFrame(
        [(1, 1, None, 12, 3, 7), (2, 1, None, None, 0, None),
         (10, 2, 1, None, 5, 7), (11, 2, 1, None, 5, 7), (12, 2, 1, None, 1, 7), (13, 2, 1, None, 0, 7),
         (14, 2, 1, None, 0, None), (15, 2, 1, None, 0, 99), (16, 2, 99, None, 5, 7), (17, 2, None, None, 5, 7),
         (18, 4, None, None, 5, 7)],
        "_Id long, _PostTypeId long, _ParentId long, _AcceptedAnswerId long, _Score long, _OwnerUserId long")
    users = spark.createDataFrame([(7, 50)], "_Id long, _Reputation long")
    found = [tuple(r)[:3] for r in pages.page_order(posts, users).orderBy("question_id", "position").collect()]
    assert found == [(1, 0, 1), (1, 1, 12), (1, 2, 10), (1, 3, 11), (1, 4, 14), (1, 5, 15), (2, 0, 2)]


POST = "_Id long, _PostTypeId long, _ParentId long, _AcceptedAnswerId long, _AnswerCount long, _Score long"


def test_answers_to_duplicates_move_to_one_page(spark):
    # Questions 2 and 3 duplicate 1; 4 is a duplicate that leads nowhere.
    order = spark.createDataFrame(
        [(q, 0, q, 0) for q in (1, 2, 3, 4)] + [(1, 1, 10, 1), (1, 2, 11, 1), (2, 1, 20, 0), (2, 2, 21, 9), (4, 1, 40, 5)],
        "question_id long, position long, _Id long, _Score long")
    redirects = spark.createDataFrame([(2, 1), (3, 1), (4, None)], "_Id long, canonical_id long")
    questions = spark.createDataFrame([(1, 11), (2, 20), (3, None), (4, None)], "_Id long, _AcceptedAnswerId long")
    found = pages.merged_order(order, redirects, questions).collect()
    assert sorted(tuple(r)[:4] for r in found) == [
        (1, 0, 1, 1), (1, 1, 11, 1), (1, 2, 21, 2), (1, 3, 10, 1), (1, 4, 20, 2), (4, 0, 4, 4), (4, 1, 40, 4)]


def test_views_hold_the_rows_of_their_queries(spark, odd):
    rows = {r["name"]: r["rows"] for r in sql_views.view_row_counts(spark, odd).collect()}
    same = {"pF": core.parse_tags_query, "pF1": core.post_tags, "pF2": core.top_tags, "pF3": core.top_tag_posts,
            "pF4": core.tagged_posts, "pF6": core.current_users, "df7": core.post_facts}
    assert rows == {name: query(spark, odd).count() for name, query in same.items()}
    facts = sql_views.query_views(spark, odd, sql_views.FACTS_FROM_VIEWS)
    assert facts.exceptAll(core.post_facts(spark, odd)).isEmpty()
    best = sql_views.query_views(spark, odd, "SELECT max(_PostScore) AS best FROM pF3")
    assert best.columns == ["best"] and best.count() == 1
