"""Validation and tag statistics against their DuckDB statements."""

from __future__ import annotations

import pytest

from qasieve.plans import stats
from qasieve.plans.sql import statement
from tests.compare import assert_same

QUERIES = {
    "link_integrity": stats.link_integrity,
    "unlisted_tags": stats.unlisted_tags,
    "tag_count_drift": stats.tag_count_drift,
    "tag_usage_top": stats.tag_usage_top,
    "question_answer_stats": stats.question_answer_stats,
    "accepted_answer_removed": stats.accepted_answer_removed,
    "user_cleanup_impact": stats.user_cleanup_impact,
    "unanswered_by_tag": stats.unanswered_by_tag,
    "answer_latency_by_tag": stats.answer_latency_by_tag,
    "monthly_tag_activity": stats.monthly_tag_activity,
    "tag_cooccurrence": stats.tag_cooccurrence,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_statement_on_odd_rows(spark, odd, name):
    assert_same(QUERIES[name](spark, odd), odd, statement(name))


@pytest.mark.parametrize("name", ["answer_latency_by_tag", "tag_cooccurrence"])
def test_matches_statement_at_sf001(spark, sf001, name):
    assert_same(QUERIES[name](spark, sf001), sf001, statement(name))
