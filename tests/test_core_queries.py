"""Each query of the facts pipeline against its DuckDB statement."""

from __future__ import annotations

import pytest

from qasieve.plans import core
from qasieve.plans.sql import statement
from tests.compare import assert_same

QUERIES = {
    "decode_entities": core.decode_entities,
    "parse_tags": core.parse_tags_query,
    "post_tags": core.post_tags,
    "top_tags": core.top_tags,
    "top_tag_posts": core.top_tag_posts,
    "tagged_posts": core.tagged_posts,
    "tag_slice": core.tag_slice,
    "answers_by_tag": core.answers_by_tag,
    "avg_score_before": core.avg_score_before,
    "clean_answers": core.clean_answers,
    "avg_score_after": core.avg_score_after,
    "score_improvement": core.score_improvement,
    "before_series": core.before_series,
    "after_series": core.after_series,
    "cleanup_candidates": core.cleanup_candidates,
    "score_comparison": core.score_comparison,
    "question_links": core.question_links,
    "tag_report": core.tag_report,
    "tag_quality_summary": core.tag_quality_summary,
    "reputation_band_scores": core.reputation_band_scores,
    "cleanup_candidates_by_tag": core.cleanup_candidates_by_tag,
    "tag_quality_trend": core.tag_quality_trend,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_statement_on_odd_rows(spark, odd, name):
    assert_same(QUERIES[name](spark, odd), odd, statement(name))


@pytest.mark.parametrize("name", [ "tag_report",
                                  "cleanup_candidates_by_tag"])
def test_matches_statement_at_sf001(spark, sf001, name):
    assert_same(QUERIES[name](spark, sf001), sf001, statement(name))
