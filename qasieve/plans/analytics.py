"""Queries of link-graph, approximate, similarity and model analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qasieve.operators import approx, current, graph, model, moderation, quality, similarity
from qasieve.plans.core import staged_facts
from qasieve.sources.tables import read_table


def duplicate_question_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Questions grouped into clusters connected by duplicate links."""
    return graph.duplicate_clusters(read_table(spark, root, "post_links"), read_table(spark, root, "posts"))


def duplicate_cluster_answers(spark: SparkSession, root: str) -> DataFrame:
    """Per duplicate cluster: answers held together and the best one."""
    posts = read_table(spark, root, "posts")
    clusters = graph.duplicate_clusters(read_table(spark, root, "post_links"), posts)
    cur = current.current_posts(posts, ["_Id", "_PostTypeId", "_ParentId", "_Score", "_LastActivityDate"])
    return graph.cluster_answers(clusters, cur)


def related_question_rank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of questions in the link graph."""
    edges = graph.link_edges(read_table(spark, root, "post_links"), read_table(spark, root, "posts"))
    return graph.pagerank(edges).select(F.col("node").alias("_Id"), "rank")


def _answers_with_owner(spark, root):
    return quality.answers_by_tag(staged_facts(spark, root), carry=("_OwnerUserId",))


def approx_distinct_answerers_by_tag(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct answer authors per top tag."""
    return approx.distinct_answerers(_answers_with_owner(spark, root))


def approx_answer_score_quantiles_by_tag(spark: SparkSession, root: str) -> DataFrame:
    """Approximate answer score percentiles per top tag."""
    return approx.score_quantiles(quality.answers_by_tag(staged_facts(spark, root)))


def approx_heavy_tags(spark: SparkSession, root: str) -> DataFrame:
    """Tags carried by at least one percent of tagged posts."""
    cur = current.current_posts(read_table(spark, root, "posts"), ["_Id", "_Tags", "_LastActivityDate"])
    return approx.heavy_tags(cur)


def near_duplicate_answers(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of nearly identical answers to the same question."""
    cur = current.current_posts(read_table(spark, root, "posts"),
                                ["_Id", "_PostTypeId", "_ParentId", "_Body", "_LastActivityDate"])
    return similarity.near_duplicate_answers(cur)


def low_quality_answer_model(spark: SparkSession, root: str) -> DataFrame:
    """Every current answer with its probability of being deleted, learned from moderators' deletions."""
    cur = current.current_posts(read_table(spark, root, "posts"),
                                ["_Id", "_PostTypeId", "_ParentId", "_Score", "_OwnerUserId",
                                 "_CommentCount", "_Body", "_LastActivityDate"])
    users = current.current_users(read_table(spark, root, "users"), ["_Id", "_Reputation", "_LastAccessDate"])
    deleted = moderation.deleted_posts(read_table(spark, root, "post_history"))
    scores, _ = model.train_and_score(model.answer_features(cur, users, deleted))
    return scores


def answer_author_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Per top tag: share of answers written by its most active 1% of authors."""
    return quality.author_concentration(_answers_with_owner(spark, root))
