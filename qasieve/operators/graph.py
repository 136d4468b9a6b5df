"""Link-graph analytics: duplicate clusters and question importance.

Both are iterative DataFrame jobs.  Each round is a handful of joins and
aggregations over the edge list, and its result is checkpointed to the
shared folder (``spark.checkpoint.dir``), so every round's plan stays the
same size and a lost executor recomputes one round, not the whole history.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qasieve.schemas import ANSWER
from qasieve.session import ensure_checkpoint_dir

DUPLICATE = 3


def _log_rounds(what: str, rounds: int) -> None:
    logging.getLogger("qasieve").info("%s converged after %d rounds", what, rounds)


def _checkpoint(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def duplicate_edges(links: DataFrame, posts: DataFrame) -> DataFrame:
    """Distinct undirected duplicate edges ``(src < dst)`` between existing, different posts."""
    ids = posts.select(F.col("_Id").alias("_P")).distinct()
    d = links.where(F.col("_LinkTypeId") == DUPLICATE).select(
        F.least("_PostId", "_RelatedPostId").alias("src"),
        F.greatest("_PostId", "_RelatedPostId").alias("dst"))
    d = d.where(F.col("src") != F.col("dst")).distinct()
    d = d.join(ids, F.col("src") == F.col("_P"), "left_semi")
    return d.join(ids, F.col("dst") == F.col("_P"), "left_semi")


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``(node, component)`` for every node of an undirected edge list, component = smallest id.

    Alternates the large-star and small-star rounds of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (SoCC 2014), which
    converge in O(log^2 n) rounds whatever the graph's diameter, so long
    duplicate chains do not need one round per link.  Each round only
    aggregates per node (map-side partial minimum) and joins one row per node
    back to the edges.  An unfinished result is never returned: reaching
    ``max_rounds`` raises an error.
    """
    e = edges.select(F.col("src").alias("u"), F.col("dst").alias("v"))
    e = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()
    e = _checkpoint(e.where(F.col("u") != F.col("v")))
    for i in range(max_rounds):
        # Large star: link every larger neighbour of u to u's smallest neighbour-or-self.
        m = e.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = (e.join(m, "u").where(F.col("v") > F.col("u"))
                 .select(F.col("v").alias("u"), F.col("m").alias("v")))
        large = large.unionByName(large.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = large.where(F.col("u") != F.col("v")).distinct()
        # Small star: link u and its smaller neighbours to the smallest of them.
        small_side = large.where(F.col("v") <= F.col("u"))
        m2 = small_side.groupBy("u").agg(F.min("v").alias("m"))
        star = small_side.join(m2, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        star = star.unionByName(m2.select(F.col("u").alias("a"), F.col("m").alias("b")))
        star = star.where(F.col("a") != F.col("b"))
        nxt = star.select(F.col("a").alias("u"), F.col("b").alias("v"))
        nxt = nxt.unionByName(nxt.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()
        nxt = _checkpoint(nxt)
        diff = nxt.select("u", "v", F.lit(1).alias("_a")).join(
            e.select("u", "v", F.lit(1).alias("_b")), ["u", "v"], "full_outer")
        changed = diff.where(F.col("_a").isNull() | F.col("_b").isNull()).limit(1).count()
        e = nxt
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components are still changing after {max_rounds} rounds")
    _log_rounds("connected components", i + 1)
    comp = e.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("component"))
    return comp.select(F.col("u").alias("node"), "component")


def duplicate_clusters(links: DataFrame, posts: DataFrame) -> DataFrame:
    """Posts in duplicate-link clusters of two or more: ``_Id, cluster_id, cluster_size``."""
    comp = connected_components(duplicate_edges(links, posts))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("_Id"), F.col("component").alias("cluster_id"), "cluster_size")


def cluster_answers(clusters: DataFrame, cur_posts: DataFrame) -> DataFrame:
    """Per cluster: questions, answers to them, mean score and the best answer."""
    a = cur_posts.where((F.col("_PostTypeId") == ANSWER) & F.col("_ParentId").isNotNull()).select(
        F.col("_Id").alias("_AId"), F.col("_ParentId").alias("_QId"), "_Score")
    j = clusters.join(a, F.col("_Id") == F.col("_QId"), "left")
    best = F.max_by(F.col("_AId"), F.struct(F.col("_Score"), -F.col("_AId")))
    g = j.groupBy("cluster_id").agg(
        F.first("cluster_size").alias("questions"), F.count("_AId").alias("answers"),
        F.avg("_Score").alias("avg_score"), best.alias("best_answer"))
    return g


def link_edges(links: DataFrame, posts: DataFrame) -> DataFrame:
    """Distinct directed edges of any link type between existing, different posts."""
    ids = posts.select(F.col("_Id").alias("_P")).distinct()
    d = links.select(F.col("_PostId").alias("src"), F.col("_RelatedPostId").alias("dst"))
    d = d.where(F.col("src") != F.col("dst")).distinct()
    d = d.join(ids, F.col("src") == F.col("_P"), "left_semi")
    return d.join(ids, F.col("dst") == F.col("_P"), "left_semi")


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-4,
             max_rounds: int = 300) -> DataFrame:
    """PageRank of every node on a directed edge list: ``(node, rank)``, ranks summing to 1.

    Power iteration of r = (1-d)/N + d * (sum of r(u)/outdeg(u) over in-edges
    + dangling mass / N).  Edges carry their source's out-degree and are
    hash-partitioned by source once; each round shuffles only the rank
    contributions, and the dangling mass is one scalar subquery.  Ranks are
    one row per node and are checkpointed every round, which keeps each
    round's plan constant-sized.  Iteration stops when the largest relative
    change of a rank falls below ``tol``; the remaining error is then below
    tol * d / (1 - d) relative (under 1e-3 for the defaults).
    """
    spark = edges.sparkSession
    outdeg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    nodes = edges.select(F.col("src").alias("node")).unionByName(
        edges.select(F.col("dst").alias("node"))).distinct()
    nodes = nodes.join(outdeg, F.col("node") == F.col("src"), "left").select(
        "node", F.col("deg").isNull().alias("dangling"))
    nodes = _checkpoint(nodes)
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node BIGINT, rank DOUBLE")
    # Kept in memory or on disk with its partitioning, which a checkpoint would lose.
    e = _checkpoint(edges.join(outdeg, "src")).repartition("src").persist()
    ranks = _checkpoint(nodes.select("node", "dangling", F.lit(1.0 / n).alias("rank")))
    for i in range(1, max_rounds + 1):
        contrib = (e.join(ranks.select("node", "rank"), F.col("src") == F.col("node"))
                   .groupBy("dst").agg(F.sum(F.col("rank") / F.col("deg")).alias("c")))
        dangling = ranks.agg(F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))),
                                        F.lit(0.0))).scalar()
        new = (ranks.select("node", "dangling", F.col("rank").alias("_old"))
               .join(contrib, F.col("node") == F.col("dst"), "left")
               .select("node", "dangling", "_old",
                       (F.lit((1 - damping) / n)
                        + damping * (F.coalesce("c", F.lit(0.0)) + dangling / n)).alias("rank")))
        new = _checkpoint(new)
        delta = new.agg(F.max(F.abs(F.col("rank") - F.col("_old")) / F.col("rank"))).first()[0]
        ranks = new.drop("_old")
        if delta is not None and delta < tol:
            break
    else:
        raise RuntimeError(f"ranks still change by more than {tol} after {max_rounds} rounds")
    e.unpersist()
    return ranks.select("node", "rank")
