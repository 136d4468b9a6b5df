"""Connected components by distributed union-find."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qasieve.llm.common import stage


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for each node of the links ``(a, b)``, component being its smallest node.

    Every round points each node at one member of its neighbourhood and replaces the links by those
    between the nodes pointed at, which keeps all connections and shrinks the graph until no link is
    left.  The first round points at the smallest id, which ends a star at once; later rounds go by a
    fresh hash of the ids, so that long chains shrink by a constant factor however they are numbered.
    It runs until no link is left.  Links from a node to itself and nulls are ignored; no links give
    an empty result.
    """
    links = stage(edges.select(F.col("a").cast("long").alias("a"), F.col("b").cast("long").alias("b"))
                  .where("a != b").distinct(), "links")
    labels, turn = None, 0
    while not links.isEmpty():
        order = F.col("v") if turn == 0 else F.xxhash64(F.lit(turn), "v")
        both = links.selectExpr("inline(array(struct(a AS u, b AS v), struct(b AS u, a AS v), "
                                "struct(a AS u, a AS v), struct(b AS u, b AS v)))")
        points = stage(both.groupBy("u").agg(F.min_by("v", order).alias("v")), "pointers")
        to_a, to_b = (points.selectExpr(f"u AS {x}", f"v AS {x}_to") for x in "ab")
        links = stage(links.join(to_a, "a").join(to_b, "b").where("a_to != b_to").select(
            F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b")).distinct(), "links")
        labels = points.selectExpr("u AS node", "v AS root") if labels is None else (
            labels.join(points, labels.root == points.u, "left")
            .select("node", F.coalesce("v", "root").alias("root")))
        turn += 1
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    if turn == 1:  # every node points at the smallest of its component already
        return labels.select("node", F.col("root").alias("component"))
    labels = stage(labels, "labels")
    smallest = stage(labels.groupBy("root").agg(F.min("node").alias("component")), "roots")
    return labels.join(smallest, "root").select("node", "component")
