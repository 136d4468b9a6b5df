"""Links between the members of hash buckets, without comparing all pairs of a bucket."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qasieve.llm.common import stage
from qasieve.llm.components import components

Items = Callable[[Column], Column]

#: Words of 64 bits in which a set marks the hashes of its items.
MARKS = 16


def _as_stored(content: Column) -> Column:
    return content


def shared_buckets(members: DataFrame) -> DataFrame:
    """The rows of ``(bucket, id)``, each of which occurs once, whose bucket holds several ids."""
    # Counting beside the rows shuffles them once; joining them with counts would shuffle them again.
    counted = members.select("bucket", "id", F.count(F.lit(1)).over(Window.partitionBy("bucket")).alias("n"))
    return stage(counted.where("n > 1").select("bucket", "id"), "members")


def linked_components(shared: DataFrame, sets: DataFrame, percent: int, items: Items = _as_stored) -> DataFrame:
    """Components of the linked members of the buckets ``(bucket, id)``: ``(node, component)``.

    Two members are linked when their sets have a Jaccard similarity of ``percent`` or more.  ``sets`` holds
    ``id`` and ``content``, which ``items`` turns into the distinct items of the set.  Pairs inside one
    component can't change the result, so only members of different components are compared, in three steps:

    1. every member with the smallest of its bucket, which joins most groups of near copies;
    2. in buckets with many pairs left, every member with another one of the bucket, drawn by hash;
    3. all pairs that are left and whose sizes allow the similarity.  In large buckets, only items that
       occur in the set of another such member count here, as no others can be shared: that rules out
       the many variants of one text that are close to each other but not close enough.  So do the marks
       of both sets: each bit that one has and the other lacks stands for an item that they don't share.
       A pair that meets in several large buckets is taken from one of them.

    No pair is compared in more than one step.  The components are those that comparing all pairs of every bucket would give.
    """
    start = shared.select("bucket", "id", F.col("id").alias("part"))
    compared = stage(_with_pivots(start, F.col("id")), "compared")
    parts = components(overlapping(compared, sets, percent, items))
    placed = _mixed_buckets(shared, parts)
    if not placed.where("large").isEmpty():
        more = _with_pivots(placed.where("large"), F.xxhash64("bucket", "id"))
        more = stage(more.join(compared, ["a", "b"], "left_anti"), "compared")
        parts = _joined(parts, overlapping(more, sets, percent, items))
        placed = _mixed_buckets(placed.select("bucket", "id"), parts)
        compared = compared.unionByName(more)
    own = stage(_held(placed.select("id").distinct(), sets, items).groupBy("id").agg(
        F.count(F.lit(1)).alias("most"), *_marks("own")), "sizes")
    large = placed.where("large").groupBy("id").agg(F.collect_list("bucket").alias("together"))
    large = stage(large.join(_shareable(large.select("id"), sets, items), "id", "left"), "large")
    sized = placed.join(own, "id").join(large, "id", "left").selectExpr(
        "bucket", "id", "part", "most AS size", "if(large, coalesce(shared, 0), most) AS most",
        "if(large, together, array(bucket)) AS together",
        *[f"if(large, coalesce(shared{i}, 0), own{i}) AS mark{i}" for i in range(MARKS)])
    columns = ["part", "size", "most", "together", *[f"mark{i}" for i in range(MARKS)]]
    one, two = (sized.selectExpr("bucket", *[f"{c} AS {c}_{x}" for c in columns], f"id AS {x}") for x in "ab")
    only_a, only_b = (F.expr(" + ".join(f"bit_count(mark{i}_{x} & ~mark{i}_{y})" for i in range(MARKS)))
                      for x, y in ("ab", "ba"))
    shared_most = F.least(F.col("most_a") - only_a, F.col("most_b") - only_b)
    fits = shared_most * (100 + percent) >= (F.col("size_a") + F.col("size_b")) * percent
    first = F.array_min(F.array_intersect("together_a", "together_b")) == one.bucket
    across = one.join(two, (one.bucket == two.bucket) & (F.col("part_a") < F.col("part_b")) & fits & first)
    left = _ordered(across).join(compared, ["a", "b"], "left_anti")
    return _joined(parts, overlapping(left, sets, percent, items))


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _with_pivots(placed: DataFrame, order: Column) -> DataFrame:
    """The pairs of a member of ``(bucket, id, part)`` and the first of its bucket by ``order``, in another part."""
    pivots = stage(placed.groupBy("bucket").agg(
        F.min_by("id", order).alias("pivot"), F.min_by("part", order).alias("pivot_part")), "pivots")
    return _ordered(placed.join(pivots, "bucket").where("part != pivot_part").selectExpr("id AS a", "pivot AS b"))


def _joined(parts: DataFrame, links: DataFrame) -> DataFrame:
    """The components ``parts`` after adding ``links``."""
    links = stage(links, "verified")
    return parts if links.isEmpty() else components(
        links.unionByName(parts.selectExpr("node AS a", "component AS b")))


def _mixed_buckets(members: DataFrame, parts: DataFrame) -> DataFrame:
    """``(bucket, id, part, large)`` for buckets over several components; large: with many pairs left.

    Every member has been compared with the first of its bucket, so nothing is left to do where there are only two.
    """
    placed = stage(members.join(parts, F.col("id") == F.col("node"), "left")
                   .select("bucket", "id", F.coalesce("component", "id").alias("part")), "placed")
    sizes = placed.groupBy("bucket", "part").agg(F.count(F.lit(1)).alias("n")).groupBy("bucket").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("same"))
    mixed = stage(sizes.where("n > 2 AND n * n > same").selectExpr("bucket", "n * n - same > 32 * n AS large"), "mixed")
    return stage(placed.join(mixed, "bucket"), "placed")


def _held(ids: DataFrame, sets: DataFrame, items: Items) -> DataFrame:
    """``(id, item)``: the hashed items of the sets with these ids."""
    return sets.join(ids, "id").select("id", F.explode(items(F.col("content"))).alias("item")).select(
        "id", F.xxhash64("item").alias("item"))


def _marks(name: str) -> list[Column]:
    """Aggregates ``name0``, ``name1`` and so on: a bit for each hashed ``item`` of a group."""
    return [F.expr(f"bit_or(if((item >> 6) & {MARKS - 1} = {i}, 1L << CAST(item & 63 AS INT), 0L))").alias(f"{name}{i}")
            for i in range(MARKS)]


def _shareable(ids: DataFrame, sets: DataFrame, items: Items) -> DataFrame:
    """``(id, shared)`` and marks: how many items of each of these sets occur in another one of them."""
    held = stage(_held(ids, sets, items), "items")
    common = stage(held.groupBy("item").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("item"), "common")
    return stage(held.join(common, "item").groupBy("id").agg(
        F.count(F.lit(1)).alias("shared"), *_marks("shared")), "shareable")


def overlapping(pairs: DataFrame, sets: DataFrame, percent: int, items: Items = _as_stored) -> DataFrame:
    """The pairs ``(a, b)`` whose sets have a Jaccard similarity of ``percent`` or more.

    Two empty sets are not linked.
    """
    one, two = (sets.selectExpr(f"id AS {x}", f"content AS content_{x}") for x in "ab")
    both = pairs.join(one, "a").join(two, "b")

    def similar(pair: Column) -> Column:
        shared, sizes = F.size(F.array_intersect(pair["a"], pair["b"])), F.size(pair["a"]) + F.size(pair["b"])
        return (shared > 0) & (shared * 100 >= (sizes - shared) * percent)

    # A lambda's argument is evaluated once, however often the lambda uses it.
    pair = F.array(F.struct(items(F.col("content_a")).alias("a"), items(F.col("content_b")).alias("b")))
    return both.where(F.exists(pair, similar)).select("a", "b")
