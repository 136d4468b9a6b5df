"""Exact top-k search by inner product, with sorted lists that are only read from their ends.

A score is a sum with one summand for each component, and the values of a component make a sorted list:
read from the top for queries that weigh it positively, from the bottom for the others.  After reading all
lists to some depth, a vector's unread components lie between the last value read and the far end of
their list.  That gives every score a lower and an upper bound.  Vectors whose upper bound is below the k-th
best lower bound can't qualify; once few others remain, reading stops and their scores are resolved.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qasieve.llm.common import map_batches, stage
from qasieve.session import batches_of

#: Queries and vectors that are compared at a time.
QUERIES, VECTORS = 512, 2048


def _matrix(packed: list[float], rows: int, width: int) -> np.ndarray:
    """A packed block as rows of ``width`` components, zeros after the end of shorter vectors."""
    block = np.asarray(packed, np.float64).reshape(rows, -1)
    return np.pad(block, ((0, 0), (0, width - block.shape[1])))


def qualifying(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, k: int,
               floors: np.ndarray) -> np.ndarray:
    """A mask of vectors and queries: False where the vector can't be among the query's ``k`` best.

    ``own`` marks the vectors that a query must not find.  ``floors`` holds for each query a score that its
    k-th best is known to reach, and is raised in place.
    """
    lists = np.sort(vectors, axis=0)
    up, down = np.maximum(queries, 0).T, np.minimum(queries, 0).T
    n = len(vectors)
    depth = max(n // 16, 1)
    while True:
        top, bottom = lists[n - depth], lists[depth - 1]
        high = np.maximum(vectors, top) @ up + np.minimum(vectors, bottom) @ down
        if n >= k:
            low = (np.where(vectors >= top, vectors, lists[0]) @ up
                   + np.where(vectors <= bottom, vectors, lists[-1]) @ down)
            low[own] = -np.inf
            np.maximum(floors, np.partition(low, n - k, axis=0)[n - k], out=floors)
        left = (high >= floors) & ~own
        if depth == n or np.count_nonzero(left) <= 2 * k * len(queries):
            return left
        depth = min(depth * 2, n)


def best_products(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int,
                  floors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query, id, score)`` of the vectors among each query's ``k`` best in this block, its own id left out."""
    own = ids[:, None] == query_ids
    rows, columns = np.nonzero(qualifying(queries, vectors, own, k, floors))
    scores = np.empty(len(rows))
    for i in range(0, len(rows), 1 << 16):
        part = slice(i, i + (1 << 16))
        scores[part] = np.einsum("ij,ij->i", vectors[rows[part]], queries[columns[part]])
    order = np.lexsort((ids[rows], -scores, columns))
    rows, columns, scores = rows[order], columns[order], scores[order]
    place = np.arange(len(order)) - np.searchsorted(columns, columns)
    best = place < k
    scores = np.clip(scores[best], -2.0**63, 2.0**63 - 1024).astype(np.int64)
    return query_ids[columns[best]], ids[rows[best]], scores


def _packed(vectors: DataFrame) -> DataFrame:
    """Blocks of up to ``VECTORS`` vectors of one length: ``ids, parts``."""
    def start():
        def step(ids, values):
            numbers = ids.to_numpy(zero_copy_only=False)
            lengths = values.value_lengths().to_numpy(zero_copy_only=False)
            flat = values.flatten().to_numpy(zero_copy_only=False)
            ends = np.cumsum(lengths)
            out = []
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                for i in range(0, len(rows), VECTORS):
                    some = rows[i:i + VECTORS]
                    places = (ends[some] - length)[:, None] + np.arange(length)
                    out.append((numbers[some], flat[places].ravel()))
            return [x for x, _ in out], [x for _, x in out]
        return step

    return map_batches(vectors, "ids array<long>, parts array<double>", start)


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024,
                 id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each query's ``k`` best vectors by inner product: ``query_id, rank, vec_id, score``.

    Components are turned into the integers ``floor(scale * x)`` first.  Scores are exact up to 2^53; larger
    ones are rounded and held within 64 bits.
    Ranks start at 1, and equal scores are ranked by the smaller id.  A query's own id is not in its result.

    Rows with a null id or vector, or with a null or non-finite component, take no part, neither as query
    nor as result.  Shorter vectors count as if zeros followed.  Of several query rows with one id, the
    smallest vector is searched for.  Vectors with equal ids are results of their own.  A query with fewer
    than ``k`` other rows gets them all.

    Queries and vectors meet in blocks, each pair of blocks once.  Nothing but the blocks is held in memory.
    """
    def whole(df: DataFrame) -> DataFrame:
        numbers = F.transform(F.col("v"), lambda x: F.floor(x * scale).cast("double"))
        usable = "id IS NOT NULL AND v IS NOT NULL AND forall(v, x -> x IS NOT NULL AND abs(x) < double('inf'))"
        found = df.select(df[id_col].cast("long").alias("id"), df[vector_col].cast("array<double>").alias("v"))
        return found.where(usable).select("id", numbers.alias("v"))

    spark = vectors.sparkSession
    asked = stage(whole(queries).groupBy("id").agg(F.min("v").alias("v")), "queries")
    blocks = max(math.ceil(asked.count() / QUERIES), 1)
    # Every block of queries meets all blocks of vectors: copies of it spread those pairs over the tasks.
    copies = blocks
    asked = asked.groupBy(F.expr(f"pmod(xxhash64(id), {blocks})").alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("id", "v"))).alias("asked"))
    asked = asked.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    with batches_of(spark, VECTORS):
        packed = stage(_packed(whole(vectors)), "vectors")
    pairs = packed.withColumn("copy", F.expr(f"CAST(pmod(xxhash64(ids), {copies}) AS INT)")).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    pairs = pairs.join(asked, ["block", "copy"]).select("block", "asked.id", "asked.v", "ids", "parts")

    def start():
        floors: dict[int, np.ndarray] = {}

        def step(block, query_ids, query_vectors, ids, parts):
            out = [], [], []
            for b, q, qv, i, p in zip(block.to_pylist(), query_ids, query_vectors, ids, parts):
                found = q.values.to_numpy(zero_copy_only=False), i.values.to_numpy(zero_copy_only=False)
                rows = [x.values.to_numpy(zero_copy_only=False) for x in qv.values]
                values = p.values.to_numpy(zero_copy_only=False)
                width = max([len(values) // len(found[1])] + [len(x) for x in rows])
                asked = np.stack([np.pad(x, (0, width - len(x))) for x in rows])
                floor = floors.setdefault(b, np.full(len(asked), -np.inf))
                best = best_products(found[0], asked, found[1], _matrix(values, len(found[1]), width), k, floor)
                for column, x in zip(out, best):
                    column.append(x)
            return [np.concatenate(x) for x in out]
        return step

    with batches_of(spark, 4):
        found = stage(map_batches(pairs, "query_id long, vec_id long, score long", start), "products")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
