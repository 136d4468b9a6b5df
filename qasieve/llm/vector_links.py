"""Near-duplicate vectors by a subspace pigeonhole join.

Two unit vectors with a cosine of ``c`` lie ``sqrt(2 - 2c)`` apart.  After a rotation, cut into ``blocks``
parts, at least one part of such a pair differs by no more than an equal share of the squared distance.
So it is enough to join each part by range and to confirm the union of the candidates exactly.  The range
join uses cells over the part's first coordinates, wide enough that only vectors near a border are copied.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qasieve.llm.common import map_batches, stage
from qasieve.llm.components import components
from qasieve.session import batches_of

#: Vectors of a cell that are compared with others at a time.
CHUNK = 512
#: Pairs whose parts are measured at a time.
PAIRS = 1 << 14
GRID = 3


@lru_cache(maxsize=8)
def rotation(n: int) -> np.ndarray:
    """A fixed orthogonal matrix, which spreads the differences evenly over the coordinates."""
    return np.linalg.qr(np.random.default_rng(n).normal(size=(n, n)))[0]


def _parts(n: int, blocks: int) -> list[slice]:
    ends = np.linspace(0, n, min(n, blocks) + 1).astype(int)
    return [slice(a, b) for a, b in zip(ends, ends[1:])]


def _cells(vectors: DataFrame, cosine: float, blocks: int) -> DataFrame:
    """A row for each vector, part and cell that it reaches into; ``home`` marks the cell that it is in."""
    def start():
        turned: dict[int, np.ndarray] = {}

        def step(ids, values):
            out = [[] for _ in range(5)]
            for i, value in zip(ids.to_pylist(), values):
                x = np.array(value.as_py(), np.float64)
                x /= np.sqrt(x @ x)
                n = len(x)
                if n not in turned:
                    turned[n] = rotation(n)
                y = x @ turned[n]
                parts = _parts(n, blocks)
                reach = np.sqrt((2 - 2 * cosine) / len(parts)) * (1 + 1e-9)
                for b, part in enumerate(parts):
                    at = y[part][:GRID] / (4 * reach)
                    home = tuple(np.floor(at).astype(int).tolist())
                    lows, highs = (np.floor(at + d).astype(int).tolist() for d in (-0.25, 0.25))
                    for cell in product(*[range(low, high + 1) for low, high in zip(lows, highs)]):
                        row = (i, n, b, cell, cell == home)
                        for column, v in zip(out, row):
                            column.append(v)
            return out
        return step

    return map_batches(vectors.select("id", "vector"),
                       "id long, n int, block int, cell array<int>, home boolean", start)


def _units(vectors: DataFrame) -> DataFrame:
    """``(id, unit)``: each vector at length 1, as bytes in double precision."""
    def start():
        def step(ids, values):
            found = [np.array(v.as_py(), np.float64) for v in values]
            return ids, [(x / np.sqrt(x @ x)).tobytes() for x in found]
        return step

    return map_batches(vectors.select("id", "vector"), "id long, unit binary", start)


def _near(x: np.ndarray, y: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """The places of the pairs of unit vectors with this cosine or more.

    Single precision rules out those that miss it by more than its error; double precision decides on the rest.
    """
    error = (x.shape[1] + 4) * 2.0 ** -23
    i, j = np.nonzero(x.astype(np.float32) @ y.astype(np.float32).T >= np.float32(cosine - error))
    sure = [np.einsum("ij,ij->i", x[i[k:k + PAIRS]], y[j[k:k + PAIRS]]) >= cosine for k in range(0, len(i), PAIRS)]
    sure = np.concatenate(sure) if sure else np.empty(0, bool)
    return i[sure], j[sure]


def _compared(pairs: DataFrame, cosine: float, blocks: int) -> DataFrame:
    """Links between two chunks of a cell: ``id, links`` (weighted) and ``to``, which joins what they connect."""
    def first_parts(x, y, i, j):
        """For each pair the first part that finds it."""
        parts, turn = _parts(x.shape[1], blocks), rotation(x.shape[1])
        share = (2 - 2 * cosine) / len(parts) * (1 + 1e-9)
        x, y, found = x @ turn, y @ turn, []
        for k in range(0, len(i), PAIRS):
            gap = np.square(x[i[k:k + PAIRS]] - y[j[k:k + PAIRS]])
            found.append(np.stack([gap[:, p].sum(axis=1) <= share for p in parts], axis=1).argmax(axis=1))
        return np.concatenate(found)

    def start():
        def step(n, block, ids_a, weights_a, units_a, ids_b, weights_b, units_b):
            out_id, out_links, out_to = [], [], []
            for k in range(len(n)):
                size, b = n[k].as_py(), block[k].as_py()
                one, two = (x[k].values.to_numpy() for x in (ids_a, ids_b))
                x, y = (np.frombuffer(b"".join(u[k].as_py()), np.float64).reshape(-1, size) for u in (units_a, units_b))
                i, j = _near(x, y, cosine)
                other = one[i] != two[j]
                i, j = i[other], j[other]
                if not len(i):
                    continue
                mine = first_parts(x, y, i, j) == b  # each pair counts in the first part that finds it
                i, j = i[mine], j[mine]
                if not len(i):
                    continue
                counts = np.bincount(i, weights_b[k].values.to_numpy()[j], len(one))
                low_a, low_b = one.copy(), two.copy()
                while True:  # the smallest id that is connected within these two chunks
                    before = low_a.sum() + low_b.sum()
                    np.minimum.at(low_a, i, low_b[j])
                    np.minimum.at(low_b, j, low_a[i])
                    if low_a.sum() + low_b.sum() == before:
                        break
                linked = np.unique(i)
                out_id += one[linked].tolist() + two[np.unique(j)].tolist()
                out_links += counts[linked].astype(np.int64).tolist() + [0] * len(np.unique(j))
                out_to += low_a[linked].tolist() + low_b[np.unique(j)].tolist()
            return out_id, out_links, out_to
        return step

    return map_batches(pairs.select("n", "block", "ids_a", "weights_a", "units_a", "ids_b", "weights_b", "units_b"),
                       "id long, links long, to long", start)


def vector_groups(vectors: DataFrame, cosine: float = 0.98, blocks: int = 8, id_col: str = "vec_id",
                  vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """One row for each vector: ``vec_id, n_links, component_id``.

    Vectors with the same label are linked when their cosine, in double precision, is ``cosine`` or more.
    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest id reachable by
    links.  A null label, a null or zero vector and one with a null or non-finite component link with
    nothing, and neither do vectors of different lengths.  Equal vectors are compared once.
    """
    values = vectors[vector_col].cast("array<double>")
    usable = (vectors[label_col].isNotNull() & F.coalesce(F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v)
              & (F.abs(v) < float("inf"))) & F.exists(values, lambda v: v != 0), F.lit(False)))
    hashes = [F.when(usable, F.xxhash64(F.lit(i), vectors[label_col], values)).alias(f"h{i}") for i in (0, 1)]
    rows = vectors.select(vectors[id_col].cast("long").alias("vec_id"), vectors[label_col].cast("string").alias("label"),
                          values.alias("vector"), *hashes)
    copies = stage(rows.where("h0 IS NOT NULL").groupBy("h0", "h1").agg(
        F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("weight"), F.first("label").alias("label"),
        F.first("vector").alias("vector")).select("*", F.monotonically_increasing_id().alias("id")), "vectors")
    cells = stage(_cells(copies, cosine, blocks).join(copies.select("id", "weight", "label"), "id"), "cells")
    where = ["label", "n", "block", "cell"]
    sizes = stage(cells.groupBy(*where).agg(F.count(F.lit(1)).alias("size"), F.max("home").alias("used"))
                  .where("size > 1 AND used").drop("used"), "sizes")
    salt = F.pmod(F.xxhash64("id"), F.ceil(F.col("size") / CHUNK)).alias("salt")
    units = stage(_units(copies), "units")
    chunks = cells.join(sizes, where).join(units, "id").groupBy(*where, "home", salt).agg(
        F.collect_list("id").alias("ids"), F.collect_list("weight").alias("weights"), F.collect_list("unit").alias("units"))
    chunks = stage(chunks, "chunks")
    one, two = (chunks.select(*where, "home", *[F.col(c).alias(f"{c}_{x}") for c in ("ids", "weights", "units")])
                for x in "ab")
    pairs = one.where("home").drop("home").join(two.drop("home"), where)
    with batches_of(vectors.sparkSession, 25):
        found = stage(_compared(pairs, cosine, blocks), "found")
    parts = components(found.select(F.col("id").alias("a"), F.col("to").alias("b")))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    placed = copies.select("h0", "h1", "id", "first", "weight").join(counts, "id", "left").join(
        parts, F.col("id") == F.col("node"), "left").select(
        "h0", "h1", "first", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("part"))
    placed = stage(placed, "placed")
    smallest = placed.groupBy("part").agg(F.min("first").alias("component_id"))
    groups = stage(placed.join(smallest, "part").select("h0", "h1", "n_links", "component_id"), "groups")
    return rows.select("vec_id", "h0", "h1").join(groups, ["h0", "h1"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
