"""Near-duplicate documents by MinHash with tensored banding.

A plain banding of L tables needs L groups of minhashes.  Here two collections of ``groups`` minhash
groups are computed, and every pair of one group from each makes the key of a table: ``groups`` squared
tables for ``2 * groups`` groups.  Documents that meet in a table are compared on their full shingle sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qasieve.llm.buckets import linked_components, shared_buckets
from qasieve.llm.common import map_batches, only_rows, row_key, stage

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
SPREAD = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xD6E8FEB86659FD93)
HALF = np.uint64(32)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> HALF)) * MIX
    return x ^ (x >> HALF)


def shingle_set(text: str, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word shingles.

    Words are runs of characters other than ASCII white space, with A-Z in lower case.  A text with
    fewer than ``words`` of them has its whole sequence as one shingle; one without words has none.
    """
    found = text.encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not found:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    width = min(words, len(found))
    out = np.full(len(found) - width + 1, width, np.uint64)
    for i in range(width):
        out = _mixed(out * SPREAD + h[i:len(found) - width + 1 + i])
    return np.unique(out)


def minhash_groups(items: np.ndarray, groups: int, rows: int) -> np.ndarray:
    """One hash for each group of ``rows`` minhashes of a set of 64-bit hashes."""
    keys = np.random.default_rng(1).integers(1, 2**63, (groups, rows), np.uint64)
    out = np.zeros(groups, np.uint64)
    for j in range(rows):
        lows = np.array([_mixed(items ^ k).min() for k in keys[:, j]], np.uint64)
        out = _mixed(out * SPREAD + lows)
    return out


def _signatures(docs: DataFrame, id_col: str, text_col: str, words: int, groups: int, rows: int) -> DataFrame:
    def start():
        def step(k0, k1, ids, texts):
            sizes, low, high, keys = [], [], [], []
            for text in texts:
                items = shingle_set(text.as_py() or "", words)
                sizes.append(len(items))
                digest = xxhash.xxh3_128_digest(items.tobytes())
                low.append(int.from_bytes(digest[:8], "little", signed=True))
                high.append(int.from_bytes(digest[8:], "little", signed=True))
                keys.append(minhash_groups(items, 2 * groups, rows).view(np.int64) if len(items) else None)
            return k0, k1, ids, sizes, low, high, keys
        return step

    return map_batches(docs.select(*row_key(docs, id_col, text_col), docs[id_col].cast("long"), docs[text_col]),
                       "__k0 long, __k1 long, doc_id long, n_shingles long, s0 long, s1 long, keys array<long>",
                       start)


def _sets(docs: DataFrame, wanted: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """``(id, content)`` for the set ids in ``wanted (id, __k0, __k1)``, from the text of the row named there."""
    def start():
        def step(ids, texts):
            sets = [shingle_set(x.as_py() or "", words).view(np.int64) for x in texts]
            ends = np.cumsum([0] + [len(x) for x in sets]).astype(np.int32)
            return ids, pa.ListArray.from_arrays(ends, np.concatenate(sets))
        return step

    texts = docs.select(*row_key(docs, id_col, text_col), docs[text_col].alias("__t"))
    rows = texts.join(wanted, ["__k0", "__k1"]).select("id", "__t")
    return map_batches(rows, "id long, content array<long>", start).dropDuplicates(["id"])


def near_duplicate_rows(docs: DataFrame, words: int = 5, percent: int = 80, groups: int = 8, rows: int = 2,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs`` with the group of near copies that it belongs to.

    Documents are linked when their sets of ``words``-word shingles have a Jaccard similarity of
    ``percent`` or more, confirmed on the full sets.  Returns ``__k0, __k1`` (the row's key),
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable by links, its own included)
    and ``keep0, keep1``, the key of the one row of the group that stays.

    Null texts and texts without words have an empty set and are linked with nothing, not even with each
    other.  Rows with a null id take part, and count after all others when the smallest id is sought.
    With the defaults, a pair at a similarity of exactly 0.8 meets in a table with a probability of
    0.9994, and a more similar one with a higher one.
    """
    signatures = stage(_signatures(docs, id_col, text_col, words, groups, rows), "signatures")
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("__k0"), F.col("__k1"))
    full = signatures.where("n_shingles > 0")
    sets = stage(full.groupBy("s0", "s1").agg(F.min(order).alias("first"), F.first("keys").alias("keys"))
                 .select("s0", "s1", "first", "keys", F.monotonically_increasing_id().alias("id")), "sets")
    tables = sets.select("id", F.expr(f"slice(keys, 1, {groups})").alias("left"),
                         F.posexplode(F.expr(f"slice(keys, {groups + 1}, {groups})")).alias("j", "right"))
    tables = tables.select("id", "j", "right", F.posexplode("left").alias("i", "left"))
    shared = shared_buckets(tables.select(F.xxhash64("i", "j", "left", "right").alias("bucket"), "id"))
    wanted = shared.select("id").distinct().join(sets, "id").select("id", "first.__k0", "first.__k1")
    items = stage(_sets(docs, wanted, id_col, text_col, words), "items")
    parts = linked_components(shared, items, percent)
    placed = sets.join(parts, sets.id == parts.node, "left").select(
        "s0", "s1", "first", F.coalesce("component", "id").alias("part"))
    firsts = placed.groupBy("part").agg(F.min("first").alias("keeper"))
    groups_of = stage(placed.join(firsts, "part").select("s0", "s1", "keeper"), "groups")
    own = F.when(F.col("n_shingles") > 0, F.col("keeper")).otherwise(order)
    return signatures.join(groups_of, ["s0", "s1"], "left").select(
        "__k0", "__k1", "doc_id", "n_shingles", own["doc_id"].alias("component_id"),
        own["__k0"].alias("keep0"), own["__k1"].alias("keep1"))


def without_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with the smallest id."""
    found = near_duplicate_rows(docs, **options)
    return only_rows(docs, found.where("__k0 = keep0 AND __k1 = keep1"))
