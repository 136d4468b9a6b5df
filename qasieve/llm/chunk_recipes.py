"""Exact deduplication by content-defined chunk recipes.

Each text is cut where its content says so, chunks get identifiers that are equal only for equal chunks,
and two texts are equal when their ordered identifier lists are.  Only hashes and identifiers move
between tasks; the texts themselves are read once and stay where they are.
"""

from __future__ import annotations

import hashlib

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qasieve.llm.common import map_batches, row_key, stage

WHITE = b"\t\n\x0b\x0c\r "
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def chunk_ends(data: bytes, average: int, longest: int) -> list[int]:
    """Where chunks of ``data`` end: after positions whose next eight bytes have a hash below a bound.

    As the bound looks at the content alone, an insertion moves only the ends near it.  A stretch
    without such a place is cut every ``longest`` bytes.
    """
    marks = [np.flatnonzero(np.frombuffer(data, "<u8", (len(data) - i) // 8, i) * SPREAD
                            < np.uint64(2**64 // average)) * 8 + i for i in range(min(8, len(data) - 7))]
    ends, last = [], 0
    for end in [*(np.sort(np.concatenate(marks)).tolist() if marks else []), len(data)]:
        while end - last > longest:
            last += longest
            ends.append(last)
        if end > last:
            ends.append(last := end)
    return ends


def equal_texts(docs: DataFrame, average: int = 2048, longest: int = 16384,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs`` with the row that stays of its group of equal texts.

    Texts are equal when they are after deleting all ASCII white space; null counts as empty.  Of equal
    texts the one with the most characters before that deletion stays, then the one with the smallest
    id (null last).  Returns ``__k0, __k1`` (the row's key), ``doc_id``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``, of the text without white space.  Of rows repeated as a whole, one is
    kept.

    A chunk identifier stands for one pair of a 128-bit and a SHA-256 hash of the chunk, so chunks that
    agree in the first alone get different ones.
    """
    def start():
        def step(k0, k1, ids, texts):
            sizes, digests, recipes = [], [], []
            for text in texts:
                text = text.as_py() or ""
                data = text.encode("utf-8", "surrogatepass").translate(None, WHITE)
                ends = chunk_ends(data, average, longest)
                parts = [data[a:b] for a, b in zip([0, *ends], ends)]
                sizes.append(len(text))
                digests.append(hashlib.sha256(data).hexdigest())
                recipes.append([xxhash.xxh3_128_digest(x) + hashlib.sha256(x).digest() for x in parts])
            return k0, k1, ids, sizes, digests, recipes
        return step

    read = map_batches(docs.select(*row_key(docs, id_col, text_col), docs[id_col].cast("long"), docs[text_col]),
                       "__k0 long, __k1 long, doc_id long, n_chars long, text_sha256 string, chunks array<binary>",
                       start)
    rows = stage(read.select("*", F.monotonically_increasing_id().alias("row")), "recipes")
    chunks = rows.select("row", F.posexplode("chunks").alias("at", "chunk"))
    known = stage(chunks.groupBy("chunk").agg(F.count(F.lit(1)).alias("uses"))
                  .select("chunk", F.monotonically_increasing_id().alias("chunk_id")), "chunks")
    lists = chunks.join(known, "chunk").groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("at", "chunk_id"))).alias("parts"))
    lists = stage(rows.drop("chunks").join(lists, "row", "left").select(
        *[c for c in rows.columns if c != "chunks"],
        F.coalesce(F.col("parts.chunk_id"), F.array().cast("array<long>")).alias("recipe")), "lists")
    order = F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), F.col("doc_id").alias("id"), F.col("row").alias("row"))
    groups = stage(lists.groupBy("recipe").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("group_size"))
                   .selectExpr("recipe", "first.id AS keep_id", "first.row AS keep_row", "group_size"), "groups")
    return lists.join(groups, "recipe").selectExpr(
        "__k0", "__k1", "doc_id", "keep_id", "group_size", "row = keep_row AS kept", "text_sha256")
