"""Fuzzy line deduplication by MinHash, in DataFrame functions only.

A line is compared by its character shingles.  One starts at every character, so no part of a line is left
out, however long its words, numbers or keys are.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qasieve.llm.buckets import linked_components, shared_buckets
from qasieve.llm.common import row_key, stage, staged, with_rows

#: Eight characters from each character on, or fewer at the end of a line.
SHINGLE = r"(?s)(?=(.{1,8}))."


def shingles(line: Column) -> Column:
    """The character shingles of a line, in lower case."""
    return F.regexp_extract_all(F.lower(line), F.lit(SHINGLE), F.lit(1))


def shingle_hashes(lines: DataFrame) -> DataFrame:
    """``(l0, l1, s)``: a hash for each of the ``shingles`` of ``lines (l0, l1, line)``.

    At four bytes a character, a shingle is cut out of the line without reading it from its start.
    """
    wide = lines.select("l0", "l1", F.encode(F.lower("line"), "UTF-32").alias("wide"))
    cut = wide.select("l0", "l1", "wide", F.explode(F.expr("sequence(1, octet_length(wide), 4)")).alias("at"))
    # Half of a hash tells the shingles of one line apart, and makes the rows that are shuffled smaller.
    return cut.select("l0", "l1", F.shiftright(F.xxhash64(F.substring("wide", F.col("at"), F.lit(32))), 32).cast("int").alias("s"))


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Each line that has a character other than white space, with a 128-bit hash of its content."""
    rows = docs.select(*row_key(docs, id_col, text_col), docs[id_col].alias("doc_id"),
                       F.posexplode(F.split(docs[text_col], "\n", -1)).alias("line_no", "line"))
    return rows.where(F.trim("line") != "").select(
        "*", F.xxhash64(F.lit(0), "line").alias("l0"), F.xxhash64(F.lit(1), "line").alias("l1"))


def line_groups(docs: DataFrame, percent: int = 80, bands: int = 14, rows: int = 3,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Lines that occur more than once or have near copies: ``l0, l1`` (content) and ``keeper``.

    ``keeper`` is the place that keeps its line: the first of the group by document id, then by line
    number.  Lines are linked when their shingle sets have a Jaccard similarity of ``percent`` or more,
    confirmed on the full sets; groups are the connected components of the links.  Only lines that agree in
    one of ``bands`` bands of ``rows`` minimums are compared.  A pair at a similarity of 0.8 is missed with a
    probability of 0.02%, or 0.1% for lines of only 20 characters, and one above it more rarely.
    """
    lines = _lines(docs, id_col, text_col)
    hashed = shingle_hashes(lines)
    # Flipping fixed bits of one hash puts the shingles in a new order for each minimum.
    flips = random.Random(1)
    lows = hashed.groupBy("l0", "l1").agg(*[
        F.min(F.col("s").bitwiseXOR(F.lit(flips.getrandbits(32) - 2**31))).alias(f"m{i}") for i in range(bands * rows)])
    keys = [F.xxhash64(F.lit(b), *[f"m{b * rows + r}" for r in range(rows)]) for b in range(bands)]
    signatures = lows.select("l0", "l1", F.monotonically_increasing_id().alias("id"), F.array(*keys).alias("keys"))
    # Signatures take the most space, so they go before the other steps need theirs.
    with staged(signatures, "signatures") as signed:
        shared = shared_buckets(signed.select(F.explode("keys").alias("bucket"), "id"))
        wanted = stage(shared.select("id").distinct().join(signed.select("id", "l0", "l1"), "id"), "wanted")
    # Lines are much smaller than their shingles, so these are built where two lines meet.
    sets = stage(lines.select("l0", "l1", "line").join(wanted, ["l0", "l1"]).groupBy("id").agg(
        F.first("line").alias("content")), "sets")
    parts = linked_components(shared, sets, percent, lambda line: F.array_distinct(shingles(line)))
    near = parts.join(wanted, parts.node == wanted.id).select("l0", "l1", "component")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "__k0", "__k1", "line_no")
    seen = stage(lines.groupBy("l0", "l1").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")), "lines")
    placed = seen.join(near, ["l0", "l1"], "left").where("n > 1 OR component IS NOT NULL")
    alone = placed.where("component IS NULL").select("l0", "l1", F.col("first").alias("keeper"))
    near = stage(placed.where("component IS NOT NULL"), "near")
    firsts = near.groupBy("component").agg(F.min("first").alias("keeper"))
    return alone.unionByName(near.join(firsts, "component").select("l0", "l1", "keeper"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with each group of equal and near-equal lines kept in one place only.

    Of every group the first occurrence by document id, then line number, stays.  All columns stay, and
    the text loses the other occurrences with their line ends.  Blank lines are neither compared nor
    removed.  Null and empty texts stay as they are; a text all of whose lines are dropped becomes empty.
    Documents with a null id count after all others.  A row that repeats another's id and text is the
    same document, so both come out alike.
    """
    groups = stage(line_groups(docs, id_col=id_col, text_col=text_col, **options), "groups")
    dropped = _lines(docs, id_col, text_col).drop("line").join(groups, ["l0", "l1"]).where(
        "__k0 != keeper.__k0 OR __k1 != keeper.__k1 OR line_no != keeper.line_no")
    lists = stage(dropped.groupBy("__k0", "__k1").agg(F.collect_set("line_no").alias("__gone")), "dropped")
    found = with_rows(docs).join(lists, ["__k0", "__k1"], "left")
    text = F.col(f"__row.`{text_col}`")
    kept = F.array_join(F.filter(
        F.split(text, "\n", -1), lambda line, i: ~F.array_contains(F.col("__gone"), i)), "\n")
    cleaned = F.when(F.col("__gone").isNull(), text).otherwise(kept)
    return found.select(*[(cleaned if c == text_col else F.col(f"__row.`{c}`")).alias(c) for c in docs.columns])
