"""Exact order statistics per group with bounded memory.

``percentile_disc`` keeps every distinct value of a group in one aggregation
buffer, and a sorted window puts a whole group in one task; either breaks
when one group holds a third of the data.  Here the k-th smallest value is
found digit by digit instead.  Values are shifted by the overall minimum and
split into base-2^21 digits (as many as the overall span needs, at most
three; spans beyond 62 bits use an order-preserving split of the raw 64-bit
value).  Each round counts rows per (group, digit) with map-side partial
aggregation, accumulates those small counts, and keeps only the rows whose
digit holds the k-th row, so each round's window sees at most 2^22 digit
counts per group, whatever the group's size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qasieve.session import ensure_checkpoint_dir

_WIDTH = 21
_MASK = (1 << _WIDTH) - 1


def _digit(v, shift, mask):
    d = F.shiftright(v, shift) if shift else v
    return d.bitwiseAND(F.lit(mask)) if mask is not None else d


def _digit_plan(df: DataFrame, value: str):
    """(offset, digits) for the values' overall span: digits are (name, shift, mask)."""
    lo, hi = df.agg(F.min(value), F.max(value)).first()
    if lo is None:
        return 0, [("_d0", 0, None)]
    span = int(hi) - int(lo)
    if span.bit_length() > 62:
        return None, [("_d0", 42, None), ("_d1", 21, _MASK), ("_d2", 0, _MASK)]
    n = max(1, -(-span.bit_length() // _WIDTH))
    digits = [(f"_d{i}", _WIDTH * (n - 1 - i), None if i == 0 else _MASK) for i in range(n)]
    return int(lo), digits


def kth_smallest(df: DataFrame, keys: Sequence[str], value: str, rank: DataFrame) -> DataFrame:
    """The ``k``-th smallest ``value`` (1-based) per group.

    ``rank`` holds the groups' ``keys`` and a column ``k``; the result has
    ``keys`` and ``value``.  NULL values are ignored.  Groups whose ``k`` is
    out of range give no row.
    """
    keys = list(keys)
    # Several passes read the input: materialise its (keys, value) projection once.
    ensure_checkpoint_dir(df.sparkSession)
    present = df.where(F.col(value).isNotNull()).select(*keys, value).checkpoint(eager=True)
    offset, digits = _digit_plan(present, value)
    v = F.col(value).cast("bigint")
    if offset is not None:
        v = v - F.lit(offset)
    data = present.select(*keys, *[_digit(v, s, m).alias(n) for n, s, m in digits])
    target = rank.select(*keys, F.col("k").cast("bigint").alias("_k"))
    chosen: list[str] = []
    for name, _, _ in digits:
        counts = data.groupBy(*keys, *chosen, name).agg(F.count(F.lit(1)).alias("_n"))
        w = Window.partitionBy(*keys).orderBy(name).rowsBetween(Window.unboundedPreceding, 0)
        cum = counts.withColumn("_cum", F.sum("_n").over(w))
        hit = (cum.join(target.select(*keys, "_k"), keys, "inner")
               .where((F.col("_cum") >= F.col("_k")) & (F.col("_cum") - F.col("_n") < F.col("_k")))
               .select(*keys, *chosen, name, (F.col("_k") - (F.col("_cum") - F.col("_n"))).alias("_k")))
        chosen.append(name)
        target = hit
        data = data.join(hit.select(*keys, *chosen), keys + chosen, "left_semi")
    out = F.lit(0).cast("bigint")
    for name, shift, _ in digits:
        out = out + (F.shiftleft(F.col(name), shift) if shift else F.col(name))
    if offset is not None:
        out = out + F.lit(offset)
    return target.select(*keys, out.alias(value))


def lower_median(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """The value at position ceil(n/2) of each group's ascending order."""
    n = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("_cnt"))
    rank = n.select(*keys, F.ceil(F.col("_cnt") / 2).alias("k"))
    return kth_smallest(df, keys, value, rank)
