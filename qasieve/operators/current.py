"""Current versions of appended loads.

The dump tables arrive as appended loads: a post or user appears again when it
changed, and whole loads are sometimes appended twice.  The current table keeps,
per key, the row with the greatest version time.  Rows equal in key and version
time are identical copies, so which copy survives does not matter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FIXED_WIDTH = {"bigint", "int", "smallint", "tinyint", "double", "float", "boolean",
                "timestamp", "date", "timestamp_ntz"}

POSTS_VERSION = "_LastActivityDate"
USERS_VERSION = "_LastAccessDate"


def latest_versions(df: DataFrame, key: str, version: str,
                    columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    ``columns`` limits what is carried (the key is always first), so callers
    that need a few columns never shuffle wide text columns.  The plan is a
    partial aggregate before the shuffle on ``key`` and a final one after it:
    repeats in one input split collapse before they travel.  A NULL key never
    occurs in the dump tables; it would form one group of its own.
    """
    cols = [c for c in (columns or df.columns) if c != key]
    if not cols:
        return df.select(key).distinct()
    types = dict(df.dtypes)
    if all(types[c] in _FIXED_WIDTH for c in cols):
        # Rows tied on (key, version) are identical, so taking each column
        # from its own max_by picks one consistent row; fixed-width buffers
        # let Spark use a hash aggregate instead of sorting.
        aggs = [F.max_by(c, F.col(version)).alias(c) if c != version else F.max(c).alias(c)
                for c in cols]
        return df.groupBy(key).agg(*aggs).select(key, *cols)
    latest = F.max_by(F.struct(*cols), F.col(version)).alias("_latest")
    out = df.groupBy(key).agg(latest)
    return out.select(key, *[F.col(f"_latest.{c}").alias(c) for c in cols])


def current_posts(posts: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Latest version of each post (greatest ``_LastActivityDate`` per ``_Id``)."""
    return latest_versions(posts, "_Id", POSTS_VERSION, columns)


def current_users(users: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Latest version of each account (greatest ``_LastAccessDate`` per ``_Id``)."""
    return latest_versions(users, "_Id", USERS_VERSION, columns)


def merge_latest(current: DataFrame | None, updates: DataFrame, key: str,
                 version: str) -> DataFrame:
    """Upsert ``updates`` into ``current``: per key the newer version wins.

    The merge is a union followed by :func:`latest_versions`, so it is
    idempotent (merging the same rows again changes nothing) and independent of
    how the input is split into batches or in which order they are applied.
    """
    merged = updates if current is None else current.unionByName(updates)
    return latest_versions(merged, key, version, updates.columns)
