"""Approximate aggregates per tag: distinct answerers, score quantiles, heavy tags.

All three are single aggregations whose per-group state is a fixed-size
sketch (HyperLogLog++ registers, a quantile summary), merged map-side before
the shuffle, so a tag holding a third of all answers costs no more memory
than a rare one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qasieve.operators.facts import with_tag_arrays

# Relative standard deviation of the distinct-count sketch: 1% (well inside
# a 5% tolerance); small counts stay exact in the sketch's sparse form.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most 1/10000 of the group's rows.
QUANTILE_ACCURACY = 10000


def distinct_answerers(answers: DataFrame) -> DataFrame:
    """Estimated distinct ``_OwnerUserId`` per ``_PostTag`` (rows with an owner only)."""
    return answers.where(F.col("_OwnerUserId").isNotNull()).groupBy("_PostTag").agg(
        F.approx_count_distinct("_OwnerUserId", DISTINCT_RSD).cast("double").alias("answerers"))


def score_quantiles(answers: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile ``_Score`` per ``_PostTag``."""
    q = F.percentile_approx("_Score", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    g = answers.groupBy("_PostTag").agg(q.alias("q"))
    return g.select("_PostTag", *[F.col("q")[i].cast("double").alias(n)
                                  for i, n in enumerate(["p50", "p90", "p99"])])


HEAVY_SHARE = 0.01
# The sketch reports so many tags at most: enough for a share of 1% while posts have 100 tags or fewer on average.
HEAVY_TAGS = 10000
# Tags that the sketch tracks at a time.  Up to that many distinct ones its counts are exact; beyond, they
# are too high by a few hundred-thousandths of all tag occurrences at most.
TRACKED_TAGS = 100000


def heavy_tags(cur_posts: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Tags carried by at least ``share`` of the posts that carry any tag, with the estimated number of posts.

    One pass: a frequent-items sketch of bounded size and the number of tagged posts come from the same
    aggregate, merged from partial results, so nothing is grouped by tag.
    """
    tags = with_tag_arrays(cur_posts.select("_Id", "_Tags")).select(F.posexplode(F.array_distinct("tags")).alias("i", "tag"))
    found = tags.agg(F.expr(f"approx_top_k(tag, {HEAVY_TAGS}, {TRACKED_TAGS})").alias("top"),
                     F.count_if(F.col("i") == 0).alias("tagged"))
    rows = found.select("tagged", F.explode("top").alias("top"))
    return rows.where(F.col("top.count") >= F.lit(share) * F.col("tagged")).select(
        F.col("top.item").alias("tag"), F.col("top.count").cast("double").alias("posts"))
