"""Per-question mean answer scores kept current with work proportional to each batch.

The facts table of the stream tells what each micro-batch changed: the old and the new facts of every post
with a newer version.  Old answer facts are taken off their question's sums and new ones are added, so score
changes, moved answers and late or repeated rows need no look at the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qasieve.operators.facts import FACT_POST_COLUMNS
from qasieve.schemas import ANSWER
from qasieve.streaming import jobs
from qasieve.streaming.batches import merge_batch, read_merged

SUMS = T.StructType([T.StructField(n, T.LongType()) for n in ("_ParentId", "total", "scored", "answers")])


def score_changes(changes: DataFrame) -> DataFrame:
    """What fact changes add to each question's sum of scores, scored answers and answers."""
    answers = changes.where((F.col("_PostTypeId") == ANSWER) & F.col("_ParentId").isNotNull() & F.col("_known"))
    scored = F.when(F.col("_Score").isNotNull(), F.col("_sign")).otherwise(0)
    return answers.groupBy("_ParentId").agg(
        F.coalesce(F.sum(F.col("_Score") * F.col("_sign")), F.lit(0)).alias("total"),
        F.sum(scored).alias("scored"), F.sum("_sign").alias("answers"))


def _added(present: DataFrame, changes: DataFrame) -> DataFrame:
    return present.unionByName(changes).groupBy("_ParentId").agg(
        *[F.sum(c).alias(c) for c in ("total", "scored", "answers")])


def run_answer_scores(posts: DataFrame, tags: DataFrame, users: DataFrame, out_root: str,
                      k: int = 100, ids_per_range: int = 1_000_000) -> None:
    """Keep facts and question sums current over the available posts (resumable from ``out_root``)."""
    merge_facts = jobs.facts_sink(tags, users, out_root, k, ids_per_range)

    def sink(batch: DataFrame, batch_id: int) -> None:
        changes = score_changes(merge_facts(batch, batch_id))
        merge_batch(changes, f"{out_root}/sums", batch_id, _added, ids_per_range, SUMS, key="_ParentId")

    jobs._run(posts.select(*FACT_POST_COLUMNS), sink, f"{out_root}/_checkpoint/scores")


def read_answer_scores(spark: SparkSession, out_root: str) -> DataFrame:
    """Per (top tag, question): the mean score of its answers' latest versions."""
    sums = read_merged(spark, f"{out_root}/sums", SUMS).where("answers > 0")
    question_tags = jobs.read_post_facts(spark, out_root).where("_PostTag IS NOT NULL").select(
        F.col("_Id").alias("_ParentId"), "_PostTag").distinct()
    return sums.join(question_tags, "_ParentId").select(
        "_PostTag", "_ParentId", F.try_divide("total", "scored").alias("_avgscore"))
