"""A learned score for answers that don't belong, in place of the fixed rule.

The fixed rule (score at most 0 and author reputation below 100) sees only
two numbers.  The model learns from what moderators really deleted: from an
answer's text (hashed word counts weighted by inverse document frequency), its
author's reputation, its votes, its length and its comment count it gives every
answer the probability of being deleted.  Answers to one question are alike, so
whole questions are held out to judge it by.  Training is Spark ML logistic
regression: feature hashing needs no vocabulary pass, and the optimiser
aggregates gradients across partitions, so it trains on the full table rather
than a sample.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qasieve.operators.quality import low_quality
from qasieve.schemas import ANSWER
from qasieve.session import ensure_checkpoint_dir

TEXT_FEATURES = 1 << 12


def answer_features(cur_posts: DataFrame, cur_users: DataFrame, deleted: DataFrame) -> DataFrame:
    """Current answers with numeric features; ``label`` is 1 for those in ``deleted (_Id)``, ``rule`` the fixed rule's verdict."""
    a = cur_posts.where(F.col("_PostTypeId") == ANSWER).select(
        "_Id", "_ParentId", "_Score", "_OwnerUserId", "_CommentCount",
        F.coalesce("_Body", F.lit("")).alias("body"))
    u = cur_users.select(F.col("_Id").alias("_UserId"), F.col("_Reputation").alias("reputation"))
    j = a.join(u, F.col("_OwnerUserId") == F.col("_UserId"), "left")
    j = j.join(deleted.select("_Id", F.lit(1.0).alias("label")), "_Id", "left")
    return j.select(
        "_Id", "_ParentId", "body", F.coalesce("label", F.lit(0.0)).alias("label"),
        low_quality("_Score", "reputation").alias("rule"),
        F.log1p(F.greatest(F.coalesce("reputation", F.lit(1)), F.lit(0))).alias("log_reputation"),
        # Scores have heavy tails; a signed log keeps small scores distinguishable.
        (F.signum("_Score") * F.log1p(F.abs("_Score"))).alias("score"),
        F.log1p(F.length("body")).alias("log_length"),
        F.coalesce("_CommentCount", F.lit(0)).cast("double").alias("comments"),
    )


def build_pipeline() -> Pipeline:
    tok = RegexTokenizer(inputCol="body", outputCol="words", pattern=r"[^\p{L}\p{N}]+",
                         toLowercase=True, minTokenLength=1)
    tf = HashingTF(inputCol="words", outputCol="tf", numFeatures=TEXT_FEATURES)
    idf = IDF(inputCol="tf", outputCol="tfidf", minDocFreq=2)
    vec = VectorAssembler(inputCols=["tfidf", "log_reputation", "score", "log_length", "comments"],
                          outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=15, regParam=0.1,
                            elasticNetParam=0.0, probabilityCol="prob")
    return Pipeline(stages=[tok, tf, idf, vec, lr])


def train_and_score(features: DataFrame, held_out_percent: int = 20):
    """Fit on the answers of most questions and score every answer.

    Returns ``(scores, model)``: scores carry ``_Id, _ParentId, p_deleted, deleted, rule_low_quality,
    held_out``.  A hash of the question decides what is held out, so a rerun learns from the same answers.
    """
    # The features are read by the IDF fit, the optimiser and the scoring pass:
    # materialise them once in the shared checkpoint folder.
    ensure_checkpoint_dir(features.sparkSession)
    held_out = F.pmod(F.xxhash64(F.coalesce("_ParentId", "_Id")), F.lit(100)) < held_out_percent
    split = features.withColumn("held_out", held_out).checkpoint(eager=True)
    model = build_pipeline().fit(split.where(~F.col("held_out")))
    scored = model.transform(split)
    out = scored.select("_Id", "_ParentId", F.get(vector_to_array("prob"), 1).alias("p_deleted"),
                        (F.col("label") == 1.0).alias("deleted"), F.col("rule").alias("rule_low_quality"), "held_out")
    return out, model


def held_out_auc(scores: DataFrame, score: str = "p_deleted") -> float:
    """How well a column ranks the deleted answers of held-out questions first: the area under the ROC curve."""
    test = scores.where(F.col("held_out")).select(
        F.col(score).cast("double").alias("s"), F.col("deleted").cast("double").alias("label"))
    return BinaryClassificationEvaluator(rawPredictionCol="s", labelCol="label",
                                         metricName="areaUnderROC").evaluate(test)
