"""Near-duplicate answers to the same question, by MinHash banding.

Each answer's word set gets ``BANDS * ROWS`` MinHash values (64-bit hashes
of the words under different seeds, minimum per seed).  Two answers to the
same question become candidates when all hashes of some band agree; the
candidates' exact Jaccard index then decides.  With 8 bands of 4 rows a
pair with similarity 0.9 is missed with probability (1 - 0.9^4)^8, about
2e-4, and pairs below the threshold are never reported because every
reported similarity is exact.  Candidate generation joins on
(question, band, band hash), so work grows with answers that really look
alike, not with all pairs under a question.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qasieve.functions.text import word_set
from qasieve.schemas import ANSWER
from qasieve.session import ensure_checkpoint_dir

BANDS = 8
ROWS = 4
THRESHOLD = 0.9


def minhash_signatures(docs: DataFrame, key: str, words: str, k: int) -> DataFrame:
    """``k`` MinHash values per document: ``key`` and ``m0 .. m{k-1}``.

    Words are exploded to rows and hashed once; the k seeded hashes and
    their minima are one code-generated hash aggregate, which is far cheaper
    than per-row array lambdas.
    """
    w = docs.select(key, F.explode(words).alias("_w")).select(key, F.xxhash64("_w").alias("_h"))
    return w.groupBy(key).agg(*[F.min(F.xxhash64("_h", F.lit(i))).alias(f"m{i}") for i in range(k)])


def near_duplicate_answers(cur_posts: DataFrame, threshold: float = THRESHOLD,
                           bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Pairs of answers to one question whose word sets have Jaccard index >= ``threshold``."""
    a = cur_posts.where((F.col("_PostTypeId") == ANSWER) & F.col("_Body").isNotNull()
                        & F.col("_ParentId").isNotNull())
    a = a.select("_Id", "_ParentId", word_set("_Body").alias("words"))
    # Signatures, candidates and the exact check all read the word sets:
    # materialise them once instead of re-reading and re-deduplicating bodies.
    ensure_checkpoint_dir(cur_posts.sparkSession)
    a = a.where(F.size("words") > 0).checkpoint(eager=True)
    sig = minhash_signatures(a, "_Id", "words", bands * rows)
    band_keys = F.array(*[F.xxhash64(F.lit(b), *[F.col(f"m{b * rows + r}") for r in range(rows)])
                          for b in range(bands)])
    keyed = (sig.join(a.select("_Id", "_ParentId"), "_Id")
             .select("_Id", "_ParentId", F.posexplode(band_keys).alias("band", "h")))
    l, r = keyed.alias("l"), keyed.alias("r")
    cand = (l.join(r, (F.col("l._ParentId") == F.col("r._ParentId")) & (F.col("l.band") == F.col("r.band"))
                   & (F.col("l.h") == F.col("r.h")) & (F.col("l._Id") < F.col("r._Id")))
            .select(F.col("l._Id").alias("answer_a"), F.col("r._Id").alias("answer_b"),
                    F.col("l._ParentId").alias("_ParentId")).distinct())
    wa = a.select(F.col("_Id").alias("_A"), F.col("words").alias("wa"))
    wb = a.select(F.col("_Id").alias("_B"), F.col("words").alias("wb"))
    j = cand.join(wa, F.col("answer_a") == F.col("_A")).join(wb, F.col("answer_b") == F.col("_B"))
    sim = F.size(F.array_intersect("wa", "wb")) / F.size(F.array_union("wa", "wb"))
    out = j.select("answer_a", "answer_b", "_ParentId", sim.alias("similarity"))
    return out.where(F.col("similarity") >= threshold)
