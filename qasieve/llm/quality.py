"""Document quality by regularised quadratic discriminant analysis."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qasieve.llm.common import map_batches, row_key

STATISTICS = ("log characters", "log words", "log lines", "word length", "letters", "digits", "white space",
              "capitals", "punctuation", "symbols", "words without letter or digit", "words ending in a mark",
              "repeated words", "repeated lines", "full stops a word", "short words")


def text_statistics(text: str) -> list[float]:
    """The ``STATISTICS`` of a text, with counts as logarithms and shares as their variance-evening arcsine."""
    n, words = len(text), text.split()
    lines = [x for x in text.split("\n") if x]
    plain = text.encode("utf-8", "surrogatepass")
    kinds = np.bincount(KIND[np.frombuffer(plain, np.uint8)], minlength=6) / max(1, len(plain))
    count = max(1, len(words))
    lengths = np.fromiter(map(len, words), np.int32, len(words))
    ends = "".join([w[-1] for w in words]).encode("utf-8", "surrogatepass")
    marked = np.bincount(KIND[np.frombuffer(ends, np.uint8)], minlength=6)
    bare = sum(1 for w in words if len(w) < 4 and not any(map(str.isalnum, w)))
    shares = [kinds[0], kinds[1], kinds[2], kinds[3], kinds[4], kinds[5], bare / count, marked[5] / count,
              1 - len(set(words)) / count, 1 - len(set(lines)) / max(1, len(lines)), marked[4] / count,
              np.count_nonzero(lengths <= 3) / count]
    return [np.log1p(n), np.log1p(len(words)), np.log1p(len(lines)), np.log1p(lengths.mean() if len(words) else 0),
            *np.arcsin(np.sqrt(np.clip(shares, 0, 1)))]


def _kinds() -> np.ndarray:
    """For each byte: 0 letter, 1 digit, 2 white space, 3 capital, 4 punctuation, 5 symbol."""
    kind = np.zeros(256, np.intp)
    for b in range(128):
        c = chr(b)
        kind[b] = (1 if c.isdigit() else 3 if c.isupper() else 0 if c.isalpha() else 2 if c <= " "
                   else 4 if c in ".,;:!?'\"()-" else 5)
    return kind


KIND = _kinds()


def with_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``__k0, __k1, doc_id, x``: the statistics of each text; null counts as empty."""
    def start():
        return lambda k0, k1, ids, texts: (k0, k1, ids, [text_statistics(t.as_py() or "") for t in texts])

    return map_batches(docs.select(*row_key(docs, id_col, text_col), docs[id_col].cast("long"), docs[text_col]),
                       "__k0 long, __k1 long, doc_id long, x array<double>", start)


@dataclass
class Discriminant:
    """Gaussian class densities with cached Cholesky factors."""

    log_priors: np.ndarray
    means: np.ndarray
    factors: list[np.ndarray]

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row, from the difference of the log densities."""
        logs = []
        for prior, mean, factor in zip(self.log_priors, self.means, self.factors):
            z = np.linalg.solve(factor, (x - mean).T)
            logs.append(prior - np.log(np.diag(factor)).sum() - 0.5 * np.square(z).sum(axis=0))
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def fit_discriminant(rows: DataFrame, shrinkage: float = 0.1, ridge: float = 1e-4) -> Discriminant:
    """Fit the classes of ``rows (x, label)`` from sums that Spark takes over all labelled rows.

    Each class covariance is drawn towards the covariance over both classes by ``shrinkage``, with
    ``ridge`` added to its diagonal.  The driver gets one row of sums for each class and pair of
    statistics.  A class without rows has the density of all rows; without any rows, all scores are 0.5.
    """
    d = len(STATISTICS)
    ones = rows.select("label", F.concat(F.array(F.lit(1.0)), "x").alias("x"))
    pairs = ones.select("label", F.posexplode("x").alias("i", "a"), "x").select(
        "label", "i", F.posexplode("x").alias("j", "b"), "a").where("i <= j")
    sums = np.zeros((2, d + 1, d + 1))
    for label, i, j, total in pairs.groupBy("label", "i", "j").agg(F.sum(F.col("a") * F.col("b"))).collect():
        sums[label, i, j] = sums[label, j, i] = total

    def moments(s: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = max(s[0, 0], 1)
        mean = s[0, 1:] / n
        return mean, s[1:, 1:] / n - np.outer(mean, mean)

    everything = moments(sums.sum(axis=0))
    counts, means, factors = sums[:, 0, 0], [], []
    for s in sums:
        mean, covariance = moments(s) if s[0, 0] else everything
        means.append(mean)
        factors.append(np.linalg.cholesky(
            (1 - shrinkage) * covariance + shrinkage * everything[1] + ridge * np.eye(d)))
    return Discriminant(np.log((counts + 1) / (counts.sum() + 2)), np.array(means), factors)


def score(model: Discriminant, text: str | Column) -> Column:
    """The probability of class 1 for a text column; null counts as empty."""
    @F.pandas_udf("double")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.array([text_statistics(t or "") for t in texts])), dtype=float)

    return of_texts(text)


def scored(rows: DataFrame, model: Discriminant) -> DataFrame:
    """``__k0, __k1, doc_id, score``: the probability of class 1 for the output of :func:`with_statistics`."""
    def start():
        def step(k0, k1, ids, x):
            return k0, k1, ids, model.scores(np.array(x.to_pylist()))
        return step

    return map_batches(rows.select("__k0", "__k1", "doc_id", "x"),
                       "__k0 long, __k1 long, doc_id long, score double", start)
