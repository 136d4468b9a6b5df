"""Language identification by sparse multinomial logistic regression on character n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qasieve.llm.common import map_batches, row_key

BITS = 14
SPREAD = np.uint32(0x9E3779B1)


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character n-grams of the whole text in lower case, n from 1 to 3, and their counts.

    The text is read as 16-bit units; each digit is read as 0, so that numbers tell nothing.
    """
    units = np.frombuffer(text.lower().encode("utf-16-le", "surrogatepass"), "<u2").astype(np.uint32)
    units = np.where((units >= 48) & (units < 58), np.uint32(48), units)
    total, h = np.zeros(1 << BITS, np.int64), np.zeros(len(units), np.uint32)
    for n in range(min(3, len(units))):
        h = h[:len(units) - n] * np.uint32(0x01000193) + units[n:] + np.uint32(n + 1)
        total += np.bincount((h * SPREAD) >> np.uint32(32 - BITS), minlength=1 << BITS)
    found = np.flatnonzero(total)
    return found, total[found]


@dataclass
class LanguageModel:
    """Languages, inverse document frequencies, weights by n-gram and language, and a temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, found: np.ndarray, n: np.ndarray) -> np.ndarray:
        x = (1 + np.log(n)) * self.idf[found]
        return x / max(np.sqrt(np.square(x).sum()), 1e-12)

    def probabilities(self, text: str) -> np.ndarray:
        found, n = gram_counts(text)
        return softmax(self.features(found, n) @ self.weights[found] / self.temperature)


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max())
    return e / e.sum()


def document_frequencies(texts: DataFrame) -> np.ndarray:
    """In how many rows of ``texts (text)`` each hashed n-gram occurs; at index -1 the number of rows."""
    def run(batches):
        import pyarrow as pa

        total = np.zeros((1 << BITS) + 1, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total[gram_counts(text.as_py() or "")[0]] += 1
                total[-1] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["gram", "n"])

    rows = texts.mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).collect()
    out = np.zeros((1 << BITS) + 1, np.int64)
    for gram, n in rows:
        out[gram] = n
    return out


def _counted():
    def step(mixed, langs, texts):
        found = [gram_counts(x.as_py() or "") for x in texts]
        return mixed, langs, [grams.astype("<u2").tobytes() for grams, _ in found], [
            n.astype("<u4").tobytes() for _, n in found]
    return step


def fit_language_model(labelled: DataFrame, sample: int = 16_000, least: int = 100, epochs: int = 3, rate: float = 0.5,
                       smoothing: float = 1.0, l1: float = 0.002, l2: float = 0.001) -> LanguageModel:
    """Learn from ``labelled (text, lang)``; rows with a null language are ignored.

    Document frequencies cover all rows.  Weights are fitted by follow-the-regularised-leader with
    elastic-net penalties on at most ``sample`` different texts, equally many of each language but ``least`` of
    each at least, those with the lowest hashes; every fifth of them is left out and sets the temperature, so
    that scores match the share of right predictions.
    """
    labelled = labelled.where("lang IS NOT NULL").select(F.col("text").cast("string").alias("text"), "lang")
    df = document_frequencies(labelled.select("text"))
    idf = np.log((1 + df[-1]) / (1 + df[:-1])) + 1
    hashed = labelled.select("text", "lang", F.xxhash64("text").alias("h"))
    sizes = hashed.groupBy("lang").agg(F.approx_count_distinct("h").alias("n")).orderBy("lang").collect()
    languages = [lang for lang, _ in sizes]
    each = max(least, sample // max(1, len(languages)))
    # Hashes are spread evenly, so those below the cut-off are about twice ``each``.
    cuts = [(lang, min(2**63 - 1, 2**64 * (2 * each + 100) // max(n, 1) - 2**63)) for lang, n in sizes]
    cuts = labelled.sparkSession.createDataFrame(cuts, "lang string, cut long")
    near = hashed.join(F.broadcast(cuts), "lang").where("h <= cut").dropDuplicates(["lang", "h"])
    drawn = near.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("h"))).where(
        F.col("place") <= each)
    rows = map_batches(drawn.select(F.xxhash64("h", "lang"), "lang", "text"),
                       "mixed long, lang string, grams binary, n binary", _counted).collect()
    rows.sort(key=lambda r: (r["mixed"], r["lang"]))  # languages take turns
    model = LanguageModel(languages, idf, np.zeros((1 << BITS, max(1, len(languages)))))
    known = [(np.frombuffer(grams, "<u2"), np.frombuffer(counts, "<u4"), languages.index(lang))
             for _, lang, grams, counts in rows]
    del rows
    z, n = np.zeros_like(model.weights), np.zeros_like(model.weights)
    for _ in range(epochs):
        for i, (found, counts, label) in enumerate(known):
            if i % 5 == 0:
                continue
            x = model.features(found, counts)
            old_n, old_z = n[found], z[found]
            w = _leader(old_z, old_n, rate, smoothing, l1, l2)
            p = softmax(x @ w)
            p[label] -= 1
            g = x[:, None] * p
            z[found] = old_z + g - (np.sqrt(old_n + g * g) - np.sqrt(old_n)) / rate * w
            n[found] = old_n + g * g
    model.weights = _leader(z, n, rate, smoothing, l1, l2)
    held = [(model.features(found, counts) @ model.weights[found], label) for found, counts, label in known[::5]]
    if held:
        losses = {t: sum(-np.log(max(softmax(s / t)[label], 1e-12)) for s, label in held)
                  for t in np.geomspace(0.05, 5, 41)}
        model.temperature = float(min(losses, key=losses.get))
    return model


def _leader(z: np.ndarray, n: np.ndarray, rate: float, smoothing: float, l1: float, l2: float) -> np.ndarray:
    """The weights that minimise the regularised sum of past gradients; zero where ``l1`` outweighs it."""
    return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((smoothing + np.sqrt(n)) / rate + l2))


def predicted_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """``__k0, __k1, doc_id, lang_pred, score`` for every row, from the whole text.

    A null text, one without a letter, and any text when the model knows no language, get ``und`` with a
    score of 0.  Of equally likely languages the first by name is taken.
    """
    def start():
        def step(k0, k1, ids, texts):
            langs, scores = [], []
            for text in texts:
                text = text.as_py()
                if not text or not model.languages or not any(map(str.isalpha, text)):
                    langs.append("und")
                    scores.append(0.0)
                    continue
                p = model.probabilities(text)
                langs.append(model.languages[int(p.argmax())])
                scores.append(float(p.max()))
            return k0, k1, ids, langs, scores
        return step

    return map_batches(docs.select(*row_key(docs, id_col, text_col), docs[id_col].cast("long"), docs[text_col]),
                       "__k0 long, __k1 long, doc_id long, lang_pred string, score double", start)
