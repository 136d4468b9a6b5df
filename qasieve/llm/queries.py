"""The corpus jobs over the tables of one folder: each takes ``(spark, root)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qasieve.llm import (
    chunk_recipes, filter_audit, language_id, line_duplicates, near_duplicates, packing, page_templates,
    periodic_runs, piece_sampling, quality, secret_ledger, top_products, vector_links,
)
from qasieve.llm.common import read, stage
from qasieve.session import scratch_path


def _remainder(n: int) -> Column:
    """A fixed way to divide documents: CRC-32 of the id as text, modulo ``n``; a null id counts as empty."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % n


def tokenizer_file(name: str) -> str:
    """A file of the folder of public tokenizers that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """``documents`` with each group of equal or nearly equal lines kept in one place."""
    return line_duplicates.drop_repeated_lines(read(spark, root, "documents"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For each document the one that stays of those with the same text but for white space."""
    return chunk_recipes.equal_texts(read(spark, root, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def packed(docs: DataFrame) -> DataFrame:
    """Where each piece of ``docs`` lies in training sequences of 2048 tokens."""
    pieces = packing.tokenized_pieces(docs, tokenizer_file("word_bpe_49k.json"), keep_ids=False).drop("ids")
    return packing.pack_pieces(stage(pieces, "pieces")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of ``documents`` lies in training sequences of 2048 tokens."""
    return packed(read(spark, root, "documents"))


def quality_model(spark: SparkSession, root: str, rows: DataFrame) -> quality.Discriminant:
    """The quality model, from the labels of the documents in ``rows`` that are not held out."""
    labels = read(spark, root, "labels").where("quality IN (0, 1)").groupBy("doc_id").agg(
        F.min("quality").alias("label"))
    return quality.fit_discriminant(rows.where(_remainder(5) != 0).join(labels, "doc_id"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each document's probability of being of good quality; a fifth of the documents is never learned from."""
    rows = stage(quality.with_statistics(read(spark, root, "documents")), "statistics")
    found = quality.scored(rows, quality_model(spark, root, rows))
    return found.select("doc_id", (_remainder(5) == 0).alias("held_out"), "score",
                        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles have a similarity of 0.8 or more."""
    found = near_duplicates.near_duplicate_rows(read(spark, root, "documents"), words=4)
    return found.select("doc_id", "n_shingles", "component_id", F.expr("doc_id <=> component_id").alias("kept"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document; a quarter of the documents is never learned from."""
    docs = read(spark, root, "documents")
    model = language_id.fit_language_model(docs.where(_remainder(4) != 2).select("text", "lang"))
    return language_id.predicted_languages(docs, model).select(
        "doc_id", (_remainder(4) == 2).alias("held_out"), "lang_pred", "score")


def secrets_by_document(spark: SparkSession, root: str) -> DataFrame:
    """The places of secrets in each document, with a digest to compare runs by.

    The setting ``spark.qasieve.secretLedger`` names a folder for the ledger, from which later runs take the
    findings of texts that they meet again.  Without it, the ledger serves this run alone.
    """
    docs = read(spark, root, "documents")
    path = spark.conf.get("spark.qasieve.secretLedger", None) or scratch_path(spark, "ledger")
    ledger = secret_ledger.updated_ledger(docs, path)
    found = secret_ledger.found_secrets(docs, ledger, "doc_id")
    places = F.array_join(F.transform("secrets", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.expr(f"CAST(size(filter(secrets, s -> s.kind = '{r.kind}')) AS BIGINT)").alias(f"n_{r.kind}")
              for r in secret_ledger.RULES]
    return found.select("doc_id", *counts, F.sha2(places, 256).alias("base_sha256"), places.alias("spans"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """For each row of ``embeddings`` its links at a cosine of 0.98 or more within its label."""
    found = vector_links.vector_groups(read(spark, root, "embeddings"))
    return found.select("*", F.expr("vec_id <=> component_id").alias("kept"))


def sampled_pieces(spark: SparkSession, root: str) -> DataFrame:
    """A sampled segmentation of each document into SentencePiece ids, and whether it decodes to the text."""
    encoded = piece_sampling.sampled_encoding(read(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return encoded.select("doc_id", "ids", "n_pieces", "lossless")


def main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article text of each page, without what surrounds it."""
    return page_templates.main_text(read(spark, root, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten best inner products with other rows of ``embeddings``, for every hundredth of its ids."""
    vectors = read(spark, root, "embeddings")
    return top_products.top_products(vectors, vectors.where("vec_id % 100 = 0"))


def run_digests(docs: DataFrame) -> DataFrame:
    """The runs in each document: how many, the one with the most periods, and digests to compare results by.

    Of runs with equally many periods the first counts, then the one with the shorter period.
    """
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    lines = F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise("")
    best = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"] / r["period"]).alias("order"), r["start"], r["period"], r["length"])))
    found = periodic_runs.periodic_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
    return found.select(
        "doc_id", "n_runs", "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What each of five text filters removes from ``documents``, by language, in every order of the filters."""
    return filter_audit.audited_filters(read(spark, root, "documents"), read(spark, root, "labels"))
