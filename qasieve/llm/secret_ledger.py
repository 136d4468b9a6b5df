"""Secret scanning with an incremental ledger of text versions, in DataFrame functions only.

Every version of a text is addressed by the SHA-256 hash of its content.  The ledger holds, for each pair
of content and rule version that was ever scanned, the places found, so a run scans only new pairs, once
each, however many documents or revisions share the content.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qasieve.llm.common import stage, text_or_empty, with_rows


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` are secrets if group ``group`` of them has at least ``least`` characters."""

    kind: str
    version: int
    pattern: str
    group: int
    least: int


RULES = (
    Rule("assign", 1, r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    # The runs below have no shorter match inside them, so their least length can be part of the pattern.
    Rule("access", 1, r"AKIA[A-Z0-9]{12,}", 0, 16),
    Rule("hex", 1, r"[0-9a-f]{32,}", 0, 32),
)
LEDGER = "blob string, kind string, version int, spans array<struct<start: long, end: long>>"


def spans(text: Column, rule: Rule) -> Column:
    """``(start, end)`` of each secret of one kind in characters, from left to right, end exclusive.

    The text between matches and the matches themselves alternate, so their lengths add up to positions.
    """
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    pairs = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), matches.alias("match"))
    nothing = F.array().cast("array<struct<start: long, end: long, match: string>>")
    placed = F.aggregate(
        F.filter(pairs, lambda p: p["match"].isNotNull()),
        F.struct(F.lit(0).cast("long").alias("at"), nothing.alias("found")),
        lambda done, p: _placed(done, p))["found"]
    long_enough = F.filter(placed, lambda m: F.length(
        F.regexp_extract(m["match"], rule.pattern, rule.group)) >= rule.least)
    found = F.transform(long_enough, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end")))
    return F.when(F.size(matches) > 0, found).otherwise(F.array().cast("array<struct<start: long, end: long>>"))


def _placed(done: Column, pair: Column) -> Column:
    start = done["at"] + F.length(pair["gap"])
    end = start + F.length(pair["match"])
    new = F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("match"))
    return F.struct(end.alias("at"), F.array_append(done["found"], new).alias("found"))


def blob(text_col: str = "text") -> Column:
    """The address of a text's content; null counts as empty."""
    return F.sha2(text_or_empty(text_col), 256)


def new_entries(texts: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES,
                text_col: str = "text") -> DataFrame:
    """The ledger rows (``LEDGER``) for contents and rule versions that ``ledger`` lacks.

    Each new content is scanned once, by the rules that it hasn't met in their current version.
    """
    blobs = texts.select(blob(text_col).alias("blob"), text_or_empty(text_col).alias("text"))
    blobs = blobs.groupBy("blob").agg(F.first("text").alias("text"))
    seen = F.array().cast("array<string>")
    if ledger is not None:
        known = ledger.groupBy("blob").agg(F.collect_set(F.concat_ws("/", "kind", "version")).alias("seen"))
        blobs = blobs.join(known, "blob", "left")
        seen = F.coalesce("seen", seen)
    entries = [F.when(~F.array_contains(seen, f"{r.kind}/{r.version}"), F.struct(
        F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"), spans(F.col("text"), r).alias("spans")))
        for r in rules]
    return (blobs.select("blob", F.explode(F.array_compact(F.array(*entries))).alias("e"))
            .select("blob", "e.kind", "e.version", "e.spans"))


def updated_ledger(texts: DataFrame, path: str, rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> DataFrame:
    """The ledger kept at ``path`` with what it lacked for ``texts``, which is scanned and added now.

    Each run adds a folder of its own, so a run that fails or repeats leaves the earlier entries as they are.
    Runs at the same time may scan a content twice; it counts once.
    """
    spark = texts.sparkSession
    runs = spark.read.schema(LEDGER).option("recursiveFileLookup", "true")
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    exists = folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(folder)
    new = new_entries(texts, runs.parquet(path) if exists else None, rules, text_col)
    new.write.option("compression", "zstd").parquet(f"{path.rstrip('/')}/{uuid.uuid4().hex}")
    return runs.parquet(path).dropDuplicates(["blob", "kind", "version"])


def _by_blob(ledger: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    rank = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (f"{r.kind}/{r.version}", i)])
    entries = ledger.select("blob", "kind", rank[F.concat_ws("/", "kind", "version")].alias("rank"),
                            F.explode("spans").alias("s")).where("rank IS NOT NULL")
    return stage(entries.groupBy(F.col("blob").alias("__blob")).agg(F.sort_array(F.collect_list(
        F.struct("s.start", "rank", "s.end", "kind"))).alias("__secrets")), "findings")


def found_secrets(texts: DataFrame, ledger: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``id_col`` of every row of ``texts`` and ``secrets``, the findings of the current rules in its text.

    ``secrets`` is an array of ``(start, rank, end, kind)`` by start, then by the order of the rules.
    ``ledger`` has to cover all texts (:func:`new_entries`) and should be a written table.
    """
    found = _by_blob(ledger, rules)
    rows = texts.select(texts[id_col].alias("__id"), blob(text_col).alias("__blob"))
    none = F.array().cast(found.schema["__secrets"].dataType)
    return rows.join(found, "__blob", "left").select(
        F.col("__id").alias(id_col), F.coalesce("__secrets", none).alias("secrets"))


def without_secrets(texts: DataFrame, ledger: DataFrame, mark: str = "[SECRET]", text_col: str = "text",
                    rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``texts`` with each secret in ``text_col`` replaced by ``mark``, overlapping ones by one mark.

    All rows and columns stay; texts without secrets, null ones too, stay as they are.
    """
    rows = with_rows(texts, blob(text_col).alias("__blob")).join(_by_blob(ledger, rules), "__blob", "left")
    text = F.col(f"__row.`{text_col}`")
    done = F.aggregate(
        "__secrets", F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at")),
        lambda done, s: F.struct(
            F.when(s["start"] >= done["at"], F.concat(
                done["out"], F.substring(text, (done["at"] + 1).cast("int"), (s["start"] - done["at"]).cast("int")),
                F.lit(mark))).otherwise(done["out"]).alias("out"),
            F.greatest(done["at"], s["end"]).alias("at")))
    masked = F.when(F.col("__secrets").isNull(), text).otherwise(
        F.concat(done["out"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text))))
    return rows.select(*[(masked if c == text_col else F.col(f"__row.`{c}`")).alias(c) for c in texts.columns])
