"""Deduplication of lines, texts, documents and vectors against brute force, on small made-up rows."""

from __future__ import annotations

import hashlib
import inspect
import random
import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from qasieve.llm import buckets, chunk_recipes, line_duplicates, near_duplicates, vector_links
from qasieve.llm.components import components
from qasieve.llm.near_duplicates import shingle_set
from qasieve.session import shared_dir

SCHEMA = "doc_id long, text string, kept string, score double"


def components_of(n, linked):
    label = list(range(n))
    for _ in range(n):
        for a, b in linked:
            label[a] = label[b] = min(label[a], label[b])
    return label


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: near copies of a few originals, repeated rows, null and empty ones, and a null id."""
    draw = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    out = []
    for _ in range(6):
        base = draw.choices(words, k=60)
        for changes in (0, 0, 1, 2, 3, 5, 8):
            text = list(base)
            for _ in range(changes):
                text[draw.randrange(60)] = draw.choice(words)
            out.append((len(out), " ".join(text), None, None))
    return out + [(90, None, None, None), (91, "", "x", 1.0), (92, " \n", None, None), (93, "one two", None, None),
                  (94, "One  two", None, None), (95, "w1 " * 30_000, None, None), (95, "w1 " * 30_000, None, None),
                  (None, "nobody knows this id", None, None)]


def test_components_of_long_and_mixed_chains(spark):
    draw = random.Random(1)
    links = [(i, i + 1) for i in range(300)] + [(draw.randrange(400, 600), draw.randrange(400, 600)) for _ in range(90)]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    wanted = components_of(600, links)
    assert found == {n: wanted[n] for a, b in links if a != b for n in (a, b)}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_match_all_pairs(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    found = near_duplicates.near_duplicate_rows(docs, words=4).collect()
    sets = [set(shingle_set(r[1] or "", 4).tolist()) for r in rows]
    linked = [(a, b) for b in range(len(rows)) for a in range(b)
              if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0]
    label = components_of(len(rows), linked)
    wanted = sorted(str((r[0], len(s), rows[k][0])) for r, s, k in zip(rows, sets, label))
    assert sorted(str((r["doc_id"], r["n_shingles"], r["component_id"])) for r in found) == wanted
    kept = near_duplicates.without_near_duplicates(docs, words=4)
    assert kept.columns == docs.columns
    assert kept.count() == len(set(label))


def test_equal_texts(spark, rows):
    extra = [(200, "a b\tc", None, None), (201, "abc ", None, None), (202, "ab c\n\n", None, None)]
    found = {r["doc_id"]: r for r in chunk_recipes.equal_texts(spark.createDataFrame(rows + extra, SCHEMA)).collect()}
    assert {found[i]["keep_id"] for i in (200, 201, 202)} == {202}
    assert {found[i]["keep_id"] for i in (90, 91, 92)} == {92}
    assert found[95]["group_size"] == 2
    for i, text, *_ in rows:
        assert found[i]["text_sha256"] == hashlib.sha256(re.sub(r"[ \t-\r]", "", text or "").encode()).hexdigest()


def test_chunks_join_to_the_text_and_follow_content():
    data = random.Random(2).randbytes(50_000)
    ends = chunk_recipes.chunk_ends(data, 512, 4096)
    assert ends[-1] == len(data) and max(b - a for a, b in zip([0, *ends], ends)) <= 4096
    moved = chunk_recipes.chunk_ends(b"inserted" + data, 512, 4096)
    assert len(set(ends) & {e - 8 for e in moved}) > 0.9 * len(ends)
    assert chunk_recipes.chunk_ends(b"", 512, 4096) == []


def test_lines_keep_one_place(spark):
    line = "the quick brown fox jumps over the lazy dog while seven wizards watch from a distant hill at dawn today"
    near = line.replace("wizards", "witches")
    docs = spark.createDataFrame([
        (3, f"{line}\nonly here\n\nend", None, None), (1, f"first\n{near}", None, None), (2, line, None, None),
        (4, None, None, None), (5, "", None, None), (6, "only here\nonly here", None, None)], SCHEMA)
    found = {r["doc_id"]: r["text"] for r in line_duplicates.drop_repeated_lines(docs).collect()}
    assert found == {1: f"first\n{near}", 2: "", 3: "only here\n\nend", 4: None, 5: "", 6: ""}
    assert line_duplicates.drop_repeated_lines(docs.limit(0)).count() == 0


def test_lines_that_differ_inside_a_long_word_all_stay(spark):
    text = "20240101120000 ok\n20240101130000 ok\nAndththwhes.\nAndththwhwh."
    docs = spark.createDataFrame([(1, text, None, None)], SCHEMA)
    assert [r["text"] for r in line_duplicates.drop_repeated_lines(docs).collect()] == [text]


def test_lines_equal_comparing_all_pairs(spark):
    # Made-up lines: a few originals, each with copies that differ in some characters.
    draw, letters = random.Random(9), "abcdefghij klmnop ÄÖ"
    lines = []
    for _ in range(25):
        base = draw.choices(letters, k=draw.choice([12, 40, 90, 300]))
        for changes in (0, 0, 1, 1, 2, 3, 6):
            line = list(base)
            for _ in range(changes):
                line[draw.randrange(len(line))] = draw.choice(letters)
            lines.append("".join(line))
    draw.shuffle(lines)
    docs = [lines[i:i + 5] for i in range(0, len(lines), 5)]
    sets = [{x.lower()[i:i + 8] for i in range(len(x))} for x in lines]
    linked = [(a, b) for b in range(len(lines)) for a in range(b) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    label = components_of(len(lines), linked)
    wanted = {n: "\n".join(x for i, x in enumerate(doc, 5 * n) if label[i] == i) for n, doc in enumerate(docs)}
    rows = spark.createDataFrame([(n, "\n".join(doc), None, None) for n, doc in enumerate(docs)], SCHEMA)
    assert {r["doc_id"]: r["text"] for r in line_duplicates.drop_repeated_lines(rows).collect()} == wanted
    assert len(set(label)) < len(lines) - 50  # near copies were there to be found


def test_shingle_hashes_follow_the_shingles(spark):
    lines = spark.createDataFrame([(1, 0, "Ünï 😀 code, ABC abc ABC"), (2, 0, "short"), (3, 0, "x")], "l0 long, l1 long, line string")
    found = line_duplicates.shingle_hashes(lines).groupBy("l0").agg({"s": "count"}).collect()
    assert {r[0]: r[1] for r in found} == {1: 23, 2: 5, 3: 1}
    distinct = {r["l0"]: len(set(r["s"])) for r in lines.select("l0", line_duplicates.shingles(lines["line"]).alias("s")).collect()}
    assert {r["l0"]: r["n"] for r in line_duplicates.shingle_hashes(lines).distinct().groupBy("l0").agg(
        F.count("s").alias("n")).collect()} == distinct


def test_bucket_rows_are_shuffled_once(spark, monkeypatch):
    plans, write = [], buckets.stage

    def noted(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, name)

    monkeypatch.setattr(buckets, "stage", noted)
    members = spark.createDataFrame([(1, 5), (1, 6), (2, 5), (3, 7), (None, 5), (None, 6)], "bucket long, id long")
    found = buckets.shared_buckets(members.where("bucket IS NOT NULL"))
    assert sorted(tuple(r) for r in found.collect()) == [(1, 5), (1, 6)]
    assert sum(len(re.findall(r"Exchange", plan)) for plan in plans) == 1


def test_variants_that_are_not_close_enough_are_not_compared(spark, monkeypatch):
    # Made-up sets: variants of one set, each without 30 of its 400 items and with 30 of its own, all in one bucket.
    draw = random.Random(4)
    sets = [sorted(set(range(400)) - set(draw.sample(range(400), 30))) + [1000 * (n + 1) + i for i in range(30)] for n in range(120)]
    sets[7] = sets[90][:-1]
    compared, confirm = [], buckets.overlapping

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return confirm(pairs, *rest)

    monkeypatch.setattr(buckets, "overlapping", counted)
    content = spark.createDataFrame(list(enumerate(sets)), "id long, content array<long>")
    shared = content.selectExpr("1L AS bucket", "id")
    found = [(r["node"], r["component"]) for r in buckets.linked_components(shared, content, 80).collect()]
    assert sorted(found) == [(7, 7), (90, 7)]
    assert sum(compared) < 1000  # of 7,140 pairs


def test_no_pair_is_compared_twice(spark, monkeypatch):
    # Made-up sets: variants of one set, not close enough, with too many items for their marks to tell them apart.
    draw = random.Random(6)
    sets = [sorted(draw.sample(range(6000), 5200)) for _ in range(4)]
    compared, confirm = [], buckets.overlapping

    def noted(pairs, *rest):
        compared.extend((r["a"], r["b"]) for r in pairs.collect())
        return confirm(pairs, *rest)

    monkeypatch.setattr(buckets, "overlapping", noted)
    content = spark.createDataFrame(list(enumerate(sets)), "id long, content array<long>")
    shared = spark.createDataFrame([(1, 0), (1, 1), (1, 2), (2, 2), (2, 3)], "bucket long, id long")
    assert buckets.linked_components(shared, content, 80).count() == 0
    assert sorted(compared) == [(0, 1), (0, 2), (1, 2), (2, 3)]


def test_signatures_of_lines_are_removed_after_use(spark):
    folder = Path(shared_dir(spark).removeprefix("file:"))
    before = set(folder.glob("signatures-*"))
    docs = spark.createDataFrame([(1, "one line\nanother one", None, None), (2, "one line", None, None)], SCHEMA)
    assert line_duplicates.line_groups(docs).count() == 1
    assert set(folder.glob("signatures-*")) == before


def test_few_similar_lines_are_missed():
    options = inspect.signature(line_duplicates.line_groups).parameters
    share = options["percent"].default / 100
    assert (1 - share ** options["rows"].default) ** options["bands"].default < 0.0005


def test_vector_links_match_all_pairs(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(8, 16))
    vectors = np.repeat(base, 12, axis=0) + draw.normal(size=(96, 16)) * np.tile(np.linspace(0, 0.4, 12), 8)[:, None]
    rows = [(i, [float(x) for x in v], int(i % 24 < 20)) for i, v in enumerate(vectors)]
    odd = [(200, None, 1), (201, [0.0] * 16, 1), (202, [None] + [1.0] * 15, 1), (203, rows[0][1], None),
           (204, [float("nan")] * 16, 1), (205, rows[0][1], 1), (206, [1.0], 1)]
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vector_links.vector_groups(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    usable = rows + [odd[5]]
    x = np.array([v for _, v, _ in usable])
    x /= np.linalg.norm(x, axis=1)[:, None]
    near = (x @ x.T >= 0.98) & np.equal.outer([r[2] for r in usable], [r[2] for r in usable])
    np.fill_diagonal(near, False)
    label = components_of(len(usable), list(zip(*np.nonzero(near))))
    assert near.sum() > 100
    assert found == {r[0]: (int(n), usable[k][0]) for r, n, k in zip(usable, near.sum(axis=1), label)} | {
        r[0]: (0, r[0]) for r in odd if r[0] != 205}


def test_near_vectors_are_told_in_double_precision():
    """Pairs a hair above and below the limit, closer than single precision can tell."""
    angles = np.arccos(0.98 + np.array([1e-12, -1e-12, 1e-9, -1e-9, 1e-3, -1e-3]))
    x, y = np.array([[1.0, 0.0]]), np.stack([np.cos(angles), np.sin(angles)], axis=1)
    assert [a.tolist() for a in vector_links._near(x, y, 0.98)] == [[0, 0, 0], [0, 2, 4]]
    assert vector_links.rotation(64) is vector_links.rotation(64)  # worked out once, not for every comparison
