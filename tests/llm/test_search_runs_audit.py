"""Top-k search, repeated words and filter overlaps against plain versions, on small made-up rows."""

from __future__ import annotations

import random
from itertools import permutations

import numpy as np
import pytest

from qasieve.llm import filter_audit, periodic_runs, top_products


def plain_products(rows, k, scale=1024):
    usable = [(i, [np.floor(scale * float(x)) for x in v]) for i, v in rows
              if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = set()
    for q in {i for i, _ in usable if i % 3 == 0}:
        asked = min(v for i, v in usable if i == q)
        scores = sorted((-sum(a * b for a, b in zip(asked, v)), i) for i, v in usable if i != q)
        out |= {(q, rank + 1, i, int(-s)) for rank, (s, i) in enumerate(scores[:k])}
    return out


def test_top_products_equal_all_products(spark, monkeypatch):
    monkeypatch.setattr(top_products, "QUERIES", 16)
    monkeypatch.setattr(top_products, "VECTORS", 64)
    draw = np.random.default_rng(3)
    rows = [(i, [float(x) for x in draw.normal(size=8)]) for i in range(400)]
    rows += [(i, rows[5][1]) for i in range(400, 500)]  # many copies of one vector: equal scores
    rows += [(500, None), (501, [1.0, None] * 4), (502, [float("nan")] * 8), (503, [float("inf")] * 8),
             (None, rows[0][1]), (504, [0.0] * 8), (505, [0.5, -0.5]), (507, []), (6, rows[7][1])]
    vectors = spark.createDataFrame([(*r, "x", 0) for r in rows],
                                    "vec_id long, embedding array<double>, block string, copy int")
    got = top_products.top_products(vectors, vectors.where("vec_id % 3 = 0"), k=5).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == plain_products(rows, 5)


def test_top_products_of_few_rows(spark):
    vectors = spark.createDataFrame([(0, [1.0]), (3, [2.0]), (4, [1e30])], "vec_id long, embedding array<double>")
    few = top_products.top_products(vectors.where("vec_id < 4"), vectors)
    most = 2**63 - 1024
    assert {tuple(r) for r in few.collect()} == {
        (0, 1, 3, 2048 * 1024), (3, 1, 0, 2048 * 1024), (4, 1, 0, most), (4, 2, 3, most)}
    none = vectors.where("false")
    assert top_products.top_products(none, none).count() == 0
    assert top_products.top_products(none, vectors).count() == 0


def plain_runs(words, least, times):
    found = []
    for p in range(1, len(words) // times + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            run = words[i:j + p]
            if len(run) >= max(least, times * p) and all(
                    any(run[x] != run[x + q] for x in range(len(run) - q)) for q in range(1, p)):
                found.append((i, p, len(run)))
            i = max(j, i + 1)
    return sorted(found)


def test_runs_equal_a_plain_search():
    draw = random.Random(1)
    for _ in range(1500):
        letters, n = draw.choice(["a", "ab", "abc", "abcdefghij"]), draw.randint(0, 120)
        words = draw.choices(letters, k=n)
        for _ in range(draw.randint(0, 3) if n else 0):
            start, period = draw.randrange(n), draw.randint(1, 12)
            for i in range(start + period, min(n, start + draw.randint(1, 80))):
                words[i] = words[i - period]
        least, times = draw.choice([(24, 3), (4, 2), (6, 3), (12, 4)])
        assert periodic_runs.text_runs(words, least, times) == plain_runs(words, least, times)


def test_runs_of_documents(spark):
    texts = ["on and\n" * 12 + "off", None, "", " \t ", "é x " * 50_000, "no run here"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(0, texts[0], 0), (None, "a", 1)],
                                 "doc_id long, text string, runs int")
    got = periodic_runs.periodic_runs(docs).collect()
    assert len(got) == 8
    first, again = [r for r in got if r.doc_id == 0]
    assert first == again and [tuple(x) for x in first.runs] == [(0, 2, 24)] and first.collapsed == "on and off"
    by_id = {r.doc_id: r for r in got}
    assert [(by_id[i].n_words, by_id[i].runs, by_id[i].collapsed) for i in (1, 2, 3)] == [(0, [], "")] * 3
    assert tuple(by_id[4].runs[0]) == (0, 1, 50_000) and by_id[4].collapsed == "é x"
    assert by_id[5].runs == [] and by_id[5].collapsed == texts[5]
    assert periodic_runs.periodic_runs(docs.where("false")).count() == 0
    with pytest.raises(ValueError):
        periodic_runs.periodic_runs(docs, times=1)


def plain_failures(text, is_copy):
    words = text.encode().split()
    return "".join(letter for letter, fails in zip("ABCDE", (
        len(words) < 200, 100 * len(set(words)) < 50 * len(words),
        100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text), any(c in "#$%&*|" for c in text), is_copy)) if fails)


def test_filter_audit_equals_applying_every_order(spark):
    draw = random.Random(5)
    texts = [" ".join(draw.choices(["a", "Bc", "$", "d e", *map(str, range(draw.choice([5, 400])))],
                                   k=draw.choice([0, 3, 199, 200, 450]))) for _ in range(60)]
    rows = [(i, draw.choice(texts + [None, None, ""]), draw.choice(["en", "fr", None, ""])) for i in range(200)]
    rows += [rows[3], rows[3], (None, rows[4][1], "en")]
    marks = [(i, draw.choice([0, 1, None]), draw.choice([0, 1])) for i in range(0, 150)]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, lang string, n int, part int")
    labels = spark.createDataFrame(marks + marks[:20], "doc_id long, quality int, toxic int")
    first, known = {}, {i: (int(q == 1), int(t == 1)) for i, q, t in marks}
    for i, text, _ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    parts = {}
    for i, text, lang in rows:
        copy = i is not None and first[text or ""] < i
        parts.setdefault(lang or "", []).append((plain_failures(text or "", copy), *known.get(i, (0, 0))))
    want = {}
    for part, members in parts.items():
        total = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = members
            for step, letter in enumerate(order, 1):
                gone = [m for m in left if letter in m[0]]
                left = [m for m in left if letter not in m[0]]
                total[letter] += len(gone)
                want[part, order, step] = [len(members), len(left), len(gone),
                                           sum(letter in m[0] for m in members) - len(gone),
                                           sum(m[0] == letter for m in members),
                                           sum(m[1] for m in gone), sum(m[2] for m in gone)]
        for (p, order, step), values in want.items():
            if p == part:
                values.append(total[order[step - 1]])
    got = filter_audit.audited_filters(docs, labels).collect()
    assert len(got) == len(want) and {tuple(r[:3]): list(r[3:]) for r in got} == want
    assert filter_audit.audited_filters(docs.where("false"), labels).count() == 0
