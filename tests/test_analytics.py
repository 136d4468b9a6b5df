"""Graph, sketch, similarity and model queries against brute-force versions."""

from __future__ import annotations

import collections
import itertools
import math

import numpy as np
import pyarrow.parquet as pq
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from qasieve.operators import graph, order_stats
from qasieve.plans import analytics, core


def _current(root):
    p = pq.read_table(root + "/posts.parquet").to_pandas()
    return p.sort_values("_LastActivityDate").groupby("_Id").tail(1)


def test_clusters_match_union_find(spark, sf001):
    posts = pq.read_table(sf001 + "/posts.parquet").to_pandas()
    links = pq.read_table(sf001 + "/post_links.parquet").to_pandas()
    ids = set(posts["_Id"])
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b, t in zip(links["_PostId"], links["_RelatedPostId"], links["_LinkTypeId"]):
        if t == 3 and a in ids and b in ids and a != b:
            parent[find(a)] = find(b)
    groups = collections.defaultdict(set)
    for x in list(parent):
        groups[find(x)].add(x)
    want = {(x, min(g), len(g)) for g in groups.values() if len(g) >= 2 for x in g}
    got = {tuple(r) for r in analytics.duplicate_question_clusters(spark, sf001).collect()}
    assert got == want


def test_components_of_a_long_chain(spark):
    # A made-up chain 1-2-...-300 plus a separate pair: one round per link would take 300 rounds.
    edges = [(i, i + 1) for i in range(1, 300)] + [(1000, 1001)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {(r["node"], r["component"]) for r in graph.connected_components(df).collect()}
    assert got == {(i, 1) for i in range(1, 301)} | {(1000, 1000), (1001, 1000)}


def test_pagerank_matches_linear_solution(spark, sf001):
    posts = pq.read_table(sf001 + "/posts.parquet").to_pandas()
    links = pq.read_table(sf001 + "/post_links.parquet").to_pandas()
    ids = set(posts["_Id"])
    edges = {(a, b) for a, b in zip(links["_PostId"], links["_RelatedPostId"])
             if a in ids and b in ids and a != b}
    nodes = sorted({x for e in edges for x in e})
    idx = {v: i for i, v in enumerate(nodes)}
    n, d = len(nodes), 0.85
    out = collections.Counter(a for a, _ in edges)
    m = np.zeros((n, n))
    for a, b in edges:
        m[idx[b], idx[a]] += 1.0 / out[a]
    for v in nodes:
        if out[v] == 0:
            m[:, idx[v]] += 1.0 / n
    r = np.linalg.solve(np.eye(n) - d * m, np.full(n, (1 - d) / n))
    got = {row["_Id"]: row["rank"] for row in analytics.related_question_rank(spark, sf001).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for v in nodes:
        assert abs(got[v] - r[idx[v]]) <= 1e-3 * r[idx[v]]


def test_sketches_within_tolerance(spark, sf001):
    facts = core.post_facts(spark, sf001)
    from qasieve.operators import quality
    a = quality.answers_by_tag(facts, carry=("_OwnerUserId",))
    exact = {r["_PostTag"]: r["n"] for r in a.where(F.col("_OwnerUserId").isNotNull()).groupBy("_PostTag")
             .agg(F.countDistinct("_OwnerUserId").alias("n")).collect()}
    est = {r["_PostTag"]: r["answerers"] for r in analytics.approx_distinct_answerers_by_tag(spark, sf001).collect()}
    assert set(est) == set(exact)
    for t, n in exact.items():
        assert abs(est[t] - n) <= 0.05 * n
    scores = collections.defaultdict(list)
    for r in a.select("_PostTag", "_Score").collect():
        scores[r["_PostTag"]].append(r["_Score"])
    for r in analytics.approx_answer_score_quantiles_by_tag(spark, sf001).collect():
        s = sorted(scores[r["_PostTag"]])
        n = len(s)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            lo = s.index(v) + 1
            hi = n - s[::-1].index(v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_heavy_tags(spark, sf001):
    cur = _current(sf001)
    counts, tagged = collections.Counter(), 0
    for t in cur["_Tags"]:
        if t:
            d = t.replace("&lt;", "<").replace("&gt;", ">").replace("&amp;", "&")
            names = set(d.strip(">").strip("<").split("><"))
            tagged += 1
            counts.update(names)
    got = {r["tag"]: r["posts"] for r in analytics.approx_heavy_tags(spark, sf001).collect()}
    assert {t for t, c in counts.items() if c >= 0.01 * tagged} <= set(got)
    assert all(counts[t] >= 0.008 * tagged and abs(got[t] - counts[t]) <= 0.05 * counts[t] for t in got)


def _words(body):
    return frozenset(w.lower() for w in regex.findall(r"[\p{L}\p{Nd}]+", body))


def test_near_duplicates_match_brute_force(spark, sf001):
    got = {(r["answer_a"], r["answer_b"]): r["similarity"]
           for r in analytics.near_duplicate_answers(spark, sf001).collect()}
    cur = _current(sf001)
    a = cur[(cur["_PostTypeId"] == 2) & cur["_Body"].notna() & cur["_ParentId"].notna()]
    by = collections.defaultdict(list)
    for i, p, b in zip(a["_Id"], a["_ParentId"], a["_Body"]):
        by[p].append((i, _words(b)))
    want = {}
    for items in by.values():
        for (i, x), (j, y) in itertools.combinations(sorted(items, key=lambda t: t[0]), 2):
            if x and y and len(x & y) / len(x | y) >= 0.9:
                want[(i, j)] = len(x & y) / len(x | y)
    assert got.keys() == want.keys()


def test_near_duplicates_on_made_up_answers(spark):
    from qasieve import schemas
    from qasieve.operators import similarity
    import datetime as dt
    base = " ".join(f"w{i}" for i in range(40))
    bodies = {1: base, 2: base + " extra", 3: base.replace("w1 ", "v1 "), 4: "totally different words here",
              5: base}
    rows = []
    for i, b in bodies.items():
        r = dict.fromkeys(schemas.POSTS.fieldNames())
        r.update(_Id=i, _PostTypeId=2, _ParentId=100 if i < 5 else 200, _Body=b,
                 _LastActivityDate=dt.datetime(2020, 1, 1))
        rows.append(r)
    posts = spark.createDataFrame(rows, schemas.POSTS)
    got = {(r["answer_a"], r["answer_b"]) for r in similarity.near_duplicate_answers(posts).collect()}
    # 5 repeats 1 exactly but answers another question, so it pairs with nothing.
    assert got == {(1, 2), (1, 3), (2, 3)}


def test_model_predicts_deletions_better_than_the_rule(spark, sf001):
    from qasieve.operators import model
    scores = analytics.low_quality_answer_model(spark, sf001).persist()
    assert model.held_out_auc(scores) > model.held_out_auc(scores, "rule_low_quality") + 0.05
    # A question is held out as a whole, and every answer has a score.
    assert scores.where("_ParentId IS NOT NULL").groupBy("_ParentId").agg(
        F.count_distinct("held_out").alias("n")).where("n > 1").isEmpty()
    assert scores.count() == core.current_posts(spark, sf001).where(F.col("_PostTypeId") == 2).count()
    scores.unpersist()


@settings(max_examples=15, deadline=None)
@given(st.dictionaries(st.sampled_from(["a", "b", "c"]),
                       st.lists(st.integers(min_value=-(2 ** 62), max_value=2 ** 62), min_size=1, max_size=30),
                       min_size=1))
def test_kth_smallest_is_exact(spark, groups):
    rows = [(g, v) for g, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "g string, v bigint")
    got = {r["g"]: r["v"] for r in order_stats.lower_median(df, ["g"], "v").collect()}
    for g, vs in groups.items():
        s = sorted(vs)
        assert got[g] == s[math.ceil(len(s) / 2) - 1]


def test_author_concentration_matches_ranking(spark, odd, sf001):
    from qasieve.plans.sql import statement
    from tests.compare import assert_same
    for root in (odd, sf001):
        assert_same(analytics.answer_author_concentration(spark, root), root,
                    statement("answer_author_concentration"))


def test_author_concentration_ties_at_the_boundary(spark):
    from qasieve.operators import quality
    # 150 authors in tag "a": top group is 2 authors; three tie on 5 answers.
    rows = [("a", u) for u in (1, 2, 3) for _ in range(5)] + [("a", u) for u in range(4, 151)]
    rows += [("b", 7)] * 3
    df = spark.createDataFrame(rows, "_PostTag string, _OwnerUserId long")
    got = {r["_PostTag"]: r.asDict() for r in quality.author_concentration(df).collect()}
    assert got["a"]["authors"] == 150 and got["a"]["top_authors"] == 2
    assert got["a"]["answers"] == 15 + 147 and got["a"]["top_answers"] == 10
    assert math.isclose(got["a"]["top_share"], 10 / 162)
    assert got["b"] == {"_PostTag": "b", "authors": 1, "answers": 3, "top_authors": 1,
                        "top_answers": 3, "top_share": 1.0}
