"""Queries without a SQL statement, checked against plain Python over the same tables."""

from __future__ import annotations

import collections
import datetime as dt
import re
from html.parser import HTMLParser
from xml.etree import ElementTree

import pyarrow.parquet as pq

from qasieve.plans import analytics

INT = re.compile(r"[+-]?[0-9]+")
TS = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?")
KINDS = {
    "Users.xml": ({"Id", "Reputation", "Views"}, {"CreationDate"}, ["Id", "Reputation", "CreationDate",
                                                                    "DisplayName", "Views", "AboutMe"]),
    "Tags.xml": ({"Id", "Count"}, set(), ["Id", "TagName", "Count"]),
    "PostLinks.xml": ({"Id", "PostId", "RelatedPostId", "LinkTypeId"}, {"CreationDate"},
                      ["Id", "CreationDate", "PostId", "RelatedPostId", "LinkTypeId"]),
}


def _ts(v):
    v = v if v.count(":") == 2 else v + ":00"
    return dt.datetime.fromisoformat(v)


def _expected_rows(root, kind):
    ints, stamps, cols = KINDS[kind]
    lines = pq.read_table(root + "/dump_lines.parquet").to_pandas()
    out = set()
    for r in lines.itertuples():
        if r.file_key.split("/", 1)[-1] != kind:
            continue
        text = r.line.lstrip("﻿").strip()
        if not text.startswith("<row"):
            continue
        try:
            a = ElementTree.fromstring(text).attrib
        except ElementTree.ParseError:
            continue
        if any(k in a and not (INT.fullmatch(a[k]) and -2 ** 63 <= int(a[k]) < 2 ** 63) for k in ints):
            continue
        if any(k in a and not TS.fullmatch(a[k]) for k in stamps):
            continue
        row = [int(a[c]) if c in ints and c in a else _ts(a[c]) if c in stamps and c in a else a.get(c)
               for c in cols]
        out.add((r.file_key, r.line_no, *row))
    return out


class _Anchors(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.hrefs = []

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            for k, v in attrs:
                if k == "href":
                    self.hrefs.append(v or "")
                    break


def test_cluster_answers(spark, sf001):
    clusters = {r["_Id"]: (r["cluster_id"], r["cluster_size"])
                for r in analytics.duplicate_question_clusters(spark, sf001).collect()}
    posts = pq.read_table(sf001 + "/posts.parquet").to_pandas()
    cur = posts.sort_values("_LastActivityDate").groupby("_Id").tail(1)
    answers = collections.defaultdict(list)
    for i, t, p, s in zip(cur["_Id"], cur["_PostTypeId"], cur["_ParentId"], cur["_Score"]):
        if t == 2 and p == p and int(p) in clusters:
            answers[clusters[int(p)][0]].append((int(s), int(i)))
    want = {}
    for cid, size in {c: n for c, n in clusters.values()}.items():
        a = answers.get(cid, [])
        best = min(a, key=lambda x: (-x[0], x[1]))[1] if a else None
        want[cid] = (size, len(a), (sum(s for s, _ in a) / len(a)) if a else None, best)
    got = {r["cluster_id"]: (r["questions"], r["answers"], r["avg_score"], r["best_answer"])
           for r in analytics.duplicate_cluster_answers(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for c, (q, n, avg, best) in want.items():
        gq, gn, gavg, gbest = got[c]
        assert (gq, gn, gbest) == (q, n, best)
        assert (gavg is None and avg is None) or abs(gavg - avg) < 1e-9
