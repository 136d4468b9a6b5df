"""Dump files of several communities: typed datasets, scores per community, and line numbers of XML files."""

from __future__ import annotations

import html
import os
import re
import tempfile
import xml.etree.ElementTree as ET
from collections import defaultdict

import pyarrow.parquet as pq
from qasieve.sources.xml_files import read_xml_lines

LINES = "file_key string, line_no bigint, line string"


def parsed_files(path):
    """``{file_key: [(line_no, attributes or None)]}`` of all row lines, by an XML parser."""
    found = defaultdict(dict)
    for r in pq.read_table(path).to_pylist():
        text = r["line"].removeprefix("﻿").strip()
        if text.startswith("<row"):
            try:
                found[r["file_key"]][r["line_no"]] = ET.fromstring(text).attrib
            except ET.ParseError:
                found[r["file_key"]][r["line_no"]] = None
        else:
            found[r["file_key"]]
    return found


def row(**attributes):
    return "<row " + " ".join(f'{k}="{v}"' for k, v in attributes.items()) + " />"


def plain_scores(files):
    """Scores by community and tag from ``{file_key: {line_no: attributes}}``, in plain loops."""
    def number(text):
        return None if text is None else int(text) if re.fullmatch(r"[+-]?\d+", text) else "bad"

    def good(rows, numbers):
        for n, a in sorted(rows.items()):
            values = {k: number((a or {}).get(k)) for k in numbers}
            if a is not None and "bad" not in values.values() and values["Id"] is not None:
                yield values["Id"], {**a, **values}

    found = {}
    for name in {key.split("/")[0].rsplit("-", 1)[0] for key in files}:
        def table(kind, *numbers):
            return dict(good(files.get(f"{name}-{kind}/{kind}.xml", {}), ("Id", *numbers)))

        users = table("Users", "Reputation", "Views")
        ranked = sorted(table("Tags", "Count").items(), key=lambda t: (t[1]["Count"] is None, -(t[1]["Count"] or 0), t[0]))
        top = {t["TagName"] for _, t in ranked[:100]}
        posts = table("Posts", "PostTypeId", "ParentId", "Score", "OwnerUserId", "AnswerCount")
        facts = []
        for i, p in posts.items():
            tags = html.unescape(p.get("Tags") or "").strip(">").strip("<").split("><")
            if p["OwnerUserId"] in users:
                facts += [(i, p, t) for t in [t for t in tags if t in top] or [None]]
        tags_of = defaultdict(set)
        for i, _, tag in facts:
            tags_of[i] |= {tag} - {None}
        answers = defaultdict(list)
        for _, p, _ in facts:
            if p["PostTypeId"] == 2:
                for tag in tags_of.get(p["ParentId"], ()):
                    reputation = users[p["OwnerUserId"]]["Reputation"]
                    low = None not in (p["Score"], reputation) and p["Score"] <= 0 and reputation < 100
                    answers[tag].append((p["Score"], low))
        for tag, scores in answers.items():
            means = []
            for some in ([s for s, _ in scores if s is not None], [s for s, low in scores if s is not None and not low]):
                means.append(sum(some) / len(some) if some else None)
            found[name, tag] = (len(scores), sum(low for _, low in scores), *means)
    return found


def test_line_numbers_of_a_file_read_by_several_tasks(spark):
    root = tempfile.mkdtemp(prefix="xml-")
    want = set()
    for name, count in (("a.org-Posts/Posts.xml", 4000), ("a.org-Tags/Tags.xml", 3), ("a.org-Votes/Votes.xml", 1500)):
        os.makedirs(f"{root}/{os.path.dirname(name)}")
        lines = [f'<row Id="{i}" Text="{"x" * (i * 7 % 90)}" />' if i % 11 else "" for i in range(count)]
        with open(f"{root}/{name}", "w", newline="") as f:
            f.write("\n".join(lines) + "\n")
        want |= {(name, i + 1, line) for i, line in enumerate(lines)}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        found = read_xml_lines(spark, root)
        got = found.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(got) == len(want) and {tuple(r) for r in got} == want
