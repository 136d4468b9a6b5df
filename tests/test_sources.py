"""XML files read from storage, staging, appending and the SQL form of the facts job."""

from __future__ import annotations

import os
import tempfile

from qasieve.operators import facts
from qasieve.plans import core
from qasieve.plans.sql_views import post_facts_sql
from qasieve.schemas import POSTS
from qasieve.sources import storage
from qasieve.sources.xml_files import xml_scan
from tests.compare import rows_of

# A made-up dump file: byte-order mark, CRLF line ends, one malformed row.
XML = ('﻿<?xml version="1.0" encoding="utf-8"?>\r\n<posts>\r\n'
       '  <row Id="1" Score="5" Title=" A &amp;amp; B " Body="&lt;p&gt;x&lt;/p&gt;&#xA;" '
       'Tags="&lt;java&gt;&lt;c++&gt;" />\r\n'
       '  <row Id="2" ParentId="1" Score="-1" Tags="" />\r\n'
       '  <row Id="4" Title="a & b" />\r\n</posts>\r\n')


def _file():
    root = tempfile.mkdtemp(prefix="xml-")
    os.makedirs(root + "/site-Posts")
    with open(root + "/site-Posts/Posts.xml", "w", encoding="utf-8", newline="") as f:
        f.write(XML)
    return root


def test_line_mode_scan_with_schema(spark):
    root = _file()
    rows = xml_scan(spark, root + "/site-Posts/Posts.xml", POSTS).collect()
    good = {r["_Id"]: r for r in rows if r["_corrupt_record"] is None}
    assert good[1]["_Title"] == " A &amp; B " and good[1]["_Body"] == "<p>x</p>\n"
    assert good[1]["_Tags"] == "<java><c++>" and good[2]["_Tags"] == ""
    assert sum(1 for r in rows if r["_corrupt_record"] is not None) == 1


def test_inferring_scan_agrees_on_well_formed_rows(spark):
    root = tempfile.mkdtemp(prefix="xml-")
    with open(root + "/Posts.xml", "w", encoding="utf-8") as f:
        f.write(XML.replace('  <row Id="4" Title="a & b" />\r\n', ""))
    inferred = {r["_Id"]: r["_Title"] for r in xml_scan(spark, root + "/Posts.xml").collect()}
    assert inferred == {1: " A &amp; B ", 2: None}


def test_stage_and_append(spark):
    base = tempfile.mkdtemp(prefix="stage-")
    staged = storage.stage(spark.range(4), base + "/s")
    assert staged.count() == 4
    storage.write_table(spark.range(2), base + "/a", mode="append")
    storage.write_table(spark.range(2), base + "/a", mode="append")
    assert spark.read.parquet(base + "/a").count() == 4


def test_sql_form_equals_dataframe_form(spark, odd):
    assert rows_of(post_facts_sql(spark, odd).collect()) == rows_of(core.post_facts(spark, odd).collect())


def test_prepare_posts_keeps_ten_columns(spark, tiny):
    from qasieve.sources.tables import read_table
    p = facts.prepare_posts(read_table(spark, tiny, "posts"), decode_text=True)
    assert p.columns == facts.PREPARED_POST_COLUMNS
    assert dict(p.dtypes)["_Tags"] == "array<string>"
    assert facts.row_count(p).first()["rows"] == read_table(spark, tiny, "posts").count()
