"""Tag strings and character references, case by case."""

from __future__ import annotations

import pytest

from qasieve.functions.text import decode_html, with_parsed_tags, word_set

TAG_CASES = [
    (None, None),
    ("", None),
    ("<java><c++>", ["java", "c++"]),
    ("&lt;java&gt;&lt;c&gt;", ["java", "c"]),
    ("<r&amp;d>", ["r&d"]),
    ("<a><a>", ["a", "a"]),
    ("java", ["java"]),
    ("<>", [""]),
    ("<<a>>", ["a"]),
    ("<a><>", ["a>"]),
    (" <a>", [" <a"]),
    ("|a|b|", ["|a|b|"]),
    ("<vex&d>", ["vex&d"]),
    ("<JAVA><Java>", ["JAVA", "Java"]),
]


def test_parse_tags_cases(spark):
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(TAG_CASES)], "i int, _Tags string")
    got = {r["i"]: r["tags"] for r in with_parsed_tags(df).collect()}
    for i, (_, want) in enumerate(TAG_CASES):
        assert got[i] == want, TAG_CASES[i]


@pytest.mark.parametrize("raw, want", [
    ("&amp;lt;", "&lt;"), ("&#x41;", "A"), ("&copy;", "©"), ("<p>x &lt; y</p>", "<p>x < y</p>"),
    ("&#39;q&#39;", "'q'"), ("no refs", "no refs"), ("a &amp b", "a & b"), ("&#xa;", "\n"),
])
def test_decode_once(spark, raw, want):
    df = spark.createDataFrame([(raw,)], "s string")
    assert df.select(decode_html("s").alias("d")).first()["d"] == want


def test_decode_keeps_null(spark):
    df = spark.createDataFrame([(None,)], "s string")
    assert df.select(decode_html("s").alias("d")).first()["d"] is None


def test_word_set_letters_and_digits(spark):
    df = spark.createDataFrame([("<p>Héllo, WORLD 42 héllo_x</p>",)], "s string")
    assert sorted(df.select(word_set("s").alias("w")).first()["w"]) == ["42", "héllo", "p", "world", "x"]


def test_decoding_is_vectorised_once_per_row(spark, tiny):
    from qasieve.plans import core
    plan = core.post_facts(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    evals = [line for line in plan.splitlines() if "ArrowEvalPython" in line]
    assert len(evals) == 1 and evals[0].count("_unescape_series") == 1


def test_words_are_split_before_they_are_lower_cased(spark):
    df = spark.createDataFrame([("İstanbul x² ½",)], "s string")
    assert df.select(word_set("s").alias("w")).first()["w"] == ["İstanbul".lower(), "x"]


def test_references_to_control_characters_are_kept(spark):
    df = spark.createDataFrame([("a&#1;b&#38;lt;",)], "s string")
    assert df.select(decode_html("s").alias("d")).first()["d"] == "a\x01b&lt;"
