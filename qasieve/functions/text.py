"""Text columns: HTML character references and packed tag strings."""

from __future__ import annotations

import html
import re
from collections.abc import Callable
from html.entities import html5

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


_REFERENCE = re.compile(r"&(?:#(?:[xX]([0-9a-fA-F]+)|([0-9]+));?|[^\t\n\f <&#;]{1,32};?)")
_NAMED = re.compile(r"&([0-9A-Za-z]+)(;?)(=?)")


def _character(found: re.Match) -> str:
    # html.unescape drops references to control characters, which HTML5 keeps.
    return html.unescape(found[0]) or chr(int(found[1], 16) if found[1] else int(found[2]))


def _unescape(value: str) -> str:
    return _REFERENCE.sub(_character, value)


def _literal_ampersand(found: re.Match) -> str:
    name, end, equals = found.groups()
    return found[0] if name + end in html5 and (end or not equals) else "&amp;" + found[0][1:]


def _unescape_attribute(value: str) -> str:
    return _unescape(_NAMED.sub(_literal_ampersand, value))


def _decoder(unescape: Callable[[str], str]):
    def _unescape_series(values: pd.Series) -> pd.Series:
        # Only values holding '&' can change; the rest pass through untouched,
        # which keeps the Python side cheap for the common case.
        mask = values.str.contains("&", regex=False, na=False)
        if not mask.any():
            return values
        out = values.copy()
        out[mask] = values[mask].map(unescape)
        return out

    # Marked non-deterministic so Catalyst never copies it into inferred filters
    # and evaluates it twice.
    return F.pandas_udf(_unescape_series, T.StringType()).asNondeterministic()


# Spark has no built-in that decodes the full HTML5 named-reference table, so
# decoding is the one vectorised Python helper (Arrow batches, not per row).
_decode_udf = _decoder(_unescape)
_decode_attribute_udf = _decoder(_unescape_attribute)


def decode_html(col: Column | str) -> Column:
    """Decode named, decimal and hexadecimal HTML character references once.

    Follows the HTML5 rules: ``&amp;lt;`` gives ``&lt;``, ``&#x41;`` gives
    ``A`` and ``&copy;`` the copyright sign.  Markup is left alone, NULL stays
    NULL, nothing is trimmed.
    """
    return _decode_udf(F.col(col) if isinstance(col, str) else col)


def decode_attribute(col: Column | str) -> Column:
    """Decode the character references of an HTML attribute value once.

    As :func:`decode_html`, but a name without its ``;`` stays as written when
    ``=``, a letter or a digit follows, so ``?a=1&copy=2`` is left alone.
    """
    return _decode_attribute_udf(F.col(col) if isinstance(col, str) else col)


def split_packed_tags(decoded: Column) -> Column:
    """Split an already decoded packed tag string such as ``<a><b>``.

    NULL or empty input gives NULL.  Otherwise every ``>`` is stripped from
    both ends, then every ``<``, and the rest is split on the literal ``><``;
    case, spaces and repeats are kept.
    """
    stripped = F.btrim(F.btrim(decoded, F.lit(">")), F.lit("<"))
    return F.when(decoded.isNull() | (decoded == ""), F.lit(None)).otherwise(
        F.split(stripped, "><", -1))


def parse_tags(col: Column | str = "_Tags") -> Column:
    """Packed tag string to an array of tag names (decoded once, then split).

    As a single expression the decoded value is referenced three times; use
    :func:`with_parsed_tags` on DataFrames so the decoding runs once per row.
    """
    c = F.col(col) if isinstance(col, str) else col
    return split_packed_tags(decode_html(c))


def with_parsed_tags(df: DataFrame, col: str = "_Tags", out: str = "tags") -> DataFrame:
    """Add ``out``, the parsed tag array of ``col``, decoding each value once."""
    tmp = f"_{out}_decoded"
    decoded = df.withColumn(tmp, decode_html(col))
    return decoded.withColumn(out, split_packed_tags(F.col(tmp))).drop(tmp)


def word_set(col: Column | str) -> Column:
    """Distinct lower-cased words: maximal runs of Unicode letters or decimal digits."""
    c = F.col(col) if isinstance(col, str) else col
    words = F.regexp_extract_all(c, F.lit(r"[\p{L}\p{Nd}]+"), 0)
    return F.array_distinct(F.transform(words, F.lower))
