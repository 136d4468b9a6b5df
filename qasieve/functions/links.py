"""Anchor targets of HTML pages, found with JVM regular expressions.

One pattern reads the page from left to right as HTML5 does: each match is a
comment, an element whose content is text (script, style, title and kin), or a
whole tag with its attributes.  Whatever stands inside one of them is thereby
never taken for markup, and what is left over are the real anchors.  All
repetitions are possessive, so tags of any length are read without recursion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE = r"[ \t\n\f\r]"
_NAME = r"[^ \t\n\f\r/>][^ \t\n\f\r/>=]*+"
# A quote that is never closed reaches to the end of the page.
_VALUE = r"(?:\"[^\"]*+(?:\"|\z)|'[^']*+(?:'|\z)|[^ \t\n\f\r>]++)"
_ATTRIBUTES = rf"(?:(?:{_SPACE}|/)++|{_NAME}(?:{_SPACE}*+={_SPACE}*+{_VALUE}?+)?+)*+"
_NAME_ENDS = r"(?=[ \t\n\f\r/>])"

# Group 2 is the attribute text of an anchor and empty for everything else.
MARKUP = (
    r"(?is)<!--(?:-?>|.*?(?:--!?>|\z))"
    r"|<(?:[!?]|/(?![a-z]))[^>]*+>?+"
    rf"|<(script|style|textarea|title|xmp|iframe|noembed|noframes){_NAME_ENDS}{_ATTRIBUTES}>"
    rf".*?(?:(?=</\1{_NAME_ENDS})|\z)"
    rf"|<plaintext{_NAME_ENDS}{_ATTRIBUTES}>.*+"
    rf"|<a{_NAME_ENDS}({_ATTRIBUTES})>"
    rf"|</?+[a-z][^ \t\n\f\r/>]*+{_ATTRIBUTES}>"
    # A tag that is never closed takes the rest of the page with it.
    r"|</?+[a-z].*+"
)

# One attribute: group 1 the name, group 2 the "= value" part, always present
# (empty for an attribute without a value) so names and values stay aligned.
ATTRIBUTE = rf"({_NAME})((?:{_SPACE}*+={_SPACE}*+{_VALUE}?+)?+)"


def _unquote(v: Column) -> Column:
    quoted = v.startswith('"') | v.startswith("'")
    return F.when(quoted, F.substring(v, F.lit(2), F.length(v) - 2)).otherwise(v)


def anchor_hrefs(html: Column) -> Column:
    """Raw ``href`` values of the page's anchors in document order.

    Anchors without an ``href`` are skipped; with repeated ``href``
    attributes the first counts, as in HTML5.  Values keep their character
    references (decode them afterwards).
    """
    attrs = F.filter(F.regexp_extract_all(html, F.lit(MARKUP), 2), lambda a: a != "")

    def first_href(a):
        names = F.regexp_extract_all(a, F.lit(ATTRIBUTE), 1)
        values = F.regexp_extract_all(a, F.lit(ATTRIBUTE), 2)
        hits = F.zip_with(names, values,
                          lambda n, v: F.when(F.lower(n) == "href",
                                              F.regexp_replace(v, rf"^{_SPACE}*={_SPACE}*", "")))
        return F.get(F.filter(hits, lambda x: x.isNotNull()), 0)

    hrefs = F.transform(attrs, first_href)
    return F.transform(F.filter(hrefs, lambda x: x.isNotNull()), _unquote)
