"""Main text of web pages by deducing the template that the pages of a host share.

Tokens are the elements and the texts of a page, each with its place: the elements around it, numbered among
equal siblings.  So a token occurs at most once on a page.  Tokens found on exactly the same pages of a host
form an equivalence class.  The classes on nearly all pages, with an element and in one order, are the
template; they nest as their places do.  What lies between their texts are the slots.  The main text is the
stretch from the first slot to the last, with the fixed subheadings in between.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qasieve.llm.common import map_batches, stage

#: Comments, elements whose content is no markup, tags, and text.
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|iframe|svg|select)\b.*?(?:</\1\s*>|\Z)"
                   r"|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|([^<]+|<)", re.S | re.I)
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
CLASS = re.compile(r"""(?:^|\s)class\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
LETTERS = re.compile(r"[a-z]+")
EMPTY = {"br", "img", "hr", "meta", "link", "input", "source", "wbr", "area", "base", "col", "embed", "track", "param"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
#: Elements that a new one of their kind ends, with the elements that this doesn't reach beyond.
SIBLINGS = {"p": set(), "li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"},
            "td": {"table"}, "th": {"table"}, "option": {"select"}}
#: Elements that are never main text, and those that are only if they hold it.
AROUND = {"head", "nav", "footer", "aside", "button", "menu"}
OFTEN_AROUND = {"header", "form", "dialog"}
#: An element is surroundings by name if its class, id or role has one of the first words and else only the others.
WORDS = {"ad", "ads", "advert", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
         "consent", "cookie", "cookies", "footer", "header", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
         "notice", "popup", "promo", "promotion", "related", "search", "share", "sharing", "sidebar", "social", "sponsor",
         "sponsored", "subscribe", "toolbar", "widget"}
BESIDE_WORDS = {"area", "bar", "block", "bottom", "box", "buttons", "col", "container", "form", "left", "lg", "links",
                "list", "main", "md", "page", "post", "reader", "right", "row", "section", "site", "slot", "sm", "top",
                "user", "wrapper"}
COMMENTS = {"comment", "comments"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Templates of all hosts up to this size are sent to every executor.
BROADCAST_BYTES = 32 << 20
HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)"


class Element:
    """An element of a page with its place, as a hash, and what is known of the text in it."""

    __slots__ = ("name", "place", "outer", "inside", "around", "main", "in_main", "holds_main", "left_out", "size",
                 "links", "anchors", "listed")

    def __init__(self, name: str = "", label: str = "", outer: Element | None = None, names: list[set[str]] = ()):
        self.name, self.outer, self.inside = name, outer, Counter()
        self.place = outer.next_place(label) if outer else 0
        self.size = self.links = self.anchors = 0
        self.holds_main = self.left_out = self.listed = False
        words = set().union(*(w for w in names if w & WORDS and w <= WORDS | BESIDE_WORDS))
        comments = not words.isdisjoint(COMMENTS)
        self.main = name in ("article", "main") and not comments
        self.in_main = self.main or (outer is not None and outer.in_main)
        #: 0: no surroundings, 1: unless it holds the main text, 2: always.  An article's own header is part of it.
        if name in AROUND or comments:
            self.around = 2
        elif name in ("html", "body") or self.main or (name == "header" and self.in_main):
            self.around = 0
        else:
            self.around = int(bool(words) or name in OFTEN_AROUND)

    def next_place(self, label: str) -> int:
        """The place of the next element or text called ``label`` in this element."""
        self.inside[label] += 1
        return xxhash.xxh64_intdigest(f"{self.place}/{label}/{self.inside[label]}") - 2**63


def text_blocks(page: str) -> tuple[list[tuple[Element, str]], list[Element]]:
    """The text blocks of a page, each with the block element that it lies in, and all such elements, in order.

    Siblings are equal when their names and the words of their classes are.  Inline elements don't end a block.
    """
    at = Element()
    out, elements, opened = [], [at], Counter()
    text, links, anchors, in_link = [], 0, 0, False

    def end_block() -> None:
        nonlocal links, anchors
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            out.append((at, joined))
            at.size += len(joined)
            at.links += min(links, len(joined))
            at.anchors += anchors
        text.clear()
        links = anchors = 0

    def close(name: str, within: set[str] = frozenset()) -> None:
        """End the innermost element of this name and all in it, unless one of ``within`` lies between."""
        nonlocal at
        end = at if opened[name] else None
        while end is not None and end.name != name:
            end = None if end.name in within else end.outer
        while end is not None and at is not end.outer:
            opened[at.name] -= 1
            at = at.outer

    for m in TOKEN.finditer(page):
        closing, name, rest, words = m[2], m[3], m[4], m[5]
        if words is not None:
            text.append(words)
            links += len(words) * in_link
            continue
        if name is None:
            continue
        name = name.lower()
        if name in INLINE:
            if name == "a":
                in_link = not closing
                anchors += in_link
            continue
        if name == "br":
            text.append(" ")
            continue
        end_block()
        if name in EMPTY:
            continue
        if closing:
            close(name)
            continue
        in_link = False
        if at.name == "p":  # any block ends a paragraph
            close("p")
        if name in SIBLINGS:
            close(name, SIBLINGS[name])
        names = [set(LETTERS.findall(v.lower())) for v in NAMES.findall(rest)] if rest else []
        label = name + "".join("." + w for v in CLASS.findall(rest or "") for w in LETTERS.findall(v.lower()))
        at = Element(name, label, at, names)
        opened[name] += 1
        elements.append(at)
    end_block()
    return out, elements


def page_tokens(page: str) -> list[tuple[int, str | None, bool]]:
    """``(place, text, heading)`` of what may be main text on a page, in order; elements have no text.

    Left out are surroundings and, outside article and main elements, lists of links.  Where such elements
    have text, only theirs counts.  An element that only its name or kind makes surroundings stays if it
    holds an article or main element or, on pages without one, three quarters of the text outside links.
    """
    found, elements = text_blocks(page)
    for e in reversed(elements[1:]):
        e.outer.size += e.size
        e.outer.links += e.links
        e.outer.anchors += e.anchors
        e.outer.holds_main |= e.holds_main or (e.main and e.size > 0)
    whole = elements[0]
    for e in elements[1:]:
        by_name = e.around == 1 and not e.holds_main and (
            whole.holds_main or (e.size - e.links) * 4 < (whole.size - whole.links) * 3)
        link_list = e.anchors > 1 and e.links * 2 > e.size and not e.holds_main and not e.in_main
        e.left_out = e.outer.left_out or e.around == 2 or by_name or link_list
    kept = [(e, text) for e, text in found if not e.left_out]
    out = []
    for e, text in [x for x in kept if x[0].in_main] or kept:
        new, x = [], e
        while x is not None and not x.listed:
            x.listed = True
            new.append((x.place, None, False))
            x = x.outer
        out += reversed(new)
        out.append((e.next_place("#"), text, e.name in HEADINGS))
    return out


def host_templates(pages: DataFrame) -> DataFrame:
    """``(host, template)``: the hashes of the texts in the template of each host of ``(host, tokens)``.

    Pages with the same texts count once, so copies of an article make no template.  A class is valid if it
    is on three pages or more and on nine tenths of the host's, holds an element, and its tokens come in the
    same order on two of its pages.
    """
    texts = F.transform("tokens", token_hash)
    pages = pages.select("host", F.xxhash64(texts).alias("page"), texts.alias("tokens"),
                         F.transform("tokens", lambda t: t["text"].isNotNull()).alias("is_text"))
    pages = stage(pages.dropDuplicates(["host", "page"]), "distinct_pages")
    tokens = pages.select("host", "page", F.posexplode(F.arrays_zip("tokens", "is_text")).alias("at", "t"))
    tokens = tokens.groupBy("host", F.col("t.tokens").alias("token")).agg(
        F.count("*").alias("pages"), F.bit_xor("page").alias("vector"), F.first("t.is_text").alias("is_text"),
        F.min_by("at", "page").alias("at"), F.max_by("at", "page").alias("at_other")).where("pages > 2")
    total = pages.groupBy("host").agg(F.count("*").alias("all_pages"))
    classes = tokens.join(total, "host").where("pages * 10 >= all_pages * 9").groupBy("host", "pages", "vector").agg(
        F.array_sort(F.collect_list(F.struct("at", "at_other", "token", "is_text"))).alias("members"))
    valid = classes.where("""exists(members, m -> NOT m.is_text)
        AND transform(members, m -> m.at_other) = array_sort(transform(members, m -> m.at_other))""")
    return valid.groupBy("host").agg(F.flatten(F.collect_list(
        F.expr("transform(filter(members, m -> m.is_text), m -> m.token)"))).alias("template")).where("size(template) > 0")


def token_hash(token: Column) -> Column:
    """What a token is known by: its place and, for a text, its words."""
    return F.xxhash64(token["place"], token["text"])


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id, url, text``: the main text of every page, its blocks joined by line ends.

    Character references are decoded and white space inside a block becomes one space.  A page without
    main text, an empty and a null one have an empty text; repeated rows stay.  Pages without a host in
    their address share a template.  The text runs from the first slot of the template to the last, from
    headings right before it on.  Where two thirds of a page's text or more are in the template, the host's
    pages are near copies of each other, and all of it stays.
    """
    host = F.lower(F.regexp_extract(F.coalesce(pages[url_col], F.lit("")), HOST, 1)).alias("host")
    rows = pages.select(pages[id_col].cast("long").alias("page_id"), pages[url_col].alias("url"), host,
                        pages[html_col].alias("html"))

    def start():
        def step(ids, urls, hosts, htmls):
            fields = ("place", "text", "heading")
            return ids, urls, hosts, [[dict(zip(fields, t)) for t in page_tokens(page.as_py() or "")] for page in htmls]
        return step

    rows = stage(map_batches(rows, "page_id long, url string, host string, "
                             "tokens array<struct<place: long, text: string, heading: boolean>>", start), "tokens")
    templates = stage(host_templates(rows.where("size(tokens) > 0")), "templates")
    size = templates.agg(F.sum(F.length("host") + 8 * F.size("template"))).first()[0] or 0
    if size <= BROADCAST_BYTES:  # beyond it, pages meet templates in a shuffle join that adaptive execution splits
        templates = F.broadcast(templates)
    found = rows.join(templates, "host", "left").select(
        "page_id", "url", F.filter("tokens", lambda t: t["text"].isNotNull()).alias("texts"),
        F.coalesce("template", F.array().cast("array<long>")).alias("template"))
    found = found.withColumn("fixed", F.transform("texts", lambda t: F.array_contains("template", token_hash(t))))
    found = found.selectExpr(
        "page_id", "url", "texts", "CAST(array_position(fixed, false) AS INT) AS first",
        "CAST(size(fixed) + 1 - array_position(reverse(fixed), false) AS INT) AS last",
        """aggregate(arrays_zip(texts, fixed), 0L, (n, x) -> n + length(x.texts.text) * IF(x.fixed, 1, -2)) >= 0
           AS copies""")
    headings = """CAST(array_position(transform(reverse(slice(texts, 1, greatest(first - 1, 0))), t -> t.heading), false)
                  AS INT)"""
    found = found.withColumn("start", F.expr(f"IF({headings} = 0, 1, first + 1 - {headings})"))
    return found.selectExpr("page_id", "url", """array_join(transform(
        IF(copies, texts, slice(texts, start, greatest(last + 1 - start, 0))), t -> t.text), '\n') AS text""")
