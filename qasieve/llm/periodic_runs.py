"""Runs: stretches of a text in which a sequence of words repeats at once, as in "on and on and on".

The words are read one by one through a suffix automaton.  Its suffix links form a tree, and every node
remembers where its strings ended last.  A new word visits the path from its prefix to the root; a
link-cut tree keeps equal neighbours on that path in one segment, so that a visit costs a logarithmic
number of steps.  Where the longest string of a segment is no shorter than the distance to its last end,
that string and its last occurrence touch: a square, which grows into a run until the period breaks.

Only stretches in which short word sequences occur again are read in this way.  No word outside them can
lie in a run.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from qasieve.llm.common import map_batches, text_or_empty

SPREAD = np.int64(0x1E3779B97F4A7C15)


def suffix_automaton(words: list) -> tuple[list[int], list[int], list[int]]:
    """``(link, longest, prefix)``: each state's suffix link and longest string, and the state of each prefix.

    State 1 is the root, and 0 stands for none.
    """
    moves, link, longest, prefix = [{}, {}], [0, 0], [0, 0], []
    last = 1
    for word in words:
        new = len(link)
        moves.append({})
        link.append(1)
        longest.append(longest[last] + 1)
        at = last
        while at and word not in moves[at]:
            moves[at][word] = new
            at = link[at]
        if at:
            old = moves[at][word]
            if longest[old] == longest[at] + 1:
                link[new] = old
            else:
                copy = len(link)
                moves.append(moves[old].copy())
                link.append(link[old])
                longest.append(longest[at] + 1)
                link[old] = link[new] = copy
                while at and moves[at].get(word) == old:
                    moves[at][word] = copy
                    at = link[at]
        prefix.append(new)
        last = new
    return link, longest, prefix


class LastEnds:
    """A forest whose nodes remember the last visit that passed them, on the way from a node to its root.

    It is a link-cut tree: each path of nodes with the same last visit is a splay tree, ordered by depth,
    and the visit is kept at the splay tree's root.
    """

    def __init__(self, parents: list[int]):
        self.up = parents
        self.above = [0] * len(parents)
        self.below = [0] * len(parents)
        self.last = [-1] * len(parents)

    def _rotate(self, x: int) -> None:
        up, above, below = self.up, self.above, self.below
        y = up[x]
        z = up[y]
        if above[y] == x:
            inner = above[y] = below[x]
            below[x] = y
        else:
            inner = below[y] = above[x]
            above[x] = y
        if inner:
            up[inner] = y
        if above[z] == y:
            above[z] = x
        elif below[z] == y:
            below[z] = x
        up[y], up[x] = x, z
        self.last[x] = self.last[y]

    def _raise(self, x: int) -> None:
        """Make ``x`` the root of its splay tree."""
        up, above, below = self.up, self.above, self.below
        while True:
            y = up[x]
            if not y or (above[y] != x and below[y] != x):
                return
            z = up[y]
            if z and (above[z] == y or below[z] == y):
                self._rotate(y if (above[z] == y) == (above[y] == x) else x)
            self._rotate(x)

    def visit(self, node: int, now: int) -> list[tuple[int, int]]:
        """Mark the path from ``node`` up with ``now``; return its segments before, as (deepest node, last visit)."""
        segments, deeper, x = [], 0, node
        while x:
            self._raise(x)
            if self.last[x] >= 0:
                segments.append((x, self.last[x]))
            cut = self.below[x]
            if cut:
                self.last[cut] = self.last[x]
            self.below[x] = deeper
            deeper, x = x, self.up[x]
        self.last[deeper] = now
        self._raise(node)
        return segments


def runs_of(words: list, min_words: int, times: int) -> list[tuple[int, int, int]]:
    """``(start, period, length)`` of the runs of ``words``, in the order of their ends."""
    link, longest, prefix = suffix_automaton(words)
    least = -(-min_words * (times - 1) // times)  # a run without its first period is at least this long
    ends = LastEnds([x if longest[x] >= least else 0 for x in link])
    found, n = [], len(words)
    for i, node in enumerate(prefix):
        if longest[node] < least:
            continue
        for x, before in ends.visit(node, i):
            period, length = i - before, longest[x] + i - before
            if (length >= times * period and length >= min_words
                    and (i + 1 == n or words[i + 1] != words[i + 1 - period])):
                found.append((i + 1 - length, period, length))
    return found


def repetitive_stretches(words: list, width: int) -> list[tuple[int, int]]:
    """Where words lie in sequences of ``width`` words that occur more than once, as (start, end)."""
    n = len(words) - width + 1
    if width < 1:
        return [(0, len(words))]
    if n < 2:
        return []
    hashes = np.fromiter(map(hash, words), np.int64, len(words))
    grams = hashes[:n].copy()
    for i in range(1, width):
        grams *= SPREAD
        grams += hashes[i:n + i]
    order = np.sort(grams)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return []
    starts = np.flatnonzero(np.isin(grams, twice))
    steps = np.zeros(len(words) + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + width, -1)
    inside = np.concatenate(([0], np.cumsum(steps[:-1]) > 0, [0])).astype(np.int8)
    edges = np.flatnonzero(np.diff(inside))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def text_runs(words: list, min_words: int = 24, times: int = 3) -> list[tuple[int, int, int]]:
    """``(start, period, length)`` of all runs of ``words``, sorted.

    A run of at least ``min_words`` words and ``times`` periods holds every one of its words in some
    sequence of ``min_words * (times - 2) / times`` words that occurs again one period before or after.
    """
    found = []
    for start, end in repetitive_stretches(words, min_words * (times - 2) // times):
        if end - start >= min_words:
            found += [(start + s, p, n) for s, p, n in runs_of(words[start:end], min_words, times)]
    return sorted(found)


def without_repeats(words: list, runs: list[tuple[int, int, int]]) -> list:
    """``words`` with only the first period of each run."""
    keep = np.ones(len(words), bool)
    for start, period, length in runs:
        keep[start + period:start + length] = False
    return [word for word, stays in zip(words, keep.tolist()) if stays] if runs else words


def periodic_runs(docs: DataFrame, min_words: int = 24, times: int = 3, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """The runs of each text: ``doc_id, n_words, runs, collapsed``, one row for each row of ``docs``.

    Words are separated by ASCII white space and numbered from 0.  A run is a stretch of at least
    ``min_words`` words whose smallest period fits into it at least ``times`` times (2 or more) and that no
    neighbouring word extends.  ``runs`` lists ``start, period, length`` in this order.  ``collapsed`` is
    the text with the first period of each run only, its words joined by one space.

    A null or empty text has no words and no runs.  Repeated rows and ids each give their own row.  Every
    text is read whole, in one task; reading a repetitive stretch takes about half a kilobyte a word.
    """
    if times < 2:
        raise ValueError("times must be 2 or more")

    def start():
        def step(ids, texts):
            counts, runs, collapsed = [], [], []
            for text in texts.to_pylist():
                words = text.encode("utf-8", "surrogatepass").split()
                found = text_runs(words, min_words, times)
                counts.append(len(words))
                runs.append([{"start": s, "period": p, "length": n} for s, p, n in found])
                collapsed.append(b" ".join(without_repeats(words, found)).decode("utf-8", "surrogatepass"))
            return ids, counts, runs, collapsed
        return step

    schema = "doc_id long, n_words long, runs array<struct<start:long,period:long,length:long>>, collapsed string"
    return map_batches(docs.select(docs[id_col].cast("long"), text_or_empty(text_col)), schema, start)
