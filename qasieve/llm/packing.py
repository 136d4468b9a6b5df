"""Best-fit decreasing packing of tokenised documents into sequences of a fixed length."""

from __future__ import annotations

import zlib
from itertools import pairwise
from unicodedata import is_normalized

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qasieve.llm.common import map_batches, stage

#: Words whose ids a worker keeps for good.  The first ones that it meets include the most frequent.
KEPT = 250_000
WORD_END = "</w>"


class WordIds(dict):
    """The ids of words as little-endian 32-bit bytes.

    Words of letters alone go through ``tiktoken``, which merges by rank as the tokenizer file does and
    takes a quarter of the time; all others go through the tokenizer itself.  In the ranks, a line end
    stands for the end of a word, as no word contains one.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        plain = {t: i for t, i in vocabulary.items() if t not in special}
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for t, i in plain.items() if t.endswith(WORD_END)]] = True
        letters = _letters_of_bytes()
        self.words = tiktoken.Encoding("words", pat_str=r"[^\n]+\n", special_tokens={}, mergeable_ranks={
            bytes(map(letters.__getitem__, t.removesuffix(WORD_END))) + b"\n" * t.endswith(WORD_END): i
            for t, i in plain.items()})
        self.rare: dict[str, bytes] = {}  # words of the latest texts that are not kept

    def __missing__(self, word: str) -> bytes:
        return self.rare[word]

    def learn(self, words: set[str]) -> None:
        """Have the ids of ``words`` at hand until the next call."""
        self.rare = {}
        new = {w: _parts(w) for w in words if w not in self}
        self._encode({x for parts in new.values() for x in parts if x not in self})
        self._store({w: b"".join([self[x] for x in parts]) for w, parts in new.items() if len(parts) > 1 or parts[0] != w})

    def _encode(self, words: set[str]) -> None:
        lower = {w: w.lower() for w in words if "Σ" not in w and is_normalized("NFC", w)}
        lower = {w: x for w, x in lower.items() if x.isalpha()}
        if lower:
            ids = np.array(self.words.encode_ordinary("\n".join(lower.values()) + "\n"), "<u4")
            data, at = ids.tobytes(), [0, *(4 * (np.flatnonzero(self.ends[ids]) + 1)).tolist()]
            self._store({w: data[a:b] for w, (a, b) in zip(lower, pairwise(at))})
        others = [w for w in words if w not in lower]
        found = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
        self._store({w: np.array(x.ids, "<u4").tobytes() for w, x in zip(others, found)})

    def _store(self, found: dict[str, bytes]) -> None:
        (self if len(self) < KEPT else self.rare).update(found)


def _letters_of_bytes() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: printable ones for themselves."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in shown} | {
        chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}


def _parts(word: str) -> tuple[str, ...]:
    """The word in the form that its ids are kept for, and a full stop or comma after its last letter."""
    # In lower case, some letters end in a mark that joins the punctuation behind it.
    tail = word[-1:] if word[-1:] in (",", ".") and word[-2:-1].isalpha() and word[-2].lower().isalpha() else ""
    if tail:
        word = word[:-1]
    if "A" <= word[:1] <= "Z":
        word = word[0].lower() + word[1:]
    return (word, tail) if tail else (word,)


_known: dict[str, WordIds] = {}


def tokenized_pieces(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 0,
                     keep_ids: bool = True, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's token ids with ``end_id`` after them, cut into pieces of at most ``length`` ids.

    Returns ``doc_id, piece, start, length, ids`` (little-endian 32-bit; null without ``keep_ids``),
    ``ids_crc32``, and ``part`` and ``nth``, which number the pieces of one length in one task.  A null
    text is an empty one, which has ``end_id`` alone.  The tokenizer has to put words into lower case, to
    leave no token for white space, and to part letters from punctuation; then each word's ids are the
    same in any text and are looked up only once.
    """
    def start():
        from pyspark import TaskContext

        known = _known.get(tokenizer) or _known.setdefault(tokenizer, WordIds(tokenizer))
        part, seen = TaskContext.get().partitionId(), np.zeros(length + 1, np.int64)
        end = np.array([end_id], "<u4").tobytes()

        def step(ids, texts):
            out = [[] for _ in range(8)]
            for i in range(0, len(texts), 500):
                block = [(x.as_py() or "").replace("\n", " ").split(" ") for x in texts[i:i + 500]]
                known.learn(set().union(*block))
                for k, words in enumerate(block, i):
                    data = b"".join(map(known.__getitem__, words)) + end
                    for piece, (a, b) in enumerate(pairwise([*range(0, len(data), 4 * length), len(data)])):
                        n = (b - a) // 4
                        row = (ids[k].as_py(), piece, a // 4, n, data[a:b] if keep_ids else None, zlib.crc32(data[a:b]), part, int(seen[n]))
                        for column, value in zip(out, row):
                            column.append(value)
                        seen[n] += 1
            return out
        return step

    return map_batches(docs.select(docs[id_col].cast("long"), docs[text_col]),
                       "doc_id long, piece int, start long, length long, ids binary, ids_crc32 long, part int, nth long",
                       start)


class Openings:
    """A segment tree over remaining capacities that finds the tightest open one for a length."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.open = [False] * (2 * self.size)

    def mark(self, capacity: int, is_open: bool) -> None:
        i = capacity + self.size
        self.open[i] = is_open
        while i > 1:
            i //= 2
            self.open[i] = self.open[2 * i] or self.open[2 * i + 1]

    def tightest(self, length: int) -> int | None:
        """The smallest open capacity of at least ``length``."""
        i = length + self.size
        if self.open[i]:
            return length
        while i > 1:
            if i % 2 == 0 and self.open[i + 1]:
                i += 1
                while i < self.size:
                    i = 2 * i if self.open[2 * i] else 2 * i + 1
                return i - self.size
            i //= 2
        return None


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing for ``counts`` pieces of each length, as runs of equal placements.

    A run ``(length, first, bin, each, offset)`` says that pieces of this length from number ``first`` on
    go into the bins from ``bin`` on, ``each`` of them side by side in one bin from ``offset`` on.  Runs
    of a length follow each other.  Bins with the same space left are handled together: the tightest bin
    for a length stays the tightest until it has no room for another piece, so it gets as many as fit.
    The work and the result are bounded by the number of lengths, not of pieces.
    """
    runs, bins, tree = [], 0, Openings(capacity)
    groups: dict[int, list[tuple[int, int]]] = {}  # space left: (first bin, number of bins)

    def put(left: int, first: int, n: int) -> None:
        if left and n:
            groups.setdefault(left, []).append((first, n))
            tree.mark(left, True)

    for length in sorted(counts, reverse=True):
        done, total = 0, counts[length]
        while done < total:
            left = tree.tightest(length)
            if left is None:
                left, first, n = capacity, bins, -(-(total - done) // (capacity // length))
                bins += n
            else:
                first, n = groups[left].pop()
                if not groups[left]:
                    del groups[left]
                    tree.mark(left, False)
            each = left // length
            full = min(n, (total - done) // each)
            runs.append((length, done, first, each, capacity - left))
            done += full * each
            put(left - each * length, first, full)
            if full < n and done < total:  # the last of these pieces leave more room in their bin
                put(left - (total - done) * length, first + full, 1)
                full, done = full + 1, total
            put(left, first + full, n - full)
    return runs


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where best-fit decreasing puts each of them.

    ``pieces`` comes from :func:`tokenized_pieces` and has to be a written table.  Lengths are counted
    over all pieces; as there are at most ``capacity`` of them, the driver plans for the counts, and every
    task looks up the places of its own pieces.  Sequences have no gaps.
    """
    tasks = stage(pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")), "lengths")
    counts = {r["length"]: r["n"] for r in tasks.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = packing_plan(counts, capacity)
    plan = pieces.sparkSession.createDataFrame(
        [(n, [r[1:] for r in runs if r[0] == n]) for n in counts],
        "length long, runs array<struct<first: long, bin: long, each: long, offset: long>>")
    before = F.sum("n").over(_before_part())
    starts = tasks.select("length", "part", F.coalesce(before, F.lit(0)).alias("before"))
    placed = pieces.join(starts, ["length", "part"]).join(F.broadcast(plan), "length")
    placed = placed.withColumn("nth", F.col("before") + F.col("nth"))
    placed = placed.withColumn("run", F.element_at(F.filter("runs", lambda r: r["first"] <= F.col("nth")), -1))
    within = F.col("nth") - F.col("run.first")
    return placed.select(*[c for c in pieces.columns if c not in ("part", "nth")],
                         (F.col("run.bin") + F.floor(within / F.col("run.each"))).alias("sequence_id"),
                         (F.col("run.offset") + within % F.col("run.each") * F.col("length")).alias("offset"))


def _before_part():
    from pyspark.sql import Window

    return Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)


def packed_sequences(placed: DataFrame) -> DataFrame:
    """``(sequence_id, ids)``: the ids of each sequence as one binary value, in the order of offsets."""
    parts = placed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("p"))
    return parts.select("sequence_id", F.expr("aggregate(p, X'', (a, x) -> a || x.ids)").alias("ids"))
