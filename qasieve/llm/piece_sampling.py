"""Sampled SentencePiece segmentation by forward filtering and backward sampling.

The lattice of a unit (a word with all spaces before it, a line end, or the spaces before one) has an edge
for each piece that matches part of it.  The forward pass sums the weights of all paths to each place; the
backward pass draws the last piece of a path by its share of that sum, then goes on from where it starts.
So each segmentation is drawn with its exact share of the total weight.
"""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qasieve.llm.common import map_batches

UNIT = re.compile(r" *[^ \n]+| +|\n")
#: Units that are sampled at a time.
BLOCK = 150_000
#: Characters of units whose lattice is kept for later texts; all are forgotten when there are more.
REMEMBERED = 1_000_000
FACTOR = np.uint64(0x100000001B3)
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PieceLattice:
    """The pieces of a SentencePiece model with byte pieces, and their log weights.

    The model gives merge ranks, not probabilities, so a piece of rank ``r`` gets a weight in proportion
    to ``(r + 10) ** -sharpness``, as in Zipf's law.  Characters without a piece are written as bytes.
    """

    def __init__(self, path: str, sharpness: float = 2.0):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.values = [model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.vocab_size())]
        self.first_byte = model.piece_to_id("<0x00>")
        plain = [i for i in range(len(self.values))
                 if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        for i in range(256):
            self.values[self.first_byte + i] = bytes([i])
        texts = [self.values[i].decode() for i in plain]
        self.longest = max(map(len, texts))
        hashes = np.zeros(len(plain), np.uint64)
        for k, text in enumerate(texts):
            h = 0
            for c in text:
                h = (h * int(FACTOR) + ord(c) + 1) % 2**64
            hashes[k] = h
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], np.array(plain, np.int32)[order]
        ranks = np.array([-model.get_score(i) for i in plain])[order]
        self.logs = (-sharpness * np.log(np.where(ranks > 1e8, 1, ranks) + 10)).astype(np.float32)
        self.unknown = np.float32(self.logs.min() - 10)
        self.maybe = np.zeros(1 << 21, bool)
        self.maybe[(self.hashes * SPREAD) >> np.uint64(43)] = True
        self.forget()

    def forward(self, units: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each place in the joined ``units``: shares and ids of the pieces that end there, by length.

        Returns the end of each unit too.  An id below 0 stands for the character ``-id - 1`` as bytes.
        """
        lengths = np.fromiter(map(len, units), np.int64, len(units))
        ends = np.cumsum(lengths)
        codes = np.frombuffer("".join(units).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
        size, width = len(codes), int(min(self.longest, lengths.max()))
        place = np.arange(size) - np.repeat(ends - lengths, lengths)  # within its unit
        logs = np.full((size, width), -np.inf, np.float32)
        ids = np.zeros((size, width), np.int32)
        logs[:, 0] = self.unknown
        ids[:, 0] = np.where(codes < 128, codes.astype(np.int32) + self.first_byte, -codes.astype(np.int32) - 1)
        h = np.zeros(size, np.uint64)
        crossed = np.zeros(size + 1, np.int32)  # by pieces that begin before a place and end at it or later
        for n in range(width):
            h = h[:size - n] * FACTOR + codes[n:] + np.uint64(1)
            at = np.flatnonzero(self.maybe[(h * SPREAD) >> np.uint64(43)] & (place[n:] >= n))
            found = np.minimum(np.searchsorted(self.hashes, h[at]), len(self.hashes) - 1)
            right = self.hashes[found] == h[at]
            at, found = at[right] + n, found[right]
            logs[at, n], ids[at, n] = self.logs[found], self.ids[found]
            if n:
                crossed[at - n + 1] += 1
                crossed[at + 1] -= 1
        # All paths meet where no piece crosses, so shares can be summed from there on as from a unit's start.
        cuts = np.flatnonzero((place == 0) | (np.cumsum(crossed[:-1]) == 0))
        place = np.arange(size) - np.repeat(cuts, np.diff(np.append(cuts, size)))
        total = np.zeros(size + width)  # log weight of all paths to each place, shifted by the width
        steps = np.arange(width)
        order = np.argsort(place, kind="stable")
        for t, now in enumerate(np.split(order, np.flatnonzero(np.diff(place[order])) + 1)):
            paths = logs[now, :t + 1]
            if t:
                before = total[now[:, None] + width - 1 - steps[:t + 1]]
                before[:, t:] = 0
                paths = paths + before[:, :paths.shape[1]]
            top = paths.max(axis=1)
            shares = np.exp((paths - top[:, None]).astype(np.float32)).cumsum(axis=1)
            total[now + width] = top + np.log(shares[:, -1])
            logs[now, :t + 1] = shares / shares[:, -1:]
            logs[now, t + 1:] = 1
        return logs, ids, ends

    def forget(self) -> None:
        """Start without remembered units."""
        self.known: defaultdict[str, int] = defaultdict()
        self.known.default_factory = self.known.__len__  # a new unit gets the next number
        self.ends = np.zeros(1, np.int64)
        self.shares, self.pieces = np.ones((0, self.longest), np.float32), np.zeros((0, self.longest), np.int32)

    def _learn(self, units: list[str]) -> None:
        shares, pieces, ends = self.forward(units)
        old, new = self.ends[-1], self.ends[-1] + ends[-1]
        if new > len(self.shares):  # room for twice as many, so that little is copied
            more = [np.empty((2 * new, self.longest), kept.dtype) for kept in (self.shares, self.pieces)]
            for room, kept in zip(more, (self.shares, self.pieces)):
                room[:old] = kept[:old]
            self.shares, self.pieces = more
        self.shares[old:new, shares.shape[1]:] = 1
        self.shares[old:new, :shares.shape[1]], self.pieces[old:new, :shares.shape[1]] = shares, pieces
        self.ends = np.concatenate([self.ends, old + ends])

    def sample(self, texts: list[str], seeds: list[int]) -> list[np.ndarray]:
        """The ids of one sampled segmentation of each text; equal texts and seeds give equal ids."""
        if self.ends[-1] > REMEMBERED:
            self.forget()
        known, old = self.known, len(self.known)
        split = [UNIT.findall(" " + text) for text in texts]
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        which = np.fromiter(map(known.__getitem__, chain.from_iterable(split)), np.int64, sizes.sum())
        if len(known) > old:
            self._learn(list(known)[old:])
        shares, ids, ends = self.shares, self.pieces, self.ends
        starts = ends[which]
        doc_starts = np.cumsum(sizes) - sizes
        state = _mixed(np.repeat(np.array(seeds, np.int64).view(np.uint64), sizes) * SPREAD
                       + (np.arange(len(which)) - np.repeat(doc_starts, sizes)).astype(np.uint64))
        at, active, steps = ends[which + 1] - 1, np.arange(len(which)), []
        while len(active):
            state = _mixed(state + SPREAD)
            draw = (state >> np.uint64(40)).astype(np.float32) / np.float32(2**24)
            length = np.minimum((shares[at] <= draw[:, None]).sum(axis=1), shares.shape[1] - 1)
            steps.append((active, ids[at, length]))
            at = at - length - 1
            left = at >= starts
            at, active, state, starts = at[left], active[left], state[left], starts[left]
        counts = np.zeros(len(which), np.int64)
        for active, _ in steps:
            counts[active] += 1
        last = np.cumsum(counts) - 1
        out = np.zeros(counts.sum(), np.int32)
        for back, (active, piece) in enumerate(steps):
            out[last[active] - back] = piece
        bounds = np.concatenate([[0], np.cumsum(counts)])[np.concatenate([[0], np.cumsum(sizes)])]
        return [self._bytes(out[a:b]) for a, b in zip(bounds, bounds[1:])]

    def _bytes(self, ids: np.ndarray) -> np.ndarray:
        """``ids`` with characters beyond ASCII that have no piece written as bytes."""
        places = np.flatnonzero(ids < 0)
        if not len(places):
            return ids
        parts, last = [], 0
        for i in places.tolist():
            data = chr(-int(ids[i]) - 1).encode("utf-8", "surrogatepass")
            parts += [ids[last:i], np.frombuffer(data, np.uint8).astype(np.int32) + self.first_byte]
            last = i + 1
        return np.concatenate([*parts, ids[last:]])

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` stand for."""
        return b"".join(map(self.values.__getitem__, ids.tolist())).decode("utf-8", "surrogatepass")[1:]


def sampled_encoding(docs: DataFrame, model: str, seed: int = 0, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One sampled segmentation for each row: ``doc_id, ids, n_pieces, lossless``.

    It depends on the row's id, its text and ``seed`` alone, so any run gives the same.  A null text has
    null ids, an empty one the single piece for the space that is put before every text.  ``lossless``
    says whether decoding the ids gave the text back.
    """
    def start():
        lattice = PieceLattice(model)

        def step(ids, seeds, texts):
            texts, seeds, out, block, units = texts.to_pylist(), seeds.to_pylist(), [], [], 0
            for i, text in enumerate(texts):
                block.append(i)
                units += (text or "").count(" ") + (text or "").count("\n") + 1
                if units >= BLOCK or i == len(texts) - 1:
                    out += lattice.sample([texts[k] or "" for k in block], [seeds[k] for k in block])
                    block, units = [], 0
            right = [None if t is None else lattice.decode(x) == t for t, x in zip(texts, out)]
            empty = np.array([t is None for t in texts])
            offsets = np.cumsum([0] + [0 if gone else len(x) for x, gone in zip(out, empty)]).astype(np.int32)
            values = np.concatenate([x for x, gone in zip(out, empty) if not gone] or [np.empty(0, np.int32)])
            lists = pa.ListArray.from_arrays(pa.array(offsets, mask=np.append(empty, False)), pa.array(values, pa.int32()))
            return ids, lists, right
        return step

    found = map_batches(docs.select(docs[id_col].cast("long"), F.xxhash64(F.lit(seed), docs[id_col]), docs[text_col]),
                        "doc_id long, ids array<int>, lossless boolean", start)
    return found.select("doc_id", "ids", F.when(F.col("ids").isNotNull(), F.size("ids")).alias("n_pieces"), "lossless")


def decoded(encoded: DataFrame, model: str, ids_col: str = "ids", id_col: str = "doc_id") -> DataFrame:
    """``(doc_id, text)`` from rows of piece ids; null ids give a null text."""
    def start():
        lattice = PieceLattice(model)
        return lambda ids, lists: (ids, [None if x.as_py() is None else lattice.decode(np.array(x.as_py(), np.int32))
                                         for x in lists])

    return map_batches(encoded.select(encoded[id_col].cast("long"), encoded[ids_col]), "doc_id long, text string", start)
