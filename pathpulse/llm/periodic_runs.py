"""Stretches of a text in which the same words come again and again: loops of a generator, repeated lines, filler.

A run is a longest stretch of words with a smallest period q that fits into it at
least four times.  Only stretches whose four-word runs came shortly before can hold one; these are
found for whole batches of texts at once.  Their words are appended to a suffix
automaton, one by one.  Its suffix links form a tree in which the path from each
word's state to the root holds all that ends there.  The path is recoloured with
the word's place, as a link-cut tree accesses it; where a part of length L
was last coloured at a distance of at most L, the words since then repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathpulse.llm.arrow import slices
from pathpulse.llm.shingles import gram_hashes, word_hashes

#: A run has at least so many words, and at least so many times its period.
LEAST_WORDS = 6
LEAST_TIMES = 4
#: Words that have to come again for a stretch to be looked at; a run of LEAST_WORDS equal words holds two such pairs.
GRAM = 4
SLICE = 1 << 20
COLUMNS = ("doc_id long, n_runs long, start long, length long, period long, exponent_milli long, "
           "runs_sha256 string, collapsed_sha256 string")


def repeating_stretches(words: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int, int]]:
    """(text, begin, end) of the stretches that may hold a run: every run lies in one of them, its neighbours included.

    In a run of period q all four-word runs from its second period on stood at most q words before, and these are
    at least three periods less three.
    """
    grams = gram_hashes(words, GRAM)
    if not len(grams):
        return []
    bits = np.uint64(len(grams).bit_length())
    order = np.sort((grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64))  # by hash, then by place
    places = (order & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    again = np.flatnonzero(order[1:] >> bits == order[:-1] >> bits)
    here, before = places[again + 1], places[again]
    owner = np.searchsorted(bounds, here, side="right")
    near = (before >= bounds[owner - 1]) & (here + GRAM <= bounds[owner])
    distance = np.zeros(len(grams) + 1, dtype=np.int64)
    distance[here[near]] = here[near] - before[near]

    repeats = distance > 0
    begins = np.flatnonzero(repeats & ~np.concatenate(([False], repeats[:-1])))
    if not len(begins):
        return []
    ends = np.flatnonzero(~repeats & np.concatenate(([False], repeats[:-1])))
    least = np.minimum.reduceat(np.where(repeats, distance, len(distance)), begins)
    enough = ends - begins >= np.maximum(LEAST_WORDS - GRAM, (LEAST_TIMES - 1) * least - GRAM + 1)
    begins, ends = begins[enough], ends[enough]
    owner = np.searchsorted(bounds, begins, side="right") - 1
    first = np.maximum(bounds[owner], begins - (ends - begins + GRAM) // (LEAST_TIMES - 1) - 2)
    last = np.minimum(bounds[owner + 1], ends + GRAM)
    found: list[tuple[int, int, int]] = []
    for text, begin, end in zip(owner.tolist(), first.tolist(), last.tolist(), strict=True):
        while found and found[-1][0] == text and begin <= found[-1][2]:  # a long stretch may reach back over several
            _, earlier, later = found.pop()
            begin, end = min(begin, earlier), max(end, later)
        found.append((text, begin, end))
    return found


class LastPlaces:
    """The tree of suffix links; each path of states that were last met at one place is a splay tree, by length.

    A splay tree's root knows the place (``met``), and its parent is the state above the whole path.  State 0 is
    none, state 1 the root of all.
    """

    def __init__(self, size: int):
        self.up, self.shorter, self.longer, self.met = ([0] * size for _ in range(4))

    def splay(self, x: int) -> None:
        """Make state ``x`` the root of its path's tree."""
        up, shorter, longer, met = self.up, self.shorter, self.longer, self.met
        while True:
            f = up[x]
            if not f or (shorter[f] != x and longer[f] != x):
                return
            g = up[f]
            inner = g and (shorter[g] == f or longer[g] == f)
            for node in ((f, x) if (shorter[g] == f) == (shorter[f] == x) else (x, x)) if inner else (x,):
                above = up[node]
                top = up[above]
                if shorter[above] == node:
                    moved = shorter[above] = longer[node]
                    longer[node] = above
                else:
                    moved = longer[above] = shorter[node]
                    shorter[node] = above
                if moved:
                    up[moved] = above
                up[above], up[node] = node, top
                if top and shorter[top] == above:
                    shorter[top] = node
                elif top and longer[top] == above:
                    longer[top] = node
                else:
                    met[node] = met[above]

    def insert_above(self, state: int, x: int) -> None:
        """Put the new state ``x`` between ``state`` and the one above it; it was last met where ``state`` was."""
        self.splay(state)
        rest = self.shorter[x] = self.shorter[state]
        if rest:
            self.up[rest] = x
        self.shorter[state], self.up[x] = x, state

    def access(self, x: int, place: int) -> Iterator[tuple[int, int]]:
        """Colour the path from the new state ``x`` to the root; yields the (state, place) of each part last met elsewhere."""
        up, longer, met = self.up, self.longer, self.met
        below, at = x, up[x]
        while at:
            self.splay(at)
            yield at, met[at]
            rest = longer[at]
            if rest:  # the longer states on this path were not met now
                met[rest] = met[at]
            longer[at] = below
            below, at = at, up[at]
        met[below] = place


def runs_in(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in ``words``, which may be any values that can be compared."""
    size = 2 * len(words) + 2
    steps: list[dict] = [{}, {}]
    link, length, tree = [0] * size, [0] * size, LastPlaces(size)
    last, found, n = 1, [], len(words)
    for i, word in enumerate(words):
        state = len(steps)
        steps.append({})
        length[state] = i + 1
        at = last
        while at and word not in steps[at]:
            steps[at][word] = state
            at = link[at]
        above = 1
        if at:
            above = steps[at][word]
            if length[above] != length[at] + 1:
                copy, whole = len(steps), above
                steps.append(steps[whole].copy())
                length[copy], link[copy], link[whole] = length[at] + 1, link[whole], copy
                tree.insert_above(whole, copy)
                while at and steps[at].get(word) == whole:
                    steps[at][word] = copy
                    at = link[at]
                above = copy
        link[state] = tree.up[state] = above
        last = state
        for part, place in tree.access(state, i + 1):
            period, same = i + 1 - place, length[part]
            if place and same >= (LEAST_TIMES - 1) * period and same + period >= LEAST_WORDS \
                    and (i + 1 == n or words[i + 1] != words[i + 1 - period]):
                found.append((i + 1 - same - period, same + period, period))
    return found


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", SLICE):
        texts = batch.column("text")
        words, bounds, _, _ = word_hashes(texts)
        stretches: dict[int, list[tuple[int, int]]] = {}
        for text, begin, end in repeating_stretches(words, bounds):
            stretches.setdefault(text, []).append((begin - int(bounds[text]), end - int(bounds[text])))
        rows = []
        for i, text in enumerate(texts.cast(pa.binary() if texts.type == pa.string() else pa.large_binary()).to_pylist()):
            own = (text or b"").split()
            found = sorted((begin + start, length, period) for begin, end in stretches.get(i, ())
                           for start, length, period in runs_in(own[begin:end]))
            found.sort(key=lambda run: (run[0], run[2]))
            if found:
                kept = np.ones(len(own), dtype=bool)
                for start, length, period in found:
                    kept[start + period:start + length] = False
                own = [own[k] for k in np.flatnonzero(kept).tolist()]
            start, length, period = min(found, key=lambda run: (-run[1], run[0], run[2]), default=(None, None, None))
            rows.append((len(found), start, length, period, 1000 * length // period if found else None,
                         sha256("".join("%d,%d,%d\n" % run for run in found).encode()).hexdigest(),
                         sha256(b" ".join(own)).hexdigest()))
        kinds = [pa.int64()] * 5 + [pa.string()] * 2
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(x, t) for x, t in zip(zip(*rows, strict=True), kinds, strict=True))],
            [c.split()[0] for c in COLUMNS.split(", ")])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The runs of repeated words in every row of ``docs`` (doc_id, text); other columns are ignored.

    Words are separated by ASCII white space and compared as they are.  Returns per row doc_id, n_runs,
    the longest run (the first of them, then the one with the smallest period) as start, length, period and
    exponent_milli, a thousand times its length in periods, all null if there is none; runs_sha256 over all runs as
    lines ``start,length,period``; and collapsed_sha256 over the words that stay if each run keeps its first period only.
    A null text has no words.

    A task holds one text's words at a time, and about 500 bytes for each word of its longest repeating stretch.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_runs, COLUMNS)
