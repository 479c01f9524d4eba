"""Passages that documents share with earlier ones, changed words included.

Seeds are a few words with one left open among them, so that passages with many
changed words still have some in common, and unlike texts hardly any.  A seed that several
documents hold links each of them to an earlier one: each task links those that it
reads to the first among them, and only that one's seeds are then compared over all
tasks, so a seed that very many documents hold is nowhere gathered.  The links between two
documents are chained: a chain's links advance in both texts, and gaps between
them cost; the best predecessor is found with a Fenwick tree.  Finally the words
along each chain are aligned, which extends it to the passages' ends and cuts it
where too little agrees.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pathpulse.llm.arrow import slices
from pathpulse.llm.columns import free_name
from pathpulse.operators.components import written
from pathpulse.llm.jaccard_join import SLICE, runs, starts_of_runs
from pathpulse.llm.shingles import mix, word_hashes
from pathpulse.llm.text_numbers import number_texts
from pathpulse.session import new_run_dir

#: The words that count in a seed.  With one word changed in every five or more, seeds with the changed word in the gap are
#: left; with ten words in fifty changed at random, 999 of 1000 passages keep a seed.
SEED = (0, 1, 2, 4, 5, 6, 7)
SEED_WORDS = 8
#: A passage holds a run of so many unchanged words.
LEAST_RUN = 4
#: Shorter passages are no duplicates, nor are those that agree in a smaller share of their words.
PASSAGE_WORDS = 50
AGREEMENT = 0.8
#: What a word skipped in either text costs a chain; a seed is worth its words.
GAP_COST = 0.1
#: Shares of the agreement at which gaps are bridged, one after the other.
BRIDGED = (0.6, 0.8, 1.0)
#: Words compared beyond a chain's outermost seeds.  If the texts still agree less than DIFFERENT words before the last of
#: them, the chain is compared again, FURTHER times as far.
REACH = 12
DIFFERENT = 10
FURTHER = 8
#: Words of a repeated stretch for which one link to a place is kept; far fewer than a passage has.
STALL = 16
#: Up to so many chains that go on, their documents' ids are sent to all tasks.
SENT_CHAINS = 500_000
#: Words stored together for the alignment.
BLOCK = 32
#: Chains whose words a task unpacks at once.
UNPACKED = 256
#: Seeds among which a task links documents before it sends the first ones' on.
HELD_SEEDS = 400_000
FACTOR = np.uint64(0xD1342543DE82EF95)
LINK = np.dtype([("doc_id", "<i8"), ("source_id", "<i8"), ("place", "<i4"), ("source_place", "<i4")])
SEED_COLUMNS = "fragment int, grams binary, ids binary, sizes binary, places binary, links binary"
#: Bytes of a hash that are compared within a fragment; fragments grow in number, not in size.
HASH_BYTES = 5


def seeds_of(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Positions of all seeds, over the words of several texts.  No seed spans two texts."""
    inside = np.ones(max(0, len(words) - SEED_WORDS + 1), dtype=bool)
    for back in range(1, SEED_WORDS):
        ends = bounds[1:-1] - back
        inside[ends[(ends >= 0) & (ends < len(inside))]] = False
    return np.flatnonzero(inside)


def seed_hashes(words: np.ndarray) -> np.ndarray:
    """A hash of the words that count in the seed beginning at each place."""
    n = max(0, len(words) - SEED_WORDS + 1)
    total = np.zeros(n, dtype=np.uint64)
    for place in SEED:
        total = total * FACTOR + words[place:place + n]
    return mix(total)


def link_to_first(grams: np.ndarray, ids: np.ndarray, places: np.ndarray, bits: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Links from each document that holds a seed to the first one that does, and the rows of those first ones.

    The last ``bits`` of an id tell the texts of one document apart, which are not linked.
    """
    order = np.lexsort((places, ids, grams))
    ordered, new = grams[order], np.ones(len(order), dtype=bool)
    begins = starts_of_runs(ordered)
    firsts = np.repeat(begins, np.diff(np.append(begins, len(order))))
    # Where a text repeats itself, its places are linked in turn: the second to the second, the last ones to the last.
    new[1:] = ordered[1:] != ordered[:-1]
    ordered = ids[order]
    new[1:] |= ordered[1:] != ordered[:-1]
    own = np.flatnonzero(new)
    sizes = np.diff(np.append(own, len(order)))
    turn = np.arange(len(order)) - np.repeat(own, sizes)
    first = order[firsts + np.minimum(turn, sizes[np.searchsorted(own, firsts)] - 1)]
    other = ids[order] >> bits != ids[first] >> bits
    rows, sources = order[other], first[other]
    links = np.empty(len(rows), LINK)
    links["doc_id"], links["source_id"], links["place"], links["source_place"] = (
        ids[rows], ids[sources], places[rows], places[sources])
    return np.sort(links, order=["doc_id", "place"]), order[~other]


def packed_seeds(grams: np.ndarray, ids: np.ndarray, places: np.ndarray) -> tuple[bytes, bytes, bytes, bytes]:
    """Seeds of one fragment as bytes: each document's id once, with its number of seeds; places byte by byte, to compress well."""
    begins = starts_of_runs(ids)
    return (grams.astype("<u8").view("u1").reshape(-1, 8)[:, :HASH_BYTES].tobytes(), ids[begins].astype("<i8").tobytes(),
            np.diff(np.append(begins, len(ids))).astype("<i4").tobytes(), places.astype("<i4").view("u1").reshape(-1, 4).T.tobytes())


def unpacked_seeds(grams: bytes, ids: bytes, sizes: bytes, places: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hashes = np.zeros((len(grams) // HASH_BYTES, 8), "u1")
    hashes[:, :HASH_BYTES] = np.frombuffer(grams, "u1").reshape(-1, HASH_BYTES)
    return (hashes.view("<u8").ravel(), np.repeat(np.frombuffer(ids, "<i8"), np.frombuffer(sizes, "<i4")),
            np.ascontiguousarray(np.frombuffer(places, "u1").reshape(4, -1).T).view("<i4").ravel())


def _seeds(fragments: int, bits: int):
    """Seeds by fragment of their hashes, and links between the documents of one task."""
    def sent(held: list[tuple[np.ndarray, ...]], turn: int) -> pa.RecordBatch:
        grams, ids, places = (np.concatenate(x) for x in zip(*held, strict=True))
        links, firsts = link_to_first(grams, ids, places, bits)
        firsts.sort()  # as they were read: a document's seeds stay together
        fragment = ((grams[firsts] >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)).astype(np.int32)
        order = np.argsort(fragment, kind="stable")
        firsts, fragment = firsts[order], fragment[order]
        rows = [(int(fragment[a]), *packed_seeds(grams[firsts[a:b]], ids[firsts[a:b]], places[firsts[a:b]]), b"")
                for a, b in runs(fragment)]
        # Links only pass through, so they go wherever there is room.  Column by column they compress well.
        rows += [((turn + i) % fragments, b"", b"", b"", b"", b"".join(part[c].tobytes() for c in LINK.names))
                 for i, part in enumerate(np.array_split(links, min(fragments, 1 + len(links) // 10_000))) if len(part)]
        first, *rest = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(first, pa.int32()), *(pa.array(x, pa.binary()) for x in rest)],
                                          ["fragment", "grams", "ids", "sizes", "places", "links"])

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, turn = [], 0, TaskContext.get().partitionId() * 31
        for batch in slices(batches, "text", SLICE):
            words, bounds, _, _ = word_hashes(batch.column("text"))
            places = seeds_of(words, bounds)
            owner = np.searchsorted(bounds, places, side="right") - 1
            held.append((seed_hashes(words)[places], batch.column("doc_id").to_numpy()[owner],
                         (places - bounds[owner]).astype(np.int32)))
            size += len(places)
            if size >= HELD_SEEDS:
                yield sent(held, turn)
                held, size, turn = [], 0, turn + 7
        if size:
            yield sent(held, turn)
    return seeds


def _matches(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Links from each document that holds a seed to an earlier one; one fragment at a time."""
    def passed(links: bytes) -> pa.RecordBatch:
        size, begins = len(links) // LINK.itemsize, [LINK.fields[c][1] for c in LINK.names]
        return pa.RecordBatch.from_arrays([pa.array(np.frombuffer(links, LINK[c], size, size * begin))
                                           for c, begin in zip(LINK.names, begins, strict=True)], list(LINK.names))

    fragments: dict[int, list[tuple]] = {}
    for batch in batches:
        for fragment, *row, links in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if links:
                yield passed(links)
            else:
                fragments.setdefault(fragment, []).append(row)
    for fragment in list(fragments):
        grams, ids, places = (np.concatenate(x) for x in zip(*(unpacked_seeds(*row) for row in fragments.pop(fragment)), strict=True))
        order = np.argsort(grams)
        same = grams[order][1:] == grams[order][:-1]
        order = order[np.concatenate((same, [False])) | np.concatenate(([False], same))]
        links, _ = link_to_first(grams[order], ids[order], places[order], bits)
        yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(links[c])) for c in LINK.names], list(LINK.names))


def stretches_of(places: np.ndarray, sources: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links of one pair of texts that keep their distance, as stretches: the rows of their first and last links."""
    order = np.lexsort((places, places - sources, pairs))
    places, shifts, pairs = places[order], (places - sources)[order], pairs[order]
    new = (pairs[1:] != pairs[:-1]) | (shifts[1:] != shifts[:-1]) | (places[1:] - places[:-1] > REACH)
    begins = np.flatnonzero(np.concatenate((np.ones(min(1, len(order)), bool), new)))
    return order[begins], order[np.append(begins[1:], len(order))[:len(begins)] - 1]


def chains_of(first: np.ndarray, last: np.ndarray) -> list[list[int]]:
    """Join stretches, sorted by place, to chains that advance in both texts; returns their rows.

    ``first`` and ``last`` hold the (place, source place) of each stretch's outer
    links.  A chain's score is its stretches' words less GAP_COST for every word
    between them in either text.  As the cost is a sum over both texts, the best
    predecessor has the largest score plus GAP_COST times its position, among
    those before in the source: a prefix maximum.
    """
    if len(first) == 1:
        return [[0]]
    ranks = np.unique(np.concatenate((first[:, 1], last[:, 1])), return_inverse=True)[1].tolist()
    size = max(ranks) + 2
    best: list[tuple[float, int]] = [(-1.0, -1)] * size  # Fenwick tree of prefix maxima
    scores, before = [], []
    ends = last.tolist()
    waiting: list[tuple[int, int]] = []
    for i, (place, source) in enumerate(first.tolist()):
        while waiting and waiting[0][0] < place:  # a stretch is followed only by those that begin after its last link
            j = heappop(waiting)[1]
            entry, at = (scores[j] + GAP_COST * sum(ends[j]), j), ranks[len(first) + j] + 1
            while at < size:
                if entry > best[at]:
                    best[at] = entry
                at += at & -at
        top, at = (-1.0, -1), ranks[i]
        while at > 0:
            top = max(top, best[at])
            at -= at & -at
        gained = top[0] - GAP_COST * (place + source) if top[1] >= 0 else 0.0
        scores.append(ends[i][0] - place + SEED_WORDS + max(0.0, gained))
        before.append(top[1] if gained > 0 else -1)
        heappush(waiting, (ends[i][0], i))
    used, chains = [False] * len(first), []
    for i in sorted(range(len(first)), key=lambda i: -scores[i]):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = before[i]
        if chain:
            chains.append(chain[::-1])
    return chains


def within_others(ids: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether each span lies within another one of its document; of equal ones the first does not."""
    order = np.lexsort((-ends, begins, ids))
    far = np.unique(ids, return_inverse=True)[1][order] * (int(ends.max(initial=0)) + 1)
    inner = np.zeros(len(ids), dtype=bool)
    inner[order[1:]] = (ends[order] + far)[1:] <= np.maximum.accumulate(ends[order] + far)[:-1]
    return inner


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chains of each pair of documents; a task holds whole documents."""
    table = pa.Table.from_batches(batches, schema=pa.schema([("doc_id", pa.int64()), ("source_id", pa.int64()),
                                                             ("place", pa.int32()), ("source_place", pa.int32())]))
    ids, others, places, sources = (table[c].to_numpy() for c in table.column_names)
    order = np.lexsort((places, sources, others, ids))
    ids, others, places, sources = ids[order], others[order], places[order], sources[order]
    # A loop that is longer here than in the source meets one place there again and again; one link in STALL words is enough.
    again = (ids[1:] == ids[:-1]) & (others[1:] == others[:-1]) & (sources[1:] == sources[:-1]) & (places[1:] // STALL == places[:-1] // STALL)
    kept = ~np.concatenate((again, np.zeros(min(1, len(ids)), bool)))
    ids, others, places, sources = ids[kept], others[kept], places[kept], sources[kept]
    pairs = np.cumsum(np.concatenate((np.zeros(min(1, len(ids)), bool), (ids[1:] != ids[:-1]) | (others[1:] != others[:-1]))))
    first, last = stretches_of(places, sources, pairs)
    order = np.lexsort((sources[first], places[first], pairs[first]))
    first, last = first[order], last[order]
    stretches = np.stack((places[first], sources[first], places[last] + SEED_WORDS), axis=1).astype("<i4")
    ends = np.stack((places[last], sources[last]), axis=1)
    rows = []
    for a, b in runs(pairs[first]):
        for chain in chains_of(stretches[a:b, :2], ends[a:b]):
            anchors = stretches[a:b][chain]
            rows.append((ids[first[a]], others[first[a]], *anchors[0, :2], *(ends[a + chain[-1]] + SEED_WORDS), anchors.tobytes()))
    if rows:
        *numbers, anchors = zip(*rows, strict=True)
        numbers = [np.array(x, np.int64) for x in numbers]
        yield pa.RecordBatch.from_arrays(
            [*map(pa.array, numbers), pa.array(anchors, pa.binary()), pa.array(within_others(numbers[0], numbers[2], numbers[4]))],
            ["doc_id", "source_id", "begin", "source_begin", "end", "source_end", "anchors", "inner"])


def _word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each text as 32-bit hashes, in blocks."""
    for batch in slices(batches, "text", SLICE):
        words, bounds, _, _ = word_hashes(batch.column("text"))
        short = (words & np.uint64(0xFFFFFFFF)).astype("<u4")
        ids, rows = batch.column("doc_id").to_numpy(), []
        for doc_id, a, b in zip(ids.tolist(), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            rows += [(doc_id, i, short[at:min(at + BLOCK, b)].tobytes()) for i, at in enumerate(range(a, b, BLOCK))]
        if rows:
            ids, numbers, words = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(numbers, pa.int64()),
                                              pa.array(words, pa.binary())], ["text_id", "block", "words"])


def align(words: np.ndarray, sources: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Which of ``words`` agree with the source along a chain of stretches (place, source place, end).

    Before the first stretch and after the last one, words are compared at the
    same distance.  If the gap between two stretches is longer in one text, its
    words follow the first stretch up to the place where most agree, then the second.
    """
    equal = np.zeros(len(words), dtype=bool)
    steps = anchors.tolist()
    begin, source, _ = steps[0]
    before = min(begin, source)
    equal[begin - before:begin] = words[begin - before:begin] == sources[source - before:source]
    for (a, b, end), (c, d, _) in zip(steps, steps[1:], strict=False):
        end -= max(0, end - c, b + end - a - d)  # neighbours may share a few words
        equal[a:end] = words[a:end] == sources[b:b + end - a]
        own, other = words[end:c], sources[b + end - a:d]
        n = min(len(own), len(other))
        if n:
            ahead, behind = own[:n] == other[:n], own[len(own) - n:] == other[len(other) - n:]
            gains = np.concatenate(([0], np.cumsum(ahead))) + np.concatenate((np.cumsum(behind[::-1])[::-1], [0]))
            turn = int(gains.argmax())
            equal[end:end + turn] = ahead[:turn]
            equal[c - n + turn:c] = behind[turn:]
    begin, source, _ = steps[-1]
    after = min(len(words) - begin, len(sources) - source)
    equal[begin:begin + after] = words[begin:begin + after] == sources[source:source + after]
    return equal


def joined_runs(runs_: list[tuple[int, int]], share: float) -> list[list[tuple[int, int]]]:
    """Join runs of equal words across the gaps that both sides make up for.

    A word that agrees counts 1 - share, another one -share.  In the result every
    beginning and every end of a group has a sum above zero (the maximal scoring
    subsequences of Ruzzo and Tompa), so unlike text separates its neighbours
    however long these are.
    """
    done: list = []
    found: list[tuple[float, float, int, int]] = []  # sums before and after, first and last run
    total, at = 0.0, runs_[0][0] if runs_ else 0
    for i, (begin, end) in enumerate(runs_):
        low = total - share * (begin - at)
        total, at, first = low + (1 - share + 1e-9) * (end - begin), end, i
        while True:
            j = next((j for j in range(len(found) - 1, -1, -1) if found[j][0] < low), -1)
            if j < 0:
                done += found  # nothing later reaches back beyond a new minimum
                found = []
            if j < 0 or found[j][1] >= total:
                break
            low, first = found[j][0], found[j][2]
            del found[j:]
        found.append((low, total, first, i))
    return [runs_[a:b + 1] for _, _, a, b in done + found]


def passages_in(equal: np.ndarray, agreement: float) -> tuple[list[tuple[int, int]], int, int]:
    """(begin, end) of the parts that agree in the given share of their words, and where agreement begins and ends at all.

    Gaps are bridged generously at first; a part that then agrees too little is cut
    at the gaps that a stricter share does not bridge.  Parts without an unchanged run are left out.
    """
    edges = np.flatnonzero(np.diff(np.concatenate(([0], equal.view(np.int8), [0])))).tolist()
    parts = [(list(zip(edges[::2], edges[1::2], strict=True)), 0)]
    found, low, high = [], len(equal), 0
    while parts:
        part, level = parts.pop()
        for group in joined_runs(part, agreement * BRIDGED[level]):
            begin, end = group[0][0], group[-1][1]
            if max(b - a for a, b in group) < LEAST_RUN:
                continue
            low, high = min(low, begin), max(high, end)
            if level + 1 == len(BRIDGED) or sum(b - a for a, b in group) >= agreement * (end - begin):
                found.append((begin, end))
            else:
                parts.append((group, level + 1))
    return sorted(found), low, high


def _align(agreement: float, reach: int):
    """The passages along each chain, or only the chain's number if the texts agree up to where they were read."""
    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, UNPACKED) for b in batches for at in range(0, b.num_rows, UNPACKED)):
            rows = []
            for row in batch.to_pylist():
                texts, shifts, goes_on = [], [], []
                for own, end in ((True, row["end"]), (False, row["source_end"])):
                    blocks = sorted((b["block"], b["words"]) for b in row["blocks"] if b["own"] == own)
                    texts.append(np.frombuffer(b"".join(w for _, w in blocks), dtype="<u4"))
                    shifts.append(blocks[0][0] * BLOCK)
                    goes_on.append(blocks[-1][0] == (end + reach) // BLOCK and len(blocks[-1][1]) == 4 * BLOCK)
                anchors = np.frombuffer(row["anchors"], dtype="<i4").reshape(-1, 3) - np.array([*shifts, shifts[0]])
                found, low, high = passages_in(align(*texts, anchors), agreement)
                # The text with fewer words on a side decides how far they were compared, and whether there is more.
                before, after = anchors[0, :2].tolist(), [len(t) - a for t, a in zip(texts, anchors[-1, :2].tolist(), strict=True)]
                more_before = all(shift > 0 for shift, n in zip(shifts, before, strict=True) if n == min(before))
                more_after = all(more for more, n in zip(goes_on, after, strict=True) if n == min(after))
                if (more_before and low - (before[0] - min(before)) < DIFFERENT
                        or more_after and len(texts[0]) - after[0] + min(after) - high < DIFFERENT):
                    rows.append((row["doc_id"], row["source_id"], None, None, row["chain"]))
                else:
                    rows += [(row["doc_id"], row["source_id"], begin + shifts[0], end + shifts[0], None) for begin, end in found]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows, strict=True)] or [pa.array([], pa.int64())] * 5,
                                             ["doc_id", "source_id", "begin", "end", "chain"])
    return aligned


def _compared(docs: DataFrame, chains: DataFrame, reach: int, agreement: float) -> DataFrame:
    """Align each chain's words and those up to ``reach`` words beyond it."""
    def wanted(text: str, begin: str, end: str, own: bool) -> DataFrame:
        first = F.floor(F.greatest(F.col(begin) - reach, F.lit(0)) / BLOCK)
        last = F.floor((F.col(end) + reach) / BLOCK)
        return chains.select("chain", F.lit(own).alias("own"), F.col(text).alias("text_id"),
                             F.explode(F.sequence(first, last)).alias("block"))

    blocks = docs.mapInArrow(_word_blocks, "text_id long, block long, words binary")
    asked = wanted("doc_id", "begin", "end", True).union(wanted("source_id", "source_begin", "source_end", False))
    # Size estimates do not see how many blocks a chain asks for, so both joins are told to sort.
    texts = asked.hint("merge").join(blocks, ["text_id", "block"]).groupBy("chain").agg(
        F.collect_list(F.struct("own", "block", "words")).alias("blocks"))
    return (chains.select("chain", "doc_id", "source_id", "end", "source_end", "anchors").hint("merge").join(texts, "chain")
            .mapInArrow(_align(agreement, reach), "doc_id long, source_id long, begin long, end long, chain long"))


def _spans(docs: DataFrame, chains: DataFrame, agreement: float, folder: str, name: str) -> DataFrame:
    """(doc_id, source_id, begin, end) of the passages along all chains, each compared as far as its texts agree."""
    aligned, reach, texts = None, REACH, docs
    while True:
        found = written(_compared(texts, chains, reach, agreement), folder, f"{name}-aligned-{reach}")
        ended = found.where("chain is null").drop("chain")
        aligned = ended if aligned is None else aligned.union(ended)
        unended = found.where("chain is not null").select("chain")
        left = unended.count()
        if not left:
            return aligned
        reach *= FURTHER
        chains = written(chains.join(unended, "chain", "left_semi"), folder, f"{name}-chains-{reach}")
        if left <= SENT_CHAINS:
            ids = chains.select("doc_id").union(chains.select("source_id")).distinct()
            texts = docs.join(F.broadcast(ids), "doc_id", "left_semi")


def _uncovered(chains: DataFrame, spans: DataFrame) -> DataFrame:
    """The chains that lie within none of the spans of their document."""
    by_place = Window.partitionBy("doc_id").orderBy("begin", F.col("chain").isNotNull())
    both = chains.unionByName(spans.select("doc_id", "begin", F.col("end").alias("covered")), allowMissingColumns=True)
    reached = F.coalesce(F.max("covered").over(by_place.rowsBetween(Window.unboundedPreceding, 0)), F.lit(-1))
    return both.withColumn("covered", reached).where(F.col("chain").isNotNull() & (F.col("covered") < F.col("end"))).drop("covered")


def repeated_passages(docs: DataFrame, least: int = PASSAGE_WORDS, agreement: float = AGREEMENT) -> DataFrame:
    """Passages of ``docs`` (doc_id, text) that repeat one of a document with a smaller doc_id.

    Returns doc_id, begin_word and end_word (from 0, end excluded; words are
    separated by ASCII white space), n_words and source_ids, the documents that hold
    the passage.  Passages that adjoin are one, so text that is taken from
    several documents counts as a whole.  A passage has at least ``least`` words.
    The first document that holds a passage does not repeat it.  Rows without id or text have no
    passages, and rows that share an id do not repeat each other.  If ids occur more than once,
    text_sha256 names the text that a passage is in; otherwise it is null.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "passages")
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")
    docs, names, bits = number_texts(docs, folder)
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // (48 << 20))
    matches = (docs.mapInArrow(_seeds(3 * tasks, bits), SEED_COLUMNS)
               .repartition(tasks, "fragment")
               .mapInArrow(partial(_matches, bits=bits), "doc_id long, source_id long, place int, source_place int"))
    chains = (matches.repartition(tasks, "doc_id")
              .mapInArrow(_chain, "doc_id long, source_id long, begin long, source_begin long, end long, "
                                  "source_end long, anchors binary, inner boolean"))
    chains = written(chains.withColumn("chain", F.monotonically_increasing_id()), folder, "chains")

    # Words that come more than once in a copied text are linked to other places too.  Such chains within a longer one are
    # compared only if no passage was found there.
    aligned = _spans(docs, chains.where("not inner"), agreement, folder, "outer")
    left = written(_uncovered(chains.where("inner"), aligned.where(F.col("end") - F.col("begin") >= least)), folder, "inner")
    aligned = aligned.union(_spans(docs, left, agreement, folder, "inner"))
    if names is None:
        aligned = aligned.withColumn("text_sha256", F.lit(None).cast("string"))
    else:
        sources = names.select(F.col("number").alias("source_id"), F.col("doc_id").alias("source"))
        aligned = (aligned.withColumnRenamed("doc_id", "number").join(names, "number").join(sources, "source_id")
                   .select("doc_id", F.col("source").alias("source_id"), "begin", "end", "text_sha256"))
    return _merge(aligned).where(F.col("n_words") >= least)


def _merge(passages: DataFrame) -> DataFrame:
    """Overlapping and adjoining passages of each text as one."""
    by_place = Window.partitionBy("doc_id", "text_sha256").orderBy("begin", "end", "source_id")
    before = F.max("end").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    return (passages.withColumn("starts", F.coalesce(F.col("begin") > before, F.lit(True)).cast("int"))
            .withColumn("number", F.sum("starts").over(by_place.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "text_sha256", "number")
            .agg(F.min("begin").alias("begin_word"), F.max("end").alias("end_word"),
                 F.sort_array(F.collect_set("source_id")).alias("source_ids"))
            .select("doc_id", "begin_word", "end_word", (F.col("end_word") - F.col("begin_word")).alias("n_words"),
                    "source_ids", "text_sha256"))


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the given passages cut out of their texts; all rows and columns stay."""
    own_id, own_text, own_cuts = (free_name(docs, name) for name in ("cut_id", "cut_text", "cuts"))
    cuts = (passages.groupBy(F.col("doc_id").alias(own_id), F.col("text_sha256").alias(own_text))
            .agg(F.sort_array(F.collect_list(F.struct("begin_word", "end_word"))).alias(own_cuts)))
    same_text = F.col(own_text).isNull() | (F.col(own_text) == F.sha2("text", 256))
    joined = docs.join(cuts, (F.col("doc_id").cast("long") == F.col(own_id)) & same_text, "left").drop(own_id, own_text)
    schema, columns = joined.schema, joined.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE):
            texts, cuts = batch.column("text"), batch.column(own_cuts).to_pylist()
            _, bounds, begins, ends = word_hashes(texts)
            kept = texts.to_pylist()
            for i in (i for i, c in enumerate(cuts) if c):
                data, at, parts = kept[i].encode(), 0, []
                first = bounds[i]
                for c in cuts[i]:
                    parts.append(data[at:begins[first + c["begin_word"]]])
                    at = ends[first + c["end_word"] - 1]
                kept[i] = b"".join([*parts, data[at:]]).decode()
            place = batch.schema.get_field_index("text")
            yield batch.set_column(place, batch.schema.field(place), pa.array(kept, texts.type))

    return joined.select(*(f"`{c}`" for c in columns)).mapInArrow(cut, schema).drop(own_cuts)
