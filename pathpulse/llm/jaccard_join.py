"""Near-duplicate documents by an exact Jaccard join of word-shingle sets.

The global order of shingles is cut into fragments, and every document's set is
cut with it.  Each fragment is worked on by itself and yields partial counts,
which are summed:

1. How many of a set's shingles occur in any other set.  A set that shares less
   than the threshold can have no partner and leaves.
2. Of each remaining shingle, the leader: the set among its holders that shares
   most.  The partial counts of (set, leader) pairs, summed, say which leaders
   cover a set.  Two sets above the threshold have so much in common that the
   leaders covering most of each must overlap, so it suffices to compare sets
   under a common leader, and hardly any set has more than one or two.
3. Sets under one leader are compared in blocks, so that a very large group is
   spread over many tasks; a block yields one link for each set, not all pairs.

Equal sets are one throughout, whatever the number of their copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pathpulse.llm.arrow import slices
from pathpulse.operators.components import connected_components, written
from pathpulse.llm.shingles import mix, shingle_sets
from pathpulse.session import new_run_dir

SHINGLE_WORDS = 5
#: Two sets link if 100 * intersection >= PERCENT * union.
PERCENT = 80
#: Fragments of the global order: a fixed number, so that sets are cut alike at every size, until a fragment
#: would hold more than so many shingles.
FRAGMENTS = 128
FRAGMENT_SHINGLES = 4_000_000
#: Shingles that one task holds on average, and sets that it compares with as many others.
TASK_SHINGLES = 2_000_000
BLOCK = 400
#: Bytes of text hashed at once; this takes some 50 times as much memory.
SLICE = 2 << 20
#: Set signatures a task remembers in order to send copies only once; others are merged later.
SEEN = 1_000_000


def signatures(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit signature of each set; equal sets have equal ones."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64)))
    return mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def starts_of_runs(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate((np.ones(min(1, len(values)), bool), values[1:] != values[:-1])))


def runs(values: np.ndarray) -> list[tuple[int, int]]:
    """(begin, end) of each run of equal values."""
    begins = starts_of_runs(values).tolist()
    return list(zip(begins, begins[1:] + [len(values)], strict=True)) if begins else []


def _describe(words: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE):
            shingles, bounds = shingle_sets(batch.column("text"), words)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(bounds)),
                                              pa.array(signatures(shingles, bounds))], ["doc_id", "size", "sig"])
    return describe


def _cut(words: int, fragments: int):
    """Each set's shingles by fragment: the sets' signatures, how many shingles each has there, and these."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in slices(batches, "text", SLICE):
            shingles, bounds = shingle_sets(batch.column("text"), words)
            sigs, sizes = signatures(shingles, bounds), np.diff(bounds)
            new = np.zeros(len(sigs), dtype=bool)
            for i, sig in enumerate(sigs.tolist()):
                if sizes[i] and sig not in seen:
                    new[i] = True
                    if len(seen) < SEEN:
                        seen.add(sig)
            owners = np.repeat(np.arange(len(sigs), dtype=np.int32), sizes)
            shingles, owners = shingles[new[owners]], owners[new[owners]]
            fragment = ((shingles >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)).astype(np.int32)
            order = np.argsort(fragment, kind="stable")
            shingles, owners, fragment = shingles[order], owners[order], fragment[order]
            rows = []
            for a, b in runs(fragment):
                starts = starts_of_runs(owners[a:b])
                lengths = np.diff(np.append(starts, b - a)).astype(np.uint32)
                rows.append((int(fragment[a]), sigs[owners[a:b][starts]].tobytes(), lengths.tobytes(), shingles[a:b].tobytes()))
            if rows:
                ids, *binary = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int32()), *(pa.array(x, pa.binary()) for x in binary)],
                                                 ["fragment", "sigs", "lengths", "shingles"])
    return cut


def _joined(batches: Iterator[pa.RecordBatch], column: str, kind: str) -> list[np.ndarray]:
    return [np.frombuffer(x.as_py(), dtype=kind) for b in batches for x in b.column(column)]


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles that several sets hold, by set; one of the task's fragments at a time."""
    fragments: dict[int, list[pa.RecordBatch]] = {}
    for batch in batches:
        for i, fragment in enumerate(batch.column("fragment").to_pylist()):
            fragments.setdefault(fragment, []).append(batch.slice(i, 1))
    for fragment in list(fragments):
        yield from _shared_in(fragments.pop(fragment))


def _shared_in(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shingles = np.concatenate(_joined(batches, "shingles", "u8"))
    owners = np.repeat(np.concatenate(_joined(batches, "sigs", "i8")), np.concatenate(_joined(batches, "lengths", "u4")))
    order = np.argsort(shingles)
    shingles, owners = shingles[order], owners[order]
    same = shingles[1:] == shingles[:-1]
    several = np.concatenate((same, [False])) | np.concatenate(([False], same))
    shingles, owners = shingles[several], owners[several]
    order = np.lexsort((shingles, owners))
    shingles, owners = shingles[order], owners[order]
    # Copies that different tasks sent are still there twice, and do not count as several sets.
    once = np.concatenate((np.ones(min(1, len(owners)), bool), (owners[1:] != owners[:-1]) | (shingles[1:] != shingles[:-1])))
    shingles, owners = shingles[once], owners[once]
    _, inverse, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    shingles, owners = shingles[counts[inverse] > 1], owners[counts[inverse] > 1]
    begins = starts_of_runs(owners)
    ends = np.append(begins[1:], len(owners)).astype(np.int64)
    part = TaskContext.get().partitionId()
    for i in range(0, len(begins), 50_000):
        a, b = begins[i:i + 50_000], ends[i:i + 50_000]
        offsets = pa.py_buffer(((np.append(a, b[-1]) - a[0]) * 8).astype(np.int32).tobytes())
        data = pa.py_buffer(shingles[a[0]:b[-1]].tobytes())
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(a), part, np.int32)), pa.array(owners[a]), pa.array((b - a).astype(np.int64)),
             pa.Array.from_buffers(pa.binary(), len(a), [None, offsets, data])], ["part", "sig", "shared", "shingles"])


def _leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of each set's shingles each leader leads, in one task's fragments."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    lists = _joined(batches, "shingles", "u8")
    lengths = np.fromiter(map(len, lists), np.int64, len(lists))
    sigs, rank = (np.repeat(np.concatenate([b.column(c).to_numpy() for b in batches]), lengths) for c in ("sig", "rank"))
    shingles = np.concatenate(lists)
    order = np.lexsort((sigs, -rank, shingles))
    shingles, sigs = shingles[order], sigs[order]
    starts = starts_of_runs(shingles)
    sizes = np.diff(np.append(starts, len(shingles)))
    leaders, several = np.repeat(sigs[starts], sizes), np.repeat(sizes > 1, sizes)
    pairs, counts = np.unique(np.stack((sigs[several], leaders[several])), axis=1, return_counts=True) \
        if several.any() else (np.zeros((2, 0), np.int64), np.zeros(0, np.int64))
    yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1]), pa.array(counts.astype(np.int64))],
                                     ["sig", "leader", "led"])


def link_block(sigs: np.ndarray, sizes: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first one that a chain of links within the block leads to."""
    n = len(sigs)
    owners = np.repeat(np.arange(n), list(map(len, sets)))
    _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    useful = counts > 1
    columns, owners = (np.cumsum(useful) - 1)[columns[useful[columns]]], owners[useful[columns]]
    order = np.argsort(columns, kind="stable")
    columns, owners = columns[order], owners[order]
    overlap = np.zeros((n, n), dtype=np.float64)
    width = 4096
    for first in range(0, int(useful.sum()), width):
        a, b = np.searchsorted(columns, (first, first + width))
        held = np.zeros((n, width), dtype=np.float32)
        held[owners[a:b], columns[a:b] - first] = 1
        overlap += held @ held.T
    linked = 100 * overlap >= percent * (sizes[:, None] + sizes[None, :] - overlap)
    np.fill_diagonal(linked, True)
    labels = np.arange(n)
    while True:
        lower = np.where(linked, labels[None, :], n).min(axis=1)
        lower = lower[lower]
        if (lower == labels).all():
            return sigs[labels]
        labels = lower


def _compare(percent: int):
    def compare(table: pa.Table) -> pa.Table:
        sets = [np.concatenate([np.frombuffer(p, "u8") for p in parts]) for parts in table["shingles"].to_pylist()]
        sigs = table["sig"].to_numpy()
        first = link_block(sigs, table["size"].to_numpy(), sets, percent)
        linked = first != sigs
        return pa.table({"a": sigs[linked], "b": first[linked]})
    return compare


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id that links lead to, the document itself
    included.  A text of fewer than ``words`` words has its whole sequence as one
    shingle; a null text or one without words has none and links with nothing.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "jaccard-join")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    described = written(docs.mapInArrow(_describe(words), "doc_id long, size long, sig long"), folder, "documents")
    total = described.agg(F.sum("size")).first()[0] or 0
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // TASK_SHINGLES)

    # 1. Which shingles are shared, and which sets share enough of theirs.
    shared = (docs.mapInArrow(_cut(words, max(FRAGMENTS, total // FRAGMENT_SHINGLES)), "fragment int, sigs binary, lengths binary, shingles binary")
              .repartition(tasks, "fragment")
              .mapInArrow(_shared, "part int, sig long, shared long, shingles binary"))
    shared = written(shared, folder, "shared")
    sizes = described.where("size > 0").groupBy("sig").agg(F.first("size").alias("size"))
    able = (shared.groupBy("sig").agg(F.sum("shared").alias("shared")).join(sizes, "sig")
            .where(F.col("shared") * 100 >= F.col("size") * percent)
            .select("sig", "size", (F.col("shared") / F.col("size")).alias("rank")))
    able = written(able, folder, "able")
    segments = written(shared.drop("shared").join(able, "sig"), folder, "segments")

    # 2. The leaders that cover each set: what they leave out of two linked sets is less than these have in common.
    led = (segments.repartition(tasks, "part").mapInArrow(_leaders, "sig long, leader long, led long")
           .groupBy("sig", "leader").agg(F.sum("led").alias("led")).join(able.drop("rank"), "sig"))
    by_set = Window.partitionBy("sig").orderBy(F.desc("led"), "leader")
    uncovered = F.sum("led").over(Window.partitionBy("sig")) - F.sum("led").over(by_set) + F.col("led")
    members = (led.withColumn("uncovered", uncovered).where(F.col("uncovered") * 200 >= F.col("size") * percent)
               .select("leader", "sig"))
    members = written(members, folder, "members")

    # 3. Compare the sets under each leader, block by block.
    groups = written(members.groupBy("leader").agg(F.count("*").alias("members")).where("members > 1"), folder, "groups")
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    placed = (members.join(groups, "leader").withColumn("own", F.pmod(F.xxhash64("sig"), blocks).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
              .select("sig", "leader", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    sets = segments.groupBy("sig", "size").agg(F.collect_list("shingles").alias("shingles"))
    links = (placed.join(sets, "sig").groupBy("leader", "low", "high")
             .applyInArrow(_compare(percent), "a long, b long"))
    components = connected_components(links)

    found = described.join(components, described.sig == components.node, "left").select(
        "doc_id", "size", F.when(F.col("size") > 0, F.coalesce("component", "sig")).alias("component"))
    found = written(found, folder, "found")
    first = written(found.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("first")),
                    folder, "first")
    return found.join(first, "component", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("first", "doc_id").alias("component_id"))
