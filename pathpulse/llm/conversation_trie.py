"""The trie of conversation prefixes: which conversations begin with the same turns, and what sharing them saves.

Conversations are sorted by the digests of their turns, so those below one node
are neighbours.  The turns that neighbours share are edges; taken from the
deepest up, each edge merges two groups of neighbours (union-find), and every
merge is a node where conversations part.  Each partition of the sorted
conversations builds its own forest.  Only nodes that reach over a partition's
edge are left open; their partial sums are merged over all partitions.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pathpulse.operators.components import written
from pathpulse.session import new_run_dir

#: Bytes of a turn's digest in the sort key.
TURN = 16
NO_ENDS = sha256(b"").hexdigest()
FOREST_COLUMNS = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
                  "saved_tokens long, ends_sha256 string, node binary, parent binary, part int, ends binary")


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two conversations have in common from the beginning."""
    size = min(len(a), len(b))
    if a[:size] == b[:size]:
        return size // TURN
    differ = np.frombuffer(a, "u8", size // 8) != np.frombuffer(b, "u8", size // 8)
    return int(differ.argmax()) * 8 // TURN


def prefix_names(key: bytes, depth: int) -> list[bytes]:
    """A name for each of the prefixes of 0 to ``depth`` turns, the same in every partition."""
    state, names = md5(), []
    for at in range(0, (depth + 1) * TURN, TURN):
        names.append(state.digest())
        state.update(key[at:at + TURN])
    return names


class Groups:
    """Union-find over sorted neighbours; a group knows its first and last row and its smallest id."""

    def __init__(self, ids: list[int]):
        self.above = list(range(len(ids)))
        self.first, self.last, self.lowest = self.above[:], self.above[:], ids[:]

    def find(self, row: int) -> int:
        above = self.above
        while above[row] != row:
            above[row] = row = above[above[row]]
        return row

    def merge(self, a: int, b: int) -> tuple[int, int]:
        """Merge the groups of two neighbours, a before b; returns the group that stays and the one that goes."""
        a, b = self.find(a), self.find(b)
        stays, goes = (a, b) if self.last[a] - self.first[a] >= self.last[b] - self.first[b] else (b, a)
        self.above[goes] = stays
        self.first[stays], self.last[stays] = self.first[a], self.last[b]
        self.lowest[stays] = min(self.lowest[a], self.lowest[b])
        return stays, goes


def forest(keys: list[bytes], ids: list[int], words: list[list[int]], before: int, after: int, part: int) -> Iterator[tuple]:
    """The nodes over one partition's sorted conversations, as rows of FOREST_COLUMNS.

    ``before`` and ``after`` are the turns that the first conversation shares with
    the one before the partition, and the last one with the next; -1 if there is none.
    All sums of a node count each conversation, and each new node, where it first
    stands in the order, so that the parts of an open node add up.
    """
    n = len(keys)
    lengths = [len(key) // TURN for key in keys]
    shared = [before, *(shared_turns(a, b) for a, b in zip(keys, keys[1:], strict=False)), after]
    sums = [np.concatenate(([0], np.cumsum(w, dtype=np.int64))).tolist() for w in words]
    total = np.concatenate(([0], np.cumsum([s[-1] for s in sums]))).tolist()
    # Words of the nodes that each conversation adds to the trie, and conversations that nothing goes on from.
    new = np.concatenate(([0], np.cumsum([s[-1] - s[max(0, d)] for s, d in zip(sums, shared, strict=False)]))).tolist()
    leaves = np.concatenate(([0], np.cumsum([d < size for d, size in zip(shared[1:], lengths, strict=True)]))).tolist()
    left, right = prefix_names(keys[0], max(0, before)), prefix_names(keys[-1], max(0, after))
    groups = Groups(ids)
    waiting: list[list] = [[] for _ in keys]  # each group's topmost node, until its parent is known
    children: dict[int, int] = {}

    def name(first: int, last: int, depth: int) -> bytes | None:
        """The name of an open node; others need none."""
        if first == 0 and depth <= before:
            return left[depth]
        return right[depth] if last == n - 1 and depth <= after else None

    def nodes(group: int, depth: int) -> Iterator[tuple]:
        """The nodes of a group, from ``depth`` up to where it merges with a neighbour."""
        first, last, lowest = groups.first[group], groups.last[group], groups.lowest[group]
        top = max(shared[first] if first else -1, shared[last + 1] if last < n - 1 else -1)
        if top >= depth:
            return
        own = name(first, last, depth)
        for row in waiting[group]:
            row[2], row[9] = (lowest, None) if own is None else (None, own)
            yield tuple(row)
        end = first
        while end <= last and lengths[end] == depth:
            end += 1
        ends, size, steps = ids[first:end], last - first + 1, sums[first]
        for d in range(depth, top, -1):
            own, begins = name(first, last, d), first > 0 or d > before
            done = steps[max(0, d - 1)]
            added = new[last + 1] - new[first + 1] + (steps[-1] - done if begins else new[1])
            row = [lowest, d, None, size, children.get(group, 0) + (shared[first] <= d < lengths[first]),
                   leaves[last + 1] - leaves[first], total[last + 1] - total[first] - size * done - added,
                   None if own is not None else sha256(",".join(map(str, ends)).encode()).hexdigest() if ends else NO_ENDS,
                   own, None, part, np.array(ends, "<i8").tobytes() if own is not None else None]
            ends = []
            children.pop(group, None)
            if d > top + 1:
                parent = name(first, last, d - 1)
                row[2], row[9] = (lowest, None) if parent is None else (None, parent)
                yield tuple(row)
            else:
                waiting[group] = [row]

    for i in range(n):
        yield from nodes(i, lengths[i])
    edges = sorted(range(1, n), key=lambda i: -shared[i])
    for i in edges:
        stays, goes = groups.merge(i - 1, i)
        waiting[stays] += waiting[goes]
        waiting[goes] = []
        children[stays] = children.pop(stays, 0) + children.pop(goes, 0) + (lengths[i] > shared[i])
        # Groups that merge at one depth make one node, so it is made once no further edge there touches the group.
        yield from nodes(stays, shared[i])
    for group in range(n):
        yield from (tuple(row) for row in waiting[group])


def _forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The forest of each partition, which come one after the other."""
    def made(rows: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(rows)
        before, after, part = (table[c][0].as_py() for c in ("before", "after", "part"))
        found: list[tuple] = []
        for row in forest(table["key"].to_pylist(), table["conv_id"].to_pylist(), table["words"].to_pylist(), before, after, part):
            found.append(row)
            if len(found) == 20_000:
                yield packed(found)
                found = []
        if found:
            yield packed(found)

    names = [c.split()[0] for c in FOREST_COLUMNS.split(", ")]
    kinds = [{"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}[c.split()[1]]
             for c in FOREST_COLUMNS.split(", ")]

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    held: list[pa.RecordBatch] = []
    for batch in batches:
        parts = batch.column("part").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(parts)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if held and b > a and held[-1].column("part")[0].as_py() != parts[a]:
                yield from made(held)
                held = []
            if b > a:
                held.append(batch.slice(a, b - a))
    if held:
        yield from made(held)


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns that each partition's outer conversations share with its neighbours."""
    for batch in batches:
        rows = batch.to_pylist()
        shared = [[-1 if r[other] is None else shared_turns(r[own], r[other]) for r in rows]
                  for own, other in (("lowest", "previous"), ("highest", "following"))]
        yield pa.RecordBatch.from_arrays([batch.column("part"), *(pa.array(x, pa.int32()) for x in shared)],
                                         ["part", "before", "after"])


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over the ids that end at each open node, read part by part."""
    node, state, done = None, None, []
    for batch in batches:
        for name, ends in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist(), strict=True):
            text = ",".join(map(str, np.frombuffer(ends, "<i8").tolist())).encode()
            if name != node:
                if node is not None:
                    done.append((node, state.hexdigest()))
                node, state = name, sha256(text)
            else:
                state.update(b"," + text)
    if node is not None:
        done.append((node, state.hexdigest()))
    if done:
        names, hashes = zip(*done, strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.binary()), pa.array(hashes)], ["node", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, partitions: int | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    Two turns are the same if role and text are; null counts as empty.  Turns are taken in the order of
    ``turn``, null first, those with the same number in a fixed order.  ``conversations`` (conv_id) may
    name further ones, without turns.  Rows without conv_id are left out, other columns ignored, and an
    empty table gives no rows.

    A node of depth d stands for d turns; its members are the conversations that begin with them.
    Returns conv_id, the smallest member; depth; parent_conv_id, that of the node one turn shorter (null
    for the root); n_convs, the members; n_children; n_leaves, the nodes without children at or below it;
    saved_tokens, the words (separated by ASCII white space) that need no second processing if the turns
    at and below the node are processed once for all conversations; and ends_sha256, over the ids of the
    members without further turns, ascending and joined by commas.

    Turns travel as digests of 16 bytes, never as texts.  One conversation's digests are one row, so it
    may have millions of turns, but not billions.
    """
    spark = turns.sparkSession
    folder = new_run_dir(spark, "conversation-trie")
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    step = F.struct("turn", digest.alias("digest"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    keys = (turns.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id"))
            .agg(F.sort_array(F.collect_list(step)).alias("steps"))
            .select("conv_id", F.unhex(F.array_join("steps.digest", "")).alias("key"), F.col("steps.words").alias("words")))
    if conversations is not None:
        others = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct()
        keys = others.join(keys, "conv_id", "full").select(
            "conv_id", F.coalesce("key", F.expr("X''")).alias("key"), F.coalesce("words", F.array().cast("array<int>")).alias("words"))
    keys = written(keys, folder, "keys")  # the range partitioning reads them twice
    placed = written(keys.repartitionByRange(partitions, "key", "conv_id").withColumn("part", F.spark_partition_id()),
                     folder, "placed")
    in_order = Window.orderBy("part")  # one row for each partition
    edges = (placed.groupBy("part").agg(F.min("key").alias("lowest"), F.max("key").alias("highest"))
             .withColumns({"previous": F.lag("highest").over(in_order), "following": F.lead("lowest").over(in_order)})
             .mapInArrow(_edges, "part int, before int, after int"))
    nodes = written(placed.join(edges, "part").repartition(partitions, "part").sortWithinPartitions("part", "key", "conv_id")
                    .mapInArrow(_forests, FOREST_COLUMNS), folder, "nodes")

    parts = nodes.where("node is not null")
    ends = (parts.where("length(ends) > 0").select("node", "part", "ends").repartition(partitions, "node")
            .sortWithinPartitions("node", "part").mapInArrow(_hash_ends, "node binary, ends_sha256 string"))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    opened = written(parts.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), *sums,
                                               F.max("parent").alias("parent")).join(ends, "node", "left"), folder, "open")
    parents = opened.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    whole = nodes.where("node is null").select(*columns, "parent").unionByName(
        opened.withColumn("parent_conv_id", F.lit(None).cast("long")).select(*columns, "parent"))
    below = (whole.where("parent is not null").join(parents, "parent")
             .select(*(F.col("above").alias(c) if c == "parent_conv_id" else c for c in columns)))
    return whole.where("parent is null").select(*columns).union(below).fillna(NO_ENDS, "ends_sha256")
