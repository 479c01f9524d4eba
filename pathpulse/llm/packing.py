"""Vector bin packing of token sequences for training.

Examples go into sequences that are limited in three ways at once: tokens,
segments (pieces of examples) and loss-bearing tokens.  The next example for a
sequence is the one whose demands point most nearly where the sequence has room
left: the largest dot product of demand and remaining capacity.  If none fits
whole, one is cut to fill the sequence, so that almost nothing is padded.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathpulse.llm.arrow import slices
from pathpulse.llm.codec import worker_codec

PIECE_COLUMNS = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                 "sequence_id long, offset long, loss_tokens long")
#: Examples among which a task chooses the next one.
POOL = 768


@dataclass(frozen=True)
class Limits:
    """What one sequence holds at most."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024


@dataclass
class Example:
    """The part of a document's ids that is not placed yet; its first ``context`` ids bear no loss."""

    doc_id: int | None
    ids: memoryview
    start: int
    total: int
    context: int

    @property
    def length(self) -> int:
        return self.total - self.start

    def fitting(self, tokens: int, loss: int) -> int:
        """How many of the next ids fit."""
        return min(self.length, tokens, max(0, self.context - self.start) + loss)

    def loss(self, length: int) -> int:
        return max(0, self.start + length - max(self.start, self.context))


class Packer:
    """Places examples into sequences; pieces are tuples in the order of PIECE_COLUMNS."""

    def __init__(self, limits: Limits, first_sequence: int = 0):
        self.limits, self.sequence = limits, first_sequence
        self.pool: list[Example] = []
        self.pieces: list[tuple] = []

    def add(self, example: Example) -> None:
        while example.length >= self.limits.tokens and \
                example.fitting(self.limits.tokens, self.limits.loss_tokens) == self.limits.tokens:
            self._place(example, self.limits.tokens, 0)
            self.sequence += 1
        if example.length:
            self.pool.append(example)
        if len(self.pool) >= POOL:
            self._fill(POOL // 2)

    def finish(self) -> None:
        self._fill(0)

    def _place(self, example: Example, length: int, offset: int) -> None:
        begin = example.start
        self.pieces.append((example.doc_id, begin, length, zlib.crc32(example.ids[4 * begin:4 * (begin + length)]),
                            example.total, self.sequence, offset, example.loss(length)))
        example.start += length

    def _fill(self, keep: int) -> None:
        """Fill sequences until at most ``keep`` examples wait."""
        pool, limits = self.pool, self.limits
        demand = np.array([(e.length, 1, e.loss(e.length)) for e in pool], dtype=float).reshape(-1, 3)
        scale = np.array([limits.tokens, limits.segments, limits.loss_tokens], dtype=float)
        waiting = len(pool)
        while waiting > keep:
            room = np.array([limits.tokens, limits.segments, limits.loss_tokens])
            left = int(demand[:, 0].sum())
            if left < limits.tokens:  # the last ids: a power of two needs no padding
                room[0] = 1 << (left.bit_length() - 1)
            offset = 0
            while room[0] > 0 and room[1] > 0 and waiting:
                score = demand @ (room / scale ** 2)
                fits = (demand <= room).all(axis=1) & (demand[:, 0] > 0)
                if room[1] == 1:  # the last segment has to fill the rest
                    fits &= demand[:, 0] == room[0]
                i = int(np.argmax(np.where(fits, score, -1.0)))
                if not fits[i]:
                    i = int(np.argmax(score * (demand[:, 0] > 0)))
                length = pool[i].fitting(int(room[0]), int(room[2]))
                if length == 0:
                    break
                loss = pool[i].loss(length)
                self._place(pool[i], length, offset)
                offset += length
                room -= (length, 1, loss)
                rest = pool[i].length
                demand[i] = (rest, 1, pool[i].loss(rest)) if rest else 0
                waiting -= not rest
            self.sequence += 1
        self.pool = [e for e in pool if e.length]


def pack(docs: DataFrame, tokenizer: bytes, end_id: int, limits: Limits = Limits()) -> DataFrame:
    """One row for each piece of a document and the sequence that holds it.

    Takes doc_id and text, and context_tokens where the first ids of a document
    (a prompt) bear no loss.  Every id lies in exactly one piece; a null or empty
    text consists of ``end_id`` alone.  Each task packs what it reads, so no ids
    are shuffled, and leaves no sequence padded unless a limit other than tokens
    closes it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], dtype="<u4").tobytes()
    context = F.col("context_tokens").cast("long") if "context_tokens" in docs.columns else F.lit(0).cast("long")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = worker_codec(shared.value)
        packer = Packer(limits, TaskContext.get().partitionId() << 36)
        for batch in slices(batches, "text"):
            for doc_id, text, prompt in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "prompt")),
                                            strict=True):
                ids = codec.encode_bytes(text) + end
                packer.add(Example(doc_id, memoryview(ids), 0, len(ids) // 4, prompt or 0))
            yield from rows(packer)
        packer.finish()
        yield from rows(packer)

    names = [c.split()[0] for c in PIECE_COLUMNS.split(", ")]

    def rows(packer: Packer) -> Iterator[pa.RecordBatch]:
        if packer.pieces:
            columns = [pa.array(c, pa.int64()) for c in zip(*packer.pieces, strict=True)]
            packer.pieces = []
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select(F.col("doc_id").cast("long"), "text", context.alias("prompt")).mapInArrow(place, PIECE_COLUMNS)
