"""Token ids of a corpus as Parquet files in document order, with selective reads.

A file set holds one row per document: its id, the number of its tokens and the
ids as a Parquet list column, dictionary-encoded (or delta-encoded where the
dictionary grows too large).  Row groups and pages are kept small, and the
writer's column and offset indexes let a reader take single documents, or only
the metadata columns, without touching the rest of the ids.

Files follow the order of document ids, so the position of any token in the
whole corpus is its position in the file plus what the files before it hold.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pathpulse.llm.arrow import slices
from pathpulse.llm.codec import worker_codec

FILE_COLUMNS = "doc_id long, part long, start_in_part long, n_tokens long, token_ids array<int>"
#: Row groups and pages of the files; version 2 delta-encodes integers that leave the dictionary.
WRITER_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "parquet.dictionary.page.size": str(1 << 20),
    "parquet.writer.version": "PARQUET_2_0",
}


def write_token_files(docs: DataFrame, path: str, tokenizer: bytes, end_id: int) -> None:
    """Encode every text of ``docs`` (doc_id, text) and write the ids to ``path``.

    ``tokenizer`` is the content of a tokenizers JSON file.  ``end_id`` closes each
    document.  A null or empty text holds that id alone.  Documents are written
    in ascending order of doc_id, nulls first; rows that share an id are ordered
    by their text's hash.  An empty table gives files without rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, part, start = worker_codec(shared.value), TaskContext.get().partitionId(), 0
        for batch in slices(batches, "text"):
            ids = [codec.encode_bytes(text) + end for text in batch.column("text").to_pylist()]
            counts = np.fromiter((len(x) // 4 for x in ids), np.int64, len(ids))
            bounds = np.concatenate(([0], np.cumsum(counts)))
            flat = pa.array(np.frombuffer(b"".join(ids), dtype="<i4"))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(np.full(len(ids), part)), pa.array(start + bounds[:-1]),
                pa.array(counts), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), flat),
            ], ["doc_id", "part", "start_in_part", "n_tokens", "token_ids"])
            start += int(bounds[-1])

    order = ["doc_id", "text_hash"]
    (docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
     .repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
     .mapInArrow(encode, FILE_COLUMNS)
     .write.options(**WRITER_OPTIONS).parquet(path))


def token_positions(spark: SparkSession, path: str) -> DataFrame:
    """(part, part_start): the ids that all files before a part hold.  Reads the counts only."""
    totals = spark.read.parquet(path).groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    return totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("part_start"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start, n_tokens and token_ids, where start counts the ids of all documents before."""
    files = spark.read.parquet(path)
    starts = F.broadcast(token_positions(spark, path))  # two numbers for each file
    return files.join(starts, "part").select(
        "doc_id", (F.col("part_start") + F.col("start_in_part")).alias("start"), "n_tokens", "token_ids")


def with_checksum(files: DataFrame) -> DataFrame:
    """Replace token_ids by ids_crc32, the CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("token_ids")
            bounds = lists.offsets.to_numpy()
            flat = memoryview(lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)).cast("B")
            crcs = [zlib.crc32(flat[4 * a:4 * b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("doc_id", "start", "n_tokens")] + [pa.array(crcs, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.mapInArrow(checksum, "doc_id long, start long, n_tokens long, ids_crc32 long")
