"""Encode every text with a BPE tokenizer and decode the ids again."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from pathpulse.llm.arrow import slices
from pathpulse.llm.codec import worker_codec


def encode_and_decode(docs: DataFrame, tokenizer: bytes) -> DataFrame:
    """Digests of each text's ids and of the text that they decode to.

    Takes doc_id and text; returns doc_id, n_tokens, ids_sha256 (of the decimal
    ids joined by one space) and decoded_sha256 (of the decoded text in UTF-8).
    A null or empty text has no ids and decodes to the empty text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = worker_codec(shared.value)
        decimal = [str(i) for i in range(len(codec.names))]
        for batch in slices(batches, "text"):
            counts, ids_digests, text_digests = [], [], []
            for text in batch.column("text").to_pylist():
                ids = codec.encode(text)
                counts.append(len(ids))
                ids_digests.append(hashlib.sha256(" ".join(map(decimal.__getitem__, ids.tolist())).encode()).hexdigest())
                text_digests.append(hashlib.sha256(codec.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()),
                 pa.array(text_digests, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return (docs.selectExpr("cast(doc_id as long) doc_id", "text")
            .mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"))
