"""Helpers for Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def text_bounds(texts: pa.Array) -> np.ndarray:
    """Where each text begins in the array's byte buffer, and where the last one ends."""
    kind = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    return np.frombuffer(texts.buffers()[1], dtype=kind)[texts.offset:texts.offset + len(texts) + 1]


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batches' rows in runs of about ``limit`` bytes of ``column``, so that long texts do not add up."""
    for batch in batches:
        begin = 0
        bounds = text_bounds(batch.column(column)) if batch.num_rows else []
        while begin < batch.num_rows:
            end = max(begin + 1, int(np.searchsorted(bounds, bounds[begin] + limit, side="right")) - 1)
            yield batch.slice(begin, end - begin)
            begin = end
