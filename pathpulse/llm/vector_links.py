"""Near-duplicate embeddings by randomly rotated binary codes.

A vector is rotated at random and reduced to the signs of its coordinates.  With
one stored number, the code's inner product with the vector itself, the code
gives an unbiased estimate of the vector's inner product with any other, and a
bound on the estimate's error.  Only pairs whose bound reaches the threshold are
computed exactly, so no pair below it is ever linked.

Several rotations give several codes.  The first bits of each are a bucket, and
vectors are compared if they share one; the number of rotations follows from the
share of pairs at the threshold that may be missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathpulse.operators.components import connected_components, written
from pathpulse.session import new_run_dir

COSINE = 0.9
#: The share of pairs exactly at the threshold that meet in some bucket; closer pairs meet more often.
RECALL = 0.96
#: Standard deviations of the estimate's error that the bound covers.
DEVIATIONS = 4.0
#: Vectors that a bucket holds on average, and that one task compares with as many others.
BUCKET = 64
BLOCK = 1000


@cache
def rotation(dimensions: int, number: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every process."""
    random = np.random.Generator(np.random.PCG64([dimensions, number]))
    q, r = np.linalg.qr(random.standard_normal((dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def tables_needed(bits: int, cosine: float = COSINE, recall: float = RECALL) -> int:
    """Rotations after which two vectors at the threshold have met with the given probability."""
    meet = (1 - math.acos(cosine) / math.pi) ** bits
    return math.ceil(math.log(1 - recall) / math.log(1 - meet))


def unit(vectors: np.ndarray) -> np.ndarray:
    # Scaled first, so that squares neither overflow nor vanish.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _usable(vectors: list) -> np.ndarray:
    """Which vectors have a direction: not null, not zero, and only finite components."""
    return np.array([v is not None and len(v) > 0 and None not in v and bool(np.isfinite(v).all()) and any(v)
                     for v in vectors], dtype=bool)


def _flag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(_usable(batch.column("embedding").to_pylist()))],
                                         ["vec_id", "embedding", "usable"])


def _buckets(bits: int, tables: int):
    """The bucket of each vector under each rotation."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = 1 << np.arange(bits)
        for batch in batches:
            vectors = batch.column("embedding").to_pylist()
            keys: list = [None] * len(vectors)
            by_size: dict[int, list[int]] = {}
            for i, v in enumerate(vectors):
                by_size.setdefault(len(v), []).append(i)
            for size, rows in by_size.items():
                own = unit(np.array([vectors[i] for i in rows], dtype=float))
                # Spaces with few dimensions have fewer bits to a rotation.
                found = np.stack([(own @ rotation(size, t)[:, :bits] > 0) @ weights[:min(bits, size)]
                                  for t in range(tables)], axis=1)
                for i, key in zip(rows, found.tolist(), strict=True):
                    keys[i] = key
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.list_(pa.int64()))],
                                             [*batch.schema.names, "keys"])
    return assign


def candidates(vectors: np.ndarray, threshold: float) -> np.ndarray:
    """Pairs (i, j) whose inner product may reach the threshold, by codes and error bounds."""
    size = vectors.shape[1]
    turned = (vectors @ rotation(size, 0)).astype(np.float32)
    codes = np.where(turned > 0, np.float32(1), np.float32(-1)) / np.float32(math.sqrt(size))
    factor = np.einsum("ij,ij->i", codes, turned)
    estimate = (turned @ codes.T) / factor
    bound = DEVIATIONS * np.sqrt((1 / factor ** 2 - 1).clip(0) / max(1, size - 1)) + 1e-5
    return np.argwhere(estimate + bound >= threshold)


def _link(cosine: float):
    def link(table: pa.Table) -> pa.Table:
        ids, weight, own = (table[c].to_numpy() for c in ("vec_id", "weight", "own"))
        keys = np.array(table["keys"].to_pylist())
        number, low, high = (table[c][0].as_py() for c in ("number", "low", "high"))
        vectors = unit(np.array(table["embedding"].to_pylist(), dtype=float))
        i, j = candidates(vectors, cosine).T
        exact = np.concatenate([np.einsum("ij,ij->i", vectors[i[a:a + 50_000]], vectors[j[a:a + 50_000]])
                                for a in range(0, len(i), 50_000)] or [np.zeros(0)])
        # A pair belongs to the first bucket that it shares, and there to the blocks of its two vectors.
        new = (exact >= cosine) & (i != j) & ((own[i] != own[j]) | (low == high))
        i, j = i[new], j[new]
        new = ~(keys[i, :number] == keys[j, :number]).any(axis=1)
        i, j = i[new], j[new]
        # Both directions have estimates of their own: a pair counts if either finds it.
        pairs = np.unique(np.concatenate((i * len(ids) + j, j * len(ids) + i)))
        i, j = pairs // max(1, len(ids)), pairs % max(1, len(ids))
        links = np.bincount(i, weights=weight[j], minlength=len(ids)).astype(np.int64)
        root = np.arange(len(ids))
        while True:
            lower = root.copy()
            np.minimum.at(lower, i, root[j])
            lower = lower[lower]
            if (lower == root).all():
                break
            root = lower
        found = links > 0
        return pa.table({"vec_id": ids[found], "links": links[found], "root": ids[root[found]]})
    return link


def near_duplicate_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding).

    n_links counts the other vectors found at the threshold or above;
    component_id is the smallest vec_id that links lead to, the vector itself
    included; kept is true for that one.  Vectors that are null, empty or zero, or hold
    null or non-finite components, link with nothing, and so do vectors of
    different lengths.
    """
    spark = vectors.sparkSession
    folder = new_run_dir(spark, "vector-links")
    vectors = (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
               .mapInArrow(_flag, "vec_id long, embedding array<double>, usable boolean")
               .withColumn("same", F.when(F.col("usable"), F.sha2(F.to_json(F.struct("embedding")), 256))))
    vectors = written(vectors, folder, "vectors")
    # Equal vectors are one, with a weight.
    distinct = vectors.where("usable").groupBy("same").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("weight"), F.first("embedding").alias("embedding"))
    distinct = written(distinct, folder, "distinct")
    bits = max(4, min(16, math.ceil(math.log2(max(1, distinct.count()) / BUCKET))))
    schema = "vec_id long, weight long, embedding array<double>, keys array<long>"
    placed = (distinct.drop("same").mapInArrow(_buckets(bits, tables_needed(bits, cosine)), schema)
              .select("*", F.size("embedding").alias("length"), F.posexplode("keys").alias("number", "bucket")))
    bucket = ["number", "bucket", "length"]
    sizes = placed.groupBy(*bucket).agg(F.count("*").alias("members")).where("members > 1")
    sizes = written(sizes, folder, "sizes")
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    pairs = (placed.join(sizes, bucket).withColumn("own", F.pmod(F.xxhash64("vec_id"), blocks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("members", "other"))
    found = pairs.groupBy(*bucket, "low", "high").applyInArrow(_link(cosine), "vec_id long, links long, root long")
    found = written(found, folder, "found")
    components = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    decided = (distinct.select("same", "vec_id", "weight").join(links, "vec_id", "left")
               .join(components, F.col("vec_id") == F.col("node"), "left")
               .select("same", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("links"),
                       F.coalesce("component", "vec_id").alias("component")))
    decided = written(decided, folder, "decided")
    return (vectors.select("vec_id", "same").join(decided, "same", "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
