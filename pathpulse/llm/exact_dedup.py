"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest.  A new batch of documents is
reduced to one row for each of its texts, a sort-merge anti-join leaves those
that the index lacks, and they are appended; the index itself is neither
shuffled nor rewritten.  Everything runs as DataFrame operations.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathpulse.llm.columns import free_name
from pathpulse.session import join_path

INDEX_SCHEMA = "digest binary, keep_id long"


class DigestIndex:
    """The digests of all texts met so far, each with the id of the document that stays.

    ``folder`` holds the table's files.  Another session opens an index again by
    naming the same folder and number of buckets.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 256):
        self.spark, self.folder, self.buckets = spark, folder, buckets
        self.table = f"digest_index_{uuid.uuid4().hex}"
        path = join_path(folder, "index").replace("'", "\\'")
        spark.sql(f"CREATE TABLE {self.table} ({INDEX_SCHEMA}) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'")

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, docs: DataFrame) -> DataFrame:
        """Decide for each row of ``docs`` (doc_id, text) whether it stays, and remember its text.

        Returns doc_id, keep_id, group_size (rows of this batch with the text),
        kept and text_sha256.  Texts are compared as they are; null counts as
        empty.  A text that an earlier batch brought is dropped in favour of that
        batch's document; otherwise the largest doc_id stays.  Rows without id
        stay only if no row with an id has their text.
        """
        batch = join_path(self.folder, f"batch-{uuid.uuid4().hex}")
        digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")
        docs.select(F.col("doc_id").cast("long"), digest).write.parquet(join_path(batch, "digests"))
        digests = self.spark.read.parquet(join_path(batch, "digests"))
        groups = digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        fresh = groups.drop("group_size").join(self.read().hint("merge"), "digest", "left_anti")
        (fresh.repartition(self.buckets, "digest")
         .write.format("parquet").bucketBy(self.buckets, "digest").sortBy("digest").mode("append").saveAsTable(self.table))
        # Written once more, so that a text with very many copies is only ever joined as a row of its own.
        groups.drop("keep_id").join(self.read(), "digest").write.parquet(join_path(batch, "groups"))
        groups = self.spark.read.parquet(join_path(batch, "groups"))
        return digests.join(groups, "digest").select(
            "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"))


def keep_one_of_each(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``decisions`` keeps, each (doc_id, text) once, with all columns."""
    names = [free_name(docs, "kept_id"), free_name(docs, "kept_text")]

    def keys(doc_id, digest):
        return dict(zip(names, (F.coalesce(doc_id.cast("long"), F.lit(-1 << 63)), digest), strict=True))

    kept = decisions.where("kept").select(*(c.alias(n) for n, c in keys(F.col("doc_id"), F.col("text_sha256")).items()))
    return (docs.withColumns(keys(F.col("doc_id"), F.sha2(F.coalesce("text", F.lit("")), 256)))
            .join(kept.distinct(), names, "left_semi")
            .dropDuplicates(names).select(*(f"`{c}`" for c in docs.columns)))
