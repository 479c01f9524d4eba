"""The corpus operators applied to a folder of tables, with production parameters.

Tokenizer files are read from the folder that TOKENIZER_DIR names and travel to
the workers with the job.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathpulse.llm import (
    exact_dedup,
    jaccard_join,
    language_id,
    license_scan,
    packing,
    passages,
    quality,
    round_trip,
    token_counts,
    token_files,
    vector_links,
)
from pathpulse.operators.components import written
from pathpulse.session import join_path, new_run_dir
from pathpulse.sources.tables import read_table


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table to run the operators on; workers find this package where the driver did."""
    root = str(Path(__file__).resolve().parents[2])
    known = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    if root not in known:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [*known, root]))
    return read_table(spark, tables_dir, name)


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License names and notices of every document."""
    return license_scan.scan_licenses(table(spark, tables_dir, "documents"))


def corpus_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token files and report each document's place and checksum from them."""
    path = join_path(new_run_dir(spark, "token-files"), "ids")
    docs = table(spark, tables_dir, "documents")
    token_files.write_token_files(docs, path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return token_files.with_checksum(token_files.read_token_files(spark, path))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document, and which exceed 4096."""
    return token_counts.count_tokens(table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text they decode to."""
    return round_trip.encode_and_decode(table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents stay after exact deduplication, with a new digest index."""
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    index = exact_dedup.DigestIndex(spark, new_run_dir(spark, "digest-index"), buckets)
    return index.add(table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of 1024 tokens."""
    return packing.pack(table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=0)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by their word shingles."""
    return jaccard_join.near_duplicate_groups(table(spark, tables_dir, "documents"))


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return vector_links.near_duplicate_vectors(table(spark, tables_dir, "embeddings"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by models that never see a quarter of them."""
    docs = table(spark, tables_dir, "documents")
    models = language_id.train(docs.where(~language_id.held_out()))
    found = language_id.identify(docs, models)
    return found.select("doc_id", language_id.held_out().alias("held_out"), "lang_pred", "score", "accepted")


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of at least 50 words that documents repeat from earlier ones."""
    return passages.repeated_passages(table(spark, tables_dir, "documents")).drop("text_sha256")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from two thirds of the labels."""
    described = written(quality.describe(table(spark, tables_dir, "documents")), new_run_dir(spark, "quality"), "statistics")
    labels = table(spark, tables_dir, "labels").where(~quality.held_out()).select("doc_id", F.col("quality").alias("label"))
    found = quality.score(described, quality.train(described, labels))
    return found.select("doc_id", quality.held_out().alias("held_out"), "score", "predicted")
