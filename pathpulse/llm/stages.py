"""Stages from raw documents to packed sequences; each takes documents and returns those that it keeps.

All columns of the documents stay, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathpulse.llm import exact_dedup, jaccard_join, language_id, packing, passages
from pathpulse.llm.columns import free_name
from pathpulse.llm.queries import tokenizer_file
from pathpulse.llm.text_numbers import number_texts
from pathpulse.session import new_run_dir


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text some learned language describes well."""
    return language_id.accepted_only(docs, language_id.train(docs))


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text: the one with the largest doc_id."""
    index = exact_dedup.DigestIndex(spark, new_run_dir(spark, "digest-index"),
                                    int(spark.conf.get("spark.sql.shuffle.partitions")))
    return exact_dedup.keep_one_of_each(docs, index.add(docs))


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest doc_id.  Rows without id stay.

    Different texts under one id are judged each by itself.
    """
    known = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")
    texts, names, _ = number_texts(known, new_run_dir(spark, "near-copies"))
    dropped_id, digest = free_name(docs, "dropped_id"), free_name(docs, "dropped_text")
    dropped = jaccard_join.near_duplicate_groups(texts).where("doc_id != component_id").select(
        F.col("doc_id").alias(dropped_id))
    same = F.col("doc_id").cast("long") == F.col(dropped_id)
    if names is not None:
        dropped = names.join(dropped, F.col("number") == F.col(dropped_id)).select(
            F.col("doc_id").alias(dropped_id), F.col("text_sha256").alias(digest))
        same &= F.sha2("text", 256) == F.col(digest)
    return docs.join(dropped, same, "left_anti")


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that they repeat from earlier ones."""
    cut = passages.without_passages(docs, passages.repeated_passages(docs))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0)
