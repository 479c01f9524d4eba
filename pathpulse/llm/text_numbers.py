"""Numbers that tell texts apart where document ids do not."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pathpulse.operators.components import written


def number_texts(docs: DataFrame, folder: str) -> tuple[DataFrame, DataFrame | None, int]:
    """One row for each different (doc_id, text) of ``docs``, none of them null, under an id of its own.

    Returns the rows (doc_id, text), the meaning of their new ids (doc_id,
    text_sha256, number), and how many last bits of a number count the texts of
    one document.  Numbers are in the order of the ids.  If no id occurs twice,
    ``docs`` stays as it is, without other names and bits.
    """
    rows, different = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    if rows == different:
        return docs, None, 0
    docs = docs.withColumn("text_sha256", F.sha2("text", 256))
    by_text = Window.partitionBy("doc_id").orderBy("text_sha256")
    turns = docs.select("doc_id", "text_sha256").distinct().withColumn("turn", F.row_number().over(by_text) - 1)
    turns = written(turns, folder, "turns")
    ids = turns.where("turn = 0").select("doc_id").orderBy("doc_id").withColumn("rank", F.monotonically_increasing_id())
    ids = written(ids, folder, "ranks")
    bits = int(turns.agg(F.max("turn")).first()[0]).bit_length()
    names = turns.join(ids, "doc_id").select("doc_id", "text_sha256", (F.shiftleft("rank", bits) + F.col("turn")).alias("number"))
    names = written(names, folder, "names")
    texts = docs.dropDuplicates(["doc_id", "text_sha256"]).join(names, ["doc_id", "text_sha256"])
    return written(texts.select(F.col("number").alias("doc_id"), "text"), folder, "texts"), names, bits
