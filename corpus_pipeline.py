"""From raw documents to packed training sequences.

Texts that no known language describes are left out, exact and near copies are
reduced to one document each, passages that repeat an earlier document's are cut
out, and what remains is tokenized and packed.  Each stage is written as Parquet
below the session's shared folder and read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pathpulse.llm import stages
from pathpulse.llm.queries import table
from pathpulse.operators.components import written
from pathpulse.session import new_run_dir

STAGES = [
    ("language id", stages.known_languages),
    ("exact dedup", stages.exact_copies),
    ("near dedup", stages.near_copies),
    ("substring dedup", stages.repeated_passages),
    ("packing", stages.packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs, folder = table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus-pipeline")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), folder, name.replace(" ", "-"))
    return docs
