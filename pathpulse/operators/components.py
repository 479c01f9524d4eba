"""Connected components of very large graphs by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathpulse.session import join_path, new_run_dir


def written(df: DataFrame, folder: str, name: str) -> DataFrame:
    """``df`` as a table in the shared folder: cuts lineage and outlives lost executors."""
    path = join_path(folder, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), component being its smallest node.

    Nodes may be of any type that can be ordered, structs included.  In each
    round every node's larger neighbours, then its smaller ones, are linked to
    the smallest node around it, until each node has one link, to the smallest
    of its component.  Rounds grow with the logarithm of the longest path.
    Links of a node to itself count for nothing.
    """
    spark, folder = links.sparkSession, new_run_dir(links.sparkSession, "components")
    pairs = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct()
    pairs, before, turn = written(pairs, folder, "links"), None, 0
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                pairs.select("v", "v").distinct())
        before, turn = state, turn + 1
        both = pairs.union(pairs.select("v", "u"))
        # Written, so that a node with very many links is split between tasks when it is joined.
        lowest = written(both.groupBy("u").agg(F.min("v").alias("low")), folder, f"large-{turn}")
        large = (both.where("v > u").join(lowest, "u")
                 .select(F.col("v").alias("u"), F.least("u", "low").alias("v")).distinct())
        large = written(large, folder, f"middle-{turn}")
        lowest = written(large.groupBy("u").agg(F.min("v").alias("low")), folder, f"small-{turn}")
        small = large.join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        pairs = written(small.union(lowest).where("u != v").distinct(), folder, f"links-{turn}")
