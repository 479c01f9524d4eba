"""Where two records of the same traffic disagree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAGE_DAY = ["site_id", "date", "url"]


def compare_daily_counts(facts: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Per site and day, how many urls count alike on both sides, differently, or on one side alone.

    Both tables hold one total (``hits``) per site, date and url.
    """
    nothing = F.lit(None).cast("bigint")
    sides = (facts.select(*PAGE_DAY, F.col("hits").alias("facts"), nothing.alias("snapshot"))
             .unionByName(snapshot.select(*PAGE_DAY, nothing.alias("facts"), F.col("hits").alias("snapshot")))
             .groupBy(*PAGE_DAY).agg(F.sum("facts").alias("facts"), F.sum("snapshot").alias("snapshot")))
    in_facts, in_snapshot = F.col("facts").isNotNull(), F.col("snapshot").isNotNull()
    return (sides.groupBy("site_id", "date")
            .agg(F.count_if(F.col("facts") == F.col("snapshot")).alias("same_urls"),
                 F.count_if(F.col("facts") != F.col("snapshot")).alias("different_urls"),
                 F.count_if(in_facts & ~in_snapshot).alias("facts_only_urls"),
                 F.count_if(in_snapshot & ~in_facts).alias("snapshot_only_urls"),
                 F.coalesce(F.sum("facts"), F.lit(0).cast("bigint")).alias("facts_hits"),
                 F.coalesce(F.sum("snapshot"), F.lit(0).cast("bigint")).alias("snapshot_hits")))
