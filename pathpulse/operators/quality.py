"""Checks of landed hit records: copies, conflicts, mismatches and late data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathpulse.functions import to_int_lenient
from pathpulse.operators.series import RECORD_KEY, dedupe_records, explode_stats, pack_series, unpack_series


def series_total(stats: F.Column) -> F.Column:
    """Sum of an element array's daily values, converted leniently; 0 for NULL or empty."""
    total = F.aggregate(stats, F.lit(0).cast("bigint"),
                        lambda acc, e: acc + to_int_lenient(e["daily"]))
    return F.coalesce(total, F.lit(0).cast("bigint"))


def count_series_mismatch(records: DataFrame) -> DataFrame:
    """Records whose sent total is NULL or differs from the sum of their series."""
    # Summed before copies are dropped, so that no series is sorted or shuffled.
    totals = records.select(
        "pull_id", "pos", "site_id", "path", "count", series_total(F.col("stats")).alias("series_total"))
    return dedupe_records(totals).where(F.col("count").isNull() | (F.col("count") != F.col("series_total")))


def path_id_conflicts(records: DataFrame) -> DataFrame:
    """Paths that carry two or more distinct upstream ids within a site."""
    links = (records.where(F.col("path").isNotNull() & F.col("path_id").isNotNull())
             .select("site_id", "path", "path_id").distinct())
    grouped = links.groupBy("site_id", "path").agg(F.array_sort(F.collect_list("path_id")).alias("ids"))
    return (grouped.withColumn("n_ids", F.size("ids").cast("int"))
            .where(F.col("n_ids") >= 2))


def repeated_landings(records: DataFrame) -> DataFrame:
    """Pulls with records landed more than once: repeated records and extra rows."""
    per_record = records.groupBy(*RECORD_KEY).agg(F.count(F.lit(1)).alias("copies"))
    return (per_record.groupBy("pull_id")
            .agg(F.sum((F.col("copies") > 1).cast("long")).alias("repeated_records"),
                 F.sum(F.col("copies") - 1).alias("extra_rows"))
            .where(F.col("repeated_records") > 0))


def late_elements(records: DataFrame, pulls: DataFrame) -> DataFrame:
    """Per pull, the series elements dated before the day the pull asked for."""
    packed = dedupe_records(pack_series(records.select("pull_id", "pos", "site_id", "stats"), strict=False))
    elements = (explode_stats(unpack_series(packed.join(pulls.select("pull_id", "requested_start"), "pull_id")))
                .where(F.col("day") < F.col("requested_start")))
    return (elements.groupBy("pull_id", "site_id")
            .agg(F.count(F.lit(1)).alias("late_elements"),
                 F.sum("daily").alias("late_hits"),
                 F.min("day").alias("earliest_day")))


def title_changes(records: DataFrame, pulls: DataFrame) -> DataFrame:
    """Each title an upstream id carried: first and last fetch and number of pulls."""
    titled = (records.where(F.col("path_id").isNotNull() & F.col("title").isNotNull())
              .select("pull_id", "site_id", "path_id", "title").distinct()
              .join(pulls.select("pull_id", "fetched_at"), "pull_id"))
    return (titled.groupBy("site_id", "path_id", "title")
            .agg(F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"),
                 F.count(F.lit(1)).alias("pulls")))
