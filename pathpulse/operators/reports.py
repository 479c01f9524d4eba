"""The page-view and click-event reports over hit records or the snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathpulse.functions import event_label


def event_rows(records: DataFrame, flag: bool = True) -> DataFrame:
    """Records whose flag is exactly ``flag``; a NULL flag matches neither value."""
    return records.where(F.col("event") == F.lit(flag))


def page_views(records: DataFrame, keys: tuple[str, ...] = ("site_id",)) -> DataFrame:
    """Sum of ``count`` per path over page views, largest first.

    A group whose counts are all NULL has NULL views and sorts last; ties
    are broken by the group key so the order is total.
    """
    keys = tuple(k for k in keys if k in records.columns)
    return (event_rows(records, False)
            .groupBy(*keys, "path")
            .agg(F.sum("count").alias("views"))
            .orderBy(F.desc_nulls_last("views"), *keys, "path"))


def click_events(records: DataFrame, keys: tuple[str, ...] = ("site_id",)) -> DataFrame:
    """Number of event records (not their counts) per event label, largest first."""
    keys = tuple(k for k in keys if k in records.columns)
    return (event_rows(records, True)
            .withColumn("event_label", event_label(F.col("path")))
            .groupBy(*keys, "event_label")
            .agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), *keys, "event_label"))
