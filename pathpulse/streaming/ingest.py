"""Keep the daily fact table (and per-site daily page views) current from streamed pulls."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pathpulse.session import join_path
from pathpulse.sources.fact_store import FactStore, clustered
from pathpulse.streaming.common import LANDED_PULL, file_stream
from pathpulse.streaming.pull_log import PullLog

#: Micro-batches after which appended facts are folded into the store.
FOLD_AFTER = 50


def refresh_site_daily_views(log: PullLog | FactStore, totals_path: str, dates: list) -> None:
    """Recompute page-view totals per site and day for ``dates`` and overwrite those days."""
    if not dates:
        return
    facts = log.facts(dates).where(F.col("event") == F.lit(False))
    totals = facts.groupBy("site_id", "date").agg(F.sum("hits").alias("views"))
    # A row without site for each day: a day that lost its last page view is overwritten too.
    days = log.spark.createDataFrame([(None, d, None) for d in dates], "site_id bigint, date date, views bigint")
    (clustered(totals.unionByName(days), "site_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date").parquet(totals_path))


def start_stream_ingest(spark: SparkSession, landing_dir: str, log: PullLog,
                        checkpoint_dir: str, totals_path: str | None = None,
                        max_files_per_trigger: int | None = None, fold_after: int = FOLD_AFTER,
                        clock=lambda: dt.datetime.now(dt.timezone.utc)) -> StreamingQuery:
    """Add every landed pull to ``log`` as pulls arrive (``availableNow``); ``log.facts()`` has the result.

    A pull may land as several files, together or one after the other.  With ``totals_path``
    the per-site daily page-view totals are refreshed for the days each micro-batch touched.
    """
    def apply(batch: DataFrame, epoch_id: int) -> None:
        staged = log.append(batch, epoch_id, clock())
        if totals_path is not None:
            refresh_site_daily_views(log, totals_path, [r[0] for r in staged.select("date").distinct().collect()])
        if (epoch_id + 1) % fold_after == 0:
            log.fold(join_path(checkpoint_dir, "work", f"epoch={epoch_id}"))

    stream = file_stream(spark, landing_dir, LANDED_PULL, max_files_per_trigger)
    return (stream.writeStream
            .foreachBatch(apply)
            .option("checkpointLocation", join_path(checkpoint_dir, "query"))
            .trigger(availableNow=True)
            .start())


def initialize_site_daily_views(log: PullLog, totals_path: str) -> None:
    """Write the per-site daily page-view totals of all stored facts."""
    facts = log.facts().where(F.col("event") == F.lit(False))
    totals = clustered(facts.groupBy("site_id", "date").agg(F.sum("hits").alias("views")), "site_id")
    totals.write.mode("overwrite").partitionBy("date").parquet(totals_path)


def read_site_daily_views(spark: SparkSession, totals_path: str) -> DataFrame:
    return (spark.read.schema("site_id bigint, views bigint, date date").parquet(totals_path)
            .where(F.col("site_id").isNotNull()).select("site_id", "date", "views"))
