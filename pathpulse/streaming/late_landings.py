"""Count pulls that landed long after they were fetched, per site and fetch week, as pulls stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pathpulse.functions import utc_date, week_start
from pathpulse.session import join_path
from pathpulse.streaming.common import PULL_HEADER, file_stream

LATE_AFTER_HOURS = 24.0


def landing_delays(pulls: DataFrame) -> DataFrame:
    """Per site and fetch week: pulls, late pulls and the longest delay in hours."""
    delay = (F.unix_micros("landed_at") - F.unix_micros("fetched_at")) / F.lit(3_600_000_000.0)
    return (pulls.withColumn("delay_hours", delay)
            .withColumn("week_start", week_start(utc_date(F.col("fetched_at"))))
            .groupBy("site_id", "week_start")
            .agg(F.count(F.lit(1)).alias("pulls"),
                 F.sum((F.col("delay_hours") > F.lit(LATE_AFTER_HOURS)).cast("long")).alias("late_pulls"),
                 F.max("delay_hours").alias("max_delay_hours")))


def start_late_landings(spark: SparkSession, landing_dir: str, out_path: str,
                        checkpoint_dir: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """A stateful streaming aggregation; each micro-batch rewrites the whole result table.

    No watermark: a pull that lands late is counted, never dropped.  The
    state holds one row per site and week.
    """
    stream = file_stream(spark, landing_dir, PULL_HEADER, max_files_per_trigger)

    def publish(result: DataFrame, epoch_id: int) -> None:
        result.write.mode("overwrite").parquet(out_path)

    return (landing_delays(stream).writeStream
            .outputMode("complete")
            .foreachBatch(publish)
            .option("checkpointLocation", join_path(checkpoint_dir, "query"))
            .trigger(availableNow=True)
            .start())
