"""Keep the path snapshot current from streamed responses, with a quarantine of bad records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pathpulse.operators.validation import payload_problems
from pathpulse.session import join_path
from pathpulse.sources.snapshot_store import SnapshotStore
from pathpulse.streaming.common import LANDED_RESPONSE, file_stream

QUARANTINE_SCHEMA = "response_id bigint, pos int, reason string, epoch bigint"


def start_stream_merge(spark: SparkSession, landing_dir: str, store: SnapshotStore,
                       checkpoint_dir: str, max_files_per_trigger: int | None = None,
                       quarantine_path: str | None = None) -> StreamingQuery:
    """Merge landed responses into the snapshot, one new version per micro-batch.

    With ``quarantine_path``, a response with any rejected record is kept
    out of the snapshot whole and its records are written, with the reason,
    to the quarantine table (one partition per micro-batch, overwritten on
    replay, so nothing is quarantined twice).
    """

    def apply(batch: DataFrame, epoch_id: int) -> None:
        work = join_path(checkpoint_dir, "work", f"epoch={epoch_id}")
        batch.write.mode("overwrite").parquet(work)
        responses = spark.read.parquet(work)
        if quarantine_path is not None:
            problems = payload_problems(responses)
            (problems.withColumn("epoch", F.lit(epoch_id).cast("bigint"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("epoch").parquet(quarantine_path))
            rejected = (spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_path)
                        .where(F.col("epoch") == epoch_id).select("response_id").distinct())
            # Written, or else the optimizer may read the rejected bodies too, ahead of the join.
            accepted = join_path(checkpoint_dir, "accepted", f"epoch={epoch_id}")
            responses.join(rejected, "response_id", "left_anti").write.mode("overwrite").parquet(accepted)
            responses = spark.read.parquet(accepted)
        store.merge_responses(responses)

    stream = file_stream(spark, landing_dir, LANDED_RESPONSE, max_files_per_trigger)
    return (stream.writeStream
            .foreachBatch(apply)
            .option("checkpointLocation", join_path(checkpoint_dir, "query"))
            .trigger(availableNow=True)
            .start())


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_path).drop("epoch")
