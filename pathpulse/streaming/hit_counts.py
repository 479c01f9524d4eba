"""Daily counts per page and event, kept current from single hits as they stream in.

Exports overlap, so a hit may land again at any time.  The counted hits
are kept, sorted by day; copies of a hit carry the same day, so a micro-batch is
compared with the ids of its own days only.  Each micro-batch adds folders
of its own, and running it again replaces just these: nothing counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pathpulse.functions import utc_date
from pathpulse.operators.visits import genuine_hits
from pathpulse.session import join_path
from pathpulse.streaming.common import LANDED_HIT, file_stream

COUNTED = "date date, hit_id long, site_id long, seen_at timestamp, url string, event boolean, epoch long"
COUNTS = "site_id long, date date, url string, event boolean, hits long, last_seen timestamp, epoch long"
KEY = ["site_id", "date", "url", "event"]


class HitCounts:
    """The counted hits and their daily counts below ``root``.  One stream writes at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.counted_path, self.counts_path = join_path(root, "counted"), join_path(root, "counts")
        for path, schema in ((self.counted_path, COUNTED), (self.counts_path, COUNTS)):
            spark.createDataFrame([], schema).write.mode("ignore").partitionBy("epoch").parquet(path)

    def append(self, batch: DataFrame, epoch: int) -> None:
        """Count the hits of one micro-batch that no earlier one held."""
        hits = (genuine_hits(batch.where(F.col("path").isNotNull()))
                .select("hit_id", "site_id", "seen_at", F.col("path").alias("url"), "event",
                        utc_date(F.col("seen_at")).alias("date")))
        days = [row[0] for row in hits.select("date").distinct().collect()]
        earlier = (self.spark.read.schema(COUNTED).parquet(self.counted_path)
                   .where((F.col("epoch") < epoch) & F.col("date").isin(days)).select("date", "hit_id"))
        own = f"epoch={epoch}"
        # Sorted by day, so that later micro-batches skip the row groups of other days.
        (hits.join(earlier, ["date", "hit_id"], "left_anti").hint("rebalance", "date").sortWithinPartitions("date", "hit_id")
         .write.mode("overwrite").parquet(join_path(self.counted_path, own)))
        new = self.spark.read.schema(COUNTED).parquet(self.counted_path).where(F.col("epoch") == epoch)
        (new.groupBy(*KEY).agg(F.count(F.lit(1)).alias("hits"), F.max("seen_at").alias("last_seen"))
         .write.mode("overwrite").parquet(join_path(self.counts_path, own)))

    def read(self) -> DataFrame:
        """One row per site, day, page and event flag; an unknown flag is a group of its own."""
        return (self.spark.read.schema(COUNTS).parquet(self.counts_path).groupBy(*KEY)
                .agg(F.sum("hits").alias("hits"), F.max("last_seen").alias("last_seen")))


def start_hit_counts(landing_dir: str, counts: HitCounts, checkpoint_dir: str,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Count all hits that have landed since the last run."""
    stream = file_stream(counts.spark, landing_dir, LANDED_HIT, max_files_per_trigger)
    return (stream.writeStream.foreachBatch(counts.append)
            .option("checkpointLocation", join_path(checkpoint_dir, "query"))
            .trigger(availableNow=True)
            .start())
