"""Facts of streamed pulls: appended per micro-batch, resolved when read, folded into the store now and then.

A micro-batch only adds folders of its own, so it never rewrites a day, and
running it again replaces just these.  The records of every pull are kept per
micro-batch: if a pull lands in several files, the later micro-batch flattens it again as a
whole, and its facts stand before those of the part that came first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pathpulse.operators import flatten
from pathpulse.operators.upsert import latest_pull_per_key, with_appended
from pathpulse.schemas import DAILY_HITS, DAILY_HITS_COLUMNS, STAGE_COLUMNS
from pathpulse.session import join_path
from pathpulse.sources.fact_store import FactStore
from pathpulse.streaming.common import LANDED_PULL

RECORD_FIELDS = ["pull_id", "pos", "site_id", "path", "path_id", "event", "title", "count", "stats"]
EPOCH = T.StructField("epoch", T.LongType())
FACTS = T.StructType([*DAILY_HITS.fields, T.StructField("batch_seq", T.LongType()), EPOCH])


def pull_stage(records: DataFrame) -> DataFrame:
    """The facts that the pulls of ``records`` stage on or after their requested start, with their ``batch_seq``.

    Of several pulls with a key only the latest one's facts are given, as the others never stand.
    """
    headers = records.groupBy("pull_id").agg(F.max("batch_seq").alias("batch_seq"), F.min("requested_start").alias("requested_start"))
    failure = F.raise_error(F.lit("a daily fact without site was staged")).cast("boolean")
    facts = (flatten.flatten_payload(records.select(*RECORD_FIELDS), headers, by_page=True)
             .where(F.col("date") >= F.col("requested_start"))
             .where(F.when(F.col("site_id").isNull() & (F.col("hits") > 0), failure).otherwise(F.lit(True))))
    return latest_pull_per_key(facts).select(*STAGE_COLUMNS, "batch_seq")


class PullLog:
    """What streamed pulls add to the facts of ``store``, below ``root``.

    One stream writes at a time.  Pulls may be split over files and
    micro-batches, land more than once and in any order.
    """

    def __init__(self, store: FactStore, root: str):
        if not store.track_arrival:
            raise ValueError("a streamed fact store must track arrival")
        self.store, self.spark = store, store.spark
        self.records_path, self.pulls_path, self.facts_path, self.folded_path = (
            join_path(root, name) for name in ("records", "pulls", "facts", "folded"))
        store.ensure_tables()
        for path, schema in ((self.records_path, T.StructType([*LANDED_PULL.fields, EPOCH])),
                             (self.pulls_path, T.StructType([LANDED_PULL["pull_id"], EPOCH])), (self.facts_path, FACTS)):
            self.spark.createDataFrame([], schema).write.mode("ignore").partitionBy("epoch").parquet(path)
        self.spark.createDataFrame([], "through long").write.mode("ignore").parquet(self.folded_path)

    def _read(self, path: str, fields: list[T.StructField]) -> DataFrame:
        return self.spark.read.schema(T.StructType([*fields, EPOCH])).parquet(path)

    def append(self, batch: DataFrame, epoch: int, now: dt.datetime) -> DataFrame:
        """Add the pulls of one micro-batch; returns the facts that they stage.  A bad value fails it before any fact is written."""
        folder = f"epoch={epoch}"
        batch.write.mode("overwrite").parquet(join_path(self.records_path, folder))
        records = self._read(self.records_path, LANDED_PULL.fields)
        own = records.where(F.col("epoch") == epoch)
        own.select("pull_id").distinct().write.mode("overwrite").parquet(join_path(self.pulls_path, folder))
        pulls = self._read(self.pulls_path, [LANDED_PULL["pull_id"]])
        split = pulls.where(F.col("epoch") < epoch).join(pulls.where(F.col("epoch") == epoch).select("pull_id"), "pull_id", "left_semi")
        epochs = [row.epoch for row in split.select("epoch").distinct().collect()]
        if epochs:  # these pulls are flattened again, with the records that came before
            earlier = records.where(F.col("epoch").isin(epochs)).join(split.select("pull_id").distinct(), "pull_id", "left_semi")
            own = own.unionByName(earlier)
        staged = pull_stage(own).withColumn("loaded_at", F.lit(now).cast("timestamp"))
        path = join_path(self.facts_path, folder)
        # Sorted by day, so that readers of some days skip the row groups of others.
        (staged.sortWithinPartitions("date", "site_id", "url")
         .write.mode("overwrite").parquet(path))
        return self.spark.read.schema(T.StructType(FACTS.fields[:-1])).parquet(path)

    def _folded(self) -> int:
        """The last micro-batch whose facts the store holds."""
        through = self.spark.read.schema("through long").parquet(self.folded_path).agg(F.max("through")).first()[0]
        return -1 if through is None else through

    def _appended(self) -> DataFrame:
        """The facts that the store lacks, each with its ``turn``: a pull counts as it last landed."""
        facts = self._read(self.facts_path, FACTS.fields[:-1]).where(F.col("epoch") > self._folded())
        return facts.withColumn("turn", F.struct("batch_seq", "epoch")).drop("epoch")

    def facts(self, dates: list[dt.date] | None = None) -> DataFrame:
        """All facts as if the pulls had been applied one by one, or those of ``dates`` alone."""
        stored, appended = self.store.stored(), self._appended()
        if dates is not None:
            stored, appended = (df.where(F.col("date").isin(dates)) for df in (stored, appended))
        return with_appended(stored, appended, "turn").select(*DAILY_HITS_COLUMNS)

    def fold(self, work_dir: str) -> int:
        """Write the appended facts into the store, each touched day once; returns their number.

        If it fails half-way, the facts are still read from here, and folding again gives the same.
        """
        last = self._read(self.facts_path, FACTS.fields[:-1]).agg(F.max("epoch")).first()[0]
        if last is None or last <= self._folded():
            return 0
        count = self.store.upsert(latest_pull_per_key(self._appended(), "turn").drop("turn"), None, work_dir)
        self.spark.createDataFrame([(last,)], "through long").write.mode("append").parquet(self.folded_path)
        return count
