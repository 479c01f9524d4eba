"""Versioned storage of the path snapshot.

Each write goes to a new version folder; only after the data is committed
is a row appended to a small manifest table.  Readers take the newest
version listed in the manifest, so a version being written - or one whose
write failed - is never read, and the version being read is never
overwritten.  Beside the manifest, a table keeps the responses that each
version merged.

A merge writes only the buckets of keys that its responses touch; the new
version shares the files of all other buckets with the one before it.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pathpulse.operators.snapshot import merge_snapshot
from pathpulse.schemas import SNAPSHOT, SNAPSHOT_COLUMNS
from pathpulse.session import join_path
from pathpulse.sources.payload import payload_scan_inferred

# A version without buckets is one Parquet table at ``path``.
MANIFEST_SCHEMA = "version bigint, path string, rows bigint, written_at timestamp, buckets int, columns string"
BUCKETS_SCHEMA = "path string, bucket int, folder string, rows bigint"
MERGED_SCHEMA = "path string, response_id bigint, batch_seq bigint"


BUCKET = "_bucket"


def key_bucket(rows: DataFrame, buckets: int) -> Column:
    """The bucket of each row's site and path id; rows of one key share it in every version."""
    path_id = F.col("path_id") if "path_id" in rows.columns else F.lit(None)
    return F.pmod(F.xxhash64("site_id", path_id.cast("bigint")), F.lit(buckets)).cast("int")


def _types(schema: T.StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema.fields}


class SnapshotStore:
    """Snapshot versions below ``root``.

    Choose ``buckets`` so that one holds about a gigabyte.  The first merge
    after it was changed, or on a version without buckets, writes them all.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 16):
        if buckets < 1:
            raise ValueError("buckets must be at least 1")
        self.spark = spark
        self.buckets = buckets
        self.root = root.rstrip("/")
        self.manifest_path = join_path(self.root, "_manifest")
        self.merged_path = join_path(self.root, "_merged")
        self.buckets_path = join_path(self.root, "_buckets")

    def _listed(self, path: str, schema: str) -> DataFrame:
        """A bookkeeping table, without rows before its first write; one that cannot be read is an error."""
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def manifest(self) -> DataFrame:
        return self._listed(self.manifest_path, MANIFEST_SCHEMA)

    def _newest(self) -> Row | None:
        return self.manifest().orderBy(F.desc("version")).first()

    def latest(self) -> tuple[int, str] | None:
        """(version, folder) of the newest complete version, or None."""
        row = self._newest()
        return None if row is None else (int(row["version"]), row["path"])

    def read(self, version: int | None = None) -> DataFrame:
        """A listed version, by default the newest; no rows (snapshot columns) when none exists yet."""
        entry = self._newest() if version is None else self._entry(version)
        if entry is None:
            return self.spark.createDataFrame([], SNAPSHOT)
        if entry["buckets"] is None:
            return self.spark.read.parquet(entry["path"])
        return self._read_buckets(entry, self._buckets_of(entry))

    def _buckets_of(self, entry: Row) -> list[Row]:
        """The buckets that hold rows of a version, at most ``entry.buckets``."""
        return self._listed(self.buckets_path, BUCKETS_SCHEMA).where(F.col("path") == entry["path"]).collect()

    def _read_buckets(self, entry: Row, buckets: list[Row]) -> DataFrame:
        """Rows of some buckets with all columns of the version; those that a bucket was written without are NULL."""
        schema = T.StructType.fromJson(json.loads(entry["columns"]))
        if not buckets:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[bucket["folder"] for bucket in buckets])

    def _entry(self, version: int):
        row = self.manifest().where(F.col("version") == version).first()
        if row is None:
            raise ValueError(f"there is no snapshot version {version}")
        return row

    def _list(self, folder: str, rows: int, now: dt.datetime | None,
              buckets: int | None = None, columns: str | None = None) -> int:
        """List ``folder`` as the next version."""
        latest = self.latest()
        version = 1 if latest is None else latest[0] + 1
        stamp = now or dt.datetime.now(dt.timezone.utc)
        entry = self.spark.createDataFrame([(version, folder, rows, stamp, buckets, columns)], MANIFEST_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self.manifest_path)
        return version

    def adopt(self, path: str, now: dt.datetime | None = None) -> int:
        """List an existing Parquet table as the next version, in place; the store never changes its files."""
        return self._list(path, self.spark.read.parquet(path).count(), now)

    def restore(self, version: int, now: dt.datetime | None = None) -> int:
        """Make a listed version the current one again, as the next version with the same rows."""
        entry = self._entry(version)
        return self._list(entry["path"], entry["rows"], now, entry["buckets"], entry["columns"])

    def _new_folder(self) -> str:
        """A name of its own for each attempt: what a failed write left behind is in nobody's way."""
        return join_path(self.root, f"version-{uuid.uuid4().hex}")

    def write(self, rows: DataFrame, now: dt.datetime | None = None) -> tuple[int, int]:
        """Write ``rows`` as the next version; returns (version, rows written)."""
        folder = self._new_folder()
        rows.write.mode("errorifexists").parquet(folder)
        written = self.spark.read.parquet(folder).count()
        return self._list(folder, written, now), written

    def merge_responses(self, responses: DataFrame) -> int:
        """Merge responses into the snapshot as a new version; returns its number of rows (0: no hits, unchanged).

        The newest whole row per key wins by (batch_seq, file_name, pos), which
        the snapshot keeps, so the result does not depend on how responses are
        grouped or in which order the groups arrive.
        """
        incoming = payload_scan_inferred(responses).drop("response_id")
        incoming = incoming.withColumn(BUCKET, key_bucket(incoming, self.buckets)).persist()
        try:
            touched = {row[0] for row in incoming.select(BUCKET).distinct().collect()}
            return self._merge(incoming.drop(BUCKET), touched, responses) if touched else 0
        finally:
            incoming.unpersist()

    def _merge(self, incoming: DataFrame, touched: set[int], responses: DataFrame) -> int:
        entry, shared, rows = self._newest(), [], None
        if entry is not None and entry["buckets"] == self.buckets:
            stored = self._buckets_of(entry)
            old = self._read_buckets(entry, [b for b in stored if b["bucket"] in touched])
            rows = merge_snapshot(old, incoming)
            # A column that changes its type changes it in every bucket.
            if _types(old.schema).items() <= _types(rows.schema).items():
                shared = [b for b in stored if b["bucket"] not in touched]
            else:
                rows = None
        if rows is None:
            rows = merge_snapshot(self.read(), incoming)
        rows = rows.select(*SNAPSHOT_COLUMNS, *[c for c in rows.columns if c not in SNAPSHOT_COLUMNS])

        folder = self._new_folder()
        (rows.withColumn(BUCKET, key_bucket(rows, self.buckets)).hint("rebalance", BUCKET)
         .write.mode("errorifexists").partitionBy(BUCKET).parquet(folder))
        written = self.spark.read.parquet(folder).groupBy(BUCKET).count().collect()
        buckets = [(folder, b["bucket"], b["folder"], b["rows"]) for b in shared]
        buckets += [(folder, b[BUCKET], join_path(folder, f"{BUCKET}={b[BUCKET]}"), b["count"]) for b in written]
        self.spark.createDataFrame(buckets, BUCKETS_SCHEMA).coalesce(1).write.mode("append").parquet(self.buckets_path)
        (responses.select(F.lit(folder).alias("path"), "response_id", "batch_seq")
         .write.mode("append").parquet(self.merged_path))
        total = sum(b[3] for b in buckets)
        self._list(folder, total, None, self.buckets, rows.schema.json())
        return total

    def versions(self) -> DataFrame:
        """Every listed version: its rows, and number and range of the responses it merged."""
        merged = (self._listed(self.merged_path, MERGED_SCHEMA).groupBy("path")
                  .agg(F.count(F.lit(1)).alias("responses"), F.min("batch_seq").alias("first_batch_seq"),
                       F.max("batch_seq").alias("last_batch_seq")))
        return self.manifest().join(merged, "path", "left").select(
            F.col("version").cast("int").alias("version"), F.col("rows").alias("snapshot_rows"),
            F.coalesce("responses", F.lit(0).cast("bigint")).alias("responses"),
            "first_batch_seq", "last_batch_seq")
