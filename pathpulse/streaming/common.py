"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pathpulse.schemas import HIT, STATS

# A landed pull: the pull's header repeated on each of its hit records.
LANDED_PULL = T.StructType([
    T.StructField("pull_id", T.LongType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("batch_seq", T.LongType()),
    T.StructField("requested_start", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("pos", T.IntegerType()),
    *[f for f in HIT.fields if f.name != "stats"],
    T.StructField("stats", STATS),
])

# A landed pull header without its records.
PULL_HEADER = T.StructType([
    T.StructField("pull_id", T.LongType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("job_name", T.StringType()),
    T.StructField("batch_seq", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("requested_start", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("hit_total", T.IntegerType()),
])

# A landed snapshot response: one raw JSON body with its landing fields.
LANDED_RESPONSE = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("batch_seq", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

# A single page view or click, with the fields that counting needs.
LANDED_HIT = T.StructType([
    T.StructField("hit_id", T.LongType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("seen_at", T.TimestampType()),
    T.StructField("path", T.StringType()),
    T.StructField("event", T.BooleanType()),
    T.StructField("bot", T.BooleanType()),
])


def file_stream(spark: SparkSession, landing_dir: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over a landing folder (files in sub-folders included)."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
