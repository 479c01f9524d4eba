"""Column types of the landed inputs and the managed tables."""

from pyspark.sql import types as T

STAT = T.StructType([
    T.StructField("day", T.StringType()),
    T.StructField("daily", T.StringType()),
])
STATS = T.ArrayType(STAT)

# One element of a response's ``hits`` array, with the fields the jobs read.
HIT = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("path_id", T.LongType()),
    T.StructField("event", T.BooleanType()),
    T.StructField("title", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("stats", STATS),
])

PAYLOAD = T.StructType([T.StructField("hits", T.ArrayType(HIT))])

DAILY_HITS = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("url", T.StringType()),
    T.StructField("event", T.BooleanType()),
    T.StructField("hits", T.LongType()),
    T.StructField("path_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])
DAILY_HITS_COLUMNS = [f.name for f in DAILY_HITS.fields]
# Columns a stored fact must fill.
DAILY_HITS_REQUIRED = ["site_id", "date", "url", "hits", "loaded_at"]

# Columns of a staged fact, before it gets its load time.
STAGE_COLUMNS = ["site_id", "date", "url", "event", "hits", "path_id", "title"]

RUN_LOG = T.StructType([
    T.StructField("job_name", T.StringType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("week_start", T.DateType()),
    T.StructField("status", T.StringType()),
    T.StructField("run_at", T.TimestampType()),
    T.StructField("message", T.StringType()),
])
RUN_LOG_COLUMNS = [f.name for f in RUN_LOG.fields]
RUN_LOG_REQUIRED = ["job_name", "site_id", "week_start", "status", "run_at"]

SNAPSHOT = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("path_id", T.LongType()),
    T.StructField("event", T.BooleanType()),
    T.StructField("title", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("stats", STATS),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("batch_seq", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("pos", T.IntegerType()),
])
SNAPSHOT_COLUMNS = [f.name for f in SNAPSHOT.fields]

# Arrival order of snapshot rows: landing folder, file, position in the file.
ARRIVAL = ["batch_seq", "file_name", "pos"]

SUCCESS = "success"
INGEST_JOB = "weekly_hits_ingest"
