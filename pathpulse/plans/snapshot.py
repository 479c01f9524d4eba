"""Snapshot jobs: reading responses, merging them into the versioned snapshot, reports on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathpulse.functions import utc_date
from pathpulse.operators import reports, snapshot
from pathpulse.operators.validation import payload_problems
from pathpulse.plans.common import Job
from pathpulse.schemas import SNAPSHOT_COLUMNS
from pathpulse.session import join_path
from pathpulse.sources import payload
from pathpulse.sources.snapshot_store import SnapshotStore
from pathpulse.sources.tables import table_path

SCAN_COLUMNS = ["response_id", "site_id", "batch_seq", "file_name", "pos",
                "path", "path_id", "event", "title", "count", "stats"]

# The newest whole row per site and path id of the stored snapshot (DuckDB dialect).
DEDUPE_BY_ID_SQL = """
SELECT * FROM path_snapshot
QUALIFY row_number() OVER (PARTITION BY site_id, path_id
                           ORDER BY batch_seq DESC, file_name DESC, pos DESC) = 1
"""

SNAPSHOT_SCAN_SQL = "SELECT * FROM path_snapshot"


def _ordered(df: DataFrame) -> DataFrame:
    extra = [c for c in df.columns if c not in SNAPSHOT_COLUMNS]
    return df.select(*[c for c in SNAPSHOT_COLUMNS if c in df.columns], *extra)


def open_store(job: Job) -> SnapshotStore:
    """A snapshot store in the job's folder whose first version is the landed snapshot, read in place."""
    store = SnapshotStore(job.spark, join_path(job.run_dir, "path_snapshot"))
    store.adopt(table_path(job.tables_dir, "path_snapshot"))
    return store


def payload_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hit records of landed responses under the fixed schema."""
    job = Job(spark, tables_dir)
    return payload.payload_scan(job.table("responses")).select(*SCAN_COLUMNS)


def payload_scan_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hit records of landed responses with every key they carry."""
    job = Job(spark, tables_dir)
    return payload.payload_scan_inferred(job.table("responses"))


def stat_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day and daily text of every series element of the landed responses."""
    job = Job(spark, tables_dir)
    return payload.stat_fields(job.table("responses"))


def validate_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of landed responses the strict ingest would reject, with the reason."""
    job = Job(spark, tables_dir)
    return payload_problems(job.table("responses"))


def snapshot_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest complete snapshot version."""
    job = Job(spark, tables_dir, "snapshot_scan")
    store = open_store(job)
    return store.read().select(*SNAPSHOT_COLUMNS)


def snapshot_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the landed snapshot as the next version and read it back."""
    job = Job(spark, tables_dir, "snapshot_write")
    store = open_store(job)
    store.write(store.read())
    return store.read().select(*SNAPSHOT_COLUMNS)


def dedupe_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest whole row per site and path id of the landed snapshot."""
    job = Job(spark, tables_dir)
    return snapshot.dedupe_by_id(job.table("path_snapshot")).select(*SNAPSHOT_COLUMNS)


def dedupe_by_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest whole response record per site, path and flag, ignoring path ids."""
    job = Job(spark, tables_dir)
    rows = payload.payload_scan(job.table("responses")).drop("path_id", "response_id")
    return snapshot.dedupe_by_path(rows).select(
        "site_id", "path", "event", "title", "count", "stats", "batch_seq", "file_name", "pos")


def union_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed snapshot stacked with freshly read response records."""
    job = Job(spark, tables_dir)
    new = snapshot.normalise_new_rows(payload.payload_scan_inferred(job.table("responses")).drop("response_id"))
    return _ordered(snapshot.union_by_name(job.table("path_snapshot"), new))


def merge_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snapshot after merging all landed responses, newest whole row per path id."""
    job = Job(spark, tables_dir, "merge_snapshot")
    store = open_store(job)
    store.merge_responses(job.table("responses"))
    return _ordered(store.read())


def snapshot_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the landed responses month by month; every version with its rows and the responses it merged."""
    job = Job(spark, tables_dir, "snapshot_versions")
    store = open_store(job)
    responses = job.table("responses").withColumn("_month", F.trunc(utc_date(F.col("fetched_at")), "month"))
    for (month,) in responses.select("_month").distinct().orderBy("_month").collect():
        store.merge_responses(responses.where(F.col("_month") == F.lit(month)).drop("_month"))
    return store.versions()


def page_views_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page-view report over the merged snapshot."""
    return reports.page_views(merge_snapshot(spark, tables_dir))


def click_events_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click-event report over the merged snapshot."""
    return reports.click_events(merge_snapshot(spark, tables_dir))


# Hit records of the landed responses under the fixed schema (DuckDB dialect).
PAYLOAD_SCAN_SQL = """
SELECT r.response_id, r.site_id, r.batch_seq, r.file_name, CAST(h.idx - 1 AS INTEGER) AS pos,
       json_extract_string(h.v, '$.path') AS path,
       CAST(json_extract(h.v, '$.path_id') AS BIGINT) AS path_id,
       CAST(json_extract(h.v, '$.event') AS BOOLEAN) AS event,
       json_extract_string(h.v, '$.title') AS title,
       CAST(json_extract(h.v, '$.count') AS BIGINT) AS "count",
       list_transform(CAST(json_extract(h.v, '$.stats') AS JSON[]),
                      lambda e: {'day': json_extract_string(e, '$.day'),
                            'daily': json_extract_string(e, '$.daily')}) AS stats
FROM responses r,
     unnest(CAST(json_extract(r.body, '$.hits') AS JSON[])) WITH ORDINALITY AS h(v, idx)
"""

# Newest whole record per site, path and flag of the landed responses (DuckDB dialect).
DEDUPE_BY_PATH_SQL = f"""
SELECT site_id, path, event, title, "count", stats, batch_seq, file_name, pos
FROM ({PAYLOAD_SCAN_SQL})
QUALIFY row_number() OVER (PARTITION BY site_id, path, event
                           ORDER BY batch_seq DESC, file_name DESC, pos DESC) = 1
"""

_NEW_ROWS_SQL = f"""
SELECT s.site_id, s.path, s.path_id, s.event, s.title, s."count", s.stats,
       CAST(NULL AS TIMESTAMPTZ) AS created_at, s.batch_seq, s.file_name, s.pos,
       CAST(json_extract(h.v, '$.max_daily') AS BIGINT) AS max_daily
FROM ({PAYLOAD_SCAN_SQL}) s
JOIN (SELECT r.response_id, CAST(h.idx - 1 AS INTEGER) AS pos, h.v
      FROM responses r,
           unnest(CAST(json_extract(r.body, '$.hits') AS JSON[])) WITH ORDINALITY AS h(v, idx)) h
  USING (response_id, pos)
"""

# The landed snapshot stacked with the response records (DuckDB dialect).
UNION_BY_NAME_SQL = f"""
SELECT *, CAST(NULL AS BIGINT) AS max_daily FROM path_snapshot
UNION ALL
{_NEW_ROWS_SQL}
"""

# Newest whole row per site and path id over stored and new rows (DuckDB dialect).
MERGE_SNAPSHOT_SQL = f"""
SELECT * FROM ({UNION_BY_NAME_SQL})
QUALIFY row_number() OVER (PARTITION BY site_id, path_id
                           ORDER BY batch_seq DESC, file_name DESC, pos DESC) = 1
"""

# Versions after one merge a month: keys known by then, and the month's responses (DuckDB dialect).
SNAPSHOT_VERSIONS_SQL = f"""
WITH monthly AS (SELECT *, date_trunc('month', fetched_at) AS month FROM responses),
hits AS (SELECT m.month, s.site_id, s.path_id FROM ({PAYLOAD_SCAN_SQL}) s JOIN monthly m USING (response_id)),
keys AS (
  SELECT site_id, path_id, min(month) AS since FROM (
    SELECT site_id, path_id, TIMESTAMPTZ '1970-01-01 00:00:00+00' AS month FROM path_snapshot
    UNION ALL SELECT site_id, path_id, month FROM hits) GROUP BY 1, 2)
SELECT 1 AS version, (SELECT count(*) FROM path_snapshot) AS snapshot_rows, CAST(0 AS BIGINT) AS responses,
       CAST(NULL AS BIGINT) AS first_batch_seq, CAST(NULL AS BIGINT) AS last_batch_seq
UNION ALL
SELECT CAST(1 + row_number() OVER (ORDER BY month) AS INTEGER),
       (SELECT count(*) FROM keys WHERE since <= m.month), n, low, high
FROM (SELECT month, count(*) AS n, min(batch_seq) AS low, max(batch_seq) AS high FROM monthly
      WHERE month IN (SELECT month FROM hits) GROUP BY month) m
"""

PAGE_VIEWS_CURRENT_SQL = f"""
SELECT site_id, path, CAST(SUM("count") AS BIGINT) AS views
FROM ({MERGE_SNAPSHOT_SQL}) WHERE event = FALSE
GROUP BY site_id, path ORDER BY views DESC NULLS LAST, site_id, path
"""

CLICK_EVENTS_CURRENT_SQL = f"""
SELECT site_id,
       CASE WHEN starts_with(path, 'click-') THEN substr(path, 7) ELSE path END AS event_label,
       CAST(COUNT(*) AS BIGINT) AS "count"
FROM ({MERGE_SNAPSHOT_SQL}) WHERE event = TRUE
GROUP BY 1, 2 ORDER BY "count" DESC, site_id, event_label
"""

# Distinct daily texts of the responses with their lenient integer values (DuckDB dialect).
TO_INT_LENIENT_SQL = f"""
SELECT DISTINCT u.e.daily AS daily,
       CASE WHEN regexp_full_match(u.e.daily, '[+-]?[0-9]+(\\.[0-9]+)?')
            THEN CAST(regexp_extract(u.e.daily, '^([+-]?[0-9]+)', 1) AS BIGINT) ELSE 0 END AS value
FROM ({PAYLOAD_SCAN_SQL}) s, unnest(s.stats) AS u(e)
"""
