"""Ingest jobs: applying landed pulls to the managed daily fact table.

A pull is one landed API response.  Applying it flattens its records to
daily facts, drops days before the day it asked for, and replaces every
stored fact with the same site, date, url and flag (NULL flag = FALSE).
Several pulls are applied at once by keeping, per key, the facts of the
latest-arriving pull, which equals applying them one by one in arrival
order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pathpulse.functions import run_message
from pathpulse.operators import flatten, runlog, snapshot, upsert as up
from pathpulse.operators.series import RECORD_KEY
from pathpulse.plans.common import Job, utc
from pathpulse.plans.daily import FLATTEN_PAYLOAD_SQL as _FLAT
from pathpulse.schemas import DAILY_HITS_COLUMNS, DAILY_HITS_REQUIRED, INGEST_JOB, STAGE_COLUMNS, SUCCESS
from pathpulse.session import join_path
from pathpulse.sources.fact_store import FactStore, null_counts

# The load time the fixed-parameter jobs stamp on new facts.
LOAD_TIME = utc(2026, 1, 5, 8, 0, 0)
# Days re-read from before the latest stored fact, and the furthest look-back.
OVERLAP_DAYS = 7
BOOTSTRAP_DAYS = 30


def _records(job: Job) -> DataFrame:
    return job.table("hit_records").drop("created_at")


def replayed_facts(job: Job) -> DataFrame:
    """Facts left by applying every landed pull in arrival order to an empty table."""
    return up.replay_pulls(up.pull_facts(_records(job), job.table("pulls")))


def open_store(job: Job, seed_facts: bool = True, seed_log: bool = False) -> FactStore:
    """A fact store in the job's folder over the stored facts, read in place, with their run log."""
    store = FactStore(job.spark, join_path(job.run_dir, "warehouse"),
                      base=job.table("daily_hits") if seed_facts else None)
    store.ensure_tables()
    if seed_log:
        store.import_run_log(job.table("ingest_runs"))
    return store


def latest_pull_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site, date, url and flag, the facts of the latest pull that staged them."""
    job = Job(spark, tables_dir)
    facts = flatten.flatten_payload(_records(job), job.table("pulls").select("pull_id", "batch_seq"), by_page=True)
    return up.latest_pull_per_key(facts).select(
        "pull_id", "site_id", "date", "url", "event", "hits", "path_id", "title", "batch_seq")


def rebuild_daily_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the fact table from the landed pulls alone, written partitioned by date."""
    job = Job(spark, tables_dir, "rebuild_daily_hits")
    store = open_store(job, seed_facts=False)
    store.upsert(replayed_facts(job), LOAD_TIME, job.run_dir)
    return store.facts()


def upsert_daily_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the replayed facts of all pulls to the stored fact table."""
    job = Job(spark, tables_dir, "upsert_daily_hits")
    store = open_store(job)
    store.upsert(replayed_facts(job).select(*STAGE_COLUMNS), LOAD_TIME, job.run_dir)
    return store.facts()


def delete_matching_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored facts that no replayed fact replaces."""
    job = Job(spark, tables_dir)
    return up.delete_matching_keys(job.table("daily_hits"), replayed_facts(job), by_page=True).select(
        *DAILY_HITS_COLUMNS)


def insert_with_load_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored facts plus every replayed fact, appended with one load time."""
    job = Job(spark, tables_dir, "insert_with_load_time")
    store = open_store(job)
    staged, _ = store.stage(replayed_facts(job).select(*STAGE_COLUMNS), job.run_dir)
    appended = staged.withColumn("loaded_at", F.lit(LOAD_TIME).cast("timestamp"))
    store.import_facts(appended)
    return store.facts()


def backfill_from_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored facts, plus the path snapshot's daily counts wherever these have none."""
    job = Job(spark, tables_dir, "backfill_from_snapshot")
    store = open_store(job)
    new = up.delete_matching_keys(snapshot.snapshot_facts(job.table("path_snapshot")), store.facts())
    staged, _ = store.stage(new, job.run_dir)
    store.import_facts(staged.withColumn("loaded_at", F.lit(LOAD_TIME).cast("timestamp")))
    return store.facts()


def repair_dates(store: FactStore, stage: DataFrame, now: dt.datetime, work_dir: str) -> DataFrame:
    """Apply the facts that landed pulls stage to those dates that lack any of them; returns all facts of these dates.

    Repairs what a write that failed half-way left behind.  Other dates are not touched.
    """
    staged, _ = store.stage(stage, work_dir)
    dates = [r[0] for r in up.damaged_dates(store.facts(), staged).collect()]  # at most one per day
    store.upsert(staged.where(F.col("date").isin(dates)), now, work_dir)
    return store.facts().where(F.col("date").isin(dates))


def enforce_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of the required fact columns; a write with any is rejected."""
    job = Job(spark, tables_dir)
    return null_counts(job.table("daily_hits"), DAILY_HITS_REQUIRED)


def weekly_ingest(store: FactStore, sites: DataFrame, pulls: DataFrame, records: DataFrame,
                  now: dt.datetime, work_dir: str, job_name: str = INGEST_JOB,
                  once_per_week: bool = True, force: bool = False,
                  bootstrap_days: int = BOOTSTRAP_DAYS, overlap_days: int = OVERLAP_DAYS) -> DataFrame:
    """One weekly load of every due site; returns the run-log rows it appended.

    A site is skipped when its week already has a success (unless forced).
    Every other site re-reads from the later of ``now - bootstrap_days`` and
    its latest stored date minus ``overlap_days``; its pulls landed by
    ``now`` are applied in arrival order, all sites in one distributed
    upsert.  One success row per processed site is logged after the facts.
    """
    store.ensure_tables()
    week = runlog.current_week(now)
    due = (runlog.sites_due(sites, store.run_log(), now, job_name) if once_per_week and not force else sites).select("site_id")
    starts = runlog.incremental_start(due, store.latest_dates(), now, bootstrap_days, overlap_days)
    site_pulls = (pulls.where(F.col("landed_at") <= F.lit(now)).join(starts, "site_id")
                  .select("pull_id", "batch_seq", "landed_at",
                          F.greatest("requested_start", "start_date").alias("start")))
    own = records.join(site_pulls.select("pull_id"), "pull_id", "left_semi")
    facts = flatten.flatten_payload(own, site_pulls, by_page=True)
    stage = up.replay_pulls(facts).select(*STAGE_COLUMNS)
    staged, _ = store.upsert_staged(stage, now, work_dir)

    payload_rows = (own.select(*RECORD_KEY, "site_id").distinct()
                    .groupBy("site_id").agg(F.count(F.lit(1)).alias("payload_rows")))
    staged_rows = staged.groupBy("site_id").agg(F.count(F.lit(1)).alias("upserted_rows"))
    latest_after = store.latest_dates().withColumnRenamed("date", "latest_date")
    log = (due.join(payload_rows, "site_id", "left")
           .join(staged_rows, "site_id", "left")
           .join(latest_after, "site_id", "left")
           .select(F.lit(job_name).alias("job_name"), "site_id",
                   F.lit(week).alias("week_start"), F.lit(SUCCESS).alias("status"),
                   F.lit(now).cast("timestamp").alias("run_at"),
                   run_message(F.coalesce("payload_rows", F.lit(0)),
                               F.coalesce("upserted_rows", F.lit(0)),
                               F.col("latest_date")).alias("message")))
    log_path = join_path(work_dir, "run_log_rows")
    log.write.mode("overwrite").parquet(log_path)
    rows = store.spark.read.parquet(log_path)
    store.append_log(rows)
    return rows


def weekly_load(spark: SparkSession, tables_dir: str, warehouse: str,
                now: dt.datetime | None = None, force: bool = False) -> DataFrame:
    """The scheduled weekly load: bring the store at ``warehouse`` up to date from the landed pulls.

    ``now`` is the current time unless given.  The store is created on the
    first run and built on by every later one.  Returns the run-log rows.
    """
    job = Job(spark, tables_dir, "weekly_load")
    return weekly_ingest(FactStore(spark, warehouse), job.table("sites"), job.table("pulls"), _records(job),
                         now or dt.datetime.now(dt.timezone.utc), job.run_dir, force=force)


def loaded_store(job: Job, force: bool = False) -> FactStore:
    """A store in the job's folder after the weekly load of every due site, as of the fixed load time."""
    store = open_store(job, seed_log=True)
    weekly_ingest(store, job.table("sites"), job.table("pulls"), _records(job),
                  LOAD_TIME, job.run_dir, force=force)
    return store


def incremental_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly load of every site whose week is not yet logged, as of 2026-01-05 08:00 UTC."""
    return loaded_store(Job(spark, tables_dir, "incremental_ingest")).facts()


def forced_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same load with force set: every site is re-read."""
    return loaded_store(Job(spark, tables_dir, "forced_rerun"), force=True).facts()


def _pull_counts(job: Job) -> DataFrame:
    records = _records(job)
    received = (records.select(*RECORD_KEY).distinct()
                .groupBy("pull_id").agg(F.count(F.lit(1)).alias("payload_rows")))
    staged = (flatten.flatten_payload(records).groupBy("pull_id")
              .agg(F.count(F.lit(1)).alias("staged_rows"), F.max("date").alias("latest_staged_date")))
    return (job.table("pulls").select("pull_id", "site_id", "hit_total")
            .join(received, "pull_id", "left")
            .join(staged, "pull_id", "left")
            .select("pull_id", "site_id", "hit_total",
                    F.coalesce("payload_rows", F.lit(0).cast("bigint")).alias("payload_rows"),
                    F.coalesce("staged_rows", F.lit(0).cast("bigint")).alias("staged_rows"),
                    "latest_staged_date"))


def pull_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pull: records received, facts staged and the latest staged date."""
    return _pull_counts(Job(spark, tables_dir))


def run_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run-log message each landed pull would produce."""
    counts = _pull_counts(Job(spark, tables_dir))
    return counts.select("pull_id", run_message(F.col("payload_rows"), F.col("staged_rows"),
                                                F.col("latest_staged_date")).alias("message"))


def pull_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive pulls that disagree on a daily count, old and new value side by side."""
    job = Job(spark, tables_dir)
    facts = flatten.flatten_payload(_records(job), job.table("pulls").select("pull_id", "batch_seq"), by_page=True)
    w = Window.partitionBy("site_id", "date", "url", "event").orderBy("batch_seq")
    paired = (facts
              .withColumn("old_hits", F.lag("hits").over(w))
              .withColumn("old_pull_id", F.lag("pull_id").over(w)))
    return (paired.where(F.col("old_hits").isNotNull() & (F.col("old_hits") != F.col("hits")))
            .select("site_id", "date", "url", "event",
                    F.col("old_pull_id").alias("pull_id"), F.col("pull_id").alias("new_pull_id"),
                    "old_hits", F.col("hits").alias("new_hits"),
                    (F.col("hits") - F.col("old_hits")).alias("delta")))


# -- DuckDB statements of the same results, used to check the jobs ----------

_NOW_SQL = "TIMESTAMPTZ '2026-01-05 08:00:00+00'"

LATEST_PULL_PER_KEY_SQL = f"""
SELECT f.pull_id, f.site_id, f.date, f.url, f.event, f.hits, f.path_id, f.title, p.batch_seq
FROM ({_FLAT}) f JOIN pulls p USING (pull_id)
QUALIFY rank() OVER (PARTITION BY f.site_id, f.date, f.url, coalesce(f.event, FALSE)
                     ORDER BY p.batch_seq DESC) = 1
"""

# Facts of every pull applied in arrival order to an empty table.
REBUILD_DAILY_HITS_SQL = f"""
SELECT f.site_id, f.date, f.url, f.event, f.hits, f.path_id, f.title, p.landed_at AS loaded_at
FROM ({_FLAT}) f JOIN pulls p USING (pull_id)
WHERE f.date >= p.requested_start
QUALIFY rank() OVER (PARTITION BY f.site_id, f.date, f.url, coalesce(f.event, FALSE)
                     ORDER BY p.batch_seq DESC) = 1
"""

DELETE_MATCHING_KEYS_SQL = f"""
SELECT d.site_id, d.date, d.url, d.event, d.hits, d.path_id, d.title, d.loaded_at
FROM daily_hits d
WHERE NOT EXISTS (SELECT 1 FROM ({REBUILD_DAILY_HITS_SQL}) s
                  WHERE s.site_id = d.site_id AND s.date = d.date AND s.url = d.url
                    AND coalesce(s.event, FALSE) = coalesce(d.event, FALSE))
"""

UPSERT_DAILY_HITS_SQL = f"""
{DELETE_MATCHING_KEYS_SQL}
UNION ALL
SELECT site_id, date, url, event, hits, path_id, title, {_NOW_SQL} AS loaded_at
FROM ({REBUILD_DAILY_HITS_SQL})
"""

INSERT_WITH_LOAD_TIME_SQL = f"""
SELECT site_id, date, url, event, hits, path_id, title, loaded_at FROM daily_hits
UNION ALL
SELECT site_id, date, url, event, hits, path_id, title, {_NOW_SQL} AS loaded_at
FROM ({REBUILD_DAILY_HITS_SQL})
"""

ENFORCE_NOT_NULL_SQL = """
SELECT 'site_id' AS column_name, CAST(count(*) FILTER (WHERE site_id IS NULL) AS BIGINT) AS null_rows FROM daily_hits
UNION ALL SELECT 'date', CAST(count(*) FILTER (WHERE date IS NULL) AS BIGINT) FROM daily_hits
UNION ALL SELECT 'url', CAST(count(*) FILTER (WHERE url IS NULL) AS BIGINT) FROM daily_hits
UNION ALL SELECT 'hits', CAST(count(*) FILTER (WHERE hits IS NULL) AS BIGINT) FROM daily_hits
UNION ALL SELECT 'loaded_at', CAST(count(*) FILTER (WHERE loaded_at IS NULL) AS BIGINT) FROM daily_hits
"""

# Stored facts, and those of the snapshot's series that have no stored counterpart.
BACKFILL_FROM_SNAPSHOT_SQL = f"""
WITH newest AS (
  SELECT * FROM path_snapshot
  QUALIFY row_number() OVER (PARTITION BY site_id, path_id, path ORDER BY batch_seq DESC, file_name DESC, pos DESC) = 1),
typed AS (
  SELECT s.site_id, CAST(u.e.day AS DATE) AS date, s.path AS url, s.event,
         CAST(regexp_extract(u.e.daily, '^([+-]?[0-9]+)', 1) AS BIGINT) AS hits, s.path_id, s.title,
         row(s.batch_seq, s.file_name, s.pos) AS arrival
  FROM newest s, unnest(s.stats) AS u(e) WHERE u.e.day IS NOT NULL AND u.e.daily IS NOT NULL),
fresh AS (
  SELECT site_id, date, url, event, CAST(sum(hits) AS BIGINT) AS hits, max(path_id) AS path_id,
         arg_max(title, arrival) FILTER (WHERE title IS NOT NULL) AS title
  FROM typed WHERE hits > 0 GROUP BY 1, 2, 3, 4)
SELECT site_id, date, url, event, hits, path_id, title, loaded_at FROM daily_hits
UNION ALL
SELECT f.*, {_NOW_SQL} FROM fresh f
WHERE NOT EXISTS (SELECT 1 FROM daily_hits d
                  WHERE d.site_id = f.site_id AND d.date = f.date AND d.url = f.url
                    AND coalesce(d.event, FALSE) = coalesce(f.event, FALSE))
"""

PULL_COUNTS_SQL = f"""
SELECT p.pull_id, p.site_id, p.hit_total,
       CAST(coalesce(r.n, 0) AS BIGINT) AS payload_rows,
       CAST(coalesce(f.n, 0) AS BIGINT) AS staged_rows, f.latest AS latest_staged_date
FROM pulls p
LEFT JOIN (SELECT pull_id, count(DISTINCT pos) AS n FROM hit_records GROUP BY 1) r USING (pull_id)
LEFT JOIN (SELECT pull_id, count(*) AS n, max(date) AS latest FROM ({_FLAT}) GROUP BY 1) f
  USING (pull_id)
"""

RUN_MESSAGES_SQL = f"""
SELECT pull_id, 'payload_rows=' || payload_rows || ', upserted_rows=' || staged_rows
       || ', latest_date=' || coalesce(strftime(latest_staged_date, '%Y-%m-%d'), 'None') AS message
FROM ({PULL_COUNTS_SQL})
"""

PULL_CORRECTIONS_SQL = f"""
SELECT site_id, date, url, event, old_pull_id AS pull_id, pull_id AS new_pull_id,
       old_hits, hits AS new_hits, hits - old_hits AS delta
FROM (SELECT f.*, lag(f.hits) OVER w AS old_hits, lag(f.pull_id) OVER w AS old_pull_id
      FROM ({_FLAT}) f JOIN pulls p USING (pull_id)
      WINDOW w AS (PARTITION BY f.site_id, f.date, f.url, f.event ORDER BY p.batch_seq))
WHERE old_hits IS NOT NULL AND old_hits <> hits
"""


def _weekly_sql(force: bool) -> str:
    skip = "" if force else """
        WHERE site_id NOT IN (SELECT site_id FROM ingest_runs
                              WHERE job_name = 'weekly_hits_ingest' AND status = 'success'
                                AND week_start = DATE '2026-01-05')"""
    return f"""
WITH due AS (SELECT DISTINCT site_id FROM sites {skip}),
latest AS (SELECT site_id, max(date) AS latest_date FROM daily_hits GROUP BY 1),
starts AS (SELECT due.site_id,
                  greatest(DATE '2025-12-06', coalesce(latest_date - 7, DATE '2025-12-06')) AS start
           FROM due LEFT JOIN latest USING (site_id)),
own AS (SELECT h.* FROM hit_records h JOIN pulls p USING (pull_id)
        WHERE p.site_id IN (SELECT site_id FROM due) AND p.landed_at <= {_NOW_SQL}),
stage AS (
  SELECT f.site_id, f.date, f.url, f.event, f.hits, f.path_id, f.title
  FROM ({_FLAT.replace('FROM hit_records', 'FROM own')}) f
  JOIN pulls p USING (pull_id) JOIN starts s ON s.site_id = p.site_id
  WHERE f.date >= p.requested_start AND f.date >= s.start
  QUALIFY rank() OVER (PARTITION BY f.site_id, f.date, f.url, coalesce(f.event, FALSE)
                       ORDER BY p.batch_seq DESC) = 1)
SELECT d.site_id, d.date, d.url, d.event, d.hits, d.path_id, d.title, d.loaded_at
FROM daily_hits d
WHERE NOT EXISTS (SELECT 1 FROM stage s
                  WHERE s.site_id = d.site_id AND s.date = d.date AND s.url = d.url
                    AND coalesce(s.event, FALSE) = coalesce(d.event, FALSE))
UNION ALL
SELECT site_id, date, url, event, hits, path_id, title, {_NOW_SQL} FROM stage
"""


INCREMENTAL_INGEST_SQL = _weekly_sql(False)
FORCED_RERUN_SQL = _weekly_sql(True)
