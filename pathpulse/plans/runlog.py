"""Run-log jobs: closed weeks, due sites, load starts, freshness and gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathpulse.functions import utc_date
from pathpulse.operators import runlog
from pathpulse.plans.common import Job, utc
from pathpulse.schemas import INGEST_JOB, RUN_LOG_COLUMNS, SUCCESS
from pathpulse.session import join_path
from pathpulse.sources.fact_store import FactStore

# "Now" of the due-site check and of the load-start choice.
DUE_CHECK_TIME = utc(2025, 1, 2, 8, 0, 0)
START_CHECK_TIME = utc(2025, 1, 10, 8, 0, 0)
APPEND_TIME = utc(2026, 1, 5, 8, 0, 0)

WEEKS_WITH_SUCCESS_SQL = """
SELECT job_name, site_id, week_start, CAST(count(*) AS BIGINT) AS runs, max(run_at) AS last_run_at
FROM ingest_runs WHERE status = 'success' GROUP BY 1, 2, 3
"""

SITES_DUE_FOR_INGEST_SQL = """
SELECT site_id, DATE '2024-12-30' AS week_start FROM sites
WHERE site_id NOT IN (SELECT site_id FROM ingest_runs
                      WHERE job_name = 'weekly_hits_ingest' AND status = 'success'
                        AND week_start = DATE '2024-12-30')
"""

LATEST_DATE_SQL = """
SELECT s.site_id, max(d.date) AS latest_date
FROM sites s LEFT JOIN daily_hits d USING (site_id) GROUP BY 1
"""

INCREMENTAL_START_SQL = """
SELECT site_id, latest_date, start_date, strftime(start_date, '%Y-%m-%d') AS start_text
FROM (SELECT site_id, latest_date,
             CAST(greatest(DATE '2024-12-11', coalesce(latest_date - 7, DATE '2024-12-11')) AS DATE)
               AS start_date
      FROM (SELECT s.site_id, max(d.date) AS latest_date
            FROM sites s LEFT JOIN daily_hits d USING (site_id) GROUP BY 1))
"""

FETCH_WEEK_SQL = """
SELECT pull_id, site_id, CAST(date_trunc('week', CAST(fetched_at AS DATE)) AS DATE) AS week_start
FROM pulls
"""

RUN_LOG_APPEND_SQL = """
SELECT job_name, site_id, week_start, status, run_at, message FROM ingest_runs
UNION ALL
SELECT 'weekly_hits_ingest', 1, DATE '2026-01-05', 'success', TIMESTAMPTZ '2026-01-05 08:00:00+00',
       'payload_rows=0, upserted_rows=0, latest_date=None'
"""

INGEST_GAPS_SQL = """
WITH ok AS (SELECT DISTINCT job_name, site_id, week_start FROM ingest_runs WHERE status = 'success'),
spans AS (SELECT job_name, site_id, min(week_start) AS a, max(week_start) AS b FROM ok GROUP BY 1, 2),
weeks AS (SELECT job_name, site_id, CAST(unnest(generate_series(a, b, INTERVAL 7 DAY)) AS DATE) AS week_start
          FROM spans)
SELECT * FROM weeks w
WHERE NOT EXISTS (SELECT 1 FROM ok WHERE ok.job_name = w.job_name AND ok.site_id = w.site_id
                  AND ok.week_start = w.week_start)
"""

SITE_FRESHNESS_SQL = """
SELECT s.site_id, d.latest_date, p.last_fetched_at,
       CAST(CAST(p.last_fetched_at AS DATE) - d.latest_date AS INTEGER) AS lag_days
FROM sites s
LEFT JOIN (SELECT site_id, max(date) AS latest_date FROM daily_hits GROUP BY 1) d USING (site_id)
LEFT JOIN (SELECT site_id, max(fetched_at) AS last_fetched_at FROM pulls GROUP BY 1) p USING (site_id)
"""


def weeks_with_success(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job, site and week combinations closed by a success."""
    return runlog.weeks_with_success(Job(spark, tables_dir).table("ingest_runs"))


def sites_due_for_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sites whose weekly ingest has not yet succeeded in the current UTC week."""
    job = Job(spark, tables_dir)
    return runlog.sites_due(job.table("sites"), job.table("ingest_runs"), DUE_CHECK_TIME)


def latest_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High-water mark of stored facts per site."""
    job = Job(spark, tables_dir)
    return runlog.latest_date(job.table("sites"), job.table("daily_hits"))


def incremental_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site, the first day the next incremental load re-reads."""
    job = Job(spark, tables_dir)
    return runlog.incremental_start(job.table("sites"), job.table("daily_hits"), START_CHECK_TIME)


def fetch_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ingest week of every landed pull."""
    return runlog.fetch_week(Job(spark, tables_dir).table("pulls"))


def run_log_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append one audit row for a finished run to a copy of the run log."""
    job = Job(spark, tables_dir, "run_log_append")
    store = FactStore(spark, join_path(job.run_dir, "warehouse"))
    store.ensure_tables()
    store.import_run_log(job.table("ingest_runs"))
    row = runlog.run_log_row(store.run_log(), INGEST_JOB, 1, APPEND_TIME, SUCCESS, 0, 0, None)
    store.append_log(row)
    return store.run_log().select(*RUN_LOG_COLUMNS)


def ingest_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weeks without a success inside each job and site's span of successful weeks."""
    return runlog.ingest_gaps(Job(spark, tables_dir).table("ingest_runs"))


def site_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site, the lag in days between the latest landed pull and the latest stored fact."""
    job = Job(spark, tables_dir)
    latest = job.table("daily_hits").groupBy("site_id").agg(F.max("date").alias("latest_date"))
    fetched = job.table("pulls").groupBy("site_id").agg(F.max("fetched_at").alias("last_fetched_at"))
    return (job.table("sites").select("site_id")
            .join(latest, "site_id", "left").join(fetched, "site_id", "left")
            .withColumn("lag_days", F.datediff(utc_date(F.col("last_fetched_at")), F.col("latest_date"))))
