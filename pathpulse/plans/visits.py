"""Jobs on single hits, and the check before the path snapshot is retired."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathpulse.functions import iso_date_text
from pathpulse.operators import comparison, flatten, visits
from pathpulse.plans import ingest, snapshot
from pathpulse.plans.common import Job
from pathpulse.schemas import STAGE_COLUMNS


def visit_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single hits grouped into visits."""
    return visits.visit_sessions(Job(spark, tables_dir).table("raw_hits"))


def click_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per event label and the page viewed before them."""
    return visits.click_attribution(Job(spark, tables_dir).table("raw_hits"))


def referrer_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views and visitors per site and referring source."""
    job = Job(spark, tables_dir)
    return visits.referrer_report(job.table("raw_hits"), job.table("sites"))


def browser_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views per site by browser, operating system and screen width."""
    return visits.browser_report(Job(spark, tables_dir).table("raw_hits"))


def refill_outage_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The facts after the weekly load, days without any fact of a site filled from single hits."""
    job = Job(spark, tables_dir, "refill_outage_days")
    store = ingest.loaded_store(job)
    new = visits.hit_facts(visits.on_missing_days(job.table("raw_hits"), store.facts()))
    staged, _ = store.stage(new.select(*STAGE_COLUMNS), job.run_dir)
    store.import_facts(staged.withColumn("loaded_at", F.lit(ingest.LOAD_TIME).cast("timestamp")))
    return store.facts()


def compare_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and day, where the merged path snapshot and the daily facts disagree."""
    facts = flatten.daily_url_totals(ingest.upsert_daily_hits(spark, tables_dir))
    legacy = flatten.flatten_for_export(snapshot.merge_snapshot(spark, tables_dir))
    return comparison.compare_daily_counts(facts.withColumn("date", iso_date_text(F.col("date"))), legacy)


# -- DuckDB statements of the same results, used to check the jobs ----------

_HITS = "(SELECT DISTINCT ON (hit_id) * FROM raw_hits WHERE bot IS DISTINCT FROM TRUE)"

_SESSIONS = f"""
SELECT *, last_value(starts IGNORE NULLS) OVER (PARTITION BY site_id, visitor_id ORDER BY seen_at, hit_id) AS session_id
FROM (SELECT *, CASE WHEN visitor_id IS NULL OR lag(seen_at) OVER w IS NULL
                       OR seen_at - lag(seen_at) OVER w > INTERVAL 30 MINUTE THEN hit_id END AS starts
      FROM {_HITS} WINDOW w AS (PARTITION BY site_id, visitor_id ORDER BY seen_at, hit_id))
"""

VISIT_SESSIONS_SQL = f"""
SELECT session_id, any_value(site_id) AS site_id, any_value(visitor_id) AS visitor_id,
       min(seen_at) AS started_at, max(seen_at) AS ended_at,
       count(*) FILTER (WHERE event = FALSE) AS page_views, count(*) FILTER (WHERE event) AS clicks,
       first(path ORDER BY seen_at, hit_id) FILTER (WHERE event = FALSE AND path IS NOT NULL) AS entry_page,
       last(path ORDER BY seen_at, hit_id) FILTER (WHERE event = FALSE AND path IS NOT NULL) AS exit_page,
       first(referrer ORDER BY seen_at, hit_id) AS referrer
FROM ({_SESSIONS}) GROUP BY session_id
"""

CLICK_ATTRIBUTION_SQL = f"""
SELECT site_id, event_label, page, count(*) AS clicks,
       count(*) / sum(count(*)) OVER (PARTITION BY site_id, event_label) AS share
FROM (SELECT site_id, event, CASE WHEN starts_with(path, 'click-') THEN substr(path, 7) ELSE path END AS event_label,
             last_value(CASE WHEN event = FALSE THEN path END IGNORE NULLS)
               OVER (PARTITION BY session_id ORDER BY seen_at, hit_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS page
      FROM ({_SESSIONS}))
WHERE event GROUP BY 1, 2, 3
"""

_LOWER = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_REFERRING_HOST = _LOWER.format("regexp_extract(substr(referrer, strpos(referrer, '://') + 3), '^[^/?#]*')")

REFERRER_REPORT_SQL = f"""
WITH viewed AS (
  SELECT site_id, visitor_id,
         nullif(CASE WHEN contains(referrer, '://')
                     THEN regexp_replace(regexp_replace({_REFERRING_HOST}, ':[0-9]+$', ''), '^www\\.', '')
                     ELSE trim(referrer, ' ') END, '') AS source
  FROM {_HITS} WHERE event = FALSE)
SELECT site_id, source, count(*) AS views, count(DISTINCT visitor_id) AS visitors
FROM viewed v
WHERE NOT EXISTS (SELECT 1 FROM sites s WHERE s.site_id = v.site_id
                    AND regexp_replace({_LOWER.format("trim(s.host, ' ')")}, '^www\\.', '') = v.source)
GROUP BY 1, 2
"""

BROWSER_REPORT_SQL = f"""
WITH viewed AS (SELECT * FROM {_HITS} WHERE event = FALSE),
used AS (
  SELECT site_id, 'browser' AS field, nullif(regexp_replace(browser, ' +[0-9.]+$', ''), '') AS name FROM viewed
  UNION ALL SELECT site_id, 'system', nullif(regexp_replace(system, ' +[0-9.]+$', ''), '') FROM viewed
  UNION ALL SELECT site_id, 'screen', CASE WHEN screen_width >= 1 THEN CAST(screen_width AS VARCHAR) END FROM viewed)
SELECT site_id, field, name, count(*) AS views, count(*) / sum(count(*)) OVER (PARTITION BY site_id, field) AS share
FROM used GROUP BY 1, 2, 3
"""

REFILL_OUTAGE_DAYS_SQL = f"""
WITH facts AS ({ingest.INCREMENTAL_INGEST_SQL})
SELECT * FROM facts
UNION ALL
SELECT site_id, CAST(seen_at AS DATE) AS date, path, event, count(*), CAST(NULL AS BIGINT),
       last(title ORDER BY seen_at, hit_id) FILTER (WHERE title IS NOT NULL), TIMESTAMPTZ '2026-01-05 08:00:00+00'
FROM {_HITS} h
WHERE path IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM facts f WHERE f.site_id = h.site_id AND f.date = CAST(h.seen_at AS DATE))
GROUP BY 1, 2, 3, 4
"""

COMPARE_STORES_SQL = f"""
WITH facts AS (
  SELECT site_id, strftime(date, '%Y-%m-%d') AS date, url, sum(hits) AS hits
  FROM ({ingest.UPSERT_DAILY_HITS_SQL}) GROUP BY 1, 2, 3),
elements AS (SELECT s.site_id, u.e.day AS date, s.path AS url, u.e.daily AS daily
             FROM ({snapshot.MERGE_SNAPSHOT_SQL}) s, unnest(s.stats) AS u(e)),
legacy AS (
  SELECT site_id, date, url,
         sum(CASE WHEN regexp_full_match(daily, '[+-]?[0-9]+(\\.[0-9]+)?')
                  THEN CAST(regexp_extract(daily, '^([+-]?[0-9]+)', 1) AS BIGINT) ELSE 0 END) AS hits
  FROM elements WHERE date IS NOT NULL AND url IS NOT NULL GROUP BY 1, 2, 3 HAVING hits > 0)
SELECT site_id, date, count(*) FILTER (WHERE f.hits = l.hits) AS same_urls,
       count(*) FILTER (WHERE f.hits <> l.hits) AS different_urls,
       count(*) FILTER (WHERE l.hits IS NULL) AS facts_only_urls,
       count(*) FILTER (WHERE f.hits IS NULL) AS snapshot_only_urls,
       CAST(coalesce(sum(f.hits), 0) AS BIGINT) AS facts_hits,
       CAST(coalesce(sum(l.hits), 0) AS BIGINT) AS snapshot_hits
FROM facts f FULL JOIN legacy l USING (site_id, date, url) GROUP BY 1, 2
"""
