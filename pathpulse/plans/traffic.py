"""Traffic summaries and data-quality reports over the landed and stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathpulse.functions import utc_date
from pathpulse.operators import quality, traffic
from pathpulse.plans.common import Job

_PV = "(SELECT DISTINCT * FROM daily_hits WHERE event = FALSE)"

WEEKLY_SITE_VIEWS_SQL = f"""
SELECT site_id, CAST(date_trunc('week', date) AS DATE) AS week_start,
       CAST(sum(hits) AS BIGINT) AS views, CAST(count(DISTINCT url) AS BIGINT) AS urls
FROM {_PV} GROUP BY 1, 2
"""

TOP_PATHS_PER_SITE_SQL = f"""
SELECT site_id, CAST(rank AS INTEGER) AS rank, url, views FROM (
  SELECT site_id, url, views,
         row_number() OVER (PARTITION BY site_id ORDER BY views DESC, url) AS rank
  FROM (SELECT site_id, url, CAST(sum(hits) AS BIGINT) AS views FROM {_PV} GROUP BY 1, 2))
WHERE rank <= 10
"""

VIEW_SHARE_SQL = f"""
SELECT site_id, url, views, views / sum(views) OVER (PARTITION BY site_id) AS share
FROM (SELECT site_id, url, CAST(sum(hits) AS BIGINT) AS views FROM {_PV} GROUP BY 1, 2)
"""

DAY_OVER_DAY_SQL = f"""
WITH d AS (SELECT site_id, url, date, CAST(sum(hits) AS BIGINT) AS views FROM {_PV} GROUP BY 1, 2, 3)
SELECT a.site_id, a.url, a.date, a.views, CAST(coalesce(b.views, 0) AS BIGINT) AS prev_views,
       a.views - coalesce(b.views, 0) AS change
FROM d a LEFT JOIN d b ON a.site_id = b.site_id AND a.url = b.url AND b.date = a.date - 1
"""

APPROX_HEAVY_PATHS_SQL = f"""
SELECT * FROM ({VIEW_SHARE_SQL}) WHERE share >= 0.01
"""

COUNT_SERIES_MISMATCH_SQL = """
SELECT * FROM (
SELECT pull_id, pos, site_id, path, "count",
       CAST(coalesce((SELECT sum(CASE WHEN regexp_full_match(e.daily, '[+-]?[0-9]+(\\.[0-9]+)?')
                                      THEN CAST(regexp_extract(e.daily, '^([+-]?[0-9]+)', 1) AS BIGINT)
                                      ELSE 0 END)
                      FROM unnest(stats) AS u(e)), 0) AS BIGINT) AS series_total
FROM (SELECT * FROM hit_records QUALIFY row_number() OVER (PARTITION BY pull_id, pos) = 1))
WHERE "count" IS NULL OR "count" <> series_total
"""

PATH_ID_CONFLICTS_SQL = """
SELECT site_id, path, list_sort(list(DISTINCT path_id)) AS ids,
       CAST(count(DISTINCT path_id) AS INTEGER) AS n_ids
FROM hit_records WHERE path IS NOT NULL AND path_id IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT path_id) >= 2
"""

REPEATED_LANDINGS_SQL = """
SELECT pull_id, CAST(count(*) FILTER (WHERE c > 1) AS BIGINT) AS repeated_records,
       CAST(sum(c - 1) AS BIGINT) AS extra_rows
FROM (SELECT pull_id, pos, count(*) AS c FROM hit_records GROUP BY 1, 2)
GROUP BY 1 HAVING count(*) FILTER (WHERE c > 1) > 0
"""

LATE_ELEMENTS_SQL = """
SELECT h.pull_id, h.site_id, CAST(count(*) AS BIGINT) AS late_elements,
       CAST(sum(CASE WHEN regexp_full_match(u.e.daily, '[+-]?[0-9]+(\\.[0-9]+)?')
                     THEN CAST(regexp_extract(u.e.daily, '^([+-]?[0-9]+)', 1) AS BIGINT) ELSE 0 END)
            AS BIGINT) AS late_hits,
       min(try_strptime(u.e.day, '%Y-%m-%d')::DATE) AS earliest_day
FROM (SELECT * FROM hit_records QUALIFY row_number() OVER (PARTITION BY pull_id, pos) = 1) h,
     unnest(h.stats) AS u(e), pulls p
WHERE p.pull_id = h.pull_id AND try_strptime(u.e.day, '%Y-%m-%d')::DATE < p.requested_start
GROUP BY 1, 2
"""

TITLE_CHANGES_SQL = """
SELECT h.site_id, h.path_id, h.title, min(p.fetched_at) AS first_seen, max(p.fetched_at) AS last_seen,
       CAST(count(DISTINCT h.pull_id) AS BIGINT) AS pulls
FROM hit_records h JOIN pulls p USING (pull_id)
WHERE h.path_id IS NOT NULL AND h.title IS NOT NULL
GROUP BY 1, 2, 3
"""

WEEKLY_CLICK_RATES_SQL = """
WITH f AS (SELECT DISTINCT *, CAST(date_trunc('week', date) AS DATE) AS week_start FROM daily_hits
           WHERE event IS NOT NULL),
clicks AS (
  SELECT site_id, week_start, CASE WHEN starts_with(url, 'click-') THEN substr(url, 7) ELSE url END AS event_label,
         CAST(sum(hits) AS BIGINT) AS clicks
  FROM f WHERE event GROUP BY 1, 2, 3),
views AS (SELECT site_id, week_start, CAST(sum(hits) AS BIGINT) AS page_views FROM f WHERE NOT event GROUP BY 1, 2)
SELECT site_id, week_start, event_label, clicks, coalesce(page_views, 0) AS page_views,
       clicks / nullif(page_views, 0) AS click_rate
FROM clicks LEFT JOIN views USING (site_id, week_start)
"""


def _facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Job(spark, tables_dir).table("daily_hits")


def weekly_site_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly page views and distinct urls per site."""
    return traffic.weekly_site_views(_facts(spark, tables_dir))


def top_paths_per_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most viewed page urls of each site."""
    return traffic.top_paths_per_site(_facts(spark, tables_dir), 10)


def view_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page url's share of its site's page views."""
    return traffic.view_share(_facts(spark, tables_dir))


def day_over_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily views per site and url next to the previous day's."""
    return traffic.day_over_day(_facts(spark, tables_dir))


def approx_heavy_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Urls holding at least one percent of their site's page views."""
    return traffic.heavy_paths(_facts(spark, tables_dir), 0.01)


def approx_daily_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of daily page-view facts per site."""
    return traffic.approx_daily_quantiles(_facts(spark, tables_dir))


def approx_distinct_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct paths per site and month of fetch.

    A mergeable HLL sketch per group: exact for small counts (its list mode)
    and about 1% relative error beyond, in bounded memory per group.  Sketches skip
    empty text, so each path gets a character in front.
    """
    job = Job(spark, tables_dir)
    months = job.table("pulls").select(
        "pull_id", F.trunc(utc_date(F.col("fetched_at")), "month").alias("month"))
    paths = (job.table("hit_records").where(F.col("path").isNotNull())
             .select("pull_id", "site_id", "path").join(months, "pull_id"))
    return (paths.groupBy("site_id", "month")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("/"), "path"), 14)).alias("distinct_paths")))


def canonical_page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views per page, whatever way its address was spelled."""
    return traffic.canonical_page_views(_facts(spark, tables_dir))


def weekly_click_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per event label and week, and their rate per page view of the site."""
    return traffic.weekly_click_rates(_facts(spark, tables_dir))


def count_series_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose sent total disagrees with their daily series."""
    return quality.count_series_mismatch(Job(spark, tables_dir).table("hit_records"))


def path_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths landed with more than one upstream id within a site."""
    return quality.path_id_conflicts(Job(spark, tables_dir).table("hit_records"))


def repeated_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pulls whose records landed more than once."""
    return quality.repeated_landings(Job(spark, tables_dir).table("hit_records"))


def late_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pull, the series elements older than the day it asked for."""
    job = Job(spark, tables_dir)
    return quality.late_elements(job.table("hit_records"), job.table("pulls"))


def title_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The titles each upstream path id carried across pulls."""
    job = Job(spark, tables_dir)
    return quality.title_changes(job.table("hit_records"), job.table("pulls"))
