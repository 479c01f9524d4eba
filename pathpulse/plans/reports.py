"""Report jobs: page views and click events, written as tab-separated text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathpulse.operators.reports import click_events, page_views
from pathpulse.session import join_path
from pathpulse.sources.text_sink import read_tsv, write_tsv
from pathpulse.plans.common import Job

PAGE_VIEWS_SCHEMA = "site_id bigint, path string, views bigint"
CLICK_EVENTS_SCHEMA = "site_id bigint, event_label string, count bigint"

# Page views per site and path over the stored snapshot (DuckDB dialect).
PAGE_VIEWS_REPORT_SQL = """
SELECT site_id, path, CAST(SUM("count") AS BIGINT) AS views
FROM path_snapshot
WHERE event = FALSE
GROUP BY site_id, path
ORDER BY views DESC NULLS LAST, site_id, path
"""

# Event records per site and label over the stored snapshot (DuckDB dialect).
CLICK_EVENTS_REPORT_SQL = """
SELECT site_id,
       CASE WHEN starts_with(path, 'click-') THEN substr(path, 7) ELSE path END AS event_label,
       CAST(COUNT(*) AS BIGINT) AS "count"
FROM path_snapshot
WHERE event = TRUE
GROUP BY 1, 2
ORDER BY "count" DESC, site_id, event_label
"""


def _write_and_read(job: Job, report: DataFrame, name: str, schema: str) -> DataFrame:
    out = join_path(job.run_dir, name)
    write_tsv(report, out)
    back = read_tsv(job.spark, out, schema)
    order = [F.desc_nulls_last(back.columns[-1])] + back.columns[:-1]
    return back.orderBy(*order)


def page_views_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views per site and path from the stored snapshot, as TSV, read back in order."""
    job = Job(spark, tables_dir, "page_views_report")
    report = page_views(job.table("path_snapshot"))
    return _write_and_read(job, report, "page_views", PAGE_VIEWS_SCHEMA)


def click_events_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event records per site and label from the stored snapshot, as TSV, read back in order."""
    job = Job(spark, tables_dir, "click_events_report")
    report = click_events(job.table("path_snapshot"))
    return _write_and_read(job, report, "click_events", CLICK_EVENTS_SCHEMA)
