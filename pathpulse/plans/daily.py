"""Jobs that unnest, type and roll up the daily series of landed hit records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathpulse.functions import (
    created_at_utc as created_at_utc_expr,
    event_label as event_label_expr,
    to_int_lenient as to_int_lenient_expr,
    to_int_strict as to_int_strict_expr,
)
from pathpulse.operators import flatten, reports, series
from pathpulse.plans.common import Job
from pathpulse.sources.payload import payload_scan as scan_payload

ELEMENT_COLUMNS = ["pull_id", "pos", "site_id", "path", "path_id", "event", "title", "count",
                   "idx", "day", "daily"]

# Every series element of every hit record, with its 0-based position (DuckDB dialect).
_ELEMENTS_SQL = """
SELECT h.pull_id, h.pos, h.site_id, h.path, h.path_id, h.event, h.title, h."count",
       CAST(u.idx - 1 AS INTEGER) AS idx, u.stat.day AS day, u.stat.daily AS daily
FROM hit_records h, unnest(h.stats) WITH ORDINALITY AS u(stat, idx)
"""
# One copy of each landed record (DuckDB dialect).
_RECORDS_SQL = """
SELECT * FROM hit_records QUALIFY row_number() OVER (PARTITION BY pull_id, pos) = 1
"""
# Integer part of number text, i.e. truncation toward zero (DuckDB dialect).
_INT_PART = "CAST(regexp_extract({0}, '^([+-]?[0-9]+)', 1) AS BIGINT)"
_IS_NUMBER = "regexp_full_match({0}, '[+-]?[0-9]+(\\.[0-9]+)?')"
_LENIENT = f"CASE WHEN {_IS_NUMBER.format('{0}')} THEN {_INT_PART.format('{0}')} ELSE 0 END"

EXPLODE_STATS_SQL = _ELEMENTS_SQL

EXPLODE_STATS_OUTER_SQL = """
SELECT h.pull_id, h.pos, h.site_id, h.path, h.path_id, h.event, h.title, h."count",
       CAST(u.idx - 1 AS INTEGER) AS idx, u.stat.day AS day, u.stat.daily AS daily
FROM hit_records h LEFT JOIN unnest(h.stats) WITH ORDINALITY AS u(stat, idx) ON TRUE
"""

DROP_INCOMPLETE_SQL = f"""
SELECT * FROM ({_ELEMENTS_SQL}) WHERE day IS NOT NULL AND daily IS NOT NULL
"""

PROJECT_DAILY_SQL = f"""
SELECT pull_id, pos, site_id, day AS date, path AS url, daily AS hits, event, path_id, title
FROM ({_ELEMENTS_SQL})
"""

_TYPED_SQL = f"""
SELECT h.pull_id, h.pos, CAST(u.idx - 1 AS INTEGER) AS idx, h.site_id,
       CAST(u.stat.day AS DATE) AS date, h.path AS url,
       {_INT_PART.format('u.stat.daily')} AS hits, h.event, h.path_id, h.title
FROM ({_RECORDS_SQL}) h, unnest(h.stats) WITH ORDINALITY AS u(stat, idx)
WHERE u.stat.day IS NOT NULL AND u.stat.daily IS NOT NULL
"""

CAST_STAGE_SQL = _TYPED_SQL

FILTER_POSITIVE_HITS_SQL = f"SELECT * FROM ({_TYPED_SQL}) WHERE hits > 0"

FILTER_SINCE_SQL = f"""
SELECT e.*, p.requested_start
FROM ({_ELEMENTS_SQL}) e JOIN pulls p USING (pull_id)
WHERE try_strptime(e.day, '%Y-%m-%d')::DATE >= p.requested_start
"""

TO_INT_STRICT_SQL = f"""
SELECT DISTINCT daily, {_INT_PART.format('daily')} AS value
FROM ({_ELEMENTS_SQL}) WHERE daily IS NOT NULL
"""

EVENT_LABEL_SQL = """
SELECT DISTINCT path,
       CASE WHEN starts_with(path, 'click-') THEN substr(path, 7) ELSE path END AS event_label
FROM hit_records WHERE event = TRUE
"""

EVENT_ROWS_SQL = """
SELECT pull_id, pos, site_id, path, "count" FROM hit_records WHERE event = TRUE
"""

FLATTEN_PAYLOAD_SQL = f"""
SELECT pull_id, site_id, date, url, event, CAST(SUM(hits) AS BIGINT) AS hits,
       MAX(path_id) AS path_id, arg_max(title, pos) FILTER (WHERE title IS NOT NULL) AS title
FROM ({_TYPED_SQL}) WHERE hits > 0
GROUP BY pull_id, site_id, date, url, event
"""

DAILY_ROLLUP_SQL = f"""
SELECT t.site_id, t.date, t.url, t.event, CAST(SUM(t.hits) AS BIGINT) AS hits,
       MAX(t.path_id) AS path_id,
       arg_max(t.title, (p.batch_seq, t.pos)) FILTER (WHERE t.title IS NOT NULL) AS title
FROM ({_TYPED_SQL}) t JOIN pulls p USING (pull_id) WHERE t.hits > 0
GROUP BY t.site_id, t.date, t.url, t.event
"""

POSITIVE_DAILY_TOTALS_SQL = f"""
SELECT h.site_id, try_strptime(u.stat.day, '%Y-%m-%d')::DATE AS date, h.path AS url,
       CAST(SUM({_LENIENT.format('u.stat.daily')}) AS BIGINT) AS hits
FROM ({_RECORDS_SQL}) h, unnest(h.stats) AS u(stat)
WHERE h.path IS NOT NULL AND try_strptime(u.stat.day, '%Y-%m-%d') IS NOT NULL
GROUP BY 1, 2, 3 HAVING SUM({_LENIENT.format('u.stat.daily')}) > 0
"""

FLATTEN_FOR_EXPORT_SQL = f"""
SELECT s.site_id, u.stat.day AS date, s.path AS url,
       CAST(SUM({_LENIENT.format('u.stat.daily')}) AS BIGINT) AS hits
FROM path_snapshot s, unnest(s.stats) AS u(stat)
WHERE u.stat.day IS NOT NULL AND s.path IS NOT NULL
GROUP BY 1, 2, 3 HAVING SUM({_LENIENT.format('u.stat.daily')}) > 0
ORDER BY 1, 2, 3
"""

DAILY_URL_TOTALS_SQL = """
SELECT site_id, date, url, CAST(SUM(hits) AS BIGINT) AS hits FROM daily_hits GROUP BY 1, 2, 3
"""

CREATED_AT_UTC_SQL = f"""
SELECT pull_id, pos, created_at AS created_at_text,
       CASE WHEN regexp_matches(created_at, '(Z|[+-][0-9]{{2}}:?[0-9]{{2}})$')
            THEN CAST(created_at AS TIMESTAMPTZ)
            ELSE CAST(CAST(created_at AS TIMESTAMP) AS TIMESTAMPTZ) END AS created_at
FROM ({_RECORDS_SQL}) WHERE created_at IS NOT NULL
"""


def _records(job: Job) -> DataFrame:
    return job.table("hit_records")


def explode_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per series element of every hit record, repeated records included."""
    job = Job(spark, tables_dir)
    return series.explode_stats(_records(job).drop("created_at")).select(*ELEMENT_COLUMNS)


def explode_stats_outer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As explode_stats, plus one empty row per record without a series."""
    job = Job(spark, tables_dir)
    return series.explode_stats_outer(_records(job).drop("created_at")).select(*ELEMENT_COLUMNS)


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series elements that carry both a day and a value."""
    return series.drop_incomplete(explode_stats(spark, tables_dir))


def project_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series elements renamed to the fact shape, values as sent."""
    return series.project_daily(explode_stats(spark, tables_dir))


def _typed(job: Job) -> DataFrame:
    return flatten.typed_elements(_records(job).drop("created_at"))


def cast_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed daily rows per record element; a bad day or value fails the job."""
    return _typed(Job(spark, tables_dir))


def filter_positive_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed daily rows above zero."""
    return series.filter_positive_hits(_typed(Job(spark, tables_dir)))


def filter_since(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series elements on or after their pull's requested start day."""
    job = Job(spark, tables_dir)
    pulls = job.table("pulls").select("pull_id", "requested_start")
    # Joined before the series are unnested: a record is shuffled once, not once for each element.
    elements = series.explode_stats(_records(job).drop("created_at").join(pulls, "pull_id"))
    return series.filter_since(elements).select(
        *ELEMENT_COLUMNS, "requested_start")


def to_int_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct daily text of the hit records and its strict integer value."""
    job = Job(spark, tables_dir)
    values = (series.explode_stats(_records(job).select("stats", "pull_id"))
              .select("daily").where(F.col("daily").isNotNull()).distinct())
    return values.select("daily", to_int_strict_expr(F.col("daily")).alias("value"))


def to_int_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct daily text of the landed responses and its lenient integer value."""
    job = Job(spark, tables_dir)
    hits = scan_payload(job.table("responses"))
    values = series.explode_stats(hits.select("response_id", "stats")).select("daily").distinct()
    return values.select("daily", to_int_lenient_expr(F.col("daily")).alias("value"))


def event_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct event path and its click-report label."""
    job = Job(spark, tables_dir)
    paths = reports.event_rows(_records(job)).select("path").distinct()
    return paths.select("path", event_label_expr(F.col("path")).alias("event_label"))


def event_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hit records flagged exactly as events."""
    job = Job(spark, tables_dir)
    return reports.event_rows(_records(job)).select("pull_id", "pos", "site_id", "path", "count")


def flatten_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One daily fact per pull, date, url and event flag."""
    job = Job(spark, tables_dir)
    return flatten.flatten_payload(_records(job).drop("created_at"))


def daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive daily values of all pulls per site, date, url and flag."""
    job = Job(spark, tables_dir)
    return flatten.daily_rollup(_records(job).drop("created_at"), job.table("pulls"))


def positive_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lenient daily totals per site and url over all pulls, above zero."""
    job = Job(spark, tables_dir)
    return flatten.positive_daily_totals(_records(job).drop("created_at"))


def flatten_for_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted daily totals per site, day and url of the stored snapshot."""
    job = Job(spark, tables_dir)
    return flatten.flatten_for_export(job.table("path_snapshot"))


def daily_url_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored hits per site, date and url across event flags."""
    job = Job(spark, tables_dir)
    return flatten.daily_url_totals(job.table("daily_hits"))


def created_at_utc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The created_at text of each record and the same instant in UTC."""
    job = Job(spark, tables_dir)
    records = series.dedupe_records(
        _records(job).select("pull_id", "pos", "created_at").where(F.col("created_at").isNotNull()))
    return records.select("pull_id", "pos", F.col("created_at").alias("created_at_text"),
                          created_at_utc_expr(F.col("created_at")).alias("created_at"))
