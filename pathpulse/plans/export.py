"""Export job over the analytics tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathpulse.plans.common import Job
from pathpulse.session import join_path
from pathpulse.sources import export as files

# The analytics tables the export covers.
CATALOG = ("daily_hits", "ingest_runs", "path_snapshot")

EXPORT_TABLES_SQL = """
SELECT 'daily_hits' AS table_name, CAST(count(*) AS BIGINT) AS rows_written FROM daily_hits
UNION ALL SELECT 'ingest_runs', CAST(count(*) AS BIGINT) FROM ingest_runs
UNION ALL SELECT 'path_snapshot', CAST(count(*) AS BIGINT) FROM (
  SELECT s.site_id, u.e.day, s.path FROM path_snapshot s, unnest(s.stats) AS u(e)
  WHERE u.e.day IS NOT NULL AND s.path IS NOT NULL GROUP BY 1, 2, 3
  HAVING sum(CASE WHEN regexp_full_match(u.e.daily, '[+-]?[0-9]+(\\.[0-9]+)?')
                  THEN CAST(regexp_extract(u.e.daily, '^([+-]?[0-9]+)', 1) AS BIGINT) ELSE 0 END) > 0)
"""


# The same rows come back, with the NULLs of the stored tables (DuckDB dialect).
EXPORT_ROUND_TRIP_SQL = f"""
SELECT table_name, rows_written, rows_written AS rows_read, coalesce(nulls, 0) AS null_values,
       CAST(0 AS BIGINT) AS altered_rows, TRUE AS types_kept
FROM ({EXPORT_TABLES_SQL}) LEFT JOIN (
  SELECT 'daily_hits' AS table_name,
         CAST(sum(CAST(event IS NULL AS INT) + CAST(path_id IS NULL AS INT) + CAST(title IS NULL AS INT)) AS BIGINT) AS nulls
  FROM daily_hits
  UNION ALL SELECT 'ingest_runs', CAST(sum(CAST(message IS NULL AS INT)) AS BIGINT) FROM ingest_runs) USING (table_name)
"""


def _export(job: Job) -> tuple[dict[str, DataFrame], str, DataFrame]:
    tables, folder = {name: job.table(name) for name in CATALOG}, join_path(job.run_dir, "export")
    return tables, folder, files.export_tables(job.spark, tables, folder)


def export_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the analytics tables, the snapshot as daily totals; rows written per table."""
    return _export(Job(spark, tables_dir, "export_tables"))[2]


def export_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the analytics tables, read each output back and compare it with what was exported."""
    tables, folder, written = _export(Job(spark, tables_dir, "export_round_trip"))
    found = None
    for name, table in tables.items():
        one = files.compare_export(files.export_view(table), files.read_export(spark, folder, name)).select(
            F.lit(name).alias("table_name"), "*")
        found = one if found is None else found.unionByName(one)
    return written.join(found, "table_name").select(
        "table_name", "rows_written", "rows_read", "null_values", "altered_rows", "types_kept")
