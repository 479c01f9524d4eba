"""Jobs that go beyond counting: identity groups, flag prediction, forecasts and anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pathpulse.operators import flags, forecast, identity
from pathpulse.plans.common import Job
from pathpulse.session import join_path


def path_identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of paths and upstream ids linked through shared paths or shared ids."""
    job = Job(spark, tables_dir, "path_identity_groups")
    links = identity.identity_links(job.table("hit_records"), job.table("path_snapshot"))
    return identity.identity_groups(spark, links, join_path(job.run_dir, "labels"))


def event_flag_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted page-view/event flag of every hit record that lacks one."""
    return flags.fill_event_flags(Job(spark, tables_dir).table("hit_records"))


def traffic_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each site's daily page views forecast for the week after its stored facts end."""
    return forecast.forecast_site_views(Job(spark, tables_dir).table("daily_hits"))


def traffic_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days where a site's or a path's page views depart sharply from their usual level."""
    return forecast.traffic_anomalies(Job(spark, tables_dir).table("daily_hits"))
