"""Landed tables: one Parquet dataset per table name inside a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pathpulse.session import join_path


def table_path(tables_dir: str, name: str) -> str:
    return join_path(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """All columns of a landed table; Catalyst prunes what a query does not use."""
    return spark.read.parquet(table_path(tables_dir, name))
