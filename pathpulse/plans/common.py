"""Shared set-up of the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pathpulse.session import apply_defaults, new_run_dir
from pathpulse.sources.tables import read_table

UTC = dt.timezone.utc


def utc(*args: int) -> dt.datetime:
    return dt.datetime(*args, tzinfo=UTC)


class Job:
    """A job's session, its landed tables and, when it writes, its own folder."""

    def __init__(self, spark: SparkSession, tables_dir: str, name: str | None = None):
        apply_defaults(spark)
        self.spark = spark
        self.tables_dir = tables_dir
        self.name = name
        self._run_dir: str | None = None

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @property
    def run_dir(self) -> str:
        if self._run_dir is None:
            self._run_dir = new_run_dir(self.spark, self.name or "job")
        return self._run_dir
