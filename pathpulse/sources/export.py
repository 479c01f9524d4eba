"""Export of catalog tables to files, one output folder per table."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pathpulse.operators.flatten import flatten_for_export
from pathpulse.session import join_path
from pathpulse.sources.delimited import read_exact, write_exact

EXPORT_RESULT = "table_name string, rows_written bigint"


class NothingToExport(ValueError):
    """The catalog holds no tables."""


def _nested(schema: T.StructType) -> bool:
    return any(isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType)) for f in schema.fields)


def _schema_path(out_dir: str, name: str) -> str:
    return join_path(out_dir, "_schemas", name)


def export_view(df: DataFrame) -> DataFrame:
    """A table with a daily series becomes sorted daily totals; others pass unchanged."""
    if "stats" not in df.columns:
        return df
    if "path" not in df.columns:
        if "url" not in df.columns:
            raise ValueError("a table with stats needs a path or url column to be exported")
        df = df.withColumnRenamed("url", "path")
    return flatten_for_export(df)


def export_tables(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write every table below ``out_dir``; returns rows written per table.

    Flat results go out as comma-separated text with a header, results that
    keep nested columns as Parquet; column types are noted below
    ``_schemas``, for :func:`read_export`.  Rows are counted while they are
    written.
    """
    if not tables:
        raise NothingToExport("no tables to export")
    written = []
    for name, df in sorted(tables.items()):
        view = export_view(df)
        seen = Observation(f"export_{name}")
        observed = view.observe(seen, F.count(F.lit(1)).alias("rows"))
        target = join_path(out_dir, name)
        if _nested(view.schema):
            observed.write.mode("overwrite").parquet(target)
        else:
            write_exact(observed, target)
        spark.createDataFrame([(view.schema.json(),)], "schema string").write.mode("overwrite").text(
            _schema_path(out_dir, name))
        written.append((name, int(seen.get["rows"])))
    return spark.createDataFrame(written, EXPORT_RESULT)


def read_export(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """An exported table as its export wrote it, names, order and types of the columns included."""
    schema = T.StructType.fromJson(json.loads(spark.read.text(_schema_path(out_dir, name)).first()[0]))
    target = join_path(out_dir, name)
    return spark.read.schema(schema).parquet(target) if _nested(schema) else read_exact(spark, target, schema)


def compare_export(view: DataFrame, back: DataFrame) -> DataFrame:
    """One row: rows and NULL fields read back, exported rows without an equal partner, whether types survived."""
    def columns(df: DataFrame) -> list[tuple[str, str]]:
        return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]

    nulls = sum((F.col(f"`{c}`").isNull().cast("bigint") for c in back.columns), F.lit(0).cast("bigint"))
    read = back.agg(F.count(F.lit(1)).alias("rows_read"), F.coalesce(F.sum(nulls), F.lit(0)).alias("null_values"))
    altered = view.exceptAll(back).agg(F.count(F.lit(1)).alias("altered_rows"))
    return read.select("rows_read", "null_values", altered.scalar().alias("altered_rows"),
                       F.lit(columns(view) == columns(back)).alias("types_kept"))
