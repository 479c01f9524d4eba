"""Unnesting and typing of the daily series carried by hit records."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathpulse.functions import (
    day_to_date,
    day_to_date_strict,
    to_int_lenient,
    to_int_strict,
)

RECORD_KEY = ["pull_id", "pos"]
# Fields of its pull that a record may carry.
PULL_HEADER = ["pull_id", "batch_seq", "requested_start", "landed_at", "start"]


def dedupe_records(records: DataFrame, key: list[str] | None = None, together: list[str] | None = None) -> DataFrame:
    """One row per record key; landed copies of a record are identical, so any copy serves.

    Records are shuffled by ``together`` (their pull, the first column of the key, unless
    given) before they are compared.  Whole series are then sorted only in small
    partitions, and what follows per group of these columns needs no other shuffle.
    """
    key = key or RECORD_KEY
    together = together or key[:1]
    return records.repartition(*together).dropDuplicates(list(dict.fromkeys([*together, *key])))


def pack_series(records: DataFrame, strict: bool = True) -> DataFrame:
    """``stats`` with typed days and values, held in two short arrays: a small part of its size as text.

    Elements keep their places.  Values are converted as by :func:`cast_stage`: one without a day or value
    is left empty and not judged.  If not ``strict``, bad days become NULL and bad values 0.
    """
    def typed(field: str, convert: Callable[[Column], Column]) -> Column:
        complete = lambda e: e["day"].isNotNull() & e["daily"].isNotNull()
        return F.transform("stats", lambda e: F.when(complete(e), convert(e[field])) if strict else convert(e[field]))

    return (records
            .withColumn("_days", typed("day", day_to_date_strict if strict else day_to_date))
            .withColumn("_dailies", typed("daily", to_int_strict if strict else to_int_lenient))
            .drop("stats"))


def unpack_series(records: DataFrame) -> DataFrame:
    """``stats`` again as one array, its days and values typed."""
    stats = F.arrays_zip(F.col("_days").alias("day"), F.col("_dailies").alias("daily"))
    return records.withColumn("stats", stats).drop("_days", "_dailies")


def _record_columns(records: DataFrame) -> list[str]:
    return [c for c in records.columns if c != "stats"]


def explode_stats(records: DataFrame) -> DataFrame:
    """One row per series element with the record's fields, ``idx`` its position.

    A NULL or empty series gives no row.  Only ``day`` and ``daily`` are
    read from each element.
    """
    cols = _record_columns(records)
    return (records
            .select(*cols, F.posexplode("stats").alias("idx", "stat"))
            .select(*cols, "idx",
                    F.col("stat.day").alias("day"),
                    F.col("stat.daily").alias("daily")))


def explode_stats_outer(records: DataFrame) -> DataFrame:
    """As :func:`explode_stats`, but a NULL or empty series gives one row of NULLs."""
    cols = _record_columns(records)
    return (records
            .select(*cols, F.posexplode_outer("stats").alias("idx", "stat"))
            .select(*cols, "idx",
                    F.col("stat.day").alias("day"),
                    F.col("stat.daily").alias("daily")))


def drop_incomplete(elements: DataFrame, columns: tuple[str, ...] = ("day", "daily")) -> DataFrame:
    """Elements that carry every one of ``columns``; empty text is kept."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return elements.where(cond)


def project_daily(elements: DataFrame) -> DataFrame:
    """Rename an element row to the fact shape, values still as sent."""
    return elements.select(
        "pull_id", "pos", "site_id",
        F.col("day").alias("date"),
        F.col("path").alias("url"),
        F.col("daily").alias("hits"),
        "event", "path_id", "title")


def cast_stage(elements: DataFrame) -> DataFrame:
    """Typed daily rows from complete elements; a bad day or daily fails the job.

    Days and values that are typed already stay as they are.
    """
    complete = drop_incomplete(elements)
    keep = [c for c in (*PULL_HEADER, "file_name", "pos", "idx", "site_id") if c in complete.columns]
    types = dict(complete.dtypes)
    day, daily = F.col("day"), F.col("daily")
    return complete.select(
        *keep,
        (day if types["day"] == "date" else day_to_date_strict(day)).alias("date"),
        F.col("path").alias("url"),
        (daily if types["daily"] == "bigint" else to_int_strict(daily)).alias("hits"),
        "event", "path_id", "title")


def filter_positive_hits(typed: DataFrame) -> DataFrame:
    """Typed rows above zero, applied before any summing."""
    return typed.where(F.col("hits") > 0)


def filter_since(elements: DataFrame, start_col: str = "requested_start") -> DataFrame:
    """Elements dated on or after ``start_col``; undated or unparsable days are dropped."""
    return elements.where(day_to_date(F.col("day")) >= F.col(start_col))
