"""Daily facts from hit records: per pull, across pulls, and for export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathpulse.functions import to_int_lenient
from pathpulse.operators.series import (
    PULL_HEADER,
    cast_stage,
    dedupe_records,
    explode_stats,
    filter_positive_hits,
    pack_series,
    unpack_series,
)


def require_urls(facts: DataFrame) -> DataFrame:
    """``facts`` unchanged; one without url fails the job, whichever columns are used later.

    The summed hits in the condition keep it behind the summing, so that only
    rows that become facts are judged.
    """
    missing = F.col("url").isNull() & (F.col("hits") > 0)
    failure = F.raise_error(F.lit("a daily fact without url was staged")).cast("boolean")
    return facts.where(F.when(missing, failure).otherwise(F.lit(True)))


def typed_elements(records: DataFrame, pulls: DataFrame | None = None, by_page: bool = False) -> DataFrame:
    """Typed daily rows of de-duplicated records (strict conversion).

    With ``pulls`` each row carries its pull's fields, and records of other pulls are left out.
    All shuffles take place before the series are unnested.  Rows are grouped by pull or,
    with ``by_page``, by site and url across pulls, so that later steps per pull or per page stay in place.
    """
    packed = dedupe_records(pack_series(records.where(F.size("stats") > 0)))
    if pulls is not None:
        packed = packed.join(pulls, "pull_id")
    if by_page:
        packed = packed.repartition("site_id", "path")
    return cast_stage(explode_stats(unpack_series(packed)))


def positive_elements(records: DataFrame, pulls: DataFrame | None = None, by_page: bool = False) -> DataFrame:
    """The rows of :func:`typed_elements` that are above zero."""
    return filter_positive_hits(typed_elements(records, pulls, by_page))


def roll_up(typed: DataFrame, keys: list[str], order: Column) -> DataFrame:
    """Sum per key, largest id, and the title of the latest record by ``order``.

    NULL keys form their own groups, NULL event apart from FALSE.
    """
    return (typed
            .groupBy(*keys)
            .agg(F.sum("hits").alias("hits"),
                 F.max("path_id").alias("path_id"),
                 F.max_by("title", F.when(F.col("title").isNotNull(), order)).alias("title")))


def flatten_payload(records: DataFrame, pulls: DataFrame | None = None, by_page: bool = False) -> DataFrame:
    """One daily fact per pull, date, url and event flag.

    Copies of a record count once; elements without a day or value are
    skipped; values convert strictly and only those above zero are summed.
    A kept row without url fails the job.  With ``pulls`` (pull_id and any of
    batch_seq, requested_start, landed_at, start) only these pulls count, and their
    facts carry these fields; days before ``start`` are dropped before the
    roll-up.  Choose ``by_page`` if facts of several pulls are compared next.
    """
    typed = positive_elements(records, pulls, by_page)
    if "start" in typed.columns:
        typed = typed.where(F.col("date") >= F.col("start")).drop("start")
    header = [c for c in PULL_HEADER if c in typed.columns and c != "pull_id"]
    facts = roll_up(typed, ["pull_id", *header, "site_id", "date", "url", "event"], F.col("pos"))
    return require_urls(facts).select("pull_id", "site_id", "date", "url", "event", "hits", "path_id", "title", *header)


def daily_rollup(records: DataFrame, pulls: DataFrame) -> DataFrame:
    """Positive daily values of all pulls per site, date, url and flag.

    The title comes from the latest-arriving record with a title, arrival
    being the pull's ``batch_seq`` then the record position.
    """
    typed = positive_elements(records, pulls.select("pull_id", "batch_seq"), by_page=True)
    arrival = F.struct(F.col("batch_seq"), F.col("pos"))
    return roll_up(typed, ["site_id", "date", "url", "event"], arrival).select(
        "site_id", "date", "url", "event", "hits", "path_id", "title")


def lenient_totals(elements: DataFrame, keys: list[str]) -> DataFrame:
    """Sum of leniently converted values per key, keeping totals above zero; values that are numbers already stay."""
    daily = F.col("daily")
    return (elements
            .withColumn("value", daily if dict(elements.dtypes)["daily"] == "bigint" else to_int_lenient(daily))
            .groupBy(*keys)
            .agg(F.sum("value").alias("hits"))
            .where(F.col("hits") > 0))


def positive_daily_totals(records: DataFrame) -> DataFrame:
    """Per site, date and url, lenient totals over all pulls and flags, above zero."""
    packed = pack_series(records.select("pull_id", "pos", "site_id", "path", "stats").where(F.col("path").isNotNull()), strict=False)
    elements = explode_stats(unpack_series(dedupe_records(packed, together=["site_id", "path"])))
    dated = elements.where(F.col("day").isNotNull()).withColumnsRenamed({"day": "date", "path": "url"})
    return lenient_totals(dated, ["site_id", "date", "url"]).select("site_id", "date", "url", "hits")


def flatten_for_export(snapshot: DataFrame) -> DataFrame:
    """Daily totals of a nested snapshot per site, day text and url, sorted.

    Values convert leniently and are summed across event flags before
    totals of zero or below are dropped, so 3 and -1 give 2.
    """
    keys = [c for c in ("site_id",) if c in snapshot.columns]
    elements = (snapshot
                .select(*keys, "path", F.explode("stats").alias("stat"))
                .select(*keys, F.col("stat.day").alias("date"), F.col("path").alias("url"),
                        F.col("stat.daily").alias("daily"))
                .where(F.col("date").isNotNull() & F.col("url").isNotNull()))
    return (lenient_totals(elements, [*keys, "date", "url"])
            .select(*keys, "date", "url", "hits")
            .orderBy(*keys, "date", "url"))


def daily_url_totals(facts: DataFrame) -> DataFrame:
    """Stored hits per site, date and url across event flags."""
    return facts.groupBy("site_id", "date", "url").agg(F.sum("hits").alias("hits"))
