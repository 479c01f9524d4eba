"""The latest-row-per-path snapshot: stacking old and new rows, keeping the newest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pathpulse.functions import created_at_utc
from pathpulse.operators.flatten import require_urls, roll_up
from pathpulse.operators.series import cast_stage, explode_stats, filter_positive_hits
from pathpulse.schemas import ARRIVAL


def union_by_name(old: DataFrame, new: DataFrame) -> DataFrame:
    """Old rows then new rows, matched by column name; missing columns are NULL."""
    return old.unionByName(new, allowMissingColumns=True)


def latest_per_key(rows: DataFrame, keys: list[str], order: list[str] = ARRIVAL) -> DataFrame:
    """The whole row latest in ``order`` per key; fields are never mixed between rows.

    NULL key values form one group.  The ``row_number() = 1`` filter runs as
    a partial top-1 before the shuffle, so a key holding a large share of
    the rows is reduced on the map side.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return (rows.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def snapshot_key(columns: list[str]) -> list[str] | None:
    """The dedupe key a snapshot supports: path id, else path (and flag), else none."""
    scope = [c for c in ("site_id",) if c in columns]
    if "path_id" in columns:
        return scope + ["path_id"]
    if "path" in columns:
        return scope + ["path"] + (["event"] if "event" in columns else [])
    return None


def dedupe_by_id(rows: DataFrame) -> DataFrame:
    """Newest whole row per site and path id, all NULL ids of a site one key."""
    return latest_per_key(rows, ["site_id", "path_id"])


def dedupe_by_path(rows: DataFrame) -> DataFrame:
    """Newest whole row per site, path and flag; NULL and FALSE flags stay apart."""
    return latest_per_key(rows, ["site_id", "path", "event"])


def snapshot_facts(rows: DataFrame) -> DataFrame:
    """Daily facts held in a snapshot's series: one per site, date, url and flag.

    Of rows equal in site, path id and path only the newest counts.  Values
    convert and fail as they do for landed pulls.
    """
    newest = latest_per_key(rows, ["site_id", "path_id", "path"])
    typed = filter_positive_hits(cast_stage(explode_stats(newest)))
    return require_urls(roll_up(typed, ["site_id", "date", "url", "event"], F.struct(*ARRIVAL)))


def normalise_new_rows(new: DataFrame) -> DataFrame:
    """Give freshly read hit records the snapshot's types before stacking."""
    if "created_at" in new.columns:
        new = new.withColumn("created_at", created_at_utc(F.col("created_at").cast("string")))
    else:
        new = new.withColumn("created_at", F.lit(None).cast("timestamp"))
    return new


def merge_snapshot(old: DataFrame | None, new: DataFrame) -> DataFrame:
    """Old and new rows stacked, then the newest whole row per key.

    The key follows the columns present (:func:`snapshot_key`); with no key
    column the rows are only stacked.
    """
    new = normalise_new_rows(new)
    rows = new if old is None else union_by_name(old, new)
    key = snapshot_key(rows.columns)
    return rows if key is None else latest_per_key(rows, key)
