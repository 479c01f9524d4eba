"""Replacing stored daily facts with staged ones.

A staged fact replaces every stored fact with the same site, date, url and
flag, where a NULL flag counts as FALSE on both sides.  Counts are replaced,
never added.  Pulls overlap in days, so when several pulls are applied at
once the latest-arriving pull that staged a key wins that key outright.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pathpulse.functions import event_or_false
from pathpulse.operators.flatten import flatten_payload
from pathpulse.schemas import DAILY_HITS_COLUMNS, STAGE_COLUMNS

MATCH_KEY = ["site_id", "date", "url", "match_event"]


def with_match_key(facts: DataFrame) -> DataFrame:
    return facts.withColumn("match_event", event_or_false(F.col("event")))


def delete_matching_keys(target: DataFrame, stage: DataFrame, by_page: bool = False) -> DataFrame:
    """Stored rows that no staged row replaces, repeated rows included.

    An equi anti join on the match key: a NULL-flag and a FALSE-flag stored
    row both go when either kind is staged, TRUE matches only TRUE.  Staged
    keys of days without stored rows are left out before the shuffle.
    Choose ``by_page`` if the stage was flattened that way: its rows then stay in place.
    """
    days = F.broadcast(target.select("date").distinct())
    keys = with_match_key(stage.join(days, "date", "left_semi")).select(*MATCH_KEY)
    if by_page:
        stored = with_match_key(target.repartition("site_id", "url")).withColumn("_staged", F.lit(False))
        matching = keys.where(F.col("site_id").isNotNull() & F.col("date").isNotNull() & F.col("url").isNotNull())
        rows = stored.unionByName(matching.withColumn("_staged", F.lit(True)), allowMissingColumns=True)
        return (rows.withColumn("_replaced", F.bool_or("_staged").over(Window.partitionBy(*MATCH_KEY)))
                .where(~F.col("_replaced")).drop("match_event", "_staged", "_replaced"))
    return (with_match_key(target)
            .join(keys, MATCH_KEY, "left_anti")
            .drop("match_event"))


def damaged_dates(target: DataFrame, stage: DataFrame) -> DataFrame:
    """Dates that lack a staged fact: no stored row has its site, date, url and flag (NULL apart from FALSE)."""
    t = target.select("site_id", "date", "url", "event").distinct().alias("t")
    s = stage.alias("s")
    same = [F.col(f"s.{c}").eqNullSafe(F.col(f"t.{c}")) for c in ("site_id", "date", "url", "event")]
    return s.join(t, same, "left_anti").select("date").distinct()


def insert_with_load_time(target: DataFrame, stage: DataFrame,
                          now: dt.datetime | None) -> DataFrame:
    """Stored rows followed by every staged row stamped with ``now``.

    With ``now`` None the staged rows keep their own ``loaded_at``.
    """
    if now is None:
        stamped = stage.select(*DAILY_HITS_COLUMNS)
    else:
        stamped = (stage.select(*STAGE_COLUMNS)
                   .withColumn("loaded_at", F.lit(now).cast("timestamp")))
    return target.select(*DAILY_HITS_COLUMNS).unionByName(stamped.select(*DAILY_HITS_COLUMNS))


def upsert(target: DataFrame, stage: DataFrame, now: dt.datetime | None) -> DataFrame:
    """The fact table after replacing matching facts and adding the staged ones."""
    return insert_with_load_time(delete_matching_keys(target, stage), stage, now)


def latest_pull_per_key(facts: DataFrame, order: str = "batch_seq") -> DataFrame:
    """Per match key, every row of the latest pull that has one.

    ``rank`` keeps both rows a single pull may stage for a key (NULL and
    FALSE flag).  Spark evaluates the rank filter as a partial top-1 before
    the shuffle, so a key that many pulls touch is reduced map-side.
    """
    w = Window.partitionBy(*MATCH_KEY).orderBy(F.col(order).desc())
    return (with_match_key(facts)
            .withColumn("_rank", F.rank().over(w))
            .where(F.col("_rank") == 1)
            .drop("_rank", "match_event"))


def pull_facts(records: DataFrame, pulls: DataFrame, since: bool = True) -> DataFrame:
    """Flattened facts of each pull with its arrival and landing fields.

    With ``since``, days before the pull's requested start are dropped as
    late data.
    """
    facts = flatten_payload(records, pulls.select("pull_id", "batch_seq", "requested_start", "landed_at"), by_page=True)
    if since:
        facts = facts.where(F.col("date") >= F.col("requested_start"))
    return facts


def replay_pulls(facts: DataFrame) -> DataFrame:
    """Facts left by applying pulls one by one in ``batch_seq`` order to an empty table.

    ``loaded_at`` is the landing time of the pull that wrote the row.
    """
    latest = latest_pull_per_key(facts)
    return latest.select(*STAGE_COLUMNS, F.col("landed_at").alias("loaded_at"))


def with_appended(stored: DataFrame, appended: DataFrame, order: str) -> DataFrame:
    """What :func:`upsert_in_arrival_order` leaves once the latest facts of ``appended`` for each key are staged.

    ``order`` is a struct that tells how late a fact was appended; its first field is the fact's ``batch_seq``.
    All rows of a page are compared in one place, so each is shuffled once.
    """
    cols = DAILY_HITS_COLUMNS + ["batch_seq"]
    new = with_match_key(appended.repartition("site_id", "url")).select(*cols, "match_event", F.col(order).alias("_turn"))
    old = with_match_key(stored.repartition("site_id", "url")).select(
        *cols, "match_event", F.lit(None).cast(new.schema["_turn"].dataType).alias("_turn"))
    key = Window.partitionBy(*MATCH_KEY)
    is_new = F.col("_turn").isNotNull()
    rows = (new.unionByName(old)
            .withColumn("_newest", F.max("_turn").over(key))
            .withColumn("_stored_seq", F.max(F.when(~is_new, F.col("batch_seq"))).over(key)))
    replaced = F.col("_newest").isNotNull() & F.coalesce(F.col("_newest.batch_seq") >= F.col("_stored_seq"), F.lit(True))
    return rows.where(F.when(is_new, replaced & (F.col("_turn") == F.col("_newest"))).otherwise(~replaced)).select(*cols)


def upsert_in_arrival_order(target: DataFrame, stage: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Upsert where both sides carry ``batch_seq``, the pull that wrote each fact.

    A staged key replaces the stored rows of that key only when its pull is
    not older than theirs (stored rows without ``batch_seq`` are older than
    any pull); otherwise the staged rows are dropped.  Re-applying a pull
    therefore changes nothing but ``loaded_at``, and pulls may arrive in any
    grouping and order.  Without ``now`` staged rows keep their own ``loaded_at``.
    """
    staged = with_match_key(stage)
    stored = with_match_key(target)
    stage_seq = staged.groupBy(*MATCH_KEY).agg(F.max("batch_seq").alias("_stage_seq"))
    stored_seq = stored.groupBy(*MATCH_KEY).agg(F.max("batch_seq").alias("_stored_seq"))
    winners = (stage_seq.join(stored_seq, MATCH_KEY, "left")
               .where(F.col("_stored_seq").isNull() | (F.col("_stage_seq") >= F.col("_stored_seq")))
               .select(*MATCH_KEY))
    kept = stored.join(winners, MATCH_KEY, "left_anti").drop("match_event")
    added = staged.join(winners, MATCH_KEY, "left_semi").drop("match_event")
    if now is not None:
        added = added.withColumn("loaded_at", F.lit(now).cast("timestamp"))
    cols = DAILY_HITS_COLUMNS + ["batch_seq"]
    return kept.select(*cols).unionByName(added.select(*cols))
