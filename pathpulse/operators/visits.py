"""Single hits, as a full export lists them: visits, what led to clicks, where visitors come from and what they use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathpulse.functions import event_label, utc_date

# A visit ends when its visitor does nothing for longer than this.
IDLE_MINUTES = 30


def is_view() -> Column:
    return F.col("event") == F.lit(False)


def genuine_hits(hits: DataFrame) -> DataFrame:
    """Hits not known to be automated; hits that overlapping exports hold twice count once."""
    return hits.where(~F.coalesce("bot", F.lit(False))).dropDuplicates(["hit_id"])


def _visitor() -> list[Column]:
    """Whose hits belong together.  A hit without a known visitor stands alone, so such hits never gather in one task."""
    return [F.col("site_id"), F.col("visitor_id"), F.when(F.col("visitor_id").isNull(), F.col("hit_id"))]


def with_sessions(hits: DataFrame, idle_minutes: int = IDLE_MINUTES) -> DataFrame:
    """Each genuine hit with ``session_id``, the first hit of the visit that it belongs to.

    Hits of one moment follow each other by ``hit_id``.
    """
    in_order = Window.partitionBy(*_visitor()).orderBy("seen_at", "hit_id")
    idle = F.unix_micros("seen_at") - F.unix_micros(F.lag("seen_at").over(in_order))
    starts = F.when(idle.isNull() | (idle > F.lit(idle_minutes * 60_000_000)), F.col("hit_id"))
    return (genuine_hits(hits).withColumn("_starts", starts)
            .withColumn("session_id", F.last("_starts", ignorenulls=True).over(in_order)).drop("_starts"))


def visit_sessions(hits: DataFrame, idle_minutes: int = IDLE_MINUTES) -> DataFrame:
    """One row per visit: when it began and ended, what was viewed and clicked, its first and last page."""
    moment = F.struct("seen_at", "hit_id")
    page_moment = F.when(is_view() & F.col("path").isNotNull(), moment)
    return (with_sessions(hits, idle_minutes).groupBy("session_id")
            .agg(F.first("site_id").alias("site_id"), F.first("visitor_id").alias("visitor_id"),
                 F.min("seen_at").alias("started_at"), F.max("seen_at").alias("ended_at"),
                 F.count_if(is_view()).alias("page_views"), F.count_if(F.col("event")).alias("clicks"),
                 F.min_by("path", page_moment).alias("entry_page"), F.max_by("path", page_moment).alias("exit_page"),
                 F.min_by("referrer", moment).alias("referrer"))
            .select("session_id", "site_id", "visitor_id", "started_at", "ended_at", "page_views", "clicks",
                    "entry_page", "exit_page", "referrer"))


def click_attribution(hits: DataFrame, idle_minutes: int = IDLE_MINUTES) -> DataFrame:
    """Clicks per event label and the page last viewed before them in the same visit, with their share of the label's clicks."""
    earlier = (Window.partitionBy(*_visitor(), "session_id").orderBy("seen_at", "hit_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    page = F.last(F.when(is_view(), F.col("path")), ignorenulls=True).over(earlier)
    clicks = (with_sessions(hits, idle_minutes).withColumn("page", page).where("event")
              .groupBy("site_id", event_label(F.col("path")).alias("event_label"), "page")
              .agg(F.count(F.lit(1)).alias("clicks")))
    total = F.sum("clicks").over(Window.partitionBy("site_id", "event_label"))
    return clicks.withColumn("share", F.col("clicks") / total)


def _without_www(host: Column) -> Column:
    return F.regexp_replace(host, r"\Awww\.", "")


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def referring_source(referrer: Column) -> Column:
    """The host of a web or app address, other text as it is; NULL for a direct visit."""
    address = F.substr(referrer, F.locate("://", referrer) + F.lit(3))
    host = F.regexp_replace(_lower_ascii(F.regexp_extract(address, r"\A[^/?#]*", 0)), r":[0-9]+\z", "")
    source = F.when(F.contains(referrer, F.lit("://")), _without_www(host)).otherwise(F.trim(referrer))
    return F.nullif(source, F.lit(""))


def referrer_report(hits: DataFrame, sites: DataFrame) -> DataFrame:
    """Page views and known visitors per site and referring source; visits from the site's own pages are left out."""
    own = sites.select("site_id", _without_www(_lower_ascii(F.trim("host"))).alias("source"))
    views = genuine_hits(hits.where(is_view())).select(
        "site_id", referring_source(F.col("referrer")).alias("source"), "visitor_id")
    # Summed by visitor first, so that a source with very many views is spread over its visitors.
    return (views.groupBy("site_id", "source", "visitor_id").agg(F.count(F.lit(1)).alias("views"))
            .join(own, ["site_id", "source"], "left_anti")
            .groupBy("site_id", "source").agg(F.sum("views").alias("views"), F.count("visitor_id").alias("visitors")))


def without_version(name: Column) -> Column:
    """``Otter 18.1`` gives ``Otter``; NULL for empty text."""
    return F.nullif(F.regexp_replace(name, r" +[0-9.]+\z", ""), F.lit(""))


def browser_report(hits: DataFrame) -> DataFrame:
    """Each site's page views by browser, operating system and screen width, each with its share."""
    used = F.array(*[F.struct(F.lit(field).alias("field"), name.alias("name")) for field, name in (
        ("browser", without_version(F.col("browser"))), ("system", without_version(F.col("system"))),
        ("screen", F.when(F.col("screen_width") >= 1, F.col("screen_width").cast("string"))))])
    # Summed before the three fields become rows of their own.
    combined = (genuine_hits(hits.where(is_view())).groupBy("site_id", used.alias("used"))
                .agg(F.count(F.lit(1)).alias("views")))
    views = (combined.select("site_id", "views", F.inline("used")).groupBy("site_id", "field", "name")
             .agg(F.sum("views").alias("views")))
    return views.withColumn("share", F.col("views") / F.sum("views").over(Window.partitionBy("site_id", "field")))


def hit_facts(hits: DataFrame) -> DataFrame:
    """Daily facts counted from single hits, with the title last sent; an unknown event flag is a group of its own."""
    titled = F.when(F.col("title").isNotNull(), F.struct("seen_at", "hit_id"))
    return (genuine_hits(hits.where(F.col("path").isNotNull()))
            .groupBy("site_id", utc_date(F.col("seen_at")).alias("date"), F.col("path").alias("url"), "event")
            .agg(F.count(F.lit(1)).alias("hits"), F.lit(None).cast("bigint").alias("path_id"),
                 F.max_by("title", titled).alias("title")))


def on_missing_days(hits: DataFrame, facts: DataFrame) -> DataFrame:
    """The hits of those days on which ``facts`` hold nothing at all of the hit's site."""
    known = facts.select("site_id", "date").distinct()
    return hits.withColumn("date", utc_date(F.col("seen_at"))).join(known, ["site_id", "date"], "left_anti").drop("date")
