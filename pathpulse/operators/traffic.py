"""Traffic summaries over stored daily facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pathpulse.functions import event_label, week_start
from pathpulse.functions.urls import canonical_page


def page_view_facts(facts: DataFrame) -> DataFrame:
    """Stored page-view facts (flag exactly FALSE), exactly repeated rows once."""
    return facts.where(F.col("event") == F.lit(False)).distinct()


def weekly_site_views(facts: DataFrame) -> DataFrame:
    """Per site and week: page views and the number of distinct urls viewed."""
    views = page_view_facts(facts).withColumn("week_start", week_start(F.col("date")))
    return (views.groupBy("site_id", "week_start")
            .agg(F.sum("hits").alias("views"), F.countDistinct("url").alias("urls")))


def url_views(facts: DataFrame) -> DataFrame:
    return page_view_facts(facts).groupBy("site_id", "url").agg(F.sum("hits").alias("views"))


def top_paths_per_site(facts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most viewed urls per site, ties broken by url (code-point order).

    The rank filter runs as a partial top-k before the shuffle, so a site
    with very many urls does not gather them all in one task.
    """
    w = Window.partitionBy("site_id").orderBy(F.desc("views"), F.asc("url"))
    ranked = url_views(facts).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("site_id", "rank", "url", "views")


def site_totals(per_url: DataFrame) -> DataFrame:
    return per_url.groupBy("site_id").agg(F.sum("views").alias("total"))


def view_share(facts: DataFrame) -> DataFrame:
    """Each url's share of its site's page views."""
    per_url = url_views(facts)
    return (per_url.join(site_totals(per_url), "site_id")
            .select("site_id", "url", "views", (F.col("views") / F.col("total")).alias("share")))


def day_over_day(facts: DataFrame) -> DataFrame:
    """Daily views per site and url beside the previous calendar day's views (0 if none)."""
    daily = (page_view_facts(facts).groupBy("site_id", "url", "date")
             .agg(F.sum("hits").alias("views")))
    w = Window.partitionBy("site_id", "url").orderBy("date")
    prev_date = F.lag("date").over(w)
    prev = F.when(F.date_add(prev_date, 1) == F.col("date"), F.lag("views").over(w))
    return (daily.withColumn("prev_views", F.coalesce(prev, F.lit(0).cast("bigint")))
            .select("site_id", "url", "date", "views", "prev_views",
                    (F.col("views") - F.col("prev_views")).alias("change")))


def canonical_page_views(facts: DataFrame) -> DataFrame:
    """Views per site and page, the spellings of one address counted together, and how many there were."""
    return (page_view_facts(facts).groupBy("site_id", canonical_page(F.col("url")).alias("page"))
            .agg(F.sum("hits").alias("views"), F.countDistinct("url").alias("urls")))


def weekly_click_rates(facts: DataFrame) -> DataFrame:
    """Clicks per site, week and event label beside the site's page views of that week.

    The rate is NULL in a week without page views.  Exactly repeated facts count once.
    """
    weekly = facts.where(F.col("event").isNotNull()).distinct().withColumn("week_start", week_start(F.col("date")))
    clicks = (weekly.where("event").groupBy("site_id", "week_start", event_label(F.col("url")).alias("event_label"))
              .agg(F.sum("hits").alias("clicks")))
    views = weekly.where("NOT event").groupBy("site_id", "week_start").agg(F.sum("hits").alias("_views"))
    joined = clicks.join(views, ["site_id", "week_start"], "left").withColumn(
        "page_views", F.coalesce("_views", F.lit(0).cast("bigint")))
    return joined.select("site_id", "week_start", "event_label", "clicks", "page_views",
                         F.when(F.col("page_views") != 0, F.col("clicks") / F.col("page_views")).alias("click_rate"))


def heavy_paths(facts: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Urls holding at least ``min_share`` of their site's page views.

    Views per url are summed with map-side partial aggregation, so the
    counts are exact and the shuffle carries one row per (site, url) and
    input partition.
    """
    shares = view_share(facts)
    return shares.where(F.col("share") >= F.lit(min_share))


def approx_daily_quantiles(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per site: number of page-view facts and approximate p50, p90 and p99 of their hits.

    ``percentile_approx`` keeps a bounded summary per group, so the rank
    error is at most n / ``accuracy`` whatever the group size.
    """
    q = F.percentile_approx("hits", [0.5, 0.9, 0.99], accuracy)
    out = page_view_facts(facts).groupBy("site_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("site_id", "n", *[F.col("_q")[i].cast("bigint").alias(name)
                                        for i, name in enumerate(["p50", "p90", "p99"])])
