"""Forecasts and anomaly flags over daily page views."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pathpulse.operators.traffic import page_view_facts

HISTORY_DAYS = 28
HORIZON_DAYS = 7


def site_daily_views(facts: DataFrame) -> DataFrame:
    return (page_view_facts(facts).groupBy("site_id", "date")
            .agg(F.sum("hits").alias("views")))


def forecast_site_views(facts: DataFrame, history_days: int = HISTORY_DAYS,
                        horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Per site, views for each of the ``horizon_days`` after its last stored fact.

    Seasonal mean: the average of the same weekday over the last
    ``history_days`` days, days without facts counting as zero, scaled by
    the ratio of the last week to the mean week of the history (the level).
    """
    daily = site_daily_views(facts)
    last = (facts.groupBy("site_id").agg(F.max("date").alias("last_date"))
            .join(daily.select("site_id"), "site_id", "left_semi"))
    grid = last.select("site_id", "last_date", F.explode(F.sequence(
        F.date_sub("last_date", history_days - 1), F.col("last_date"))).alias("date"))
    history = (grid.join(daily, ["site_id", "date"], "left")
               .withColumn("views", F.coalesce("views", F.lit(0)).cast("double"))
               .withColumn("weekday", F.dayofweek("date")))
    recent = F.col("date") > F.date_sub("last_date", 7)
    level = history.groupBy("site_id").agg(
        F.try_divide(F.sum(F.when(recent, F.col("views"))),
                     F.sum("views") / F.lit(history_days / 7.0)).alias("level"))
    weekday = history.groupBy("site_id", "weekday").agg(F.avg("views").alias("weekday_mean"))
    future = last.select("site_id", F.explode(F.sequence(
        F.date_add("last_date", 1), F.date_add("last_date", horizon_days))).alias("date"))
    return (future.withColumn("weekday", F.dayofweek("date"))
            .join(weekday, ["site_id", "weekday"], "left")
            .join(level, "site_id", "left")
            .select("site_id", "date",
                    (F.coalesce("weekday_mean", F.lit(0.0)) *
                     F.coalesce("level", F.lit(1.0))).alias("forecast_views"),
                    F.coalesce("weekday_mean", F.lit(0.0)).alias("seasonal_mean"),
                    F.coalesce("level", F.lit(1.0)).alias("level")))


# Days before a series is judged: one of each weekday.
LEAST_HISTORY = 7


def _flag(series: DataFrame, keys: list[str], window_days: int, z: float) -> DataFrame:
    """Flag days whose views depart from up to ``window_days`` days before.

    Days without facts between a series' first and last day count as 0 and are
    judged too.  The deviation is measured against the spread of those days, or
    that of random arrivals at their mean if it is larger.
    """
    days = series.groupBy(*keys).agg(F.explode(F.sequence(F.min("date"), F.max("date"))).alias("date"))
    series = days.join(series, [*keys, "date"], "left").withColumn("views", F.coalesce("views", F.lit(0)))
    day_no = F.datediff("date", F.lit("1970-01-01"))
    w = Window.partitionBy(*keys).orderBy(day_no).rangeBetween(-window_days, -1)
    first = Window.partitionBy(*keys)
    v = F.col("views").cast("double")
    with_stats = (series.withColumn("_day", day_no)
                  .withColumn("_sum", F.coalesce(F.sum(v).over(w), F.lit(0.0)))
                  .withColumn("_sq", F.coalesce(F.sum(v * v).over(w), F.lit(0.0)))
                  .withColumn("_first", F.min(day_no).over(first)))
    known = F.least(F.col("_day") - F.col("_first"), F.lit(window_days)).cast("double")
    mean = F.try_divide(F.col("_sum"), known)
    var = F.try_divide(F.col("_sq"), known) - mean * mean
    score = (v - mean) / F.sqrt(F.greatest(var, mean, F.lit(1.0)))
    return (with_stats
            .where(F.col("_day") - F.col("_first") >= LEAST_HISTORY)
            .withColumn("baseline", mean)
            .withColumn("zscore", score)
            .where(F.abs(F.col("zscore")) >= z)
            .withColumn("direction", F.when(F.col("zscore") > 0, "spike").otherwise("drop"))
            .drop("_day", "_sum", "_sq", "_first"))


def traffic_anomalies(facts: DataFrame, window_days: int = HISTORY_DAYS, z: float = 4.0) -> DataFrame:
    """Days where a site's, or a path's, page views depart sharply from their recent level."""
    pv = page_view_facts(facts)
    site = _flag(site_daily_views(facts), ["site_id"], window_days, z)
    path = _flag(pv.groupBy("site_id", "url", "date").agg(F.sum("hits").alias("views")),
                 ["site_id", "url"], window_days, z)
    cols = ["level", "site_id", "url", "date", "views", "baseline", "zscore", "direction"]
    return (site.withColumn("level", F.lit("site")).withColumn("url", F.lit(None).cast("string"))
            .select(*cols)
            .unionByName(path.withColumn("level", F.lit("path")).select(*cols)))
