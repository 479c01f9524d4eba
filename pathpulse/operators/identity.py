"""Groups of paths and upstream ids that refer to the same page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathpulse.operators.components import connected_components, written


def identity_links(*tables: DataFrame) -> DataFrame:
    """Distinct (site, path, path id) links with both path and id present."""
    links = None
    for t in tables:
        part = (t.where(F.col("path").isNotNull() & F.col("path_id").isNotNull())
                .select("site_id", "path", "path_id"))
        links = part if links is None else links.unionByName(part)
    return links.distinct()


def identity_groups(spark: SparkSession, links: DataFrame, work_dir: str) -> DataFrame:
    """Connected components of the path/id graph within each site.

    The ids that share a path are each linked to the smallest of them, so a
    path with very many ids gives as many links, not all pairs.  The group
    id is the smallest path id of the group; its size is the number of
    distinct ids in it.
    """
    links = written(links.select("site_id", "path", "path_id"), work_dir, "links")
    lowest = links.groupBy("site_id", "path").agg(F.min("path_id").alias("_low"))
    shared = links.join(lowest, ["site_id", "path"]).where(F.col("path_id") != F.col("_low")).select(
        F.struct("site_id", "path_id").alias("a"),
        F.struct("site_id", F.col("_low").alias("path_id")).alias("b"))
    groups = connected_components(shared).select(
        "node.site_id", "node.path_id", F.col("component.path_id").alias("_group"))
    state = (links.join(groups, ["site_id", "path_id"], "left")
             .select("site_id", "path", "path_id", F.coalesce("_group", "path_id").alias("group_id")))
    sizes = state.groupBy("site_id", "group_id").agg(F.countDistinct("path_id").alias("group_size"))
    return (state.join(sizes, ["site_id", "group_id"])
            .select("site_id", "path", "path_id", "group_id", "group_size"))
