"""Filling the missing page-view/event flag of hit records from their path.

The model is a back-off table of flag counts learned with group-bys: the
majority flag of the exact (site, path) when it was seen with a flag, else
the majority of its path shape (first path segment, or the leading word of
an event name), else of its leading character class, else overall.  It is
learned and applied with joins; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathpulse.operators.series import dedupe_records

# Back-off levels, most specific first; the overall majority comes after them.
LEVELS = ("site_path", "shape", "kind")


def path_features(path: Column) -> dict[str, Column]:
    return {
        "site_path": F.concat_ws("\u0000", F.col("site_id").cast("string"), path),
        "shape": F.regexp_extract(path, r"^(/[^/?#]*|[^-/?#]*-?)", 1),
        "kind": F.when(path.startswith("/"), F.lit("/")).otherwise(F.lit("name")),
    }


def _featured(records: DataFrame) -> DataFrame:
    feats = path_features(F.col("path"))
    return records.select("*", *[v.alias(f"_f_{k}") for k, v in feats.items()])


def learn_flag_model(labelled: DataFrame) -> dict[str, DataFrame]:
    """Per level, the majority flag of each feature value (ties go to page view)."""
    featured = _featured(labelled.where(F.col("path").isNotNull() & F.col("event").isNotNull()))
    model = {}
    for level in LEVELS:
        model[level] = (featured.groupBy(F.col(f"_f_{level}").alias("_value"))
                        .agg(F.sum(F.col("event").cast("long")).alias("_events"),
                             F.count(F.lit(1)).alias("_n"))
                        .select("_value", (F.col("_events") * 2 > F.col("_n")).alias(f"_p_{level}")))
    # Two values: small enough to send everywhere, too few to spread a join over.
    model["kind"] = F.broadcast(model["kind"])
    model["all"] = featured.agg((F.sum(F.col("event").cast("long")) * 2 > F.count(F.lit(1))).alias("_p_all"))
    return model


def predict_flags(records: DataFrame, model: dict[str, DataFrame]) -> DataFrame:
    """``records`` with ``event_pred`` from the most specific level that knows the path."""
    out = _featured(records)
    for level in LEVELS:
        out = out.join(model[level].withColumnRenamed("_value", f"_f_{level}"), f"_f_{level}", "left")
    pred = F.coalesce(*[F.col(f"_p_{level}") for level in LEVELS], model["all"].scalar(), F.lit(False))
    drop = [c for c in out.columns if c.startswith(("_f_", "_p_"))]
    return out.withColumn("event_pred", pred).drop(*drop)


def split_holdout(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training and held-out labelled records; pulls with id divisible by 10 are held out."""
    labelled = records.where(F.col("event").isNotNull() & F.col("path").isNotNull())
    held = F.pmod(F.col("pull_id"), F.lit(10)) == 0
    return labelled.where(~held), labelled.where(held)


def fill_event_flags(records: DataFrame) -> DataFrame:
    """Predicted flag of every record with a path and no flag."""
    unique = dedupe_records(records.select("pull_id", "pos", "site_id", "path", "event"))
    train, _ = split_holdout(unique)
    model = learn_flag_model(train)
    targets = unique.where(F.col("event").isNull() & F.col("path").isNotNull())
    return predict_flags(targets, model).select("pull_id", "pos", "event_pred")


def holdout_accuracy(records: DataFrame) -> float:
    """Share of held-out records whose predicted flag equals the known one."""
    unique = dedupe_records(records.select("pull_id", "pos", "site_id", "path", "event"))
    train, held = split_holdout(unique)
    scored = predict_flags(held, learn_flag_model(train))
    row = scored.agg(F.avg((F.col("event_pred") == F.col("event")).cast("double"))).first()
    return float(row[0])
