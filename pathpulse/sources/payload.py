"""Landed API responses: JSON documents whose ``hits`` array holds one record per path.

Three readers:

* :func:`payload_scan` - a fixed schema; malformed JSON or a value of the
  wrong type fails the job; extra keys are ignored.
* :func:`payload_scan_inferred` - the same reading of the known fields, plus
  a column for every other key the hit records carry, found by a distributed
  schema aggregation over all bodies, so schema drift (a missing ``path_id``,
  a new ``max_daily``) stays visible.
* :func:`stat_fields` - tolerant reading of the series elements.

``daily`` is always kept as the JSON value's text (``5`` gives '5', ``1.50``
'1.50', ``true`` 'true'), so both conversion modes can be applied later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pathpulse.functions.json_text import is_one_json_value, numbers_as_text
from pathpulse.schemas import PAYLOAD

RESPONSE_META = ("response_id", "site_id", "batch_seq", "file_name")
HIT_FIELDS = ["path", "path_id", "event", "title", "count", "stats"]
# Fields read as text, in hit records and in their series.
TEXT_FIELDS = ["path", "title", "day", "daily"]
HITS = PAYLOAD["hits"].dataType
MARKED_PAYLOAD = T.ArrayType(T.StructType([*PAYLOAD.fields, T.StructField("mark", T.LongType())]))
STRICT = {"mode": "FAILFAST", "allowSingleQuotes": "false"}

# A table of more columns than this means that keys are data, not field names.
MAX_FIELDS = 2000


def _meta(responses: DataFrame, meta) -> list[str]:
    return [c for c in meta if c in responses.columns]


def _known_hits(body: str) -> Column:
    """The ``hits`` array under the fixed schema; a body that is not exactly one JSON value fails the job.

    A JSON reader ignores what follows the first value.  Each body is therefore
    read as the first element of an array that a mark closes: unless the
    mark is the second element, the body was no single value.
    """
    text = F.col(body)
    mark = F.xxhash64(text)
    both = F.from_json(F.concat(F.lit("["), numbers_as_text(text, TEXT_FIELDS), F.lit(', {"mark": '), mark, F.lit("}]")),
                       MARKED_PAYLOAD, STRICT)
    whole = (F.size(both) == 2) & F.coalesce(F.get(both, F.lit(1)).getField("mark") == mark, F.lit(False))
    failure = F.raise_error(F.lit("a response body is not valid JSON")).cast(HITS)
    return F.when(text.isNull() | whole, F.get(both, F.lit(0)).getField("hits")).otherwise(failure)


def payload_scan(responses: DataFrame, meta=RESPONSE_META, body: str = "body") -> DataFrame:
    """One row per element of each body's ``hits`` array, ``pos`` its 0-based position."""
    keep = _meta(responses, meta)
    return (responses
            .select(*keep, _known_hits(body).alias("_hits"))
            .select(*keep, F.posexplode("_hits").alias("pos", "_h"))
            .select(*keep, F.col("pos").cast("int").alias("pos"),
                    *[F.col(f"_h.{f}").alias(f) for f in HIT_FIELDS]))


def hit_key_types(hits: DataFrame, column: str = "_h") -> list[tuple[str, str]]:
    """Keys found in any hit record with the inferred type of their values.

    Runs as one distributed aggregation; only the list of keys reaches the
    driver.  More than ``MAX_FIELDS`` keys cannot be columns and fail the job.
    """
    spark = hits.sparkSession
    rows = spark.sql(
        "SELECT k.key AS key, schema_of_variant_agg(k.value) AS type "
        f"FROM {{hits}} AS t, LATERAL variant_explode(t.{column}) AS k GROUP BY k.key",
        hits=hits.select(column)).limit(MAX_FIELDS + 1).collect()
    if len(rows) > MAX_FIELDS:
        raise ValueError(f"hit records carry more than {MAX_FIELDS} different keys")
    return sorted((r["key"], r["type"]) for r in rows)


def _spark_type(variant_type: str) -> str:
    t = variant_type.upper()
    if t.startswith(("BIGINT", "INT", "SMALLINT", "TINYINT", "DECIMAL", "DOUBLE", "FLOAT")):
        return "bigint"
    return "boolean" if t == "BOOLEAN" else "string"


def _path(key: str) -> str:
    return "$['" + key.replace("\\", "\\\\").replace("'", "\\'") + "']"


def payload_scan_inferred(responses: DataFrame, meta=RESPONSE_META, body: str = "body") -> DataFrame:
    """One row per hit record with a column for every key any record carries.

    Known fields read as in :func:`payload_scan`, with the same failures;
    other numeric keys read as bigint, booleans as boolean, anything else as
    JSON text.
    """
    keep = _meta(responses, meta)
    hits = (responses
            .select(*keep, _known_hits(body).alias("_known"),
                    F.try_variant_get(F.parse_json(F.col(body)), "$.hits", "array<variant>").alias("_h"))
            .select(*keep, F.posexplode(F.arrays_zip("_known", "_h")).alias("pos", "_r"))
            .select(*keep, F.col("pos").cast("int").alias("pos"), "_r._known", "_r._h"))
    types = dict(hit_key_types(hits))
    known = [F.col(f"_known.{f}").alias(f) for f in HIT_FIELDS if f in types]
    extra = [F.try_variant_get("_h", _path(key), _spark_type(kind)).alias(key)
             for key, kind in types.items() if key not in HIT_FIELDS]
    return hits.select(*keep, "pos", *known, *extra)


def stat_fields(responses: DataFrame, meta=("response_id",), body: str = "body") -> DataFrame:
    """``day`` and ``daily`` text of every series element of bodies that parse.

    Numbers appear in shortest form, strings unchanged, ``true`` as 'true';
    elements that are not objects give NULL for both.
    """
    keep = _meta(responses, meta)
    doc = responses.where(is_one_json_value(F.col(body))).select(*keep, F.try_parse_json(F.col(body)).alias("_v"))
    hits = doc.select(*keep, F.posexplode(F.try_variant_get("_v", "$.hits", "array<variant>")).alias("pos", "_h"))
    elements = hits.select(*keep, "pos", F.posexplode(
        F.try_variant_get("_h", "$.stats", "array<variant>")).alias("elem", "_e"))
    return elements.select(*keep, "pos", F.col("elem").cast("int").alias("elem"),
                           F.try_variant_get("_e", "$.day", "string").alias("day"),
                           F.try_variant_get("_e", "$.daily", "string").alias("daily"))
