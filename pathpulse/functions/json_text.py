"""Checks of JSON text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_one_json_value(text: Column) -> Column:
    """Whether ``text`` is one JSON value and nothing else; NULL gives FALSE.

    JSON readers stop where the first value ends and ignore what follows.
    Put into an array and into an object, such a rest shows: no text can
    close both early.
    """
    in_array = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.json_object_keys(F.concat(F.lit('{"value":'), text, F.lit("}")))
    return F.coalesce((in_array == 1) & (F.size(in_object) == 1), F.lit(False))


def numbers_as_text(text: Column, keys: list[str]) -> Column:
    """JSON text in which the numbers under ``keys`` are strings, so that readers keep them as written (1.50, 1e3).

    Inside a string every quote has a backslash before it, so text that only looks like such a key stays.
    """
    number = r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?)(?=\s*[,}])"
    return F.regexp_replace(text, rf'(?<!\\)("(?:{"|".join(keys)})"\s*:\s*){number}', '$1"$2"')
