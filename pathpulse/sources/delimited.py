"""Delimited text files that give back exactly what was written.

NULL is written as ``\\N``.  Text that reads ``\\N`` itself, with any number of
backslashes, gets one more on writing and loses it on reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_MARK = "\\N"

# Every text is quoted, a quote in it doubled; spaces, line ends and all digits of times stay.
EXACT = {
    "header": "true",
    "quoteAll": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARK,
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def _texts(df: DataFrame, change) -> DataFrame:
    return df.select(*[change(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, T.StringType)
                       else F.col(f"`{f.name}`") for f in df.schema.fields])


def _marked(c: Column) -> Column:
    return F.when(c.rlike(r"^\\+N\z"), F.concat(F.lit("\\"), c)).otherwise(c)


def _unmarked(c: Column) -> Column:
    return F.when(c.rlike(r"^\\{2,}N\z"), F.substr(c, F.lit(2))).otherwise(c)


def write_exact(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write ``df`` in its order; each part file starts with the header line."""
    _texts(df, _marked).write.mode("overwrite").options(**EXACT, sep=sep).csv(path)


def read_exact(spark: SparkSession, path: str, schema: str | T.StructType, sep: str = ",") -> DataFrame:
    return _texts(spark.read.schema(schema).options(**EXACT, sep=sep, mode="FAILFAST").csv(path), _unmarked)
