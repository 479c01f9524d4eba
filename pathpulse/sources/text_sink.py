"""Tab-separated report files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pathpulse.session import join_path
from pathpulse.sources.delimited import read_exact, write_exact

NO_ROWS_NOTE = "no rows"


def write_tsv(report: DataFrame, path: str) -> bool:
    """Write ``report`` in its order as tab-separated text; False when it had no rows.

    Each part file starts with the header line, parts follow the sort order.
    With no rows only a note file is written beside the header.
    """
    write_exact(report, path, sep="\t")
    if not read_exact(report.sparkSession, path, report.schema, sep="\t").isEmpty():
        return True
    report.sparkSession.createDataFrame([(NO_ROWS_NOTE,)], "note string").write.mode("overwrite").text(
        join_path(path, "_no_rows"))
    return False


def read_tsv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return read_exact(spark, path, schema, sep="\t")
