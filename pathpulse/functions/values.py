"""Conversion of the text values a daily series carries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A daily count as number text: optional sign, digits, optional fraction.
NUMBER_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# The calendar day of a series element.
DAY_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def is_number_text(c: Column) -> Column:
    return c.rlike(NUMBER_TEXT)


def _integer_part(c: Column) -> Column:
    # For number text, truncation toward zero is the text before the point: '-2.9' -> -2.
    return F.substring_index(c, ".", 1).cast("bigint")


def to_int_strict(c: Column, what: str = "daily value") -> Column:
    """Number text truncated toward zero; any other non-null text fails the job."""
    return (F.when(c.isNull(), F.lit(None).cast("bigint"))
            .when(is_number_text(c), _integer_part(c))
            .otherwise(F.raise_error(F.concat(F.lit(f"{what} is not a number: "), c)))
            .cast("bigint"))


def to_int_lenient(c: Column) -> Column:
    """Number text truncated toward zero; junk, booleans, NULL and numbers beyond a bigint give 0."""
    return F.coalesce(F.when(is_number_text(c), F.substring_index(c, ".", 1).try_cast("bigint")), F.lit(0).cast("bigint"))


def day_to_date(c: Column) -> Column:
    """A YYYY-MM-DD day as a date; anything else (or a day that does not exist) gives NULL.

    Once the text has the exact shape, a plain cast reads it the same way a
    yyyy-MM-dd pattern would, without a formatter per value.
    """
    return F.when(c.rlike(DAY_TEXT), c.try_cast("date"))


def day_to_date_strict(c: Column) -> Column:
    """A YYYY-MM-DD day as a date; other non-null text fails the job."""
    failure = F.raise_error(F.concat(F.lit("day is not a YYYY-MM-DD date: "), c)).cast("date")
    return F.when(c.isNotNull(), F.coalesce(day_to_date(c), failure))
