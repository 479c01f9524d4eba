"""Calendar helpers; the session time zone is UTC."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.to_date(F.from_utc_timestamp(ts, "UTC"))


def week_start(d: Column) -> Column:
    """The Monday on or before a date."""
    return F.trunc(d, "week")


def lookback_date(now: dt.datetime, days: int) -> Column:
    """``now``'s UTC date minus ``days`` days."""
    return F.date_sub(utc_date(F.lit(now)), days)


def iso_date_text(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM-dd")


def created_at_utc(text: Column) -> Column:
    """ISO text to a UTC instant: 'Z' is UTC, offsets are applied, no zone means UTC.

    Date and time may be separated by 'T' or a space; fractions are kept to
    the microsecond.  Parsing follows the session zone, which is UTC.
    """
    return F.to_timestamp(text)
