"""Calendar expressions over zone-less timestamps and dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_key(ts: Column) -> Column:
    """'yyyy-MM' label of a zone-less timestamp or a date, built from its year
    and month so the session time zone never plays a part."""
    return F.when(ts.isNotNull(), F.format_string("%04d-%02d", F.year(ts), F.month(ts)))


def month_index(ts: Column) -> Column:
    """Months since year 0, so that differences are calendar months."""
    return F.year(ts) * 12 + F.month(ts) - 1


def date_key(ts: Column) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(ts)


def month_name(d: Column) -> Column:
    """Full English month name ('January')."""
    return F.date_format(d, "MMMM")


def weekday_name(d: Column) -> Column:
    """Full English weekday name ('Monday')."""
    return F.date_format(d, "EEEE")


def elapsed_days(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end`` (23:00 to 01:00 the next day is 0)."""
    return F.timestamp_diff("DAY", start, end)
