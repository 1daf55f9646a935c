"""Column expressions for date keys, months and month labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cotista.settings import Period


def date_key(day: Column | str) -> Column:
    """Convert a date to a ``YYYYMMDD`` integer key."""
    return F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)


def date_from_key(key: Column) -> Column:
    """Convert a ``YYYYMMDD`` key to a date."""
    return F.make_date(year_from_key(key), (key / 100).cast("int") % 100, key % 100)


def year_from_key(key: Column) -> Column:
    """Extract the year from a ``YYYYMMDD`` key."""
    return (key / 10000).cast("int")


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def month_index(day: Column | str) -> Column:
    """Return a sequential month index in which consecutive calendar months differ by one."""
    return F.year(day) * 12 + F.month(day)


def month_label(day: Column | str) -> Column:
    """Format a date as ``MM/YYYY``."""
    return F.date_format(day, "MM/yyyy")


def calendar_parts(day: Column | str) -> dict[str, Column]:
    """Return the date dimension attributes of a date, keyed by column name."""
    return {
        "date_key": date_key(day),
        "year": F.year(day),
        "quarter": F.quarter(day),
        "month": F.month(day),
        "month_start": month_start(day),
        "month_name": F.date_format(day, "MMM"),
    }


def in_period(day: Column, period: Period) -> Column:
    """Check whether a date falls within the period, inclusive of both bounds."""
    return day.between(period.start, period.end)
