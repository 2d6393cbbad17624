"""Date arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    datediff,
    floor,
    month,
    trunc,
    unix_seconds,
    weekofyear,
    year,
)

from lendloom.functions import ColumnOrName

_SECONDS_PER_DAY = 86_400


def month_of(date_col: ColumnOrName) -> Column:
    """Return the calendar month, from 1 to 12."""
    return month(date_col)


def iso_week(date_col: ColumnOrName) -> Column:
    """Return the ISO 8601 week number. Early January dates can fall in week 52 or 53."""
    return weekofyear(date_col)


def days_since(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Return the number of days from ``start`` to ``end``; negative if ``start`` is later."""
    return datediff(end, start)


def month_start(date_col: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def month_index(date_col: ColumnOrName) -> Column:
    """Return a sequential index that increments by one each calendar month."""
    return year(date_col) * 12 + month(date_col)


def utc_date(timestamp_col: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp_col) / _SECONDS_PER_DAY).cast("int")
    )
