"""Parsers for dirty input. Malformed values become null regardless of ANSI mode.

Strings are validated with a regex before casting. This rejects formats that only Spark accepts
(``1d``, ``2023-1-5``) and avoids the cost of catching an exception for every malformed value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    get,
    lit,
    regexp_extract_all,
    substring_index,
    try_to_date,
    typeof,
    when,
)

from lendloom.functions import ColumnOrName, as_column

# Feed formats for dates, numbers and durations such as "14 Years and 9 Months".
DATE_FORMAT = "yyyy-MM-dd"
YEARS_PATTERN = r"(\d+)\s*Years"
MONTHS_PATTERN = r"(\d+)\s*Months"
DECIMAL_PATTERN = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?"

_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_WITH_INTEGER_PART_PATTERN = r"\A\s*+[+-]?\d++(?:\.\d*+)?\s*+\z"
_FRACTION_ONLY_PATTERN = r"\A\s*+[+-]?\.\d++\s*+\z"
_DOUBLE_PATTERN = rf"\A\s*+(?:{DECIMAL_PATTERN}|(?i:nan|[+-]?inf(?:inity)?))\s*+\z"


def parse_date(column: ColumnOrName, date_format: str = DATE_FORMAT) -> Column:
    """Parse valid dates strictly in ``date_format``; cast date and timestamp inputs to date."""
    value = as_column(column)
    text = value.cast("string")
    if date_format == DATE_FORMAT:
        parsed = when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))
    else:
        parsed = try_to_date(text, date_format)
    is_temporal = typeof(value).isin("date", "timestamp", "timestamp_ntz")
    return when(is_temporal, text.try_cast("date")).otherwise(parsed)


def cast_int(column: ColumnOrName) -> Column:
    """Cast to a 32-bit integer, truncating toward zero. Strings with an exponent become null."""
    value = as_column(column)
    text = value.cast("string")
    return (
        when(typeof(value) != "string", value.try_cast("int"))
        .when(
            text.rlike(_WITH_INTEGER_PART_PATTERN),
            substring_index(text, ".", 1).try_cast("int"),
        )
        .when(text.rlike(_FRACTION_ONLY_PATTERN), 0)
    )


def cast_double(column: ColumnOrName) -> Column:
    """Cast to double, also accepting ``NaN``, ``Inf`` and ``Infinity`` (case-insensitive)."""
    value = as_column(column)
    is_castable = (typeof(value) != "string") | value.cast("string").rlike(
        _DOUBLE_PATTERN
    )
    return when(is_castable, value.try_cast("double"))


def duration_years(column: ColumnOrName) -> Column:
    """Text such as ``2 Years and 6 Months`` as years; null unless both units are there."""
    text = as_column(column).cast("string")

    def extract_number(pattern: str) -> Column:
        return get(regexp_extract_all(text, lit(pattern), 1), 0).try_cast("double")

    return extract_number(YEARS_PATTERN) + extract_number(MONTHS_PATTERN) / 12


def finite(column: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    value = as_column(column)
    return when(F.abs(value.cast("double")) < float("inf"), value)
