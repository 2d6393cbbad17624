"""Parsing and validation of raw CSV lines, for checks that a permissive CSV reader cannot perform.

A field is either unquoted, with no commas or double quotes, or fully enclosed in double quotes,
with quotes and backslashes escaped by a backslash. The regexes use possessive quantifiers to avoid
backtracking and stack overflows on long fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    trim,
    when,
)

from lendloom.functions import ColumnOrName, as_column

_QUOTED_FIELD_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_FIELD_PATTERN = rf'(?:{_QUOTED_FIELD_PATTERN}|[^,"]*+)'


def is_blank(line: ColumnOrName) -> Column:
    """Return true if the line is empty or contains only spaces."""
    return trim(line) == ""


def has_valid_quoting(line: ColumnOrName) -> Column:
    """Return true if the line has no stray or unclosed double quotes."""
    text = as_column(line)
    return ~text.contains('"') | text.rlike(
        rf"(?s)\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
    )


def split_raw_fields(line: ColumnOrName) -> Column:
    """Split a line with valid quoting into fields, preserving their enclosing quotes."""
    text = as_column(line)
    regex_fields = regexp_extract_all(
        concat(text, lit(",")), lit(rf"(?s)\G({_FIELD_PATTERN}),"), 1
    )
    return when(text.contains('"'), regex_fields).otherwise(split(text, ",", -1))


def unquote(field: ColumnOrName) -> Column:
    """Unquote and unescape a raw field. Empty fields, quoted or not, become null."""
    text = as_column(field)
    unescaped = regexp_replace(
        text.substr(lit(2), length(text) - 2), r'\\(["\\])', "$1"
    )
    return (
        when(text.isin("", '""'), None)
        .when(text.startswith('"'), unescaped)
        .otherwise(text)
    )
