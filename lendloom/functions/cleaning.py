"""Cleaning functions for placeholders, out-of-range values and free-text categories."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, initcap, lit, when

from lendloom.functions import ColumnOrName, as_column


def null_if_matches(column: ColumnOrName, pattern: str) -> Column:
    """Replace values that match a placeholder regex with null."""
    value = as_column(column)
    return when(~value.rlike(pattern), value)


def null_if_in(column: ColumnOrName, placeholders: Sequence[str]) -> Column:
    """Replace values listed in ``placeholders`` with null."""
    value = as_column(column)
    return when(~value.cast("string").isin(*placeholders), value)


def clip_lower(column: ColumnOrName, lower_bound: float) -> Column:
    """Clip values to a minimum of ``lower_bound``. Unlike ``greatest``, this preserves nulls."""
    value = as_column(column)
    return when(value < lower_bound, lower_bound).otherwise(value)


def zero_if_null(column: ColumnOrName) -> Column:
    """Replace null with 0. NaN is preserved."""
    return coalesce(column, lit(0))


def collapse_category(
    column: ColumnOrName,
    blank_values: Sequence[str],
    separators: Sequence[str],
    unknown_label: str = "Unknown",
    multiple_label: str = "Multiple",
) -> Column:
    """Collapse a delimited string to ``unknown_label``, ``multiple_label`` or its only item."""
    text = as_column(column).cast("string")
    is_list = reduce(or_, map(text.contains, separators), lit(False))
    is_blank = coalesce(text.isin(*blank_values), lit(True))
    return when(is_blank, unknown_label).when(is_list, multiple_label).otherwise(text)


def title_case(column: ColumnOrName) -> Column:
    """Convert to title case. Words are delimited by spaces, not hyphens."""
    return initcap(column)
