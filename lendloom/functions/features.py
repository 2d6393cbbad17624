"""Row-level feature expressions. Flags are 1 or 0, and a null condition yields 0."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, try_divide, when

from lendloom.functions import ColumnOrName, as_column

# Added to the denominator so that dividing by zero yields a very large ratio instead of null.
RATIO_EPSILON = 1e-9


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, otherwise 0."""
    return when(condition, 1).otherwise(0)


def missing_flag(column: ColumnOrName) -> Column:
    """Flag negative values, which the cleaning step uses as a sentinel for missing data."""
    return flag(as_column(column) < 0)


def positive_flag(column: ColumnOrName) -> Column:
    """Flag values greater than zero."""
    return flag(as_column(column) > 0)


def above_flag(column: ColumnOrName, threshold: float | None) -> Column:
    """Flag values strictly above ``threshold``; always 0 if ``threshold`` is None."""
    return flag(as_column(column) > lit(threshold))


def all_zero_flag(columns: Sequence[ColumnOrName]) -> Column:
    """Flag rows where every column is zero. Nonzero values that sum to zero are not flagged."""
    return flag(reduce(and_, (as_column(column) == 0 for column in columns)))


def row_sum(columns: Sequence[ColumnOrName]) -> Column:
    """Sum across columns using 64-bit arithmetic so that 32-bit inputs cannot overflow."""
    return reduce(add, map(as_column, columns), lit(0).cast("bigint"))


def smoothed_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, epsilon: float = RATIO_EPSILON
) -> Column:
    """Return ``numerator / (denominator + epsilon)``, or null if that divisor is zero."""
    return try_divide(numerator, as_column(denominator) + epsilon)


def replace_negative(column: ColumnOrName, replacement: float | None) -> Column:
    """Cast to double and replace negative values with ``replacement``."""
    value = as_column(column).cast("double")
    return when(value < 0, lit(replacement)).otherwise(value)


def bucket_by_edges(column: ColumnOrName, edges: Sequence[float | None]) -> Column:
    """Return the index of the first edge at or above the value, or ``len(edges)`` if there is none.

    Nulls go to the last bucket, and duplicate edges produce an empty bucket.
    """
    value = as_column(column)
    bucket_exprs = [when(value <= lit(edge), index) for index, edge in enumerate(edges)]
    return coalesce(*bucket_exprs, lit(len(edges)))
