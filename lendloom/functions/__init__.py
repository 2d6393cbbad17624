"""Row-level functions that build native Spark expressions from column names or ``Column``s."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql.functions import col

T = TypeVar("T")

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return col(column) if isinstance(column, str) else column


def built_once(build: Callable[..., T]) -> Callable[..., T]:
    """Memoize an expression builder per SparkContext.

    Each step of building an expression is a JVM call, and a wide table needs thousands of them.
    Without caching, a streaming query would repeat those calls for every micro-batch.
    """

    @lru_cache(maxsize=1_024)
    def build_cached(context: SparkContext, *args: Hashable) -> T:
        return build(*args)

    @wraps(build)
    def wrapper(*args: Hashable) -> T:
        return build_cached(SparkContext.getOrCreate(), *args)

    return wrapper
