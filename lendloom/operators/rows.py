"""Projection, deduplication, null handling and reshaping helpers."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame

from lendloom.functions import built_once
from lendloom.functions.cleaning import zero_if_null

ColumnParser = Callable[[str], Column]


def quoted(name: str) -> str:
    """Quote a column name with backticks so it is treated literally, even if it contains a dot."""
    return "`" + name.replace("`", "``") + "`"


def parse_columns(df: DataFrame, parsers: Mapping[str, ColumnParser]) -> DataFrame:
    """Apply each parser to its column in a single projection, leaving other columns unchanged."""
    return df.withColumns(
        {name: _apply_parser(parser, name) for name, parser in parsers.items()}
    )


def dedupe_rows(df: DataFrame, derived: Collection[str] = ()) -> DataFrame:
    """Drop duplicate rows, treating nulls as equal.

    The ``derived`` columns are determined by the others and excluded from the comparison, so Spark
    can prune them when a downstream query does not use them.
    """
    return df.dropDuplicates([name for name in df.columns if name not in derived])


def fill_defaults(df: DataFrame, defaults: Mapping[str, float | str]) -> DataFrame:
    """Replace null and NaN with each column's default."""
    return df.fillna(dict(defaults))


def zero_fill(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace null with 0 in the given columns. NaN is preserved."""
    return parse_columns(df, dict.fromkeys(columns, zero_if_null))


def select_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given columns in order, or raise ValueError listing all that are missing."""
    available = {name.lower() for name in df.columns}
    missing = [name for name in columns if name.lower() not in available]
    if missing:
        raise ValueError(f"The table lacks the columns {missing}.")
    return df.selectExpr(*map(quoted, columns))


def with_all(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Filter to rows where all of the given columns are non-null."""
    return df.filter(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def melt(
    df: DataFrame,
    id_cols: Sequence[str],
    value_cols: Sequence[str],
    value_type: str = "double",
) -> DataFrame:
    """Unpivot into ``column_name`` and ``value`` so a single aggregation covers all columns."""
    casts = [
        f"CAST({name} AS {value_type}) AS {name}" for name in map(quoted, value_cols)
    ]
    cast_df = df.selectExpr(*map(quoted, id_cols), *casts)
    return cast_df.unpivot(list(map(quoted, id_cols)), None, "column_name", "value")


@built_once
def _apply_parser(read: ColumnParser, name: str) -> Column:
    return read(name)
