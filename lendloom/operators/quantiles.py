"""Exact and approximate quantiles, and quantile-based features.

Quantiles use the nearest-rank method, with no interpolation: the result is the smallest value
with at least the given percent of the values at or below it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    percentile_approx,
    struct,
    when,
)

from lendloom.functions.features import above_flag, bucket_by_edges, replace_negative
from lendloom.operators.aggregates import coalesce_for_sketching
from lendloom.operators.narrowing import find_exact_quantiles
from lendloom.operators.ordering import running_total
from lendloom.operators.rows import melt, quoted, with_all
from lendloom.sources.scratch import create_small_df

# Maximum rank error of an approximate quantile, as a fraction of the value count.
RANK_ERROR = 0.001
QUARTILES = (25, 50, 75)
DECILES = tuple(range(10, 100, 10))

QUANTILE_SCHEMA = (
    "column_name string, pct int, quantile_value double, value_count bigint"
)


@dataclass(frozen=True)
class Quantiles:
    """Fitted quantiles, as a mapping from ``(column, percent)`` to ``(value, value count)``."""

    fitted: Mapping[tuple[str, int], tuple[float | None, int]]

    @classmethod
    def from_table(cls, df: DataFrame) -> Quantiles:
        """Load quantiles from a DataFrame with one row per column and percent."""
        rows = df.select(
            "column_name", "pct", "quantile_value", "value_count"
        ).collect()
        return cls(
            {(column, pct): (value, count) for column, pct, value, count in rows}
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per column and percent."""
        rows = [(*key, *result) for key, result in self.fitted.items()]
        return create_small_df(spark, rows, QUANTILE_SCHEMA)

    def value(self, column: str, percent: int) -> float | None:
        """Return a single quantile, or None if the column had no values."""
        return self.fitted.get((column, percent), (None, 0))[0]

    def values(self, column: str, percents: Sequence[int]) -> list[float | None]:
        """Return the requested quantiles of a column."""
        return [self.value(column, percent) for percent in percents]


def fit_quantiles(
    df: DataFrame, percents_by_col: Mapping[str, Sequence[int]], exact: bool = False
) -> Quantiles:
    """Compute the requested quantiles of several columns at once, ignoring null and NaN.

    Approximate mode scans ``df`` once. Exact mode scans it several times, so ``df`` should be
    materialized first.
    """
    if any(
        not 0 < percent <= 100
        for percents in percents_by_col.values()
        for percent in percents
    ):
        raise ValueError("A quantile's percent must be above 0 and at most 100.")
    numeric_df = df.selectExpr(
        *(
            f"nanvl(CAST({name} AS DOUBLE), NULL) AS {name}"
            for name in map(quoted, percents_by_col)
        )
    )
    if exact:
        results = find_exact_quantiles(
            melt(numeric_df, [], list(percents_by_col)), percents_by_col, lit(1)
        )
    else:
        results = _fit_approx_quantiles(numeric_df, percents_by_col)
    keys = [
        (name, percent)
        for name, percents in percents_by_col.items()
        for percent in percents
    ]
    return Quantiles({key: results.get(key, (None, 0)) for key in keys})


def quantiles(
    df: DataFrame, column: str, percents: Sequence[int], exact: bool = False
) -> list[float | None]:
    """Compute several quantiles of a column. Each is None if the column has no values."""
    return fit_quantiles(df, {column: percents}, exact).values(column, percents)


def compute_quantile(
    df: DataFrame, column: str, percent: int, exact: bool = False
) -> float | None:
    """Compute a single quantile of a column."""
    return quantiles(df, column, [percent], exact)[0]


def impute_median(
    df: DataFrame,
    column: str,
    output_col: str,
    exact: bool = False,
    known_only: bool = False,
) -> DataFrame:
    """Add ``output_col``, a copy of ``column`` with negative values replaced by the median.

    Negative values are sentinels for missing data. They are included in the median and bias it
    downward, unless ``known_only`` is set.
    """
    fit_df = df.filter(col(column) >= 0) if known_only else df
    return df.withColumn(
        output_col,
        replace_negative(column, compute_quantile(fit_df, column, 50, exact)),
    )


def above_quantile_flag(
    df: DataFrame, column: str, percent: int, output_col: str, exact: bool = False
) -> DataFrame:
    """Add ``output_col``: 1 where ``column`` is strictly above the given quantile, else 0."""
    return df.withColumn(
        output_col, above_flag(column, compute_quantile(df, column, percent, exact))
    )


def quantile_bucket(
    df: DataFrame,
    column: str,
    percents: Sequence[int],
    output_col: str,
    exact: bool = False,
) -> DataFrame:
    """Add ``output_col``, the quantile bucket of ``column``. Nulls go in the top bucket."""
    return df.withColumn(
        output_col, bucket_by_edges(column, quantiles(df, column, percents, exact))
    )


def quantile_by_group(
    df: DataFrame, group_cols: Sequence[str], value_col: str, percent: int
) -> DataFrame:
    """Return one row per group with its exact ``quantile_value`` and its ``value_count``.

    Supports any number of groups. Nulls are ignored and NaN sorts as the largest value.
    Values are pre-aggregated into counts before the shuffle, and the running total is computed
    range by range, so no single task holds all of a large group.
    """
    counts_df = (
        with_all(df, [value_col])
        .groupBy(*group_cols, col(value_col).alias("quantile_value"))
        .count()
    )
    target = col("group_total") * percent
    is_quantile = (col("total_before") * 100 < target) & (
        target <= col("total_through") * 100
    )
    quantile_df = running_total(
        counts_df, group_cols, ["quantile_value"], col("count"), is_quantile
    )
    return quantile_df.select(
        *group_cols, "quantile_value", col("group_total").alias("value_count")
    )


def with_decile_band(
    counts_df: DataFrame, baseline_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``band``: 1 plus the number of exact baseline deciles strictly below the value.

    Both inputs are materialized counts of ``rows`` per ``column_name`` and ``value``. Null values
    get band 0. If a column has no baseline values, all of its bands are null.
    """
    deciles = Quantiles(
        find_exact_quantiles(baseline_df, dict.fromkeys(columns, DECILES), col("rows"))
    )
    edges = [(name, deciles.values(name, DECILES)) for name in columns]
    edges_df = create_small_df(
        counts_df.sparkSession, edges, "column_name string, _edges array<double>"
    )
    below_flags = [
        (col("_edges")[i] < col("value")).cast("int") for i in range(len(DECILES))
    ]
    band = when(
        col("_edges")[0].isNotNull(), coalesce(sum(below_flags, lit(1)), lit(0))
    )
    return (
        counts_df.join(broadcast(edges_df), "column_name")
        .withColumn("band", band)
        .drop("_edges")
    )


def _fit_approx_quantiles(
    numeric_df: DataFrame, percents_by_col: Mapping[str, Sequence[int]]
) -> Mapping:
    # Use half the error budget to leave room for rounding the rank to an integer.
    accuracy = round(2 / RANK_ERROR)
    sketches = [
        struct(
            percentile_approx(name, [p / 100 for p in percents], accuracy),
            F.count(name),
        )
        for name, percents in zip(
            map(quoted, percents_by_col), percents_by_col.values()
        )
    ]
    summaries = coalesce_for_sketching(numeric_df).agg(*sketches).first()
    return {
        (name, percent): (value, count)
        for (name, percents), (values, count) in zip(percents_by_col.items(), summaries)
        for percent, value in zip(percents, values or [])
    }
