"""Aggregations over dated snapshots. Partial aggregation before the shuffle keeps skew cheap."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from lendloom.operators.rows import quoted, select_features
from lendloom.session import get_shuffle_partitions


def aggregate_snapshots(
    df: DataFrame, key_cols: Sequence[str], aggregations: Mapping[str, Column]
) -> DataFrame:
    """Return one row per key, with a named column for each aggregate expression."""
    return df.groupBy(*key_cols).agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )


def first_seen(
    df: DataFrame, key_col: str, date_col: str, output_col: str = "first_seen"
) -> DataFrame:
    """Return the earliest date for each key."""
    return aggregate_snapshots(df, [key_col], {output_col: F.min(date_col)})


def get_max_row_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by key, keeping the maximum row. Nulls sort lowest.

    Rows are compared on ``order_cols`` and then all other columns, so ties break deterministically.
    """
    tiebreak_cols = [
        name for name in df.columns if name not in [*key_cols, *order_cols]
    ]
    max_row = F.max(struct(*map(quoted, [*order_cols, *tiebreak_cols]))).alias("_row")
    return select_features(
        df.groupBy(*key_cols).agg(max_row).select(*key_cols, "_row.*"), df.columns
    )


def coalesce_for_sketching(df: DataFrame) -> DataFrame:
    """Coalesce to at most the shuffle partition count or default parallelism, whichever is larger.

    Each partition produces its own sketch per group, and a single reducer merges them. A scan over
    very many files would otherwise overwhelm that reducer. Coalescing does not trigger a shuffle.
    """
    spark = df.sparkSession
    return df.coalesce(
        max(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    )
