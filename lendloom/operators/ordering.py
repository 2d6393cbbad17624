"""Running totals and ranks over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, struct

from lendloom.functions import ColumnOrName
from lendloom.operators.joins import LookupTable
from lendloom.session import compute_num_splits
from lendloom.sources.scratch import checkpoint


def running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    weight: Column,
    predicate: Column | None = None,
) -> DataFrame:
    """Add per-group cumulative sums: ``total_before``, ``total_through`` and ``group_total``.

    These are the exclusive running sum, inclusive running sum and group total of ``weight``.
    ``order_by`` must be unique within each group. A table too large for one task is range
    partitioned; each range is summed independently and offset by the total of the preceding ranges.

    ``predicate`` filters rows on the three totals. If it holds for a row, it must also hold for any
    range containing that row, because ranges that fail it are pruned without being sorted.
    """
    predicate = lit(True) if predicate is None else predicate
    weighted_df = checkpoint(df.withColumn("_weight", weight))
    num_ranges = compute_num_splits(df.sparkSession, weighted_df.count())
    if num_ranges == 1:
        return (
            _window_running_totals(weighted_df, group_cols, order_by)
            .filter(predicate)
            .drop("_weight")
        )

    # Range boundaries are resampled on every evaluation, so checkpoint to keep them stable.
    weighted_df = checkpoint(
        weighted_df.repartitionByRange(num_ranges, *group_cols, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    range_weights = weighted_df.groupBy(*group_cols, "_range").agg(
        F.sum("_weight").alias("_weight")
    )
    offsets = (
        _window_running_totals(range_weights, group_cols, ["_range"])
        .filter(predicate)
        .select(
            struct(*group_cols, "_range").alias("_place"),
            col("total_before").alias("_offset"),
            col("group_total").alias("_group_total"),
        )
    )
    keyed_df = weighted_df.withColumn("_place", struct(*group_cols, "_range"))
    with_offsets = LookupTable(offsets, ["_place"]).join(keyed_df, "inner")
    totals_df = _window_running_totals(with_offsets, ["_place"], order_by).withColumns(
        {
            "total_before": col("total_before") + col("_offset"),
            "total_through": col("total_through") + col("_offset"),
            "group_total": col("_group_total"),
        }
    )
    return totals_df.filter(predicate).select(
        *df.columns, "total_before", "total_through", "group_total"
    )


def rank_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add a zero-based row number per group, without sorting a large group in a single task."""
    ranked = running_total(df, group_cols, order_by, lit(1))
    return ranked.select(*df.columns, col("total_before").alias(output_col))


def _window_running_totals(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    running_sum = F.sum("_weight").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "total_through": running_sum,
            "group_total": F.sum("_weight").over(full_window),
        }
    ).withColumn("total_before", col("total_through") - col("_weight"))
