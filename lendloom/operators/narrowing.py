"""Exact quantiles by iterative histogram refinement, without sorting or shuffling the values.

The first pass builds a log-scale histogram of each column to locate the bin containing each
quantile. Each later pass subdivides only those bins, until each holds one distinct value. Small
integers take one pass, a million distinct values take two, and a trillion take about four.

Only bin counts are shuffled and collected. The number of bins is bounded by the range of a double
rather than by the row count, and is a few thousand for a typical column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    floor,
    isnan,
    least,
    lit,
    log2,
    signum,
    when,
)

from lendloom.sources.scratch import create_small_df

_BINS_PER_DOUBLING = 512

# Makes log2 of the smallest double positive, so that a bin index has the same sign as its values.
_LOG_OFFSET = 1_100

# Infinity sorts after the bin of every finite double, and NaN sorts after infinity.
_INFINITY_BIN = 2**40
_NAN_BIN = _INFINITY_BIN + 1

# Sub-bin budget for each refinement pass, divided among the unresolved bins, and the minimum per bin.
_MAX_SUB_BINS = 2**17
_MIN_SUB_BINS = 2**8


class _QuantileBin(NamedTuple):
    """Locates a quantile as the ``rank``-th smallest value between ``low`` and ``high``."""

    low: float
    high: float
    rank: int


def find_exact_quantiles(
    df: DataFrame, percentiles: Mapping[str, Sequence[int]], weight: Column
) -> dict[tuple[str, int], tuple[float, int]]:
    """Map each requested (column, percentile) to its quantile and the column's value count.

    ``df`` has ``column_name`` and ``value`` columns, and each row counts ``weight`` times. It is
    scanned once per pass. Nulls are ignored, and NaN is treated as the largest value.
    """
    quantiles = find_exact_expanding_quantiles(
        df.withColumn("period", lit(0)), percentiles, weight, [0]
    )
    return {(name, pct): result for (name, pct, _), result in quantiles.items()}


def find_exact_expanding_quantiles(
    df: DataFrame,
    percentiles: Mapping[str, Sequence[int]],
    weight: Column,
    periods: Sequence[int],
) -> dict[tuple[str, int, int], tuple[float, int]]:
    """Like ``find_exact_quantiles``, but over an expanding window ending at each of ``periods``.

    ``df`` must also have an integer ``period`` column. All periods share the same few passes.
    """
    df = df.where(col("value").isNotNull())
    magnitude = (log2(F.abs("value")) + _LOG_OFFSET) * _BINS_PER_DOUBLING
    magnitude = least(magnitude, lit(_INFINITY_BIN))
    bin_index = when(isnan("value"), _NAN_BIN).otherwise(
        floor(signum("value") * magnitude)
    )
    coarse_histograms = _collect_histograms(
        df, ["column_name", "period"], bin_index, weight
    )
    counts, bins = {}, {}
    for name, column_bins in coarse_histograms.groupby("column_name"):
        for period in periods:
            bins_to_date = column_bins[column_bins["period"] <= period].groupby("_span")
            histogram = bins_to_date.agg({"rows": "sum", "low": "min", "high": "max"})
            count = int(histogram["rows"].sum())
            for pct in percentiles.get(name, ()) if count else ():
                counts[name, pct, period] = count
                bins[name, pct, period] = _find_bin_for_rank(
                    histogram, -(-count * pct // 100)
                )
    while unresolved := [
        key
        for key, quantile_bin in bins.items()
        if quantile_bin.low < quantile_bin.high
    ]:
        bounds = [(key[0], key[2], bins[key].low, bins[key].high) for key in unresolved]
        refined = (
            _refine_histograms(df, bounds, weight)
            .sort_values("_span")
            .groupby("_number")
        )
        for i, key in enumerate(unresolved):
            bins[key] = _find_bin_for_rank(refined.get_group(i), bins[key].rank)
    return {key: (quantile_bin.low, counts[key]) for key, quantile_bin in bins.items()}


def _refine_histograms(
    df: DataFrame, bounds: Sequence[tuple[str, int, float, float]], weight: Column
) -> pd.DataFrame:
    schema = "_number int, column_name string, _through int, _low double, _high double"
    bounds_df = create_small_df(
        df.sparkSession, [(i, *bound) for i, bound in enumerate(bounds)], schema
    )
    in_range_df = df.join(broadcast(bounds_df), "column_name")
    in_range_df = in_range_df.where(
        "period <= _through AND value BETWEEN _low AND _high"
    )
    num_sub_bins = max(_MAX_SUB_BINS // len(bounds), _MIN_SUB_BINS)
    sub_bin_index = expr(f"floor((value - _low) / (_high - _low) * {num_sub_bins})")
    return _collect_histograms(in_range_df, ["_number"], sub_bin_index, weight)


def _collect_histograms(
    df: DataFrame, group_cols: Sequence[str], bin_index: Column, weight: Column
) -> pd.DataFrame:
    histograms = df.groupBy(*group_cols, bin_index.alias("_span")).agg(
        F.sum(weight).alias("rows"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    return histograms.toArrow().to_pandas()


def _find_bin_for_rank(histogram: pd.DataFrame, rank: int) -> _QuantileBin:
    cumulative_counts = histogram["rows"].to_numpy().cumsum()
    index = int(np.searchsorted(cumulative_counts, rank))
    low, high = (float(histogram[bound].iloc[index]) for bound in ("low", "high"))
    return _QuantileBin(
        low, high, rank - int(cumulative_counts[index - 1] if index else 0)
    )
