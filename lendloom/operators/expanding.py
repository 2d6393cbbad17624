"""Approximate expanding-window quantiles by period, computed in a single pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    expr,
    lit,
    nanvl,
    percentile_approx,
    when,
)

from lendloom.operators.aggregates import coalesce_for_sketching
from lendloom.operators.quantiles import RANK_ERROR
from lendloom.operators.rows import melt

# A summary of evenly spaced quantiles has a rank error of at most half a step, or RANK_ERROR / 2.
# The underlying percentile_approx sketch adds another RANK_ERROR / 5.
_SKETCH_POINTS = round(1 / RANK_ERROR)
_SKETCH_ACCURACY = round(5 / RANK_ERROR)


def quantiles_to_date(
    df: DataFrame, period_col: str, percentiles: Mapping[str, Sequence[int]]
) -> DataFrame:
    """Compute each column's percentiles for every period, over that period and all earlier ones.

    Each period is summarised by a fixed-size sketch of its values, in which every point represents
    an equal share of the rows. The remaining work scales with the number of periods, not rows.
    Null and NaN values are ignored.
    """
    value = nanvl("value", lit(None))
    midpoints = expr(
        f"array({', '.join(f'{(i + 0.5) / _SKETCH_POINTS}D' for i in range(_SKETCH_POINTS))})"
    )
    sketches = (
        melt(coalesce_for_sketching(df), [period_col], list(percentiles))
        .groupBy("column_name", period_col)
        .agg(
            count(value).alias("rows"),
            percentile_approx(value, midpoints, _SKETCH_ACCURACY).alias("points"),
        )
    )
    column_window = Window.partitionBy("column_name").orderBy(period_col)
    forward_window = column_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    weights = (
        sketches.withColumn("periods", collect_list(period_col).over(forward_window))
        .withColumn(period_col, explode("periods"))
        .withColumn("point", explode_outer("points"))
        .groupBy("column_name", period_col, "point")
        .agg(F.sum("rows").alias("weight"))
    )
    period_window = Window.partitionBy("column_name", period_col)
    percentile_array = coalesce(
        *(
            when(col("column_name") == name, lit(list(pcts)))
            for name, pcts in percentiles.items()
        )
    )
    cumulative = (
        weights.withColumn(
            "through", F.sum("weight").over(period_window.orderBy("point"))
        )
        .withColumn("total", F.sum("weight").over(period_window))
        .withColumn("pct", explode(percentile_array))
    )
    reaches_percentile = col("through") * 100 >= col("total") * col("pct")
    return cumulative.groupBy(period_col, "column_name", "pct").agg(
        expr(f"max(total) div {_SKETCH_POINTS}").alias("value_count"),
        F.min(when(reaches_percentile, col("point"))).alias("quantile_value"),
    )
