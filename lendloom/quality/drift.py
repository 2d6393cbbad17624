"""Monthly drift of feature distributions relative to a baseline."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    lit,
    log,
    reduce,
    transform,
    when,
    zip_with,
)

from lendloom.functions.dates import month_start
from lendloom.layouts import DATE_COL, MEASURE_COLS, MONTH_COL
from lendloom.operators.quantiles import DECILES, with_decile_band
from lendloom.operators.rows import melt, with_all
from lendloom.plans.gold import TEXT_CATEGORIES
from lendloom.sources.scratch import stage

MONITORED_FEATURES = ["debt_to_income", "session_sum", *MEASURE_COLS]

# Ten decile bands plus one for nulls. Additive smoothing of 0.5 per band avoids zero counts.
_NUM_BANDS = len(DECILES) + 2
_SMOOTHING = 0.5


def population_stability(
    gold: DataFrame, baseline_end: date, features: Sequence[str] = MONITORED_FEATURES
) -> DataFrame:
    """Compute the population stability index (PSI) per feature and month from ``baseline_end`` on.

    Each month's distribution is compared with the baseline's over the baseline decile bands. As a
    rule of thumb, a PSI above 0.1 is worth investigating, and above 0.25 indicates a large shift.
    """
    month = when(col(DATE_COL) >= baseline_end, month_start(DATE_COL)).alias(MONTH_COL)
    values = melt(
        with_all(gold, [DATE_COL]).select(month, *features), [MONTH_COL], features
    )
    counts = stage(
        values.groupBy("column_name", MONTH_COL, "value").agg(
            F.count("*").alias("rows")
        )
    )
    is_baseline = col(MONTH_COL).isNull()
    band_counts = [
        F.sum(when(col("band") == band, col("rows")).otherwise(0))
        for band in range(_NUM_BANDS)
    ]
    histograms = (
        with_decile_band(counts, counts.filter(is_baseline), features)
        .groupBy(col("column_name").alias("feature_name"), MONTH_COL)
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("band").alias("banded"),
            array(*band_counts).alias("counts"),
        )
    )

    def compute_smoothed_share(count: Column) -> Column:
        return (count + _SMOOTHING) / (col("row_count") + _NUM_BANDS * _SMOOTHING)

    shares = when(col("banded") > 0, transform("counts", compute_smoothed_share))
    baseline = F.max(when(is_baseline, col("shares"))).over(
        Window.partitionBy("feature_name")
    )
    terms = zip_with(
        "shares",
        "baseline",
        lambda actual, expected: (actual - expected) * log(actual / expected),
    )
    psi = reduce(terms, lit(0.0), lambda total, term: total + term)
    return (
        histograms.withColumn("shares", shares)
        .withColumn("baseline", baseline)
        .filter(~is_baseline)
        .select("feature_name", MONTH_COL, "row_count", psi.alias("psi"))
    )


def unknown_category_rates(
    silver: DataFrame, cutoff: date, columns: Sequence[str] = TEXT_CATEGORIES
) -> DataFrame:
    """Compute monthly out-of-vocabulary counts and rates for a vocabulary frozen at ``cutoff``.

    Gold encodes null and unseen categories with the same code, so a model cannot detect that a new
    category is becoming common. A rising rate indicates that the vocabulary should be extended.
    """
    month = when(col(DATE_COL) >= cutoff, month_start(DATE_COL)).alias(MONTH_COL)
    values = melt(
        with_all(silver, [DATE_COL]).select(month, *columns),
        [MONTH_COL],
        columns,
        "string",
    )
    is_before_cutoff = col(MONTH_COL).isNull()
    is_null = col("value").isNull()
    was_seen = bool_or(is_before_cutoff).over(
        Window.partitionBy("column_name", "value")
    )
    is_unseen = col("is_unseen")
    return (
        values.groupBy("column_name", "value", MONTH_COL)
        .count()
        .withColumn("is_unseen", ~was_seen & ~is_null)
        .filter(~is_before_cutoff)
        .groupBy("column_name", MONTH_COL)
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(is_null, col("count")).otherwise(0)).alias("null_rows"),
            F.sum(when(is_unseen, col("count")).otherwise(0)).alias("unseen_rows"),
            count_if(is_unseen).alias("unseen_categories"),
        )
        .withColumn("unseen_share", col("unseen_rows") / col("row_count"))
    )
