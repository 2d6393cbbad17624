"""Evaluation metrics that compare predicted probabilities with observed outcomes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    first,
    floor,
    least,
    lit,
    log,
    reduce,
    try_divide,
    when,
    zip_with,
)

from lendloom.functions.dates import month_start
from lendloom.layouts import DATE_COL, MONTH_COL
from lendloom.operators.ordering import running_total
from lendloom.plans.labels import LABEL, has_label
from lendloom.sources.scratch import checkpoint

PROBABILITY_COL = "default_probability"
NUM_PROBABILITY_BANDS = 20

_NUM_SCORE_BINS = 10


def compute_auc_and_brier(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC and the Brier score (mean squared error) for each group.

    AUC is derived from the rank sum of the defaults, which avoids a pairwise comparison. Both
    metrics are null for a group that contains only one class.
    """
    probability = col(PROBABILITY_COL)
    cases = col("cases")
    defaults = col("defaults")
    score_counts_df = scored_df.groupBy(*group_cols, PROBABILITY_COL).agg(
        count("*").alias("cases"), count_if(col(LABEL) == 1).alias("defaults")
    )
    ranked_df = running_total(
        score_counts_df, group_cols, [PROBABILITY_COL], cases - defaults
    )
    negatives_below = (col("total_before") + col("total_through")) / 2
    num_pairs = F.sum(defaults).cast("double") * F.sum(cases - defaults)
    squared_error = (
        defaults * (1 - probability) ** 2 + (cases - defaults) * probability**2
    )
    return ranked_df.groupBy(*group_cols).agg(
        try_divide(F.sum(defaults * negatives_below), num_pairs).alias("auc"),
        when(num_pairs > 0, F.sum(squared_error) / F.sum(cases)).alias("brier"),
    )


def build_approval_table(
    scored_df: DataFrame, bands: int = NUM_PROBABILITY_BANDS
) -> DataFrame:
    """Compute calibration and cumulative approval statistics for each probability band.

    ``approved_share`` and ``approved_default_rate`` cover the current band and all lower-risk
    bands. Unlabelled cases are excluded.
    """
    band_index = least(floor(col(PROBABILITY_COL) * bands), lit(bands - 1))
    band_stats_df = (
        scored_df.filter(has_label())
        .groupBy(((band_index + 1) / bands).alias("score_limit"))
        .agg(
            count("*").alias("cases"),
            F.sum(LABEL).alias("defaults"),
            avg(PROBABILITY_COL).alias("mean_probability"),
            avg(LABEL).alias("default_rate"),
        )
    )
    # Unpartitioned windows are safe here: there is only one row per band.
    cumulative_window = Window.orderBy("score_limit")
    global_window = Window.partitionBy()
    approved_cases = F.sum("cases").over(cumulative_window)
    return band_stats_df.withColumns(
        {
            "approved_share": approved_cases / F.sum("cases").over(global_window),
            "approved_default_rate": F.sum("defaults").over(cumulative_window)
            / approved_cases,
        }
    )


def compute_monthly_model_metrics(scored_df: DataFrame) -> DataFrame:
    """Compute AUC, calibration and score drift for each month.

    ``score_psi`` is the population stability index over ten equal-width probability bins, with the
    first month as the baseline. It needs no labels, so it detects drift before outcomes are known.
    """
    scores_df = checkpoint(
        scored_df.select(month_start(DATE_COL).alias(MONTH_COL), LABEL, PROBABILITY_COL)
    )
    score_bin = least(
        floor(col(PROBABILITY_COL) * _NUM_SCORE_BINS), lit(_NUM_SCORE_BINS - 1)
    )
    # Additive smoothing: add 0.5 to each bin's count so that no bin is empty.
    smoothed_total = count("*") + _NUM_SCORE_BINS / 2
    bin_shares = [
        (count_if(score_bin == n) + 0.5) / smoothed_total
        for n in range(_NUM_SCORE_BINS)
    ]
    monthly_df = scores_df.groupBy(MONTH_COL).agg(
        count("*").alias("scored"),
        count_if(has_label()).alias("labelled"),
        count_if(col(LABEL) == 1).alias("defaults"),
        avg(when(has_label(), col(LABEL))).alias("default_rate"),
        avg(when(has_label(), col(PROBABILITY_COL))).alias("expected_rate"),
        array(*bin_shares).alias("shares"),
    )
    auc_df = compute_auc_and_brier(scores_df.filter(has_label()), [MONTH_COL]).drop(
        "brier"
    )
    psi_terms = zip_with(
        "shares",
        "first",
        lambda actual, expected: (actual - expected) * log(actual / expected),
    )
    # An unpartitioned window is safe here: there is only one row per month.
    return (
        monthly_df.withColumn("first", first("shares").over(Window.orderBy(MONTH_COL)))
        .join(auc_df, MONTH_COL, "left")
        .withColumn(
            "score_psi", reduce(psi_terms, lit(0.0), lambda acc, term: acc + term)
        )
        .drop("shares", "first")
    )
