"""Point-in-time trailing-window features that exclude data from after the snapshot date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    floor,
    greatest,
    lit,
    unix_date,
    when,
)

from lendloom.features.snapshots import get_snapshot_keys
from lendloom.functions.dates import days_since, utc_date
from lendloom.layouts import CUSTOMER_COL, DATE_COL, KEY_COLS
from lendloom.operators.aggregates import aggregate_snapshots
from lendloom.operators.joins import join_entity
from lendloom.operators.rows import union_by_name
from lendloom.plans.cleaning import clean_clickstream, drop_null_keys, read_loans
from lendloom.plans.gold import with_click_features

# Length of the trailing window, including the snapshot date.
TRAILING_DAYS = 90


def build_trailing_loan_features(
    raw_attributes: DataFrame, raw_loans: DataFrame
) -> DataFrame:
    """Aggregate trailing 90-day loan activity using only records available at each snapshot date.

    The first loan date is a running minimum over a per-customer timeline with one row per loan
    record arrival date or snapshot date, so the window partition size is bounded by the date range.
    """
    snapshots = get_snapshot_keys(raw_attributes)
    loans = prepare_loan_records(raw_loans)
    count_aggs = {
        "loan_rows_90d": count("*"),
        "loans_90d": count_distinct("loan_id"),
        "overdue_rows_90d": count_if(col("overdue_amt") > 0),
    }
    activity = aggregate_snapshots(
        join_loans_in_window(snapshots, loans),
        KEY_COLS,
        {**count_aggs, "max_overdue_90d": F.max("overdue_amt")},
    )
    arrivals = loans.select(
        CUSTOMER_COL, col("known_from").alias(DATE_COL), "loan_date"
    )
    grouped_events = union_by_name(
        [arrivals, snapshots.withColumn("is_snapshot", lit(True))]
    ).groupBy(*KEY_COLS)
    timeline = grouped_events.agg(
        F.min("loan_date").alias("earliest"), F.max("is_snapshot").alias("is_snapshot")
    )
    first_loan_date = F.min("earliest").over(
        Window.partitionBy(CUSTOMER_COL).orderBy(DATE_COL)
    )
    return (
        timeline.withColumn(
            "days_since_first_loan", days_since(DATE_COL, first_loan_date)
        )
        .filter("is_snapshot")
        .join(activity, KEY_COLS, "left")
        .fillna(0, list(count_aggs))
        .select(*KEY_COLS, *count_aggs, "max_overdue_90d", "days_since_first_loan")
    )


def prepare_loan_records(raw_loans: DataFrame) -> DataFrame:
    """Drop null keys and derive each record's ``loan_date`` and ``known_from`` (arrival) date."""
    return drop_null_keys(read_loans(raw_loans)).select(
        CUSTOMER_COL,
        col(DATE_COL).alias("loan_date"),
        greatest(DATE_COL, utc_date("posted_at")).alias("known_from"),
        "loan_id",
        "overdue_amt",
    )


def join_loans_in_window(snapshots: DataFrame, loans: DataFrame) -> DataFrame:
    """Range join each customer's snapshots to the already-arrived loan records in their window.

    Dates are bucketed into 90-day bins. Each loan record is checked against the snapshot dates in
    its own bin and the next, at most 180 regardless of history length. The join also spreads a
    skewed customer's rows across partitions.
    """

    def get_date_bin(date_col: str) -> Column:
        return floor(unix_date(date_col) / TRAILING_DAYS)

    candidate_bins = explode(
        array(get_date_bin(DATE_COL) - 1, get_date_bin(DATE_COL))
    ).alias("span")
    dates_by_bin = snapshots.select(*KEY_COLS, candidate_bins).groupBy(
        CUSTOMER_COL, "span"
    )
    dates_by_bin = dates_by_bin.agg(collect_list(DATE_COL).alias("dates"))
    binned_loans = loans.withColumn("span", get_date_bin("loan_date"))
    window_end = date_add("loan_date", TRAILING_DAYS - 1)
    matching_dates = F.filter(
        "dates", lambda day: day.between(col("known_from"), window_end)
    )
    return join_entity(
        binned_loans, dates_by_bin, [CUSTOMER_COL, "span"], "inner"
    ).select(
        CUSTOMER_COL, explode(matching_dates).alias(DATE_COL), "loan_id", "overdue_amt"
    )


def build_trailing_click_features(raw_clickstream: DataFrame) -> DataFrame:
    """Aggregate trailing 90-day click activity. ``silent_rows_90d`` counts all-zero rows."""
    daily = (
        with_click_features(drop_null_keys(clean_clickstream(raw_clickstream)))
        .groupBy(*KEY_COLS)
        .agg(
            count("*").alias("rows"),
            F.sum("no_clicks").alias("silent"),
            F.sum("session_sum").alias("total"),
            F.max("session_sum").alias("peak"),
        )
        .withColumn("day", unix_date(DATE_COL))
    )
    expanding_window = Window.partitionBy(CUSTOMER_COL).orderBy("day")
    trailing_window = expanding_window.rangeBetween(
        1 - TRAILING_DAYS, Window.currentRow
    )
    last_active_date = F.max(when(col("silent") < col("rows"), col(DATE_COL))).over(
        expanding_window
    )
    return daily.select(
        *KEY_COLS,
        F.sum("rows").over(trailing_window).alias("rows_90d"),
        F.sum("silent").over(trailing_window).alias("silent_rows_90d"),
        (
            F.sum("total").over(trailing_window) / F.sum("rows").over(trailing_window)
        ).alias("mean_session_sum_90d"),
        F.max("peak").over(trailing_window).alias("max_session_sum_90d"),
        days_since(DATE_COL, last_active_date).alias("days_since_active"),
    )
