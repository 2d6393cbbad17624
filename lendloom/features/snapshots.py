"""Per-snapshot features that the gold table omits or represents less precisely."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lendloom.functions.dates import days_since, iso_week, month_of
from lendloom.layouts import CUSTOMER_COL, DATE_COL, KEY_COLS
from lendloom.operators.quantiles import QUARTILES, quantile_bucket
from lendloom.plans.cleaning import drop_null_keys, read_attributes
from lendloom.plans.gold import loan_features
from lendloom.plans.silver import FIRST_LOAN_DATE, first_loan_dates
from lendloom.sources.scratch import stage


def get_snapshot_keys(raw_attributes: DataFrame) -> DataFrame:
    """Return the distinct non-null (customer, date) keys in the attributes table."""
    return drop_null_keys(read_attributes(raw_attributes)).select(*KEY_COLS).distinct()


def build_calendar_features(
    raw_attributes: DataFrame, raw_loans: DataFrame
) -> DataFrame:
    """Derive each snapshot's month, ISO week and days since the customer's first loan."""
    snapshots = get_snapshot_keys(raw_attributes).join(
        first_loan_dates(raw_loans), CUSTOMER_COL, "left"
    )
    return snapshots.select(
        *KEY_COLS,
        month_of(DATE_COL).alias("month"),
        iso_week(DATE_COL).alias("week_of_year"),
        days_since(DATE_COL, FIRST_LOAN_DATE).alias("days_since_first_loan"),
    )


def burden(silver: DataFrame) -> DataFrame:
    """Compute the gold loan features without smoothing, so missing income yields null ratios."""
    return silver.select(
        *KEY_COLS, *(expr.alias(name) for name, expr in loan_features(0.0).items())
    )


def compute_credit_history_quartiles(silver: DataFrame) -> DataFrame:
    """Assign exact credit history quartiles, preserving the order lost in the gold encoding."""
    history = stage(silver.select(*KEY_COLS, "credit_history_age"))
    return quantile_bucket(
        history, "credit_history_age", QUARTILES, "hist_bucket", exact=True
    )
