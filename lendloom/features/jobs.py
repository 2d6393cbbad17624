"""Feature jobs. Each takes a SparkSession and a data directory.

Jobs that read the silver table build it from the data directory, unless ``silver_path`` points to
an existing table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendloom.features import history, imputation, outcomes, snapshots, trailing
from lendloom.functions.dates import month_start
from lendloom.layouts import DATE_COL, MONTH_COL
from lendloom.operators.expanding import quantiles_to_date
from lendloom.operators.rows import with_all
from lendloom.plans.cleaning import cleaned_financials
from lendloom.plans.gold import FITTED_PERCENTILES
from lendloom.plans.silver import load_silver
from lendloom.sources.tables import read_table


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each snapshot's month, ISO week and days since the first loan."""
    attributes = read_table(spark, data_dir, "customer_attributes")
    return snapshots.build_calendar_features(
        attributes, read_table(spark, data_dir, "loan_daily")
    )


def loan_burden(
    spark: SparkSession, data_dir: str, silver_path: str | None = None
) -> DataFrame:
    """Compute debt and loan ratios against income, returning null when income is missing."""
    return snapshots.burden(load_silver(spark, data_dir, silver_path))


def credit_history_buckets(
    spark: SparkSession, data_dir: str, silver_path: str | None = None
) -> DataFrame:
    """Assign each snapshot to an ordinal quartile of credit history age."""
    return snapshots.compute_credit_history_quartiles(
        load_silver(spark, data_dir, silver_path)
    )


def expanding_quantiles(
    spark: SparkSession, data_dir: str, silver_path: str | None = None
) -> DataFrame:
    """Fit the gold layer's quantiles as of each month end to prevent leakage from future data."""
    dated_rows = with_all(load_silver(spark, data_dir, silver_path), [DATE_COL])
    return quantiles_to_date(
        dated_rows.withColumn(MONTH_COL, month_start(DATE_COL)),
        MONTH_COL,
        FITTED_PERCENTILES,
    )


def age_imputation_known_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ages with the median of valid ages only, avoiding a downward bias."""
    return imputation.impute_ages(read_table(spark, data_dir, "customer_attributes"))


def income_imputation_by_occupation(
    spark: SparkSession, data_dir: str, silver_path: str | None = None
) -> DataFrame:
    """Impute missing incomes with the occupation median to keep debt-to-income usable."""
    return imputation.impute_incomes(load_silver(spark, data_dir, silver_path))


def income_clipping(
    spark: SparkSession, data_dir: str, silver_path: str | None = None
) -> DataFrame:
    """Compute each occupation's plausible income range using iterative sigma clipping."""
    return imputation.compute_clipped_income_ranges(
        load_silver(spark, data_dir, silver_path)
    )


def occupation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each customer's occupation from dated snapshots."""
    return history.build_occupation_history(
        read_table(spark, data_dir, "customer_attributes")
    )


def financial_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute changes in income, debt and credit utilization since the previous snapshot."""
    return history.compute_snapshot_changes(
        read_table(spark, data_dir, "customer_financials")
    )


def monthly_financials_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each customer's financials to one row per month, forward-filling gaps."""
    return history.forward_fill_monthly_financials(
        read_table(spark, data_dir, "customer_financials")
    )


def financials_as_of_loan_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each loan to the customer's financials as of the loan's start date."""
    financials = read_table(spark, data_dir, "customer_financials")
    return history.get_financials_at_loan_start(
        read_table(spark, data_dir, "loan_daily"), financials
    )


def trailing_loan_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time loan features over a trailing 90-day window for each snapshot."""
    attributes = read_table(spark, data_dir, "customer_attributes")
    return trailing.build_trailing_loan_features(
        attributes, read_table(spark, data_dir, "loan_daily")
    )


def trailing_click_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate clickstream activity over a trailing 90-day window per customer and date."""
    return trailing.build_trailing_click_features(
        read_table(spark, data_dir, "clickstream")
    )


def loan_outcomes(
    spark: SparkSession, data_dir: str, months: int = outcomes.OBSERVATION_MONTHS
) -> DataFrame:
    """Label each loan with a complete observation window by whether it became overdue in it."""
    return outcomes.compute_early_outcomes(
        read_table(spark, data_dir, "loan_daily"), months
    )


def repaired_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply silver cleaning to financials after stripping stray underscores from numbers."""
    raw_financials = read_table(spark, data_dir, "customer_financials")
    return cleaned_financials(imputation.strip_underscores(raw_financials))
