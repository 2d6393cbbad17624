"""Reporting jobs. Each takes a Spark session and a data directory.

Jobs that read silver build it from the data directory, unless ``silver_path`` points to an
existing table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendloom.plans.gold import with_row_features
from lendloom.plans.labels import load_labelled_silver
from lendloom.plans.silver import load_silver
from lendloom.reports import arrears, portfolio, segments
from lendloom.sources.files import write_parquet
from lendloom.sources.scratch import resolve_output_dir
from lendloom.sources.tables import read_table


def portfolio_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report loan portfolio size and arrears by month."""
    return portfolio.summarise_portfolio_by_month(
        read_table(spark, data_dir, "loan_daily")
    )


def top_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 100 customers by exposure in each month."""
    return portfolio.largest_exposures(read_table(spark, data_dir, "loan_daily"))


def approx_active_borrowers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly HyperLogLog sketches and use them to estimate distinct borrowers over time."""
    sketches = portfolio.borrower_sketches(read_table(spark, data_dir, "loan_daily"))
    stored_sketches = write_parquet(
        sketches, f"{resolve_output_dir(spark, output_dir)}/borrower_sketches"
    )
    return portfolio.estimate_active_borrowers(stored_sketches)


def vintage_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of loans ever overdue, by monthly cohort and months on book."""
    return arrears.vintages(read_table(spark, data_dir, "loan_daily"))


def overdue_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly transition rates between the current, late and gone loan states."""
    return arrears.roll_rates(read_table(spark, data_dir, "loan_daily"))


def overdue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the current portfolio twelve months ahead using the observed roll rates."""
    return arrears.forecast_portfolio(read_table(spark, data_dir, "loan_daily"))


def overdue_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each customer's runs of consecutive months in arrears."""
    return arrears.find_arrears_spells(read_table(spark, data_dir, "loan_daily"))


def overdue_by_segment(
    spark: SparkSession, data_dir: str, silver_path: str | None = None
) -> DataFrame:
    """Compare overdue rates across occupations and credit ratings."""
    return segments.overdue_rates_by_segment(load_silver(spark, data_dir, silver_path))


def loan_type_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the individual loan types in the lists that silver collapses to ``Multiple``."""
    return segments.count_loan_types(read_table(spark, data_dir, "customer_financials"))


def default_rate_by_decile(
    spark: SparkSession, data_dir: str, silver_path: str | None = None
) -> DataFrame:
    """Report the default rate by decile for each main gold feature."""
    features = with_row_features(load_labelled_silver(spark, data_dir, silver_path))
    return segments.default_rates_by_band(features)


def feature_information_value(
    spark: SparkSession, data_dir: str, silver_path: str | None = None
) -> DataFrame:
    """Compute the information value of each main gold feature as a predictor of default."""
    return segments.information_values(
        default_rate_by_decile(spark, data_dir, silver_path)
    )
