"""Data quality jobs. Each takes a Spark session and a data directory.

Jobs that read silver build it from the data directory, unless ``silver_path`` points to a
stored table.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendloom.layouts import DATE_COL, KEY_COLS
from lendloom.plans.gold import (
    FREEZE_DATE,
    GOLD_COLUMN_TYPES,
    GoldFit,
    stage_inputs,
    with_row_features,
)
from lendloom.plans.incremental import with_corrections
from lendloom.plans.refresh import Lake
from lendloom.plans.silver import build_silver, load_silver
from lendloom.quality import drift, keys, landing, loans, observed, values
from lendloom.quality.releases import DEFAULT_SHIFT_TOLERANCE, AuditedTable
from lendloom.sources.files import write_parquet
from lendloom.sources.scratch import resolve_output_dir
from lendloom.sources.tables import Bronze, read_table
from lendloom.sources.versions import get_next_version_path


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each feed's schema from all its values, to show where bad data forces a string type."""
    return landing.infer_column_types(read_table(spark, data_dir, "feed_lines"))


def csv_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest valid CSV lines and quarantine invalid ones with a rejection reason."""
    lines = read_table(spark, data_dir, "feed_lines")
    return landing.ingest_with_quarantine(lines, resolve_output_dir(spark, output_dir))


def cast_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many values are silently cast to null on read, and what they look like."""
    return values.count_cast_failures(Bronze.read(spark, data_dir))


def silver_column_profile(
    spark: SparkSession, data_dir: str, silver_path: str | None = None
) -> DataFrame:
    """Profile every numeric silver column: missing and distinct values, range, mean and spread."""
    return values.profile_numeric_columns(load_silver(spark, data_dir, silver_path))


def financial_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the financial outliers that cleaning does not remove."""
    return values.find_outliers(read_table(spark, data_dir, "customer_financials"))


def snapshot_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the snapshots whose conflicting source rows cause fan-out in the silver join."""
    return keys.find_conflicting_keys(Bronze.read(spark, data_dir))


def orphan_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys that the silver join drops because they have no attributes row."""
    return keys.find_orphan_keys(Bronze.read(spark, data_dir))


def customer_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customer IDs that fail to join only because of case or surrounding spaces."""
    return keys.find_id_variants(Bronze.read(spark, data_dir))


def customer_id_fuzzy_links(
    spark: SparkSession, data_dir: str, max_edits: int = 1
) -> DataFrame:
    """Suggest known IDs within ``max_edits`` edits of each ID missing from the attributes table."""
    return keys.find_fuzzy_matches(Bronze.read(spark, data_dir), max_edits)


def gold_observed_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    silver_path: str | None = None,
) -> DataFrame:
    """Write gold and save each feature's missing values, zeros and range observed in that write."""
    root = resolve_output_dir(spark, output_dir)
    silver = load_silver(spark, data_dir, silver_path)
    lake = Lake.under(root)
    silver = silver if silver_path else stage_inputs(silver)
    gold = GoldFit.fit(silver, exact=True).save(lake.fit).transform(silver)
    profile = observed.write_with_metrics(
        gold,
        lake.gold,
        DATE_COL,
        [name for name in GOLD_COLUMN_TYPES if name not in KEY_COLS],
    )
    return write_parquet(profile, f"{root}/gold_metrics")


def gold_audited_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tolerance: float = DEFAULT_SHIFT_TOLERANCE,
) -> DataFrame:
    """Rebuild gold with corrected financials, and release it unless its features have degraded.

    The first run starts by releasing gold from the uncorrected tables.
    """
    root = resolve_output_dir(spark, output_dir)
    bronze = Bronze.read(spark, data_dir)
    table = AuditedTable(spark, f"{root}/audited_gold")

    def build_and_submit(feeds: Bronze) -> DataFrame:
        silver = stage_inputs(build_silver(feeds))
        fit = GoldFit.fit(silver, exact=True).save(
            get_next_version_path(spark, f"{root}/audited_fit")
        )
        features = [name for name in GOLD_COLUMN_TYPES if name not in KEY_COLS]
        return table.submit(fit.transform(silver), DATE_COL, features, tolerance)

    if not table.is_released():
        build_and_submit(bronze)
    return build_and_submit(
        with_corrections(bronze, read_table(spark, data_dir, "financial_corrections"))
    )


def join_coverage_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers with matching financials, clicks and loans for each date."""
    return keys.coverage_by_date(Bronze.read(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts between bronze and silver."""
    return keys.reconcile(Bronze.read(spark, data_dir))


def repeated_loan_rows_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate loan rows, which silver double-counts, inflate the totals."""
    return loans.measure_duplicate_impact(read_table(spark, data_dir, "loan_daily"))


def late_loan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late loan rows arrive, to size the lookback window for a refresh."""
    return loans.summarise_posting_delays(read_table(spark, data_dir, "loan_daily"))


def loan_history_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the loans with inconsistent rows or missing months."""
    return loans.find_inconsistent_loans(read_table(spark, data_dir, "loan_daily"))


def heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers with a large enough share of the loan rows to skew joins and totals."""
    return loans.find_heavy_hitters(read_table(spark, data_dir, "loan_daily"))


def feature_drift(
    spark: SparkSession,
    data_dir: str,
    baseline_end: date = date(2024, 1, 1),
    silver_path: str | None = None,
) -> DataFrame:
    """Monitor each gold feature's monthly drift from a baseline period."""
    features = with_row_features(load_silver(spark, data_dir, silver_path))
    return drift.population_stability(features, baseline_end)


def unseen_category_rates(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = FREEZE_DATE,
    silver_path: str | None = None,
) -> DataFrame:
    """Monitor how many rows have a category that is missing from the frozen vocabularies."""
    return drift.unknown_category_rates(
        load_silver(spark, data_dir, silver_path), cutoff
    )
