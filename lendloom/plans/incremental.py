"""Incremental refreshes and backfills, with a cost proportional to the affected data."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    posexplode,
    struct,
    when,
)

from lendloom.functions.parsing import finite, parse_date
from lendloom.layouts import CUSTOMER_COL, DATE_COL, FINANCIALS_SCHEMA, KEY_COLS
from lendloom.operators.joins import LookupTable
from lendloom.operators.rows import melt, union_by_name
from lendloom.plans import cleaning
from lendloom.plans.corrections import (
    apply_corrections,
    has_key,
    get_latest_corrections,
)
from lendloom.plans.gold import CODE_COLUMNS, GOLD_INPUTS, GoldFit
from lendloom.plans.silver import build_silver, first_loan_dates
from lendloom.sources.files import replace_date_range
from lendloom.sources.merge_table import MergeTable
from lendloom.sources.tables import Bronze

# Gold columns that depend on financials, and the relative tolerance for comparing their values.
FINANCIAL_FEATURES = [
    "debt_to_income",
    "loan_to_income",
    "high_utilization",
    *CODE_COLUMNS,
]
RELATIVE_TOLERANCE = 1e-9

# The silver columns that a correction replaces.
_RESTATED_COLUMNS = [
    *(name for name in FINANCIALS_SCHEMA if name not in KEY_COLS),
    "type_of_loan_clean",
]


def with_corrections(bronze: Bronze, corrections: DataFrame) -> Bronze:
    """Return the bronze tables with corrections applied to financials."""
    return bronze._replace(financials=apply_corrections(bronze.financials, corrections))


def bronze_before(bronze: Bronze, corrections: DataFrame, cutoff: datetime) -> Bronze:
    """Return the corrected bronze tables as of ``cutoff`` (exclusive).

    Loan rows with a null ``posted_at`` are always included.
    """
    is_posted = col("posted_at").isNull() | (col("posted_at") < cutoff)
    bronze_as_of = bronze._replace(loan_daily=bronze.loan_daily.filter(is_posted))
    return with_corrections(bronze_as_of, corrections.filter(col("issued_at") < cutoff))


def refresh_silver_since(
    silver: MergeTable, bronze: Bronze, corrections: DataFrame, since: datetime
) -> None:
    """Rebuild customers with a loan row posted or a correction issued at or after ``since``.

    Each customer is rebuilt in full, because one late-arriving loan row can change the first loan
    date on all their snapshots. Rows are recomputed from bronze rather than adjusted, so the
    refresh is idempotent. ``silver`` is keyed by customer.
    """
    change_dfs = [
        bronze.loan_daily.filter(col("posted_at") >= since),
        corrections.filter(col("issued_at") >= since),
    ]
    customers = union_by_name(
        df.filter(has_key()).select(CUSTOMER_COL) for df in change_dfs
    ).distinct()
    affected_customers = LookupTable(customers, [CUSTOMER_COL])
    if not affected_customers.is_empty:
        affected_bronze = with_corrections(
            bronze.map(affected_customers.restrict),
            affected_customers.restrict(corrections),
        )
        silver.merge(build_silver(affected_bronze))


def build_silver_between(bronze: Bronze, first: date, last: date) -> DataFrame:
    """Build silver for an inclusive date range. Only the first loan date needs the full history."""

    def filter_date_range(raw_df: DataFrame) -> DataFrame:
        # Valid dates sort lexicographically, so this filter pushes down to Parquet before parsing.
        in_range = (col(DATE_COL) >= str(first)) & (
            col(DATE_COL) < str(last + timedelta(days=1))
        )
        return raw_df.filter(in_range & parse_date(DATE_COL).isNotNull())

    return build_silver(
        bronze.map(filter_date_range), first_loan_dates(bronze.loan_daily)
    )


def backfill_gold(
    bronze: Bronze, fit: GoldFit, gold_path: str, first: date, last: date
) -> DataFrame:
    """Backfill a date range using a saved fit, leaving other partitions untouched.

    The new rows do not depend on the existing ones, so an interrupted backfill is safe to rerun.
    """
    backfill_df = fit.transform(build_silver_between(bronze, first, last))
    return replace_date_range(backfill_df, gold_path, DATE_COL, first, last)


def find_feature_changes(
    silver: DataFrame, corrections: DataFrame, fit: GoldFit
) -> DataFrame:
    """Return the old and new value of each feature the corrections would change, per silver key.

    Only the financials of corrected keys can change, so no rebuild is needed: features for those
    rows are computed with and without the correction. Duplicate keys are aggregated by taking the
    maximum of each column.
    """
    columns = [name for name in _RESTATED_COLUMNS if name in GOLD_INPUTS]
    restated_df = cleaning.fill_financials(
        cleaning.read_financials(get_latest_corrections(corrections))
    )
    new_values = when(~col("is_removal"), struct(*columns)).alias("_new")
    matched_df = LookupTable(restated_df.select(*KEY_COLS, new_values), KEY_COLS).join(
        silver, "inner"
    )
    versions = array(struct(*columns), "_new")
    exploded_df = matched_df.select(
        "*", posexplode(versions).alias("is_new", "_version")
    )
    features = fit.transform(
        exploded_df.drop(*columns).select("*", "_version.*"), ["is_new"]
    )
    comparison_df = (
        melt(features, [*KEY_COLS, "is_new"], FINANCIAL_FEATURES)
        .groupBy(*KEY_COLS, "column_name")
        .agg(
            F.max(when(col("is_new") == 0, col("value"))).alias("old_value"),
            F.max(when(col("is_new") == 1, col("value"))).alias("new_value"),
        )
    )
    old = finite("old_value")
    new = finite("new_value")
    is_close = F.abs(old - new) <= RELATIVE_TOLERANCE * greatest(F.abs(old), F.abs(new))
    is_unchanged = coalesce(is_close, col("old_value").eqNullSafe(col("new_value")))
    return comparison_df.filter(~is_unchanged)
