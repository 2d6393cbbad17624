"""Publish gold to consumers: the date partitions that pass validation, and a serving table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, lit, when

from lendloom.layouts import CUSTOMER_COL, DATE_COL, KEY_COLS
from lendloom.operators.aggregates import get_max_row_per_key
from lendloom.operators.rows import with_all
from lendloom.sources.files import (
    collect_distinct_dates,
    write_parquet,
    write_partitioned,
)
from lendloom.sources.scratch import checkpoint
from lendloom.sources.versions import get_next_version_path

# A ratio this large indicates a missing income. A date fails validation when any one check (extreme
# ratio, invalid key or missing age) flags more than 10% of its rows.
EXTREME_RATIO_THRESHOLD = 1_000_000
ROWS_PER_ALLOWED_FAILURE = 10
BLOCKING_CHECKS = ["bad_key_rows", "age_missing_rows", "blown_ratio_rows"]


def validate_dates(gold: DataFrame) -> DataFrame:
    """Return one row per date with its failure counts and whether it can be published."""
    checks = {
        "age_missing_rows": col("age_missing") == 1,
        "blown_ratio_rows": greatest("debt_to_income", "loan_to_income")
        > EXTREME_RATIO_THRESHOLD,
        "future_loan_rows": col("days_since_first_loan") < 0,
    }
    per_key = gold.groupBy(*KEY_COLS).agg(
        count("*").alias("key_rows"),
        *(count_if(condition).alias(name) for name, condition in checks.items()),
    )
    is_invalid_key = col(CUSTOMER_COL).isNull() | (col("key_rows") > 1)
    per_date = per_key.groupBy(DATE_COL).agg(
        F.sum("key_rows").alias("row_count"),
        F.sum(when(is_invalid_key, col("key_rows")).otherwise(0)).alias("bad_key_rows"),
        *(F.sum(name).alias(name) for name in checks),
    )
    is_within_tolerance = greatest(*BLOCKING_CHECKS) * ROWS_PER_ALLOWED_FAILURE <= col(
        "row_count"
    )
    return per_date.withColumn(
        "published", col(DATE_COL).isNotNull() & is_within_tolerance
    )


def validate_and_publish(
    gold: DataFrame, published_path: str, quarantine_path: str
) -> DataFrame:
    """Publish the valid dates of a stored gold table, quarantine the rest, and report on all dates.

    Validation finishes before anything is written, so readers never see an unvalidated date. Both
    tables get a new version, the quarantine first. Use ``get_current_version_path`` to find it.
    """
    report = checkpoint(validate_dates(gold))
    valid_dates = collect_distinct_dates(report.filter("published"), DATE_COL)
    is_valid = col(DATE_COL).isNotNull() & col(DATE_COL).isin(valid_dates)
    for path, condition in [(quarantine_path, ~is_valid), (published_path, is_valid)]:
        write_partitioned(
            gold.filter(condition),
            get_next_version_path(gold.sparkSession, path),
            DATE_COL,
        )
    label = coalesce(col(DATE_COL).cast("string"), lit("undated"))
    return report.select(label.alias("date_label"), *report.drop(DATE_COL).columns)


def get_latest_records(gold: DataFrame) -> DataFrame:
    """Return each customer's latest record, breaking ties by the greatest values in column order."""
    return get_max_row_per_key(with_all(gold, KEY_COLS), [CUSTOMER_COL], [DATE_COL])


def write_serving_table(gold: DataFrame, serving_path: str) -> DataFrame:
    """Write the latest records as a new serving table version, without interrupting readers."""
    return write_parquet(
        get_latest_records(gold), get_next_version_path(gold.sparkSession, serving_path)
    )
