"""Corrections to financials. Each one replaces, inserts or deletes all rows for a key.

Rows are not parsed here. A valid date has only one string representation, so raw keys can be
compared as strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from lendloom.functions.parsing import parse_date
from lendloom.layouts import CUSTOMER_COL, DATE_COL, KEY_COLS
from lendloom.operators.aggregates import get_max_row_per_key
from lendloom.operators.joins import LookupTable
from lendloom.operators.rows import union_by_name
from lendloom.session import run_in_parallel
from lendloom.sources.merge_table import MergeTable

# The most recently issued correction for a key takes precedence. Ties go to the highest ID.
PRECEDENCE_COLUMNS = ["issued_at", "correction_id"]


def has_key() -> Column:
    """Return a predicate matching raw rows with a non-null customer and a valid date."""
    return col(CUSTOMER_COL).isNotNull() & parse_date(DATE_COL).isNotNull()


def get_latest_corrections(corrections_df: DataFrame) -> DataFrame:
    """Return the latest correction for each key, dropping those without a valid key."""
    return get_max_row_per_key(
        corrections_df.filter(has_key()), KEY_COLS, PRECEDENCE_COLUMNS
    )


def apply_corrections(financials_df: DataFrame, corrections_df: DataFrame) -> DataFrame:
    """Return bronze financials with the latest corrections applied."""
    latest_df = get_latest_corrections(corrections_df)
    unchanged_df = LookupTable(latest_df.select(*KEY_COLS), KEY_COLS).join(
        financials_df, "left_anti"
    )
    upserts_df = latest_df.filter(~col("is_removal")).drop(
        "is_removal", *PRECEDENCE_COLUMNS
    )
    return union_by_name([unchanged_df, upserts_df])


def store_financials(table: MergeTable, financials_df: DataFrame) -> None:
    """Overwrite a table keyed by customer and date with bronze financials and null correction metadata."""
    metadata_schema = {
        "correction_id": "bigint",
        "issued_at": "timestamp",
        "is_removal": "boolean",
    }
    table.replace(
        financials_df.withColumns(
            {name: lit(None).cast(dtype) for name, dtype in metadata_schema.items()}
        )
    )


def merge_corrections(
    table: MergeTable, quarantine: MergeTable, corrections_df: DataFrame
) -> None:
    """Upsert a batch of corrections into stored financials, quarantining those with invalid keys.

    Corrected rows keep their ``issued_at`` and deletes are stored as tombstones, so batches can
    arrive out of order or be replayed without an older correction overwriting a newer one.
    ``quarantine`` is keyed by correction ID.
    """
    applied_df = table.read().filter(col("correction_id").isNotNull())
    candidates_df = union_by_name(
        [
            applied_df.withColumn("_is_stored", lit(True)),
            corrections_df.filter(has_key()).withColumn("_is_stored", lit(False)),
        ]
    )
    latest_df = get_max_row_per_key(
        candidates_df, KEY_COLS, [*PRECEDENCE_COLUMNS, "_is_stored"]
    )
    run_in_parallel(
        table.spark,
        lambda: table.merge(latest_df.filter(~col("_is_stored")).drop("_is_stored")),
        lambda: quarantine.merge(corrections_df.filter(~has_key()).distinct()),
    )


def read_current_financials(table: MergeTable) -> DataFrame:
    """Read stored financials, excluding tombstones. Corrected rows include their correction ID."""
    is_deleted = col("is_removal").eqNullSafe(True)
    return table.read().filter(~is_deleted).drop("issued_at", "is_removal")
