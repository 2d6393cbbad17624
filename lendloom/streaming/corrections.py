"""Track the latest correction per snapshot, handling out-of-order and duplicate delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, max_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from lendloom.functions.parsing import parse_date
from lendloom.layouts import CORRECTIONS_SCHEMA, DATE_COL, FINANCIALS_SCHEMA, KEY_COLS
from lendloom.plans.corrections import PRECEDENCE_COLUMNS, has_key
from lendloom.sources.merge_table import MergeTable
from lendloom.streaming.delivery import deduplicate_stream, start_foreach_batch


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the highest-precedence correction and the distinct correction count per raw key.

    Removals are kept as tombstones so that an older correction cannot restore a deleted key.
    Each correction with a missing key forms its own group.
    """
    non_key_cols = [name for name in CORRECTIONS_SCHEMA if name not in KEY_COLS]
    fallback_key = when(~has_key(), col("correction_id")).alias("_alone")
    return (
        deduplicate_stream(corrections, ["correction_id"])
        .groupBy(*KEY_COLS, fallback_key)
        .agg(
            max_by(struct(*non_key_cols), struct(*PRECEDENCE_COLUMNS)).alias("winner"),
            count("*").alias("versions"),
        )
        .select(*KEY_COLS, "winner.*", "versions")
    )


def parse_keyed_corrections(latest_df: DataFrame) -> DataFrame:
    """Select the latest corrections that have a key and parse their dates, leaving values raw."""
    value_cols = [name for name in FINANCIALS_SCHEMA if name not in KEY_COLS]
    metadata_cols = ["correction_id", "issued_at", "is_removal", "versions"]
    return (
        latest_df.filter(has_key())
        .withColumn(DATE_COL, parse_date(DATE_COL))
        .select(*KEY_COLS, *metadata_cols, *value_cols)
    )


def upsert_corrections(
    latest_df: DataFrame,
    table: MergeTable,
    quarantine: MergeTable,
    checkpoint_path: str,
) -> StreamingQuery:
    """Upsert the latest corrections by snapshot key and quarantine those with a missing key."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine.merge(
            batch_df.filter(~has_key()).select(*CORRECTIONS_SCHEMA), batch_id
        )
        table.merge(parse_keyed_corrections(batch_df), batch_id)

    return start_foreach_batch(latest_df, write_batch, checkpoint_path, "update")
