"""Streaming ingestion of CSV lines and clickstream rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.streaming import StreamingQuery

from lendloom.functions.parsing import parse_date
from lendloom.layouts import CUSTOMER_COL, DATE_COL
from lendloom.operators.rows import union_by_name
from lendloom.plans.cleaning import read_clickstream
from lendloom.plans.gold import with_click_features
from lendloom.sources.feeds import parse_feed
from lendloom.sources.tables import bronze_paths
from lendloom.streaming.delivery import start_parquet_sink, deduplicate_stream


def ingest_lines_to_bronze(
    lines: DataFrame, bronze_dir: str, checkpoint_dir: str
) -> list[StreamingQuery]:
    """Append each record to its feed's bronze table, along with its source file and line."""
    return [
        start_parquet_sink(parse_feed(lines, feed), path, f"{checkpoint_dir}/{feed}")
        for feed, path in bronze_paths(bronze_dir).items()
    ]


def summarize_ingestion(tables: dict[str, DataFrame]) -> DataFrame:
    """Return the row count per file and feed, plus the count and date range of rows with valid keys."""
    day = when(col(CUSTOMER_COL).isNotNull(), parse_date(DATE_COL)).alias("day")
    ingested_df = union_by_name(
        df.select("file_id", lit(feed).alias("feed"), day)
        for feed, df in tables.items()
    )
    return ingested_df.groupBy("file_id", "feed").agg(
        count("*").alias("landed_rows"),
        count("day").alias("keyed_rows"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
    )


def build_new_click_features(raw_clicks: DataFrame) -> DataFrame:
    """Build click features for each distinct row. Nulls are filled with 0 only after deduplication."""
    return with_click_features(deduplicate_stream(read_clickstream(raw_clicks)))
