"""Bronze layer: ingest the CSV feeds as typed Parquet, without cleaning."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lendloom.layouts import FEED_SCHEMAS, to_ddl
from lendloom.session import map_in_parallel
from lendloom.sources.files import read_csv, write_parquet
from lendloom.sources.tables import Bronze


def ingest_csv(
    spark: SparkSession,
    csv_path: str,
    bronze_path: str,
    schema: StructType | str | None = None,
    known_types: Mapping[str, str] | None = None,
    line_end: str | None = None,
) -> DataFrame:
    """Overwrite a bronze table from CSV files, with column types determined by ``read_csv``."""
    return write_parquet(
        read_csv(spark, csv_path, schema, known_types, line_end), bronze_path
    )


def ingest_feeds(
    spark: SparkSession,
    csv_paths: Mapping[str, str],
    bronze_paths: Mapping[str, str],
    infer_types: bool = True,
    line_end: str | None = None,
) -> Bronze:
    """Ingest the four feeds in parallel. Both path mappings are keyed by feed name.

    With ``infer_types``, columns are matched by header, so a feed may reorder them or add extra
    columns, whose types are inferred. Otherwise, the files must match the standard schemas.
    In both modes, standard columns get their declared types and malformed values become null.
    """

    def ingest_feed(feed: str) -> DataFrame:
        schema = None if infer_types else to_ddl(FEED_SCHEMAS[feed])
        return ingest_csv(
            spark,
            csv_paths[feed],
            bronze_paths[feed],
            schema,
            FEED_SCHEMAS[feed],
            line_end,
        )

    return Bronze(*map_in_parallel(spark, ingest_feed, Bronze._fields))
