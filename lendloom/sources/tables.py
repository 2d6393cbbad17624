"""Readers for the lender's tables, each stored at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from lendloom.layouts import BRONZE_TABLES, to_ddl
from lendloom.session import map_in_parallel
from lendloom.sources.files import read_parquet


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data directory."""
    return read_parquet(spark, table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: Mapping[str, str],
    files_per_batch: int | None = 1_000,
) -> DataFrame:
    """Read a table from a data directory as a stream of its existing and newly arriving files."""
    # The file stream source rejects a path to a single file, but accepts a glob that matches it.
    pattern = table_path(data_dir, f"{{{name}}}")
    reader = spark.readStream.schema(to_ddl(schema))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The default maxFileAge silently skips files more than a week older than the newest one.
    return reader.option("maxFileAge", "36500d").parquet(pattern)


class Bronze(NamedTuple):
    """The four raw tables of the bronze layer."""

    attributes: DataFrame
    financials: DataFrame
    clickstream: DataFrame
    loan_daily: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Bronze:
        """Read the bronze tables from a data directory."""
        return cls.from_paths(spark, bronze_paths(data_dir))

    @classmethod
    def from_paths(cls, spark: SparkSession, paths: Mapping[str, str]) -> Bronze:
        """Read the bronze tables from the given paths, keyed by feed name."""
        return cls(
            *map_in_parallel(
                spark, lambda feed: read_parquet(spark, paths[feed]), cls._fields
            )
        )

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> Bronze:
        """Apply the same transformation to each table."""
        return Bronze(*map(transform, self))


def bronze_paths(data_dir: str) -> dict[str, str]:
    """Map each feed name to the path of its bronze table in a data directory."""
    return {feed: table_path(data_dir, name) for feed, name in BRONZE_TABLES.items()}
