"""CSV and Parquet I/O. Tables returned by writers are read back in the original column order."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, StructField, StructType

from lendloom.sources.paths import list_paths
from lendloom.sources.scratch import stage


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str | None = None,
    known: Mapping[str, str] | None = None,
    line_end: str | None = None,
) -> DataFrame:
    """Read CSV files that share the same header. A mismatched header raises an error.

    Types are inferred unless a ``schema`` matching the header is given. ``known`` pins column types
    by name (case-insensitive, in any order), so that a malformed value cannot change them. Schema
    inference costs an extra scan and runs only if the files have columns not listed in ``known``.
    The line separator is CR, LF or CRLF unless ``line_end`` is set.
    """
    options = {"header": True, "enforceSchema": False, "lineSep": line_end}
    if schema is None:
        known_types = {
            name.lower(): DataType.fromDDL(dtype)
            for name, dtype in (known or {}).items()
        }
        csv_schema = spark.read.csv(path, **options).schema if known_types else None
        if csv_schema is None or any(
            name.lower() not in known_types for name in csv_schema.names
        ):
            csv_schema = spark.read.csv(path, inferSchema=True, **options).schema
        fields = [
            StructField(f.name, known_types.get(f.name.lower(), f.dataType))
            for f in csv_schema
        ]
        schema = StructType(fields)
    return spark.read.csv(path, schema=schema, **options)


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet table. If a schema is given, a table with no data files reads as empty."""
    if schema is None:
        return spark.read.parquet(path)
    df = spark.read.schema(schema).parquet(path)
    return df if df.columns == schema.names else df.select(*schema.names)


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite an unpartitioned table."""
    # Coalesce local data, such as fitted values, to avoid writing one small file per core.
    (df.coalesce(1) if df.isLocal() else df).write.parquet(path, mode="overwrite")
    return read_parquet(df.sparkSession, path, df.schema)


def write_partitioned(df: DataFrame, path: str, *partition_cols: str) -> DataFrame:
    """Overwrite an entire table, partitioned by ``partition_cols``."""
    _write_partitions(df, path, partition_cols, "static")
    return read_parquet(df.sparkSession, path, df.schema)


def overwrite_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
    _write_partitions(df, path, partition_cols, "dynamic")


def replace_date_range(
    df: DataFrame, path: str, date_col: str, start: date, end: date
) -> DataFrame:
    """Overwrite the partitions in an inclusive date range with ``df``, leaving the rest unchanged."""
    spark = df.sparkSession
    staged_df = stage(df.filter(col(date_col).between(start, end)))
    overwrite_partitions(staged_df, path, date_col)
    # Dynamic overwrite skips existing partitions that have no new rows, so clear those explicitly.
    written_dates = set(collect_distinct_dates(staged_df, date_col))
    for day, partition_path in list_date_partitions(spark, path, date_col).items():
        if start <= day <= end and day not in written_dates:
            staged_df.drop(date_col).limit(0).write.parquet(
                partition_path, mode="overwrite"
            )
    return read_parquet(spark, path, df.schema)


def list_date_partitions(
    spark: SparkSession, path: str, date_col: str
) -> dict[date, str]:
    """Map each partition date to its directory without listing the data files."""
    partitions = list_paths(spark, f"{path}/{date_col}=????-??-??")
    return {
        date.fromisoformat(partition.rpartition("=")[2]): partition
        for partition in partitions
    }


def collect_distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Collect a column's distinct non-null dates. Low cardinality makes them safe to collect."""
    return [day for (day,) in df.select(column).distinct().collect() if day is not None]


def _write_partitions(
    df: DataFrame, path: str, partition_cols: Sequence[str], overwrite_mode: str
) -> None:
    # Rebalance to write a few large files per partition and split skewed partitions across tasks.
    writer = df.hint("rebalance", *partition_cols).write.option(
        "partitionOverwriteMode", overwrite_mode
    )
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_cols))
