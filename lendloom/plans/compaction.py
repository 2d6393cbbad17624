"""Compact the small files left by incremental loads into fewer files sorted by customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lendloom.layouts import CUSTOMER_COL
from lendloom.operators.joins import LookupTable
from lendloom.sources.scratch import create_small_df, stage
from lendloom.sources.sorted_table import SortedTable, Wanted
from lendloom.sources.versions import get_current_version_path, get_next_version_path


def compact(
    spark: SparkSession, path: str, rows_per_file: int | None = None
) -> SortedTable:
    """Compact the latest version of a bronze table into a new version, leaving rows unchanged.

    Subdirectories of the old version are not treated as partition columns. Readers see the old
    version until the new one is committed, even if the job fails. The output has at most twice
    the number of files implied by ``rows_per_file``. The small files are scanned only once.
    """
    source_df = spark.read.option("recursiveFileLookup", True).parquet(
        get_current_version_path(spark, path)
    )
    target_table = SortedTable(spark, get_next_version_path(spark, path), CUSTOMER_COL)
    return target_table.write(stage(source_df), rows_per_file)


def read_customer_history(customers_df: DataFrame, path: str) -> DataFrame:
    """Read the given customers' rows from the latest version, skipping files that cannot match."""
    spark = customers_df.sparkSession
    lookup = LookupTable(customers_df.select(CUSTOMER_COL).distinct(), [CUSTOMER_COL])
    table = SortedTable(spark, get_current_version_path(spark, path), CUSTOMER_COL)
    return lookup.restrict(table.read(Wanted(lookup.table, CUSTOMER_COL)))


def with_file_numbers(table: SortedTable) -> DataFrame:
    """Read a compacted table and add ``file_no``, the 1-based index of each row's file."""
    file_numbers = [
        (file.file, file_no) for file_no, file in enumerate(table.files(), 1)
    ]
    lookup = LookupTable(
        create_small_df(table.spark, file_numbers, "_file string, file_no int"),
        ["_file"],
    )
    df = table.read().withColumn("_file", col("_metadata.file_name"))
    return lookup.join(df).drop("_file")
