"""Tables sorted by key into files of bounded size, with a min/max index for data skipping.

The index lives in the table's ``_index`` directory, which Spark's readers ignore, and records each
file's key range. Looking up a hundred keys reads about a hundred files, regardless of table size.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    spark_partition_id,
    substring_index,
    xxhash64,
)
from pyspark.sql.types import StructType

from lendloom.operators.rows import quoted
from lendloom.session import ROWS_PER_FILE, ROWS_PER_TASK, get_setting
from lendloom.sources.files import read_parquet, write_parquet
from lendloom.sources.paths import is_complete
from lendloom.sources.scratch import create_small_df

# Only the last file that each task writes can be undersized.
_FILES_PER_TASK = 4
_INDEX_SCHEMA = "folder string, low string, high string, file string"


class Wanted:
    """The partitions and string keys to look up for a batch. Null is a valid key.

    Keys are collected to the driver up to the ``ROWS_PER_TASK`` limit. A larger batch would touch
    most files anyway, so it falls back to reading whole partitions.
    """

    def __init__(self, rows: DataFrame, key: str, by: Sequence[str] = ()):
        max_keys = get_setting(rows.sparkSession, ROWS_PER_TASK)
        keys_df = rows.select(_folder(by), _to_sort_key(key)).distinct()
        sorted_keys = sorted(map(tuple, keys_df.limit(max_keys + 1).collect()))
        self.keys = sorted_keys if len(sorted_keys) <= max_keys else None
        partition_rows = (
            keys_df.select("folder").distinct().collect()
            if self.keys is None
            else sorted_keys
        )
        self.folders = {partition for partition, *_ in partition_rows}

    def may_be_in(self, entry: Row) -> bool:
        """Return whether the file described by an index entry may contain a lookup key."""
        if self.keys is None:
            return entry.folder in self.folders
        pos = bisect_left(self.keys, (entry.folder, entry.low))
        return pos < len(self.keys) and self.keys[pos] <= (entry.folder, entry.high)


class SortedTable:
    """A Parquet table sorted by a string ``key`` and partitioned by the date or numeric columns ``by``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        schema: StructType | None = None,
        by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.key = key
        self.schema = schema
        self.by = list(by)

    def write(self, rows: DataFrame, rows_per_file: int | None = None) -> SortedTable:
        """Overwrite the table with ``rows``, which should be cheap to rescan (e.g. materialized).

        A skewed key with more than ``rows_per_file`` rows spans consecutive files and tasks. No
        index is written if the row count fits in one file. A failure before the index is written
        loses no data, because readers fall back to scanning all files.
        """
        rows_per_file = rows_per_file or get_setting(self.spark, ROWS_PER_FILE)
        num_files = math.ceil(rows.count() / rows_per_file)
        sort_cols = [*self.by, self.key]
        salt = xxhash64(spark_partition_id(), *map(quoted, rows.columns))
        partitioned_df = rows.withColumn("_scatter", salt).repartitionByRange(
            math.ceil(num_files / _FILES_PER_TASK) or 1, *sort_cols, "_scatter"
        )
        writer = partitioned_df.drop("_scatter").sortWithinPartitions(*sort_cols).write
        writer.option("maxRecordsPerFile", rows_per_file)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.parquet(self.path, mode="overwrite", partitionBy=self.by or None)
        self.schema = rows.schema
        if num_files > 1:
            write_parquet(self._ranges(), f"{self.path}/_index")
        return self

    def read(self, wanted: Wanted | None = None) -> DataFrame:
        """Read the whole table, or all rows of the files that may contain a key in ``wanted``."""
        if wanted is None:
            return read_parquet(self.spark, self.path, self.schema)
        if not self._has_index():
            return self.read().filter(_folder(self.by).isin(list(wanted.folders)))
        entries = self.files(wanted.folders)
        paths = [
            f"{self.path}/{entry.file}" for entry in entries if wanted.may_be_in(entry)
        ]
        if not paths:
            return create_small_df(self.spark, [], self.schema or self.read().schema)
        reader = self.spark.read.option("basePath", self.path)
        if self.schema is None:
            return reader.parquet(*paths)
        return (
            reader.schema(self.schema)
            .parquet(*paths)
            .select(*map(quoted, self.schema.names))
        )

    def files(self, partitions: set[str] | None = None) -> list[Row]:
        """Collect the index in partition and key order: one row per file, like Spark's file listing."""
        if self._has_index():
            index = self.spark.read.schema(_INDEX_SCHEMA).parquet(
                f"{self.path}/_index/*.parquet"
            )
        else:
            index = self._ranges()
        if partitions is not None:
            index = index.filter(col("folder").isin(list(partitions)))
        return sorted(index.collect())

    def _has_index(self) -> bool:
        return is_complete(self.spark, f"{self.path}/_index")

    def _ranges(self) -> DataFrame:
        relative_path = substring_index(
            "_metadata.file_path", "/", -1 - len(self.by)
        ).alias("file")
        keys_df = self.read().select(
            _folder(self.by), relative_path, _to_sort_key(self.key)
        )
        ranges = keys_df.groupBy("folder", "file").agg(F.min("key"), F.max("key"))
        return ranges.toDF("folder", "file", "low", "high").select(
            "folder", "low", "high", "file"
        )


def _folder(by: Sequence[str]) -> Column:
    return concat_ws("/", *(col(name).cast("string") for name in by)).alias("folder")


def _to_sort_key(key: str) -> Column:
    """Encode the key as a non-null string that sorts identically in Spark and Python."""
    return coalesce(concat(lit("="), key), lit("")).alias("key")
