"""Ingest CSV files into one table with schema evolution: reordered, added and dropped columns."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, min_by, monotonically_increasing_id
from pyspark.sql.types import StructType

from lendloom.layouts import to_ddl
from lendloom.operators.rows import quoted, union_by_name
from lendloom.sources.files import read_csv, read_parquet, write_parquet
from lendloom.sources.paths import is_complete, list_paths, literal_path
from lendloom.sources.scratch import create_small_df

SOURCE_FILE = "source_file"

_CORRUPT_RECORD_COLUMN = "_misfit_line"


class EvolvingTable:
    """A bronze table that parses each file by its own header and adds new columns as they appear.

    Column names are matched and stored in lower case. ``known`` maps expected columns to types.
    Other columns keep the type inferred when first seen, with integers widened to bigint. Values
    that cannot be parsed as their type are null, as are columns missing from a file. The raw line
    of a malformed record is preserved, so data can be recovered if a column's type drifts.

    Each run writes a file manifest, then writes its rows to a separate directory, so existing rows
    are never rewritten and an interrupted run is retried. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        known: Mapping[str, str],
        line_end: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.line_end = line_end
        self.known = {SOURCE_FILE: "string"} | {
            name.lower(): dtype for name, dtype in known.items()
        }

    def land(self, pattern: str) -> int:
        """Ingest unprocessed files that match a glob pattern and return the file count."""
        spark = self.spark
        num_runs = len(list_paths(spark, f"{self.path}/*/files/_SUCCESS"))
        if num_runs and not is_complete(spark, self._path(num_runs - 1, "rows")):
            self._land(num_runs - 1)
        matched_paths = (
            path
            for path in list_paths(spark, pattern)
            if path.split("/")[-1][0] not in "_."
        )
        files = create_small_df(
            spark, [(path,) for path in matched_paths], "file string"
        )
        if num_runs:
            ingested_files = spark.read.parquet(
                *(self._path(run, "files") for run in range(num_runs))
            )
            files = files.join(ingested_files, "file", "left_anti")
        if count := files.count():
            write_parquet(files, self._path(num_runs, "files"))
            self._land(num_runs)
        return count

    def read(self) -> DataFrame:
        """Read all ingested rows, with ``source_file`` first, then known and inferred columns."""
        return self._stored().drop(_CORRUPT_RECORD_COLUMN)

    def misfits(self) -> DataFrame:
        """Return the raw ``line_text`` of each record with a type mismatch or wrong field count."""
        lines = self._stored().select(
            SOURCE_FILE, col(_CORRUPT_RECORD_COLUMN).alias("line_text")
        )
        return lines.filter("line_text IS NOT NULL")

    def _stored(self) -> DataFrame:
        schema = {quoted(name): dtype for name, dtype in self.known.items()} | {
            _CORRUPT_RECORD_COLUMN: "string"
        }
        empty_df = create_small_df(self.spark, [], to_ddl(schema))
        success_markers = list_paths(self.spark, f"{self.path}/*/rows/_SUCCESS")
        if not success_markers:
            return empty_df
        data_dirs = [marker.removesuffix("/_SUCCESS") for marker in success_markers]
        return union_by_name(
            [empty_df, self.spark.read.parquet(*data_dirs, mergeSchema=True)]
        )

    def _land(self, run: int) -> None:
        """Read the run's files grouped by header and save all their rows in a single write."""
        existing_df = self.read()
        files = [
            file
            for (file,) in read_parquet(self.spark, self._path(run, "files")).collect()
        ]
        column_types = dict(existing_df.dtypes)
        dfs = [existing_df.select(SOURCE_FILE).limit(0)]
        corrupt_col = self.spark.conf.get("spark.sql.columnNameOfCorruptRecord")
        metadata_cols = [
            col("_metadata.file_path").alias(SOURCE_FILE),
            col(corrupt_col).alias(_CORRUPT_RECORD_COLUMN),
        ]
        for file_group in self._by_header(files):
            df = read_csv(
                self.spark, file_group, known=column_types, line_end=self.line_end
            )
            for name, dtype in df.dtypes:
                column_types.setdefault(
                    name.lower(), "bigint" if dtype == "int" else dtype
                )
            data_cols = [
                col(quoted(c)).cast(column_types[c.lower()]).alias(c.lower())
                for c in df.columns
            ]
            read_schema = StructType([*df.schema]).add(corrupt_col, "string")
            df = read_csv(self.spark, file_group, read_schema, line_end=self.line_end)
            dfs.append(df.select(*metadata_cols, *data_cols))
        write_parquet(union_by_name(dfs), self._path(run, "rows"))

    def _by_header(self, files: list[str]) -> list[list[str]]:
        """Group non-empty files by header line, reading only the first split of each file."""
        lines = self.spark.read.text(
            list(map(literal_path, files)), lineSep=self.line_end
        )
        first_split_lines = lines.filter(
            "_metadata.file_block_start = 0 AND trim(value) != ''"
        ).select(
            "_metadata.file_path", "value", monotonically_increasing_id().alias("place")
        )
        groups = defaultdict(list)
        for file, header in sorted(
            first_split_lines.groupBy(1).agg(min_by("value", "place")).collect()
        ):
            groups[header.lower()].append(literal_path(unquote(file)))
        return list(groups.values())

    def _path(self, run: int, subdir: str) -> str:
        return f"{self.path}/{run:08d}/{subdir}"
