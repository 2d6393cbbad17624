"""Silver layer stored as four cleaned input tables, bucketed by join key and joined on read.

All inputs share the same bucketing, so the join needs no shuffle. Restating a feed rewrites only
the tables that depend on it, whereas a pre-joined table would shuffle and rewrite every column.
"""

from __future__ import annotations

import math
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from lendloom.layouts import KEY_COLS
from lendloom.operators.skew import HotKeys
from lendloom.plans.silver import SilverInputs, prepare_silver_inputs
from lendloom.session import ROWS_PER_FILE, map_in_parallel, get_setting
from lendloom.sources.bucketed import read_bucketed, write_bucketed
from lendloom.sources.files import read_parquet, write_parquet
from lendloom.sources.scratch import create_small_df
from lendloom.sources.tables import Bronze
from lendloom.sources.versions import (
    get_current_version_path,
    has_committed_version,
    get_next_version_path,
)

_NULL_CUSTOMER_TABLE = "nameless"
_LAYOUT_SCHEMA = "buckets int, split_sides array<int>, folders array<string>"

# Stored tables that depend on each feed. Attributes and loans affect each other: attributes
# include the first loan date, and loans are aggregated only on snapshot dates.
_TABLES_BY_FEED = {
    "attributes": {"attributes", _NULL_CUSTOMER_TABLE, "loan_daily"},
    "financials": {"financials"},
    "clickstream": {"clickstream"},
    "loan_daily": {"attributes", _NULL_CUSTOMER_TABLE, "loan_daily"},
}


class BucketLayout(NamedTuple):
    """Manifest of a consistent set of tables: bucket count, salted join sides and directories."""

    buckets: int
    split_sides: list[int]
    folders: list[str]

    @property
    def tables(self) -> dict[str, str]:
        """Mapping from table name to its relative directory."""
        return {directory.partition("/")[0]: directory for directory in self.folders}


class BucketedSilver:
    """Versioned bucketed tables, with a layout manifest that points to the current versions.

    The layout is written last, so updates are atomic for readers even if the job fails. Existing
    data is never overwritten. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return has_committed_version(self.spark, f"{self.path}/layout")

    def store(
        self, bronze: Bronze, changed: Collection[str] = Bronze._fields
    ) -> list[str]:
        """Rewrite the tables that depend on the ``changed`` feeds and return their names.

        ``bronze`` must contain all four feeds in full. All tables are written on the first run,
        when the data needs more than twice the current bucket count, and when the new or previous
        version has hot keys, since salting must be consistent across tables.
        """
        if unknown_feeds := set(changed) - set(_TABLES_BY_FEED):
            raise ValueError(f"There are no feeds named {sorted(unknown_feeds)}.")
        prev_layout = self.layout() if self.exists() else BucketLayout(0, [], [])
        required_buckets = self._buckets_for(bronze)
        num_buckets = (
            prev_layout.buckets
            if required_buckets <= 2 * prev_layout.buckets
            else required_buckets
        )
        feed_dfs, null_customer_dfs, hot_keys = prepare_silver_inputs(
            bronze, partitions=num_buckets
        )
        tables = dict(
            zip(
                [*Bronze._fields, _NULL_CUSTOMER_TABLE], [*feed_dfs, *null_customer_dfs]
            )
        )
        if (
            num_buckets != prev_layout.buckets
            or hot_keys.split_sides
            or prev_layout.split_sides
        ):
            changed = Bronze._fields
        stale_tables = {name for feed in changed for name in _TABLES_BY_FEED[feed]}

        def write_table(name: str) -> str:
            version_path = get_next_version_path(self.spark, f"{self.path}/{name}")
            if name == _NULL_CUSTOMER_TABLE:
                write_parquet(tables[name], version_path)
            else:
                write_bucketed(
                    tables[name],
                    version_path,
                    [*KEY_COLS, *hot_keys.part_columns],
                    num_buckets,
                )
            return version_path.removeprefix(f"{self.path}/")

        tables_to_write = [name for name in tables if name in stale_tables]
        unchanged_dirs = [
            directory
            for name, directory in prev_layout.tables.items()
            if name not in stale_tables
        ]
        table_dirs = (
            map_in_parallel(self.spark, write_table, tables_to_write) + unchanged_dirs
        )
        layout_df = create_small_df(
            self.spark,
            [BucketLayout(num_buckets, list(hot_keys.split_sides), table_dirs)],
            _LAYOUT_SCHEMA,
        )
        write_parquet(
            layout_df, get_next_version_path(self.spark, f"{self.path}/layout")
        )
        return tables_to_write

    def read(self) -> DataFrame:
        """Return the joined silver rows. Works in any session and needs no shuffle or bronze data."""
        layout = self.layout()
        paths = {
            name: f"{self.path}/{directory}"
            for name, directory in layout.tables.items()
        }
        feed_dfs = map_in_parallel(
            self.spark,
            lambda feed: read_bucketed(self.spark, paths[feed]),
            Bronze._fields,
        )
        null_customer_dfs = (
            [read_parquet(self.spark, paths[_NULL_CUSTOMER_TABLE])]
            if _NULL_CUSTOMER_TABLE in paths
            else []
        )
        return SilverInputs(
            feed_dfs, null_customer_dfs, HotKeys(KEY_COLS, layout.split_sides)
        ).join()

    def table(self, feed: str) -> DataFrame:
        """Read a single feed's cleaned table, for use in other joins on the same key."""
        return read_bucketed(self.spark, f"{self.path}/{self.layout().tables[feed]}")

    def layout(self) -> BucketLayout:
        """Return the latest committed layout."""
        layout_path = get_current_version_path(self.spark, f"{self.path}/layout")
        return BucketLayout(
            *self.spark.read.schema(_LAYOUT_SCHEMA).parquet(layout_path).first()
        )

    def _buckets_for(self, bronze: Bronze) -> int:
        """Choose a bucket count. Each is one file and one join task, so aim for at least one per core."""
        wide_dfs = [bronze.attributes, bronze.financials, bronze.clickstream]
        max_rows = max(map_in_parallel(self.spark, lambda df: df.count(), wide_dfs))
        num_files = math.ceil(max_rows / get_setting(self.spark, ROWS_PER_FILE))
        max_buckets = int(self.spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        return min(
            max(num_files, self.spark.sparkContext.defaultParallelism), max_buckets
        )
