"""Merge-on-read upserts on plain Parquet. Each merge writes a new, immutable directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from lendloom.operators.joins import LookupTable
from lendloom.operators.rows import union_by_name
from lendloom.sources.paths import list_paths, get_size_bytes
from lendloom.sources.scratch import create_small_df
from lendloom.sources.sorted_table import SortedTable, Wanted

# Compaction includes an older segment only if it is at most this many times the newer ones' total size.
_COMPACTION_RATIO = 2


class MergeTable:
    """A table that supports upserts by key, at a cost proportional to the size of the change.

    Each segment is a directory named ``<last>-<first>`` that holds the rows written by a range of
    versions. A segment starting at 0 is a full snapshot. Segments become visible only once Spark
    writes their ``_SUCCESS`` marker, so an interrupted job leaves the table unchanged. When there
    are more than ``max_changes`` active segments, the newest are compacted together with older ones
    that are not much larger, so small changes never rewrite a large table.

    ``by`` lists the partition columns within each segment. With ``sorted_by``, each segment is a
    ``SortedTable`` sorted by that column. Both must be functionally dependent on the key. A table
    without keys is append-only. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | None = None,
        max_changes: int = 32,
        by: Sequence[str] = (),
        sorted_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.schema = schema
        self.max_changes = max_changes
        self.by = list(by)
        self.sorted_by = sorted_by

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max((last for last, _ in self._complete()), default=-1)

    def read(
        self, partition_filter: Column | None = None, wanted: Wanted | None = None
    ) -> DataFrame:
        """Read the current rows, optionally filtered by a predicate on the ``by`` columns.

        With ``wanted``, only files that may contain those keys are read. The caller must filter the
        result to those keys, since other rows may be stale. A table that has never been written
        reads as empty if it has a declared schema.
        """
        if active_segments := self._live():
            return self._combined(active_segments, partition_filter, wanted)
        if self.schema is None:
            raise FileNotFoundError(f"There is no complete table at {self.path}.")
        return create_small_df(self.spark, [], self.schema)

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df``."""
        self._write(df, self.version() + 1, 0)

    def merge(self, df: DataFrame, version: int | None = None) -> bool:
        """Upsert ``df``, replacing all existing rows with matching keys. Keys must not be null.

        Passing an explicit ``version``, such as a streaming batch ID, makes the merge idempotent.
        Return whether the rows were written.
        """
        current_version = self.version()
        version = current_version + 1 if version is None else version
        if version <= current_version:
            return False
        self._write(df, version, current_version + 1)
        segments = self._live()
        if len(segments) > self.max_changes:
            sizes = [
                get_size_bytes(self.spark, self._folder(*segment))
                for segment in segments
            ]
            start = len(segments) - 2
            while start > 0 and sizes[start - 1] <= _COMPACTION_RATIO * sum(
                sizes[start:]
            ):
                start -= 1
            self._write(
                self._combined(segments[start:]).hint("rebalance"),
                version,
                segments[start][1],
            )
        return True

    def superseded(self) -> list[str]:
        """List the directories that new readers no longer need, for a retention job to delete."""
        active_segments = self._live()
        return [
            self._folder(*segment)
            for segment in self._complete()
            if segment not in active_segments
        ]

    def _combined(
        self,
        segments: Sequence[tuple[int, int]],
        partition_filter: Column | None = None,
        wanted: Wanted | None = None,
    ) -> DataFrame:
        """Merge segments, taking each key's rows from the latest segment that contains it."""
        base = self._table(segments[0], self.schema).read(wanted)
        deltas = [
            self._table(segment, base.schema).read(wanted) for segment in segments[1:]
        ]
        if partition_filter is not None:
            base, *deltas = (df.filter(partition_filter) for df in [base, *deltas])
        if not deltas or not self.keys:
            return union_by_name([base, *deltas])
        updates = union_by_name(
            df.withColumn("_turn", lit(i)) for i, df in enumerate(deltas)
        )
        latest = LookupTable(
            updates.groupBy(*self.keys).agg(F.max("_turn").alias("_last")), self.keys
        )
        if len(deltas) > 1:
            updates = latest.join(updates).filter(col("_turn") == col("_last"))
        return latest.join(base, "left_anti").unionByName(
            updates.drop("_turn", "_last")
        )

    def _complete(self) -> list[tuple[int, int]]:
        names = (
            path.split("/")[-2]
            for path in list_paths(self.spark, f"{self.path}/*/_SUCCESS")
        )
        return [tuple(map(int, name.split("-"))) for name in names]

    def _live(self) -> list[tuple[int, int]]:
        """Return the active segments: the widest ranges that cover all versions, oldest first."""
        active_segments = []
        for last, first in sorted(
            self._complete(), key=lambda segment: (-segment[0], segment[1])
        ):
            if not active_segments or last < active_segments[0][1]:
                active_segments.insert(0, (last, first))
        return active_segments

    def _folder(self, last: int, first: int) -> str:
        return f"{self.path}/{last:012d}-{first:012d}"

    def _table(
        self, segment: tuple[int, int], schema: StructType | None = None
    ) -> SortedTable:
        return SortedTable(
            self.spark, self._folder(*segment), self.sorted_by, schema, self.by
        )

    def _write(self, df: DataFrame, last: int, first: int) -> None:
        if self.sorted_by:
            self._table((last, first)).write(df)
            return
        df = df.hint("rebalance", *self.by) if self.by else df
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(
            self._folder(last, first), mode="overwrite", partitionBy=self.by or None
        )
