"""Per-customer sessions of loan rows, each closed by a watermark and written once.

Spark's streaming aggregation silently drops late rows and does not expose open sessions, but both
are needed as tables here. Each batch therefore merges its rows into the stored open sessions with
``session_window``, and the watermark is the latest open session's end minus the allowed lateness.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    make_interval,
    pmod,
    session_window,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lendloom.functions.parsing import parse_date
from lendloom.layouts import CUSTOMER_COL, DATE_COL, LOANS_SCHEMA, to_ddl
from lendloom.session import run_in_parallel
from lendloom.sources.files import write_parquet
from lendloom.sources.paths import list_paths
from lendloom.sources.scratch import checkpoint, create_small_df
from lendloom.streaming.delivery import WATERMARK_DELAY, start_foreach_batch

SESSION_SCHEMA = {
    CUSTOMER_COL: "string",
    "session_start": "timestamp",
    "session_end": "timestamp",
    "row_count": "bigint",
    "overdue_rows": "bigint",
    "first_date": "date",
    "last_date": "date",
}

# Aggregate function applied to each column when merging partial sessions.
_MERGE_AGGREGATES = dict(
    zip(list(SESSION_SCHEMA)[1:], [F.min, F.max, F.sum, F.sum, F.min, F.max])
)
_MICROSECOND = timedelta(microseconds=1)


class PostingSessionStore:
    """Stores per-customer sessions, split wherever consecutive rows are more than ``gap`` apart.

    Each batch writes a directory with its ``finished`` sessions, its quarantined rows
    (``set_aside``) and finally its ``open`` sessions, which commit the batch. Only the latest open
    sessions are read back, and a replayed batch overwrites the same directory.
    """

    def __init__(
        self, spark: SparkSession, path: str, gap: timedelta = timedelta(hours=6)
    ):
        self.spark = spark
        self.path = path
        self.gap = gap // _MICROSECOND

    def follow(self, raw_loans: DataFrame, checkpoint_path: str) -> StreamingQuery:
        """Start sessionizing a loan stream that is at most one day out of order by ``posted_at``."""
        return start_foreach_batch(raw_loans, self._take, checkpoint_path)

    def finished(self) -> DataFrame:
        """Return the closed sessions, which no future row can extend."""
        return self._read(self.spark, self._batches(), "finished", SESSION_SCHEMA)

    def open(self) -> DataFrame:
        """Return the sessions that future rows may still extend."""
        return self._read(self.spark, self._batches()[-1:], "open", SESSION_SCHEMA)

    def set_aside(self) -> DataFrame:
        """Return the quarantined rows with their ``reason``: ``unkeyed`` or ``late``."""
        return self._read(
            self.spark,
            self._batches(),
            "set_aside",
            LOANS_SCHEMA | {"reason": "string"},
        )

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        batch_dir = self._folder(batch_id)
        open_sessions = self._read(
            spark,
            [self._folder(batch_id - 1)] if batch_id else [],
            "open",
            SESSION_SCHEMA,
        )
        has_null_key = col(CUSTOMER_COL).isNull() | col("posted_at").isNull()
        is_late = unix_micros("posted_at") < _get_watermark(open_sessions)
        flagged_df = batch_df.withColumn(
            "reason", when(has_null_key, "unkeyed").when(is_late, "late")
        )
        partial_sessions = self._parts(flagged_df.filter("reason IS NULL")).unionByName(
            open_sessions
        )
        sessions = checkpoint(self._joined(partial_sessions))
        is_finished = unix_micros("session_end") + self.gap < _get_watermark(sessions)
        run_in_parallel(
            spark,
            lambda: write_parquet(
                sessions.filter(is_finished), f"{batch_dir}/finished"
            ),
            lambda: write_parquet(
                flagged_df.filter("reason IS NOT NULL"), f"{batch_dir}/set_aside"
            ),
        )
        write_parquet(sessions.filter(~is_finished), f"{batch_dir}/open")

    def _parts(self, loans: DataFrame) -> DataFrame:
        """Pre-aggregate rows in tumbling windows of one gap, which cannot span two sessions.

        This spreads a skewed customer over many tasks and leaves only a few rows per day.
        """
        posted = col("posted_at")
        day = parse_date(DATE_COL)
        is_overdue = when(col("overdue_amt") > 0, 1).otherwise(0)
        single_row_sessions = loans.select(
            CUSTOMER_COL, posted, posted, lit(1), is_overdue, day, day
        )
        start = unix_micros("session_start")
        return _merge_sessions(
            single_row_sessions.toDF(*SESSION_SCHEMA),
            start - pmod(start, lit(self.gap)),
        )

    def _joined(self, partial_sessions: DataFrame) -> DataFrame:
        duration_micros = (
            unix_micros("session_end") - unix_micros("session_start") + self.gap
        )
        gap_duration = make_interval(
            secs=duration_micros.cast("decimal(18, 0)") / 1_000_000
        )
        return _merge_sessions(
            partial_sessions, session_window("session_start", gap_duration)
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{batch_id:012d}"

    def _batches(self) -> list[str]:
        success_markers = list_paths(self.spark, f"{self.path}/*/open/_SUCCESS")
        return [marker.removesuffix("/open/_SUCCESS") for marker in success_markers]

    @staticmethod
    def _read(
        spark: SparkSession, batch_dirs: list[str], table: str, column_types: dict
    ) -> DataFrame:
        schema = StructType.fromDDL(to_ddl(column_types))
        if not batch_dirs:
            return create_small_df(spark, [], schema)
        return spark.read.schema(schema).parquet(
            *(f"{batch_dir}/{table}" for batch_dir in batch_dirs)
        )


def _merge_sessions(partial_sessions: DataFrame, window_col: Column) -> DataFrame:
    agg_exprs = [agg_fn(name).alias(name) for name, agg_fn in _MERGE_AGGREGATES.items()]
    return (
        partial_sessions.groupBy(CUSTOMER_COL, window_col)
        .agg(*agg_exprs)
        .select(*SESSION_SCHEMA)
    )


def _get_watermark(sessions: DataFrame) -> int | None:
    """Return the watermark in microseconds. Open sessions suffice, as the latest is always open."""
    return sessions.agg(
        F.max(unix_micros("session_end")) - WATERMARK_DELAY // _MICROSECOND
    ).first()[0]
