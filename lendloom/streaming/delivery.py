"""Streaming sinks and helpers for exactly-once delivery to tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    sha2,
    spark_partition_id,
    struct,
    to_json,
    unhex,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from lendloom.operators.rows import quoted
from lendloom.session import TRIGGER_SECONDS, get_setting
from lendloom.sources.files import read_parquet, overwrite_partitions
from lendloom.sources.merge_table import MergeTable
from lendloom.sources.paths import list_paths
from lendloom.sources.scratch import checkpoint, create_small_df

# Maximum allowed lateness relative to the latest event time seen in a time-ordered feed.
WATERMARK_DELAY = timedelta(hours=24)

_NUM_BUCKETS = 64
_BATCH_ID_COL = "batch_id"


def deduplicate_stream(
    stream: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate a stream on the given columns (all by default), keeping the first occurrence.

    The state store holds a hash of each row instead of the row itself. Spark does no map-side
    deduplication before this shuffle, so a salted first pass reduces skew from heavily
    duplicated rows.
    """
    dtypes = dict(stream.dtypes)
    # Adding zero normalizes -0.0 to 0.0, matching batch jobs, which treat them as equal.
    hash_cols = [
        (
            (col(quoted(name)) + 0.0).alias(name)
            if dtypes[name] == "double"
            else quoted(name)
        )
        for name in columns or stream.columns
    ]
    dedup_cols = {
        "_digest": unhex(sha2(to_json(struct(*hash_cols)), 256)),
        "_lane": spark_partition_id() % _NUM_BUCKETS,
    }
    partially_deduped = stream.withColumns(dedup_cols).dropDuplicates(list(dedup_cols))
    return partially_deduped.dropDuplicates(["_digest"]).drop(*dedup_cols)


def with_watermark(stream: DataFrame, event_time: str) -> DataFrame:
    """Add a watermark so Spark can evict state more than ``WATERMARK_DELAY`` behind the latest event."""
    # Add one second because Spark also drops rows that fall exactly on the watermark.
    return stream.withWatermark(
        event_time, f"{WATERMARK_DELAY // timedelta(seconds=1) + 1} seconds"
    )


def start_parquet_sink(
    stream: DataFrame, path: str, checkpoint_path: str
) -> StreamingQuery:
    """Append to a Parquet table whose metadata log exposes only committed batches to readers."""
    return _create_stream_writer(stream, checkpoint_path).format("parquet").start(path)


def start_foreach_batch(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    output_mode: str = "append",
    reduce: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Pass each micro-batch to ``write_batch``, which must be idempotent for a given batch ID.

    The batch is fully materialized first, so its state is committed exactly once, whether
    ``write_batch`` reads it several times or skips it as already written. ``reduce`` shrinks the
    batch before it is checkpointed.
    """
    writer = _create_stream_writer(stream, checkpoint_path).outputMode(output_mode)
    return writer.foreachBatch(
        lambda df, batch_id: write_batch(checkpoint(reduce(df)), batch_id)
    ).start()


def start_upsert_sink(
    stream: DataFrame, table: MergeTable, checkpoint_path: str
) -> StreamingQuery:
    """Upsert the updated rows of a streaming aggregation into a table with the same keys."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.merge(batch_df, batch_id):
            # A batch already written before a restart must still be evaluated to rebuild its state.
            batch_df.write.format("noop").mode("append").save()

    return (
        _create_stream_writer(stream, checkpoint_path)
        .outputMode("update")
        .foreachBatch(write_batch)
        .start()
    )


def append_batch_by_date(
    df: DataFrame, path: str, date_col: str, batch_id: int
) -> None:
    """Append a batch to a date-partitioned table. A replayed batch overwrites its own files."""
    overwrite_partitions(
        df.withColumn(_BATCH_ID_COL, lit(batch_id)), path, date_col, _BATCH_ID_COL
    )


def read_sink_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a streaming sink's table, or return an empty DataFrame if it does not exist yet."""
    if not list_paths(spark, path):
        return create_small_df(spark, [], schema)
    return read_parquet(spark, path, schema)


def _create_stream_writer(stream: DataFrame, checkpoint_path: str) -> DataStreamWriter:
    writer = stream.writeStream.option("checkpointLocation", checkpoint_path)
    trigger_seconds = get_setting(stream.sparkSession, TRIGGER_SECONDS)
    if trigger_seconds > 0:
        return writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.trigger(availableNow=True)
