"""Spark DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from lendloom.session import BROADCAST_BYTES, ROWS_PER_TASK, get_setting
from lendloom.sources.scratch import stage

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SUM_BLOCK_SIZE = 8_192
_NUM_SUM_TASKS = 32
_BROADCAST_ROW_BYTES = 64


def documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Select only ``doc_id`` and ``text``, to avoid column name collisions, and drop null ids."""
    selected = docs.select(
        docs[id_col].cast("long").alias("doc_id"),
        docs[text_col].cast("string").alias("text"),
    )
    return selected.filter(col("doc_id").isNotNull())


def text_key(text: Column | str = "text") -> Column:
    """Return a hash of the text, used to distinguish different texts that share an id."""
    return xxhash64(text).alias("text_key")


def hash_bucket(num_buckets: Column | int, *keys: Column | str) -> Column:
    """Assign each row to a bucket by hashing ``keys``. Deterministic across task retries."""
    return pmod(xxhash64(*keys), lit(num_buckets))


def get_num_buckets(total: float | None, bucket_size: float) -> int:
    """Return the number of buckets needed for ``total``, which is None for an empty table."""
    return max(1, math.ceil((total or 0) / bucket_size))


def settle(df: DataFrame, num_rows: int | None = None) -> DataFrame:
    """Materialize a DataFrame in shared scratch storage and delete its shuffle files immediately.

    Spark would otherwise retain the shuffle files of every step until garbage collection. It also
    splits skewed join keys only if neither side retains an aggregate's partitioning, which
    materializing discards. Given an estimated ``num_rows``, the result is computed at full
    parallelism and then repartitioned to avoid writing small files.
    """
    if num_rows is not None:
        df = df.repartition(
            get_num_buckets(num_rows, get_setting(df.sparkSession, ROWS_PER_TASK))
        )
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return stage(df, "zstd")
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def join_narrow_table(
    wide_df: DataFrame, narrow_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a narrow table to a wide one, without shuffling the wide side if the narrow one is small.

    The narrow table is materialized to estimate its size, and broadcast if it fits within the
    session's limit. Otherwise a shuffle hash join avoids sorting, and Spark splits skewed keys.
    """
    staged = settle(narrow_df)
    row_bytes = octet_length(to_json(struct("*"))) + _BROADCAST_ROW_BYTES
    total_bytes = staged.agg(F.sum(row_bytes)).first()[0] or 0
    can_broadcast = total_bytes <= get_setting(narrow_df.sparkSession, BROADCAST_BYTES)
    return wide_df.join(
        staged.hint("broadcast" if can_broadcast else "shuffle_hash"), list(keys), how
    )


def sum_partition_counts(
    df: DataFrame,
    count_fn: Callable[[Iterable[pa.RecordBatch]], np.ndarray],
    size: int,
    finalize_fn: Callable[[np.ndarray], np.ndarray] = np.ravel,
) -> np.ndarray:
    """Sum the integer arrays of ``size`` rows that ``count_fn`` returns for each partition.

    The arrays are summed block by block on the executors, and ``finalize_fn`` reduces each block's
    flattened totals to one value per row. Only those values are collected to the driver, as float32.
    """

    def to_record_batch(start: int, values: np.ndarray) -> pa.RecordBatch:
        list_array = pa.ListArray.from_arrays([0, values.size], values.ravel())
        return pa.record_batch({"block": [start], "values": list_array})

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = count_fn(batches)
        blocks = {
            start: counts[start : start + _SUM_BLOCK_SIZE]
            for start in range(0, size, _SUM_BLOCK_SIZE)
        }
        return (
            to_record_batch(start, block)
            for start, block in blocks.items()
            if block.any()
        )

    def sum_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for start, counts in zip(batch["block"].to_pylist(), batch["values"]):
                totals[start] = totals.get(start, 0) + counts.values.to_numpy()
        return (
            to_record_batch(start, finalize_fn(sums).astype(np.float32))
            for start, sums in totals.items()
        )

    blocks = df.mapInArrow(count_partition, "block long, values array<long>")
    blocks = blocks.repartition(_NUM_SUM_TASKS, "block")
    collected = blocks.mapInArrow(
        sum_blocks, "block long, values array<float>"
    ).toArrow()
    total = np.zeros(size, np.float32)
    for start, values in zip(collected["block"].to_pylist(), collected["values"]):
        total[start : start + len(values)] = values.values.to_numpy()
    return total
