"""SparkSession setup with the recommended configuration, plus library-specific settings.

Every job also works with an externally created session, with ANSI mode on or off and in any time
zone. No job leaves a session's SQL settings changed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

ROWS_PER_TASK = "spark.lendloom.rowsPerTask"
BROADCAST_BYTES = "spark.lendloom.broadcastBytes"
LABEL_BYTES = "spark.lendloom.labelBytes"
ROWS_PER_FILE = "spark.lendloom.rowsPerFile"
TRIGGER_SECONDS = "spark.lendloom.triggerSeconds"

_DEFAULTS = {
    # A key or group with more rows than this is split over several tasks.
    ROWS_PER_TASK: 200_000,
    # A lookup table is broadcast up to this measured size, and shuffled beyond it.
    BROADCAST_BYTES: 64 * 1024 * 1024,
    # A column's labels are stored in its metadata if they fit within this many bytes.
    LABEL_BYTES: 1024 * 1024,
    # Rows per file in tables used for customer lookups; a lookup reads one file per customer.
    ROWS_PER_FILE: 250_000,
    # Streaming trigger interval; with 0, streams process all available data and then stop.
    TRIGGER_SECONDS: 0,
}

_SPLITS_PER_PARTITION = 4

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One silver build generates more classes than the default codegen cache holds, so each later
    # job or batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The streams accept arbitrarily late data, so keep their state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("lendloom").config(
        map=_SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_setting(spark: SparkSession, name: str) -> int:
    """Return a library setting from the session configuration, or its default if unset."""
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_num_splits(spark: SparkSession, row_count: float) -> int:
    """Return the number of splits a group of ``row_count`` rows needs for each to fit one task.

    Splits are hashed to shuffle partitions, so a few per partition even out the load. The result
    is capped there, since more would not reduce skew.
    """
    required_splits = math.ceil(row_count / get_setting(spark, ROWS_PER_TASK))
    return max(
        1, min(required_splits, _SPLITS_PER_PARTITION * get_shuffle_partitions(spark))
    )


def map_in_parallel(
    spark: SparkSession, action: Callable[..., T], items: Iterable
) -> list[T]:
    """Run an independent Spark action per item in a small thread pool, so their stages overlap."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_in_parallel(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run the actions concurrently via ``map_in_parallel``, and return their results in order."""
    return map_in_parallel(spark, lambda action: action(), actions)
