"""Inactivity alerts for outstanding loans, using stateful processing with event-time timeouts.

A *posting* aggregates a loan's rows at one timestamp, taking the maximum balance and minimum
customer ID. A *run* is a sequence of a loan's postings with no gap longer than the inactivity
timeout. New rows can only shorten gaps, so a *silence* (a period of inactivity) must begin at a
run's last posting and end where the next run starts. The state stores only those boundaries, for a
loan's last run before the watermark and the few after it.

State is grouped into hash buckets so that one vectorized call handles many loans. A bucket times
out when the watermark passes a run's end or inactivity deadline, so alerts fire without new input.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    inline,
    isnan,
    lead,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lendloom.layouts import CUSTOMER_COL, to_ddl
from lendloom.operators.rows import with_all
from lendloom.sources.paths import list_paths
from lendloom.sources.scratch import create_small_df, stage
from lendloom.streaming.delivery import with_watermark

ALERT_KEY = ["loan_id", "silent_since"]

# Times are in microseconds. ``told`` is the resume time last emitted in the run's alert.
_RUN_SCHEMA = {
    **dict.fromkeys(["loan_id", "started", "posted"], "bigint"),
    "balance": "double",
    CUSTOMER_COL: "string",
    "told": "bigint",
}
_SILENCE_SCHEMA = {
    **dict.fromkeys(["loan_id", "posted", "resumed"], "bigint"),
    CUSTOMER_COL: "string",
    "balance": "double",
}
_UNTOLD, _NEVER = -(2**63), 2**63 - 1

# Number of postings to buffer before merging them into a bucket's runs.
_MERGE_BATCH_ROWS = 250_000

RunArrays = dict[str, np.ndarray]


def silence_alerts(
    raw_loans: DataFrame, timeout: timedelta, num_buckets: int = 1_024
) -> DataFrame:
    """Return a stream of confirmed inactivity alerts, each re-emitted when its loan resumes.

    A task holds one bucket's runs in memory at a time. Both ``num_buckets`` and the number of
    shuffle partitions must stay the same for the lifetime of a checkpoint.
    """
    timeout_micros = timeout // timedelta(microseconds=1)
    merge_runs = _make_run_merger(timeout_micros)

    def update_bucket_state(
        key: tuple, pdfs: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator:
        dtypes = {"bigint": np.int64, "double": np.float64, "string": object}
        state_arrays = state.get if state.exists else [[]] * len(_RUN_SCHEMA)
        runs = {
            name: np.array(values, dtypes[_RUN_SCHEMA[name]])
            for name, values in zip(_RUN_SCHEMA, state_arrays)
        }
        pending, pending_count = [], 0
        for pdf in (pdf for pdf in pdfs if len(pdf)):
            postings = {
                name: pdf[name].to_numpy() for name in _RUN_SCHEMA if name in pdf
            }
            postings |= {
                "started": postings["posted"],
                "told": np.full(len(pdf), _UNTOLD),
            }
            pending.append(postings)
            pending_count += len(pdf)
            if pending_count >= max(_MERGE_BATCH_ROWS, len(runs["posted"])):
                runs, pending, pending_count = merge_runs([runs, *pending]), [], 0
        if pending:
            runs = merge_runs([runs, *pending])

        watermark = 1_000 * state.getCurrentWatermarkMs()
        loan_ids = runs["loan_id"]
        posted = runs["posted"]
        is_last = np.r_[loan_ids[1:] != loan_ids[:-1], True]
        resumed = np.where(is_last, _NEVER, np.roll(runs["started"], -1))
        is_outstanding = (runs["balance"] > 0) | np.isnan(runs["balance"])
        is_due = is_outstanding & (posted + timeout_micros <= watermark)
        should_emit = is_due & (runs["told"] != resumed)
        runs["told"] = np.where(is_due, resumed, _UNTOLD)

        should_retain = np.where(
            is_last, is_outstanding | (posted > watermark), resumed > watermark
        )
        if should_retain.any():
            state.update(
                tuple(runs[name][should_retain].tolist() for name in _RUN_SCHEMA)
            )
        else:
            state.remove()
        timers = np.r_[
            posted[is_last & (posted > watermark)],
            posted[is_outstanding & ~is_due] + timeout_micros,
        ]
        if len(timers):
            state.setTimeoutTimestamp(int(timers.min()) // 1_000 + 1)
        if should_emit.any():
            # Spark pads the output with nulls, so use object dtype to avoid type coercion.
            silences = runs | {"resumed": resumed}
            yield pd.DataFrame(
                {name: silences[name][should_emit] for name in _SILENCE_SCHEMA},
                dtype=object,
            )

    bucket = pmod(xxhash64("loan_id"), lit(num_buckets)).cast("int")
    postings = with_watermark(
        _select_boundary_postings(raw_loans, timeout_micros), "posted_at"
    ).withColumn("bucket", bucket)
    state_schema = to_ddl(
        {name: f"array<{data_type}>" for name, data_type in _RUN_SCHEMA.items()}
    )
    silences = postings.groupBy("bucket").applyInPandasWithState(
        update_bucket_state,
        to_ddl(_SILENCE_SCHEMA),
        state_schema,
        "update",
        GroupStateTimeout.EventTimeTimeout,
    )
    # The pandas conversion turns NaN into null. Restoring it is safe, as null balances never alert.
    balance = coalesce("balance", lit(float("nan")))
    resumed = when(col("resumed") != _NEVER, col("resumed"))
    return _build_alerts(
        silences.withColumns({"balance": balance, "resumed": resumed}), timeout_micros
    )


def read_posting_state(spark: SparkSession, checkpoint_path: str) -> DataFrame:
    """Read each run's start and last posting from state. The Spark session must have run a stream."""
    if not list_paths(spark, f"{checkpoint_path}/commits/[0-9]*"):
        return create_small_df(spark, [], to_ddl(_RUN_SCHEMA)).drop("told")
    state = (
        spark.read.format("statestore")
        .load(checkpoint_path)
        .select("value.groupState.*")
    )
    return state.select(inline(arrays_zip(*_RUN_SCHEMA))).drop("told")


def get_due_alerts(state_df: DataFrame, timeout: timedelta) -> DataFrame:
    """Return the alerts due as of the latest posting in state, assuming no earlier rows arrive."""
    state_df = stage(state_df)
    timeout_micros = timeout // timedelta(microseconds=1)
    resumed = lead("started").over(Window.partitionBy("loan_id").orderBy("posted"))
    gap_end = coalesce("resumed", lit(state_df.agg(F.max("posted")).first()[0]))
    is_due = (col("balance") > 0) & (gap_end > col("posted") + timeout_micros)
    return _build_alerts(
        state_df.withColumn("resumed", resumed).where(is_due), timeout_micros
    )


def _make_run_merger(timeout_micros: int) -> Callable[[list[RunArrays]], RunArrays]:
    """Return a function that merges runs at most ``timeout_micros`` apart, sorted by loan and time."""

    def merge_runs(chunks: list[RunArrays]) -> RunArrays:
        columns = {
            name: np.concatenate([chunk[name] for chunk in chunks])
            for name in _RUN_SCHEMA
        }
        order = np.lexsort((columns["started"], columns["loan_id"]))
        loan_ids, started, posted = (
            columns[name][order] for name in ("loan_id", "started", "posted")
        )
        running_max = (
            pd.Series(posted).groupby(loan_ids, sort=False).cummax().to_numpy()
        )
        is_start = np.r_[
            True,
            (loan_ids[1:] != loan_ids[:-1])
            | (started[1:] > running_max[:-1] + timeout_micros),
        ]
        start_indices = np.flatnonzero(is_start)
        run_ids = np.cumsum(is_start) - 1
        last_posted = np.maximum.reduceat(posted, start_indices)

        is_end = posted == last_posted[run_ids]
        end_indices = order[is_end]
        run_ids = run_ids[is_end]
        customers = pa.table(
            {
                "run": run_ids,
                "id": pa.array(columns[CUSTOMER_COL][end_indices], pa.string()),
            }
        )
        customers = customers.group_by("run", use_threads=False).aggregate(
            [("id", "min")]
        )
        # Treat NaN as the maximum balance, matching Spark's ordering.
        with np.errstate(invalid="ignore"):
            run_offsets = np.flatnonzero(np.diff(run_ids, prepend=-1))
            balance = np.maximum.reduceat(columns["balance"][end_indices], run_offsets)
        return {
            "loan_id": loan_ids[start_indices],
            "started": started[start_indices],
            "posted": last_posted,
            "balance": balance,
            CUSTOMER_COL: customers.sort_by("run")["id_min"].to_numpy(),
            "told": np.minimum.reduceat(columns["told"][order], start_indices),
        }

    return merge_runs


def _select_boundary_postings(raw_loans: DataFrame, timeout_micros: int) -> DataFrame:
    """Keep only the postings that could begin or end a silence, to reduce shuffle volume.

    A silence cannot fit inside a tumbling window of ``timeout_micros``, so only a loan's first and
    last posting in each window matter. Even a skewed loan then shuffles only a few rows per task.
    """

    def prune_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            postings = pa.table(batch).group_by(
                ["loan_id", "posted"], use_threads=False
            )
            postings = postings.aggregate(
                [("balance", "max"), ("nan", "any"), (CUSTOMER_COL, "min")]
            )
            posted = postings["posted"].to_pandas()
            windows = posted.groupby(
                [postings["loan_id"].to_numpy(), posted // timeout_micros]
            )
            is_boundary = (posted == windows.transform("min")) | (
                posted == windows.transform("max")
            )
            boundary_postings = postings.filter(is_boundary.to_numpy())
            yield from boundary_postings.rename_columns(batch.schema.names).to_batches()

    loans = with_all(raw_loans, ["loan_id", "posted_at"]).select(
        "loan_id",
        unix_micros("posted_at").alias("posted"),
        "balance",
        isnan("balance").alias("nan"),
        CUSTOMER_COL,
    )
    # Pandas cannot distinguish null from NaN, so fill nulls with 0, which also never alerts.
    balance = when(col("nan"), float("nan")).otherwise(coalesce("balance", lit(0.0)))
    restored_cols = {"balance": balance, "posted_at": timestamp_micros("posted")}
    return (
        loans.mapInArrow(prune_postings, loans.schema)
        .withColumns(restored_cols)
        .drop("nan")
    )


def _build_alerts(silences: DataFrame, timeout_micros: int) -> DataFrame:
    return silences.select(
        "loan_id",
        timestamp_micros("posted").alias("silent_since"),
        timestamp_micros(col("posted") + timeout_micros).alias("alert_at"),
        timestamp_micros("resumed").alias("resumed_at"),
        CUSTOMER_COL,
        "balance",
    )
