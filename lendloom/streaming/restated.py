"""Stream-stream join that finds loans posted shortly before a customer's financials were restated."""

from __future__ import annotations

from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from lendloom.functions.parsing import parse_date
from lendloom.layouts import CUSTOMER_COL, DATE_COL, KEY_COLS
from lendloom.operators.joins import LookupTable
from lendloom.operators.rows import with_all
from lendloom.session import run_in_parallel
from lendloom.sources.merge_table import MergeTable
from lendloom.sources.paths import list_paths
from lendloom.sources.scratch import checkpoint
from lendloom.sources.sorted_table import Wanted
from lendloom.streaming.delivery import (
    WATERMARK_DELAY,
    start_foreach_batch,
    with_watermark,
)

MATCH_KEY = ["correction_id", "loan_id"]

_DST_MARGIN_SECONDS = 2 * 3_600
_MICROS_PER_SECOND = 1_000_000
_JOIN_KEY = [CUSTOMER_COL, "period", "lane"]
_MATCH_COLUMNS = [*MATCH_KEY, *KEY_COLS, "issued_at", "is_removal"]
_MERGE_AGGREGATES = {
    "loan_rows": F.sum,
    "last_posted_at": F.max,
    "max_balance": F.max,
    "max_overdue_amt": F.max,
}


class Delivered(NamedTuple):
    """The rows delivered so far by both feeds, and the latest event time in the join state.

    ``held_until`` is in microseconds. Rows up to that time may be absent from the two tables.
    """

    corrections: DataFrame
    loans: DataFrame
    held_until: int | None = None


def join_corrections_to_prior_loans(
    raw_corrections: DataFrame,
    raw_loans: DataFrame,
    lookback: timedelta,
    num_salts: int = 16,
    delivered: Delivered | None = None,
) -> DataFrame:
    """Join each correction with valid keys to the loan rows posted in the preceding ``lookback``.

    Either stream may run ahead. Spark evicts a row once both watermarks pass its match interval.
    To avoid skew, a customer's loan rows are spread over ``num_salts`` salt values (``lane``) and
    over periods of one lookback. Each correction is replicated to every salt of its two periods.

    Watermarks advance only between batches, so Spark would buffer a whole backlog just to evict it.
    If ``delivered`` is provided, rows that can never match are dropped before they enter the state.
    """
    lookback_seconds = int(lookback.total_seconds())
    corrections = with_watermark(_parse_keyed_corrections(raw_corrections), "issued_at")
    corrections = _explode_correction_periods(
        corrections.dropDuplicates(["correction_id", "issued_at"]), lookback_seconds
    )
    corrections = corrections.withColumn(
        "lane", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    loans = _bucket_loan_rows(raw_loans, lookback_seconds, num_salts)
    if delivered and (backlog := _Backlog.find(delivered, lookback_seconds, num_salts)):
        corrections = backlog.may_match(corrections, "issued_at", 0)
        loans = backlog.may_match(loans, "posted_at", lookback_seconds)
    key_condition = " AND ".join(f"c.{name} = l.{name}" for name in _JOIN_KEY)
    # The interval drives state eviction. It is subject to DST in the session time zone, hence the margin.
    time_condition = (
        f"posted_at >= issued_at - INTERVAL {lookback_seconds + _DST_MARGIN_SECONDS} SECONDS"
        " AND posted_at <= issued_at AND posted >= earliest"
    )
    loans = with_watermark(loans, "posted_at").alias("l")
    pairs = corrections.alias("c").join(
        loans, expr(f"{key_condition} AND {time_condition}")
    )
    # The output stream may keep only one of the two event-time columns.
    measures = lit(1).cast("long"), timestamp_micros("posted"), "balance", "overdue_amt"
    match_cols = [
        f"c.{name}" if name == CUSTOMER_COL else name for name in _MATCH_COLUMNS
    ]
    return pairs.select(*match_cols, *measures).toDF(
        *_MATCH_COLUMNS, *_MERGE_AGGREGATES
    )


def upsert_match_aggregates(
    pairs: DataFrame, table: MergeTable, checkpoint_path: str
) -> StreamingQuery:
    """Merge each batch of pairs into the aggregates per correction and loan, sorted by customer."""

    def aggregate_matches(df: DataFrame) -> DataFrame:
        return df.groupBy(_MATCH_COLUMNS).agg(
            *(agg_fn(name).alias(name) for name, agg_fn in _MERGE_AGGREGATES.items())
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_df.isEmpty():
            return
        if table.version() >= 0:
            stored_df = table.read(wanted=Wanted(batch_df, CUSTOMER_COL))
            existing_df = LookupTable(batch_df.select(MATCH_KEY), MATCH_KEY).restrict(
                stored_df
            )
            batch_df = checkpoint(aggregate_matches(batch_df.unionByName(existing_df)))
        table.merge(batch_df, batch_id)

    return start_foreach_batch(
        pairs, upsert_batch, checkpoint_path, reduce=aggregate_matches
    )


def held_until(spark: SparkSession, checkpoint_path: str) -> int | None:
    """Return the latest event time, in microseconds, in the stopped join's state store."""
    if not list_paths(spark, f"{checkpoint_path}/commits/[0-9]*"):
        return None
    # The state store is readable only after the session's StreamingQueryManager is initialized.
    spark.streams.active
    left, right = (
        spark.read.format("statestore")
        .load(checkpoint_path, joinSide=side)
        .select(f"value.{time_col}")
        for side, time_col in [("left", "issued_at"), ("right", "posted_at")]
    )
    return _get_max_event_micros(left.union(right), "issued_at")


class _Backlog(NamedTuple):
    """An event-time range in which all corrections and their loan rows have been delivered.

    ``places`` holds the hashes of the join keys that may produce a match. Hash collisions and near
    misses in time are harmless false positives: the row passes the filter but the join drops it.
    """

    after: int | None
    before: int
    places: LookupTable

    @classmethod
    def find(
        cls, delivered: Delivered, lookback_seconds: int, num_salts: int
    ) -> _Backlog | None:
        corrections = _parse_keyed_corrections(delivered.corrections)
        loans, lower_bound = (
            _bucket_loan_rows(delivered.loans, lookback_seconds, num_salts),
            None,
        )
        if delivered.held_until is not None:
            max_state_time = timestamp_micros(lit(delivered.held_until))
            corrections = corrections.filter(col("issued_at") > max_state_time)
            loans = loans.filter(col("posted_at") > max_state_time)
            lower_bound = delivered.held_until + lookback_seconds * _MICROS_PER_SECOND
        max_event_times = run_in_parallel(
            loans.sparkSession,
            lambda: _get_max_event_micros(corrections, "issued_at"),
            lambda: _get_max_event_micros(loans, "posted_at"),
        )
        if None in max_event_times:
            return None
        # As with the watermark, no future row is expected to have an earlier event time.
        upper_bound = (
            min(max_event_times)
            - WATERMARK_DELAY // timedelta(microseconds=1)
            - _MICROS_PER_SECOND
        )
        if lower_bound is not None and upper_bound <= lower_bound:
            return None
        period_hash = xxhash64(CUSTOMER_COL, "period").alias("period")
        time_ranges = _explode_correction_periods(
            corrections, lookback_seconds
        ).groupBy(period_hash)
        time_ranges = time_ranges.agg(
            F.min("earliest").alias("low"), F.max("issued_at").alias("high")
        )
        loan_keys = loans.select(
            period_hash, "posted", xxhash64(*_JOIN_KEY).alias("place")
        )
        is_in_range = col("posted").between(col("low"), unix_micros("high"))
        candidate_keys = (
            loan_keys.join(time_ranges, "period")
            .filter(is_in_range)
            .select("place")
            .distinct()
        )
        return cls(lower_bound, upper_bound, LookupTable(candidate_keys, ["place"]))

    def may_match(
        self, df: DataFrame, time_col: str, lookahead_seconds: int
    ) -> DataFrame:
        """Keep rows that have a candidate join key or could match outside the backlog range."""
        event_micros = unix_micros(time_col)
        may_match_outside = (
            event_micros >= self.before - lookahead_seconds * _MICROS_PER_SECOND
        )
        if self.after is not None:
            may_match_outside |= event_micros <= self.after
        candidate_keys = (
            broadcast(self.places.table) if self.places.is_small else self.places.table
        )
        joined_df = df.join(
            candidate_keys, xxhash64(*_JOIN_KEY) == col("place"), "left"
        )
        return joined_df.filter(may_match_outside | col("place").isNotNull()).drop(
            "place"
        )


def _parse_keyed_corrections(raw_df: DataFrame) -> DataFrame:
    valid_df = with_all(
        raw_df.withColumn(DATE_COL, parse_date(DATE_COL)),
        ["correction_id", *KEY_COLS, "issued_at"],
    )
    return valid_df.select("correction_id", *KEY_COLS, "issued_at", "is_removal")


def _explode_correction_periods(
    corrections: DataFrame, lookback_seconds: int
) -> DataFrame:
    issue_period = floor(unix_seconds("issued_at") / lookback_seconds)
    bounded_df = corrections.withColumn(
        "earliest", unix_micros("issued_at") - lookback_seconds * _MICROS_PER_SECOND
    )
    return bounded_df.withColumn(
        "period", explode(array(issue_period - 1, issue_period))
    )


def _bucket_loan_rows(
    raw_loans: DataFrame, lookback_seconds: int, num_salts: int
) -> DataFrame:
    return with_all(raw_loans, [CUSTOMER_COL, "loan_id", "posted_at"]).select(
        CUSTOMER_COL,
        floor(unix_seconds("posted_at") / lookback_seconds).alias("period"),
        pmod(F.hash("loan_id", "posted_at"), lit(num_salts)).alias("lane"),
        unix_micros("posted_at").alias("posted"),
        *["loan_id", "posted_at", "balance", "overdue_amt"],
    )


def _get_max_event_micros(df: DataFrame, time_col: str) -> int | None:
    return df.agg(unix_micros(F.max(time_col))).first()[0]
