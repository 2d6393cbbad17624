"""Streaming jobs. Each streams tables from a data directory and returns the persisted result.

Output tables and checkpoints are written under ``output_dir``, which defaults to a new directory
under ``spark.checkpoint.dir``. Rerunning with the same directory processes only new files.
Event-time jobs read all new files as one micro-batch, whose rows may be in any order, and expect
rows in later batches to be at most one day late.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lendloom import layouts
from lendloom.functions.parsing import parse_date
from lendloom.layouts import CUSTOMER_COL, DATE_COL, KEY_COLS
from lendloom.operators.skew import HotKeys
from lendloom.plans import gold
from lendloom.plans.gold import FREEZE_DATE
from lendloom.plans.refresh import Lake
from lendloom.plans.silver import build_silver
from lendloom.sources.feeds import parse_feed
from lendloom.sources.merge_table import MergeTable
from lendloom.sources.paths import list_paths
from lendloom.sources.scratch import resolve_output_dir, create_small_df, stage
from lendloom.sources.tables import Bronze, bronze_paths, stream_table, table_path
from lendloom.streaming import (
    corrections,
    landing,
    loans,
    restated,
    sessions,
    silences,
    snapshots,
)
from lendloom.streaming.delivery import (
    start_parquet_sink,
    read_sink_table,
    start_upsert_sink,
)


def stream_bronze_landing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest CSV lines into the four bronze tables exactly once and return a per-file summary."""
    root = resolve_output_dir(spark, output_dir)
    lines = stream_table(spark, data_dir, "feed_lines", layouts.FEED_LINES_SCHEMA)
    for query in landing.ingest_lines_to_bronze(
        lines, f"{root}/bronze", f"{root}/progress/landing"
    ):
        query.awaitTermination()
    return landing.summarize_ingestion(
        {
            feed: read_sink_table(spark, path, parse_feed(lines, feed).schema)
            for feed, path in bronze_paths(f"{root}/bronze").items()
        }
    )


def stream_click_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the clickstream and append the features of each new row."""
    root = resolve_output_dir(spark, output_dir)
    raw_clicks = stream_table(
        spark, data_dir, "clickstream", layouts.CLICKSTREAM_SCHEMA
    )
    features = landing.build_new_click_features(raw_clicks)
    start_parquet_sink(
        features, f"{root}/click_activity", f"{root}/progress/clicks"
    ).awaitTermination()
    return read_sink_table(spark, f"{root}/click_activity", features.schema)


def stream_loan_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running loan totals per customer and day, including late rows."""
    return _run_aggregation_upsert(
        spark, data_dir, output_dir, loans.running_totals, KEY_COLS
    )


def stream_overdue_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit one alert per loan when it first becomes overdue, and update it as late rows arrive."""
    return _run_aggregation_upsert(
        spark, data_dir, output_dir, loans.overdue_alerts, ["loan_id"]
    )


def stream_posting_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor the volume and quality of incoming loan rows in sliding one-day windows."""
    return _run_aggregation_upsert(
        spark, data_dir, output_dir, loans.posting_windows, ["window_start"]
    )


def stream_corrections_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest correction for each snapshot and quarantine those with missing keys."""
    root = resolve_output_dir(spark, output_dir)
    raw_corrections = stream_table(
        spark, data_dir, "financial_corrections", layouts.CORRECTIONS_SCHEMA
    )
    latest = corrections.get_latest_corrections(raw_corrections)
    table = MergeTable(
        spark,
        f"{root}/corrections",
        KEY_COLS,
        corrections.parse_keyed_corrections(latest).schema,
    )
    quarantine = MergeTable(spark, f"{root}/corrections_quarantine", ["correction_id"])
    checkpoint_path = f"{root}/progress/corrections"
    corrections.upsert_corrections(
        latest, table, quarantine, checkpoint_path
    ).awaitTermination()
    return table.read()


def stream_snapshot_join(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the attributes and financials streams on the snapshot key, in any arrival order."""
    root = resolve_output_dir(spark, output_dir)
    sides = snapshots.union_deduplicated_sides(
        stream_table(spark, data_dir, "customer_attributes", layouts.ATTRIBUTES_SCHEMA),
        stream_table(spark, data_dir, "customer_financials", layouts.FINANCIALS_SCHEMA),
    )
    schema = snapshots.left_join_sides(
        create_small_df(spark, [], sides.schema), HotKeys()
    ).schema
    table = MergeTable(spark, f"{root}/joined_snapshots", KEY_COLS, schema)
    query = snapshots.upsert_left_join(
        sides, table, f"{root}/snapshot_sides", f"{root}/progress/join"
    )
    query.awaitTermination()
    return table.read()


def stream_gold_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = FREEZE_DATE,
) -> DataFrame:
    """Incrementally build gold rows for snapshots on or after ``cutoff``, without refitting.

    The first run fits on the earlier snapshots, then persists the fit and the data it needs from
    the other three tables. Later runs reuse both.
    """
    root = resolve_output_dir(spark, output_dir)
    lake = Lake.under(root)
    checkpoint_path = f"{root}/progress/gold"
    bronze = Bronze.read(spark, data_dir)
    static_tables = snapshots.Standing.stored(bronze, cutoff, f"{root}/standing")
    if not list_paths(spark, checkpoint_path):
        training_df = build_silver(bronze).filter(col(DATE_COL) < cutoff)
        gold.GoldFit.fit(stage(training_df.select(gold.FIT_INPUTS)), exact=True).save(
            lake.fit
        )
    attributes = stream_table(
        spark, data_dir, "customer_attributes", layouts.ATTRIBUTES_SCHEMA
    )
    recent_df = attributes.filter(parse_date(DATE_COL) >= cutoff)
    fit = gold.GoldFit.load(spark, lake.fit)
    snapshots.append_gold(
        recent_df, static_tables, fit, lake.gold, checkpoint_path
    ).awaitTermination()
    if not list_paths(spark, lake.gold):
        return create_small_df(spark, [], layouts.to_ddl(gold.GOLD_COLUMN_TYPES))
    return gold.read_gold(spark, lake.gold)


def stream_posting_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    gap_hours: int = 6,
) -> DataFrame:
    """Sessionize incoming loan rows by customer and write each finished session once."""
    root = resolve_output_dir(spark, output_dir)
    session_store = sessions.PostingSessionStore(
        spark, f"{root}/sessions", timedelta(hours=gap_hours)
    )
    raw_loans = _stream_all_new_files(
        spark, data_dir, "loan_daily", layouts.LOANS_SCHEMA
    )
    session_store.follow(raw_loans, f"{root}/progress/sessions").awaitTermination()
    return session_store.finished().union(session_store.open())


def stream_loan_silence_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, days: int = 45
) -> DataFrame:
    """Emit an alert when an outstanding loan becomes inactive, and close it when postings resume.

    Persisted alerts are confirmed by the watermark. The result also includes provisional alerts
    that a late row could still invalidate.
    """
    root = resolve_output_dir(spark, output_dir)
    timeout = timedelta(days=days)
    raw_loans = _stream_all_new_files(
        spark, data_dir, "loan_daily", layouts.LOANS_SCHEMA
    )
    alerts = silences.silence_alerts(raw_loans, timeout)
    checkpoint_path = f"{root}/progress/silences"
    table = MergeTable(
        spark, f"{root}/silence_alerts", silences.ALERT_KEY, alerts.schema
    )
    start_upsert_sink(alerts, table, checkpoint_path).awaitTermination()
    due_alerts = silences.get_due_alerts(
        silences.read_posting_state(spark, checkpoint_path), timeout
    )
    return (
        table.read()
        .join(due_alerts, silences.ALERT_KEY, "left_anti")
        .unionByName(due_alerts)
    )


def stream_correction_loan_join(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, days: int = 30
) -> DataFrame:
    """Join incoming corrections to the same customer's loans posted in the preceding ``days``."""
    root = resolve_output_dir(spark, output_dir)
    checkpoint_path = f"{root}/progress/restated"
    feeds = {
        "financial_corrections": layouts.CORRECTIONS_SCHEMA,
        "loan_daily": layouts.LOANS_SCHEMA,
    }
    streams = {
        name: _stream_all_new_files(spark, data_dir, name, feeds[name])
        for name in feeds
    }
    delivered_dfs = [
        read_sink_table(spark, table_path(data_dir, n), streams[n].schema)
        for n in feeds
    ]
    delivered = restated.Delivered(
        *delivered_dfs, restated.held_until(spark, checkpoint_path)
    )
    pairs = restated.join_corrections_to_prior_loans(
        *streams.values(), timedelta(days=days), delivered=delivered
    )
    path = f"{root}/restated_loans"
    table = MergeTable(
        spark, path, restated.MATCH_KEY, pairs.schema, sorted_by=CUSTOMER_COL
    )
    restated.upsert_match_aggregates(pairs, table, checkpoint_path).awaitTermination()
    return table.read()


def _stream_all_new_files(
    spark: SparkSession, data_dir: str, name: str, schema: dict
) -> DataFrame:
    return stream_table(spark, data_dir, name, schema, files_per_batch=None)


def _run_aggregation_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    aggregate: Callable[[DataFrame], DataFrame],
    keys: list[str],
) -> DataFrame:
    root = resolve_output_dir(spark, output_dir)
    name = aggregate.__name__
    aggregated_df = aggregate(
        stream_table(spark, data_dir, "loan_daily", layouts.LOANS_SCHEMA)
    )
    table = MergeTable(spark, f"{root}/{name}", keys, aggregated_df.schema)
    start_upsert_sink(
        aggregated_df, table, f"{root}/progress/{name}"
    ).awaitTermination()
    return table.read()
