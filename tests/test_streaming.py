"""Test that streaming jobs match batch results regardless of row order, batching or restarts."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest

from lendloom.catalog import get_package_jobs
from lendloom.plans.corrections import has_key
from lendloom.sources.merge_table import MergeTable
from lendloom.sources.tables import read_table
from lendloom.streaming import jobs
from tests.awkward import generate_edge_case_tables
from tests.support import assert_tables_equal, create_session_with_conf, write_tables

STREAMING_JOBS = get_package_jobs("streaming")
NUM_DELIVERIES = 3
EVENT_TIME_JOBS = [
    "stream_posting_sessions",
    "stream_loan_silence_alerts",
    "stream_correction_loan_join",
]


@pytest.fixture(scope="module")
def session(spark):
    return create_session_with_conf(spark, {"spark.sql.shuffle.partitions": "2"})


def arrival_within_a_day(row: dict) -> datetime:
    event_time = (
        row.get("posted_at")
        or row.get("issued_at")
        or datetime(2024, 6, 1, tzinfo=timezone.utc)
    )
    return event_time + timedelta(hours=random.Random(repr(row)).randint(0, 24))


def deliveries(job_name: str) -> list[dict[str, list[dict]]]:
    """Shuffle the rows of each edge-case table and split them into input batches for a job."""
    batches = [{} for _ in range(NUM_DELIVERIES)]
    for table, rows in generate_edge_case_tables().items():
        random.Random(table).shuffle(rows)
        for index, batch in enumerate(batches):
            batch[table] = rows[index::NUM_DELIVERIES]
        if job_name in EVENT_TIME_JOBS:
            rows.sort(key=arrival_within_a_day)
            batch_size = len(rows) // NUM_DELIVERIES + 1
            for index, batch in enumerate(batches):
                batch[table] = rows[index * batch_size : (index + 1) * batch_size]
        if job_name == "stream_gold_features":
            # This job needs its static tables and training rows in the first batch.
            stream_rows = rows if table == "customer_attributes" else []
            incremental_rows = [
                row for row in stream_rows if (row["snapshot_date"] or "") > "2024-07"
            ]
            for index, batch in enumerate(batches):
                batch[table] = incremental_rows[index::NUM_DELIVERIES]
            batches[0][table] += [row for row in rows if row not in incremental_rows]
    return batches


def delete_last_commit(output_dir: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between batch write and commit."""
    for commits_dir in output_dir.glob("progress/**/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in [
            commits_dir / str(last_batch_id),
            *commits_dir.glob(f".{last_batch_id}.crc"),
        ]:
            path.unlink()


@pytest.mark.parametrize(
    "name, stored",
    [("stream_snapshot_join", "snapshot_sides"), ("stream_gold_features", "standing")],
)
def test_micro_batch_reads_only_matching_partitions(session, tmp_path, name, stored):
    august_key, september_key = (
        {"customer_id": "A", "snapshot_date": f"2024-0{month}-01"} for month in (8, 9)
    )
    amounts = {"annual_income": "10", "outstanding_debt": "5"}
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    financials = [august_key | amounts, september_key | amounts]
    write_tables(
        data_dir,
        {"customer_attributes": [august_key], "customer_financials": financials},
    )
    STREAMING_JOBS[name](session, str(data_dir), str(output_dir))

    # Corrupt the August partition so that any attempt to read it fails.
    corrupted_files = list(
        (output_dir / stored).glob("**/snapshot_date=2024-08-01/*.parquet")
    )
    for path in corrupted_files:
        path.write_bytes(b"spoiled")
    write_tables(data_dir, {"customer_attributes": [september_key]}, 1)
    rows = STREAMING_JOBS[name](session, str(data_dir), str(output_dir)).collect()
    assert corrupted_files and [row.debt_to_income for row in rows] == pytest.approx(
        [0.5, 0.5]
    )


def test_stream_without_input_files_returns_empty_result(session, tmp_path):
    for table in ["loan_daily", "clickstream"]:
        (tmp_path / f"{table}.parquet").mkdir()
    assert jobs.stream_loan_totals(session, str(tmp_path)).count() == 0
    assert jobs.stream_click_activity(session, str(tmp_path)).count() == 0


def test_corrections_with_missing_keys_are_quarantined_once(
    session, awkward_dir, tmp_path
):
    jobs.stream_corrections_upsert(session, awkward_dir, str(tmp_path))
    quarantined_df = MergeTable(
        session, str(tmp_path / "corrections_quarantine"), ["correction_id"]
    ).read()
    corrections_df = read_table(session, awkward_dir, "financial_corrections")
    assert_tables_equal(quarantined_df, corrections_df.filter(~has_key()).distinct())
