"""Streams that go by event time: their exact edges, and what they forget."""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone

import pytest

from lendloom.session import BROADCAST_BYTES
from lendloom.sources.merge_table import MergeTable
from lendloom.streaming import jobs, silences
from lendloom.streaming.sessions import PostingSessionStore
from tests.support import (
    assert_tables_equal,
    compute_expected,
    create_session_with_conf,
    write_tables,
)

START = datetime(2024, 3, 1, tzinfo=timezone.utc)
DAY, TICK = 24, 1 / 3_600_000_000


@pytest.fixture(scope="module")
def session(spark):
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.session.timeZone": "Europe/Berlin",
    }
    return create_session_with_conf(spark, settings)


@pytest.fixture
def deliver(session, tmp_path):
    parts = iter(range(99))

    def run(job, loans, corrections=(), is_defined=True):
        tables = {"loan_daily": loans, "financial_corrections": corrections}
        data_dir = write_tables(tmp_path / "data", tables, next(parts))
        result = job(session, data_dir, str(tmp_path))
        if is_defined:
            assert_tables_equal(result, compute_expected(data_dir, job.__name__))
        return result

    return run


def posted(hours, customer="A", loan_id=1, balance=10.0):
    at = None if hours is None else START + timedelta(hours=hours)
    return {
        "customer_id": customer,
        "loan_id": loan_id,
        "balance": balance,
        "posted_at": at,
    }


def counts(sessions):
    return [
        row.row_count
        for row in sessions.orderBy("customer_id", "session_start").collect()
    ]


def test_a_timer_raises_an_alert_and_a_later_row_closes_it(session, tmp_path, deliver):
    job = jobs.stream_loan_silence_alerts
    table = MergeTable(session, f"{tmp_path}/silence_alerts", silences.ALERT_KEY)

    def stored():
        return sorted(
            (row.loan_id, row.resumed_at is None) for row in table.read().collect()
        )

    def clock(hours):
        return posted(hours, loan_id=9, balance=0.0)

    history = [posted(-hours) for hours in range(3_000)]
    deliver(job, [*history, posted(0, loan_id=2), posted(0, loan_id=3, balance=None)])
    assert deliver(job, [clock(45 * DAY + TICK)]).count() == 2 and stored() == []

    # A row at the very end of its patience, and a day late, still averts the second loan's alert.
    deliver(job, [clock(46 * DAY)])
    deliver(job, [posted(45 * DAY, loan_id=2, balance=0.0), clock(47 * DAY)])
    assert stored() == [(1, True)]

    deliver(job, [posted(50 * DAY)])
    deliver(job, [posted(49 * DAY), clock(60 * DAY)])
    assert stored() == [(1, False)]
    held = silences.read_posting_state(session, f"{tmp_path}/progress/silences")
    assert sorted(row.loan_id for row in held.collect()) == [1, 9]


def test_many_loans_share_a_state_row_that_holds_no_history(session, tmp_path, deliver):
    job = jobs.stream_loan_silence_alerts
    progress = f"{tmp_path}/progress/silences"
    loans = range(2**60, 2**60 + 3_000)
    balances = [10.0, None, math.nan, -1.0, 0.0]
    months = [
        posted(30 * DAY * month, loan_id=loan) for loan in loans for month in range(4)
    ]
    ends = [
        posted(120 * DAY, customer, loan, balances[loan // step % 5])
        for loan in loans
        for customer, step in [("b", 1), (None, 5), ("B" if loan % 2 else None, 25)]
    ]
    deliver(job, [*months, *ends, posted(200 * DAY, balance=0.0)])
    first_batch = session.read.format("statestore").load(progress, batchId=0)
    assert first_batch.count() <= 1_024
    assert (
        first_batch.selectExpr("sum(size(value.groupState.posted))").first()[0] == 3_001
    )

    # Only the alert that has changed is stored again, not the others of its bucket.
    resuming = next(loan for loan in loans if loan % 5 == 0)
    deliver(job, [posted(200 * DAY, loan_id=resuming)])
    newest = max((tmp_path / "silence_alerts").iterdir())
    assert [row.loan_id for row in session.read.parquet(str(newest)).collect()] == [
        resuming
    ]


def test_the_join_includes_both_edges_and_forgets_what_has_passed(
    session, tmp_path, deliver
):
    job = jobs.stream_correction_loan_join

    def issued(hours, number):
        at = {
            "issued_at": START + timedelta(hours=hours),
            "snapshot_date": "2024-01-01",
        }
        return at | {"correction_id": number, "customer_id": "A", "is_removal": False}

    def remembered_loans():
        state = session.read.format("statestore").option("joinSide", "right")
        return state.load(f"{tmp_path}/progress/restated").count()

    deliver(job, [posted(100 - TICK), posted(100), posted(100)])
    deliver(job, [], [issued(820, 1), issued(820, 1)])
    result = deliver(
        job, [posted(820, balance=99.0), posted(820 + TICK)], [issued(820, 1)]
    )
    assert [(row.loan_rows, row.max_balance) for row in result.collect()] == [(3, 99.0)]
    assert remembered_loans() == 5
    deliver(job, [posted(9_000)], [issued(9_000, 2)])
    assert remembered_loans() == 1


def make_correction(hours, number, customer="A"):
    at = {"issued_at": START + timedelta(hours=hours), "snapshot_date": "2024-01-01"}
    return at | {"correction_id": number, "customer_id": customer, "is_removal": False}


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_the_join_stores_only_what_can_match_of_a_backlog(
    spark, tmp_path, broadcast_bytes
):
    settings = {"spark.sql.shuffle.partitions": "2", BROADCAST_BYTES: broadcast_bytes}
    session = create_session_with_conf(spark, settings)
    job = jobs.stream_correction_loan_join
    progress = tmp_path / "progress" / "restated"

    def most_stored(side, first_batch):
        batches = [int(path.name) for path in progress.glob("commits/[0-9]*")]
        state = session.read.format("statestore").option("joinSide", side)
        sizes = (
            state.load(str(progress), batchId=n).count()
            for n in batches
            if n >= first_batch
        )
        return max(sizes)

    for part, start in enumerate([0, 20_000]):
        first_batch = len(list(progress.glob("commits/[0-9]*")))
        others = [posted(start + 10 * n, f"c{n}", n) for n in range(900)]
        edges = [
            posted(start + hours)
            for hours in (2_000 - TICK, 2_000, 2_720, 2_720 + TICK)
        ]
        unmatched = [
            make_correction(start + 3_000 + n, start + 10 + n, "B") for n in range(50)
        ]
        matched = [
            make_correction(start + 2_720, start + 1),
            make_correction(start + 9_900, start + 2),
        ]
        loans = [*others, *edges, posted(start + 9_900)]
        tables = {"loan_daily": loans, "financial_corrections": [*matched, *unmatched]}
        data_dir = write_tables(tmp_path / "data", tables, part)
        assert_tables_equal(
            job(session, data_dir, str(tmp_path)),
            compute_expected(data_dir, job.__name__),
        )
        assert (
            most_stored("right", first_batch) <= 6
            and most_stored("left", first_batch) <= 66
        )


def test_a_backlog_meets_remembered_rows_whose_files_are_gone(session, tmp_path):
    job = jobs.stream_correction_loan_join
    whole = tmp_path / "whole"
    recent = tmp_path / "recent"
    deliveries = [
        ([posted(0), posted(100, "B", 2)], [make_correction(3_000, 1)]),
        ([posted(2_900), posted(9_000, "C", 3)], [make_correction(9_010, 2, "D")]),
        ([posted(8_976, "D", 4), posted(20_000)], [make_correction(9_700, 3, "C")]),
        ([], [make_correction(20_000, 4)]),
    ]
    for part, (loans, corrections) in enumerate(deliveries):
        tables = {"loan_daily": loans, "financial_corrections": corrections}
        result = job(session, write_tables(recent, tables, part), str(tmp_path))
        assert_tables_equal(
            result, compute_expected(write_tables(whole, tables, part), job.__name__)
        )
        write_tables(recent, {}, part)
    assert result.count() == 4
