"""Tests that ingestion preserves all records and standard types, using synthetic dirty CSV data."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from lendloom.layouts import BRONZE_TABLES, FEED_SCHEMAS
from lendloom.models.jobs import click_correlations
from lendloom.plans import jobs
from lendloom.plans.gold import GOLD_COLUMN_TYPES
from lendloom.quality.jobs import csv_quarantine
from lendloom.sources.feeds import parse_feed
from lendloom.sources.files import read_csv
from lendloom.sources.tables import read_table
from lendloom.steps.jobs import inferred_loan_feed
from tests.support import assert_tables_equal, write_tables

RECEIVED_AT = datetime(2024, 1, 2, tzinfo=timezone.utc)


def write_feed_lines(data_dir, **records_by_feed: list[str]) -> str:
    lines = [
        {
            "file_id": file_id,
            "line_no": n,
            "feed": feed,
            "received_at": RECEIVED_AT,
            "line_text": text,
        }
        for file_id, (feed, records) in enumerate(records_by_feed.items())
        for n, text in enumerate([",".join(FEED_SCHEMAS[feed]), *records], start=1)
    ]
    return write_tables(data_dir, {"feed_lines": lines})


def test_malformed_numbers_do_not_change_refresh_schema(spark, tmp_path):
    data_dir = write_feed_lines(
        tmp_path / "data",
        attributes=["A,2024-01-01,30,Cook", "B,2024-01-01,40,Cook"],
        clickstream=["A,2024-01-01,1.5,3000000000,2.9,7", "B,2024-01-01,1,2,x,8"],
        loan_daily=["A,2024-01-01,7.9,100,junk,50"],
    )
    lake = str(tmp_path / "lake")
    gold = jobs.full_refresh(spark, data_dir, lake)
    assert gold.dtypes == list(GOLD_COLUMN_TYPES.items())
    measures = gold.select(
        "customer_id", "fe_1", "fe_2", "fe_3", "fe_4", "session_sum"
    ).collect()
    assert sorted(map(tuple, measures)) == [("A", 0, 0, 0, 7, 7), ("B", 1, 2, 0, 8, 11)]
    for feed in ["clickstream", "loan_daily"]:
        bronze_df = read_table(spark, f"{lake}/bronze", BRONZE_TABLES[feed])
        assert_tables_equal(bronze_df, getattr(jobs, f"bronze_{feed}")(spark, data_dir))
    assert click_correlations(spark, f"{lake}/bronze").count() == 190


def test_tabs_and_carriage_returns_parse_as_one_row_per_line(spark, tmp_path):
    data_dir = write_feed_lines(
        tmp_path, attributes=["\t", 'D,2024-01-01,33,"x\ry"', "  ", " \t "]
    )
    expected = {
        ("\t", None, None, None),
        ("D", "2024-01-01", "33", "x\ry"),
        (" \t ", *[None] * 3),
    }
    bronze_rows = jobs.bronze_attributes(spark, data_dir).collect()
    assert len(bronze_rows) == 3 and set(map(tuple, bronze_rows)) == expected
    parsed_df = parse_feed(read_table(spark, data_dir, "feed_lines"), "attributes")
    assert set(map(tuple, parsed_df.drop("file_id", "line_no").collect())) == expected
    customer_ids = {
        row.customer_id for row in jobs.full_refresh(spark, data_dir).collect()
    }
    assert customer_ids == {"\t", "D", " \t "}


@pytest.mark.parametrize("known", [None, FEED_SCHEMAS["attributes"]])
def test_rejects_files_with_mismatched_headers(spark, tmp_path, known):
    (tmp_path / "a.csv").write_text("customer_id,snapshot_date,age\nA,2024-01-01,30\n")
    (tmp_path / "b.csv").write_text("customer_id,age,snapshot_date\nB,41,2024-01-01\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_csv(spark, str(tmp_path), known=known).collect()


def test_loan_feed_uses_inferred_schema(spark, tmp_path):
    data_dir = write_feed_lines(
        tmp_path, loan_daily=["A,2024-01-01,7.9,100,0.5,x", "B,2024-01-02,8,5"]
    )
    inferred_df = inferred_loan_feed(spark, data_dir)
    expected_types = ["string", "date", "double", "int", "double", "string"]
    assert inferred_df.dtypes == list(zip(FEED_SCHEMAS["loan_daily"], expected_types))
    assert sorted(row.loan_id for row in inferred_df.collect()) == [7.9, 8.0]


def test_literal_backslash_is_preserved_and_not_quarantined(spark, tmp_path):
    lines = [
        r'A,2024-01-01,30,"a\b"',
        r'B,2024-01-01,30,"a\"',
        r'C,2024-01-01,30,"a\\"',
    ]
    data_dir = write_feed_lines(tmp_path / "data", attributes=lines)
    quarantined_rows = csv_quarantine(spark, data_dir, str(tmp_path / "out")).collect()
    assert [(row.line_text, row.reason) for row in quarantined_rows] == [
        (lines[1], "broken_quoting")
    ]
    accepted_df = read_table(
        spark, str(tmp_path / "out" / "bronze"), "customer_attributes"
    )
    assert sorted(row.occupation for row in accepted_df.collect()) == ["a\\", "a\\b"]
