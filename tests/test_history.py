"""Tests for point-in-time correctness and incremental refreshes from feed deliveries."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import month
from lendloom.features.snapshots import get_snapshot_keys
from lendloom.features.trailing import (
    prepare_loan_records,
    join_loans_in_window,
    build_trailing_loan_features,
)
from lendloom.layouts import (
    ATTRIBUTES_SCHEMA,
    DATE_COL,
    LOANS_SCHEMA,
    MONTH_COL,
    to_ddl,
)
from lendloom.operators.categories import read_category_labels
from lendloom.plans import deliveries, jobs
from lendloom.plans.gold import GOLD_COLUMN_TYPES, read_gold
from lendloom.sources.scratch import create_small_df
from tests.support import get_parquet_mtimes, write_tables


def parse_utc(day: str) -> datetime:
    return datetime.fromisoformat(day).replace(tzinfo=timezone.utc)


def filter_tables_as_of(
    tables: dict[str, list[dict]], as_of: date
) -> dict[str, list[dict]]:
    """Return bronze rows dated on or before `as_of`, excluding loan rows posted after it."""

    def is_available(row: dict) -> bool:
        posted_at = row.get("posted_at")
        return (row[DATE_COL] or "9") <= str(as_of) and (
            posted_at is None or posted_at.date() <= as_of
        )

    table_names = [
        "customer_attributes",
        "customer_financials",
        "clickstream",
        "loan_daily",
    ]
    return {
        name: [row for row in tables[name] if is_available(row)] for name in table_names
    }


def test_monthly_category_codes_preserve_labels(spark, tmp_path):
    snapshots = [("A", "2024-01-01"), ("A", "2024-02-01"), ("B", "2024-02-01")]
    keys = [
        {"customer_id": customer_id, DATE_COL: day} for customer_id, day in snapshots
    ]
    financials = [
        key | {"credit_mix": mix} for key, mix in zip(keys, ["Weak", "Fair", "Fair"])
    ]
    loans = [keys[0] | {"loan_amt": 5.0, "posted_at": parse_utc("2024-02-01")}]
    tables = {
        "customer_attributes": keys,
        "customer_financials": financials,
        "loan_daily": loans,
    }
    jobs.gold_point_in_time(
        spark, write_tables(tmp_path / "data", tables), str(tmp_path)
    )
    gold = read_gold(spark, str(tmp_path / "monthly_gold"))
    columns = ["credit_mix_idx", "has_loans", "days_since_first_loan"]
    features_df = gold.orderBy(DATE_COL, "customer_id").select(columns)
    assert list(map(tuple, features_df.collect())) == [
        (0, 0, None),
        (0, 0, 31),
        (0, 0, None),
    ]
    labels = read_category_labels(gold, "credit_mix_idx").select(
        month(MONTH_COL), "code", "category"
    )
    assert sorted(map(tuple, labels.collect())) == [
        (1, 0, "Weak"),
        (2, 0, "Fair"),
        (2, 1, "Weak"),
    ]


def test_point_in_time_gold_handles_empty_tables(spark, empty_dir):
    gold = jobs.gold_point_in_time(spark, empty_dir)
    assert gold.dtypes == list(GOLD_COLUMN_TYPES.items()) and gold.count() == 0


def test_trailing_join_is_bounded_by_window(spark):
    days = [str(date(2021, 1, 1) + timedelta(days=n)) for n in range(1_095)]
    attributes = create_small_df(
        spark, [("A", day) for day in days], to_ddl(ATTRIBUTES_SCHEMA)
    )
    loans = create_small_df(
        spark, [("A", day, 1) for day in days], to_ddl(LOANS_SCHEMA)
    )
    joined_df = join_loans_in_window(
        get_snapshot_keys(attributes), prepare_loan_records(loans)
    )
    assert joined_df.count() == 1_095 * 90 - 89 * 90 // 2
    rows = build_trailing_loan_features(attributes, loans).orderBy(DATE_COL).collect()
    assert [row.loan_rows_90d for row in rows] == [min(n + 1, 90) for n in range(1_095)]
    assert [row.days_since_first_loan for row in rows] == list(range(1_095))


def test_late_arriving_loan_rewrites_only_affected_partitions(spark, tmp_path):
    # Synthetic CSV files: snapshots for two customers, then a late loan that predates them.
    files = [
        (
            "attributes",
            "2024-06-01",
            ["A,2024-01-11,30", "B,2024-01-11,9", "B,2024-02-01,9"],
        ),
        ("loan_daily", "2024-08-01", ["A,2024-01-01,1,100,0,100"]),
    ]
    data_dir = tmp_path / "data"
    lake = tmp_path / "lake"
    for file_id, (feed, arrival_date, records) in enumerate(files):
        mtimes_before = get_parquet_mtimes(lake / "gold")
        file_metadata = {
            "file_id": file_id,
            "feed": feed,
            "received_at": parse_utc(arrival_date),
        }
        lines = [
            file_metadata | {"line_no": n, "line_text": text}
            for n, text in enumerate(records, 2)
        ]
        write_tables(data_dir, {"feed_lines": lines}, file_id)
        gold = jobs.feed_delivery_refresh(spark, str(data_dir), str(lake))
    rows = gold.orderBy("customer_id", DATE_COL).collect()
    assert [row.days_since_first_loan for row in rows] == [10, None, None]
    unchanged_files = mtimes_before.items() & get_parquet_mtimes(lake / "gold").items()
    assert {path.parent.parent.name for path, _ in unchanged_files} == {
        f"{DATE_COL}=2024-02-01"
    }
