"""Test bucketed tables, metrics observed during writes, and incremental monthly gold loads."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql.functions import col

from lendloom.layouts import CUSTOMER_COL, DATE_COL, KEY_COLS
from lendloom.models.terms import assemble_features
from lendloom.plans import jobs, monthly_store
from lendloom.plans.bucketed_silver import BucketedSilver
from lendloom.plans.monthly_store import MonthlyStore
from lendloom.quality.observed import write_with_metrics
from lendloom.sources.tables import Bronze
from tests.support import (
    assert_tables_equal,
    physical_plan,
    create_session_with_conf,
    get_parquet_mtimes,
    write_tables,
)


def test_bucketed_tables_join_without_shuffle_across_sessions(
    spark, sample_dir, tmp_path
):
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    write_session = create_session_with_conf(spark, no_broadcast_conf)
    read_session = create_session_with_conf(spark, no_broadcast_conf)
    plan = physical_plan(
        jobs.silver_bucketed_join(write_session, sample_dir, str(tmp_path))
    )
    assert plan.count("SortMergeJoin") == 3 and "Exchange" not in plan

    clicks_df, loans_df = map(
        BucketedSilver(read_session, f"{tmp_path}/bucketed").table, Bronze._fields[2:]
    )
    joined_df = clicks_df.join(loans_df, KEY_COLS)
    assert "Exchange" not in physical_plan(joined_df) and joined_df.count() > 0
    assert read_session.catalog.listTables() == []


def test_write_with_metrics_scans_input_once(spark, tmp_path):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    value_expr = "array(NULL, 0D, double('NaN'), -2D, 7D)[int(id % 5)] AS `a.b`"
    df = (
        spark.range(100)
        .mapInArrow(count_rows, "id long")
        .selectExpr("id % 3 AS day", value_expr)
    )
    metrics_df = write_with_metrics(df, str(tmp_path), "day", ["a.b"])
    assert (
        tuple(metrics_df.first()) == ("a.b", 100, 20, 20, 20, -2.0, 7.0)
        and rows_scanned.value == 100
    )


def test_session_can_apply_models_after_write_with_metrics(spark, tmp_path):
    df = spark.range(8, numPartitions=1).selectExpr("id % 2 AS label", "id AS x")
    write_with_metrics(df, str(tmp_path), "label", ["x"])
    train_df = df.select("label", assemble_features([col("x")]))
    assert (
        len(LogisticRegression(maxIter=1).fit(train_df).transform(train_df).collect())
        == 8
    )


def test_incremental_append_matches_full_build_without_reading_existing_gold(
    spark, awkward_dir, tmp_path, monkeypatch
):
    store = MonthlyStore(spark, str(tmp_path))
    bronze = Bronze.read(spark, awkward_dir)
    store.append(bronze, date(2024, 9, 30))
    original_contents = {
        path: path.read_bytes()
        for path in get_parquet_mtimes(tmp_path / "monthly_gold")
    }
    # Corrupt the existing gold files so that any attempt to read them fails.
    for path in original_contents:
        path.write_bytes(b"spoiled")
    with monkeypatch.context() as patch, pytest.raises(pytest.fail.Exception):
        patch.setattr(monthly_store, "first_loan_dates", lambda _: pytest.fail())
        store.append(bronze, date(2024, 10, 1))
    for month in (10, 10, 12):
        store.append(bronze, date(2024, month, 1))
    assert [run.month for run in store.runs()] == [9, 10, 12]
    for path, content in original_contents.items():
        assert path.read_bytes() == b"spoiled"
        path.write_bytes(content)

    mtimes_before = get_parquet_mtimes(tmp_path)
    incremental_df = jobs.gold_point_in_time_append(spark, awkward_dir, str(tmp_path))
    assert get_parquet_mtimes(tmp_path) == mtimes_before
    assert_tables_equal(incremental_df, jobs.gold_point_in_time(spark, awkward_dir))


def test_multi_month_append_scans_once_and_keeps_edge_case_rows(
    spark, tmp_path, monkeypatch
):
    def make_loan(customer_id, snapshot_date, month_posted=None):
        posted_at = month_posted and datetime(
            2024, month_posted, 9, tzinfo=timezone.utc
        )
        return {
            CUSTOMER_COL: customer_id,
            DATE_COL: snapshot_date,
            "loan_amt": 5.0,
            "posted_at": posted_at,
        }

    # Synthetic data: customer A's earliest loan row arrives in November, which has no snapshots.
    keys = [
        ("A", "2024-09-11"),
        ("A", "2024-10-01"),
        ("A", "2024-10-01"),
        ("A", "2024-12-01"),
    ]
    keys += [("B", "2024-12-01"), (None, "2024-12-01"), ("A", None)]
    snapshot_rows = [dict(zip(KEY_COLS, key)) for key in keys]
    loans = [
        make_loan("A", "2024-09-01"),
        make_loan("A", "2024-10-01", 10),
        make_loan("A", "2024-08-01", 11),
    ]
    loans += [
        make_loan("A", "junk", 8),
        make_loan("B", None, 9),
        make_loan(None, "2024-12-01"),
        loans[1],
    ]
    snapshot_tables = dict.fromkeys(
        ["customer_attributes", "customer_financials", "clickstream"], snapshot_rows
    )
    data_dir = write_tables(tmp_path / "data", snapshot_tables | {"loan_daily": loans})
    bronze = Bronze.read(spark, data_dir)
    rows_scanned = spark.sparkContext.accumulator(0)
    MonthlyStore(spark, str(tmp_path)).append(bronze, date(2024, 9, 30))

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    instrumented_dfs = [df.mapInArrow(count_rows, df.schema) for df in bronze[1:]]
    monkeypatch.setattr(
        Bronze, "read", lambda *_: Bronze(bronze.attributes, *instrumented_dfs)
    )
    gold_df = jobs.gold_point_in_time_append(spark, data_dir, str(tmp_path))
    result_df = gold_df.orderBy(DATE_COL, CUSTOMER_COL).select(
        CUSTOMER_COL, "has_loans", "days_since_first_loan"
    )
    expected = [
        ("A", 0, 10),
        ("A", 1, 30),
        (None, 0, None),
        ("A", 0, 122),
        ("B", 0, None),
    ]
    assert list(map(tuple, result_df.collect())) == expected
    first_loans_df = spark.read.parquet(f"{tmp_path}/runs/2024-12-01/first_loans")
    assert sorted(map(tuple, first_loans_df.collect())) == [
        ("A", date(2024, 8, 1)),
        ("B", None),
    ]
    assert rows_scanned.value == 2 * len(snapshot_rows) + len(loans)


def test_empty_input_appends_no_rows(spark, empty_dir):
    assert jobs.gold_point_in_time_append(spark, empty_dir).count() == 0
