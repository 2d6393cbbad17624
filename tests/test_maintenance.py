"""Tests for table updates: out-of-order batches, idempotency and failure recovery."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr

from lendloom.layouts import KEY_COLS
from lendloom.plans import corrections, jobs, publishing
from lendloom.plans.gold import read_gold
from lendloom.sources.files import replace_date_range, write_partitioned
from lendloom.sources.merge_table import MergeTable
from lendloom.sources.scratch import get_scratch_dir, create_small_df, stage
from lendloom.sources.tables import read_table
from lendloom.sources.versions import get_current_version_path
from tests.support import (
    assert_tables_equal,
    compute_expected,
    physical_plan,
    get_parquet_mtimes,
)


def make_key_value_df(spark, *rows):
    return create_small_df(spark, rows, "k string, v int")


def read_sorted_rows(table):
    return sorted(map(tuple, table.read().collect()), key=repr)


def test_merge_replaces_all_rows_with_matching_keys(either, tmp_path):
    table = MergeTable(either, str(tmp_path), ["k"], max_changes=3)
    table.replace(
        make_key_value_df(either, ("a", 1), ("a", 2), ("b", 1), (None, 1), (None, 1))
    )
    table.merge(make_key_value_df(either, ("a", 3), ("c", 1)))
    table.merge(make_key_value_df(either, ("c", 2), ("c", 2)))
    expected = [("a", 3), ("b", 1), ("c", 2), ("c", 2), (None, 1), (None, 1)]
    assert read_sorted_rows(table) == expected
    assert table.superseded() == []

    table.merge(make_key_value_df(either))
    assert read_sorted_rows(table) == expected
    assert len(table.superseded()) == 4


def test_small_merges_do_not_rewrite_or_scan_unaffected_data(spark, tmp_path):
    df = spark.range(200_000).selectExpr(
        "id AS k", "hash(id) AS v", "int(id % 4) AS part"
    )
    table = MergeTable(
        spark, str(tmp_path), ["k"], df.schema, max_changes=8, by=["part"]
    )
    table.replace(df)
    base_mtimes = get_parquet_mtimes(tmp_path)
    for n in range(34):
        table.merge(create_small_df(spark, [(4 * (n % 20), -n, 0)], df.schema))
    new_files = get_parquet_mtimes(tmp_path).keys() - base_mtimes.keys()
    assert base_mtimes.items() <= get_parquet_mtimes(tmp_path).items()
    assert {path.parent.name for path in new_files} == {"part=0"}
    assert (
        sum(path.stat().st_size for path in new_files)
        < sum(p.stat().st_size for p in base_mtimes) / 10
    )
    assert len(table.read().inputFiles()) <= len(base_mtimes) + 8

    partition_df = table.read(col("part") == 0)
    assert "PartitionFilters: [isnotnull(part" in physical_plan(partition_df)
    latest_values = {4 * (n % 20): -n for n in range(34)}
    assert (
        dict(partition_df.filter("k < 80").select("k", "v").collect()) == latest_values
    )
    assert table.read().count() == 200_000


def test_failed_write_preserves_published_and_serving_tables(
    spark, sample_dir, tmp_path
):
    jobs.gold_publish_gate(spark, sample_dir, str(tmp_path))
    published_path = str(tmp_path / "published")
    serving_path = str(tmp_path / "serving")
    gold = read_gold(spark, get_current_version_path(spark, published_path))
    expected_counts = (
        gold.count(),
        publishing.write_serving_table(gold, serving_path).count(),
    )

    # No validation check reads this column, so the error is raised during the write.
    failing_df = gold.withColumn(
        "fe_1", expr("if(fe_2 IS NULL, 0, raise_error('stop'))")
    )
    with pytest.raises(Exception, match="stop"):
        publishing.validate_and_publish(
            failing_df, published_path, str(tmp_path / "quarantine")
        )
    with pytest.raises(Exception, match="stop"):
        publishing.write_serving_table(failing_df, serving_path)
    current_dfs = (
        spark.read.parquet(get_current_version_path(spark, path))
        for path in [published_path, serving_path]
    )
    assert tuple(df.count() for df in current_dfs) == expected_counts

    publishing.write_serving_table(gold.limit(1), serving_path)
    assert (
        spark.read.parquet(get_current_version_path(spark, serving_path)).count() == 1
    )


def test_merge_is_atomic_and_idempotent(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), ["k"])
    with pytest.raises(FileNotFoundError):
        table.read()
    table.merge(make_key_value_df(spark, ("a", 1)), version=0)
    failing_df = spark.range(8).selectExpr(
        "'a' AS k", "CAST(raise_error('stop') AS INT) AS v"
    )
    with pytest.raises(Exception, match="stop"):
        table.merge(failing_df, version=1)
    assert read_sorted_rows(table) == [("a", 1)]
    table.merge(make_key_value_df(spark, ("a", 2)), version=1)
    table.merge(make_key_value_df(spark, ("a", 1)), version=0)
    assert read_sorted_rows(table) == [("a", 2)]


def test_corrections_handle_out_of_order_and_replayed_batches(
    spark, awkward_dir, tmp_path
):
    table = MergeTable(spark, str(tmp_path / "financials"), KEY_COLS)
    quarantine = MergeTable(spark, str(tmp_path / "quarantine"), ["correction_id"])
    corrections.store_financials(
        table, read_table(spark, awkward_dir, "customer_financials")
    )
    corrections_df = read_table(spark, awkward_dir, "financial_corrections")
    is_recent = col("issued_at") >= jobs.INCREMENT_START
    for batch_filter in [is_recent, ~is_recent, ~is_recent]:
        corrections.merge_corrections(
            table, quarantine, corrections_df.filter(batch_filter)
        )
    assert_tables_equal(
        corrections.read_current_financials(table),
        compute_expected(awkward_dir, "financials_upsert"),
    )
    assert_tables_equal(
        quarantine.read(), corrections_df.filter(~corrections.has_key()).distinct()
    )


def test_replace_date_range_clears_partitions_without_new_rows(spark, tmp_path):
    days = [date(2024, 1, day) for day in (1, 2, 3)]
    initial_df = create_small_df(spark, [(1, day) for day in days], "v int, day date")
    write_partitioned(initial_df, str(tmp_path), "day")
    rebuilt_df = create_small_df(spark, [(2, days[0])], "v int, day date")
    result_df = replace_date_range(rebuilt_df, str(tmp_path), "day", days[0], days[1])
    assert sorted(map(tuple, result_df.collect())) == [(1, days[2]), (2, days[0])]


def test_rows_are_published_or_quarantined_by_date(spark, sample_dir, tmp_path):
    report = jobs.gold_publish_gate(spark, sample_dir, str(tmp_path)).collect()
    for table_name, is_published in [("published", True), ("quarantine", False)]:
        df = read_gold(
            spark, get_current_version_path(spark, str(tmp_path / table_name))
        )
        date_counts = df.groupBy("snapshot_date").count().collect()
        expected = {
            row.date_label: row.row_count
            for row in report
            if row.published == is_published
        }
        assert (
            expected
            and {str(day or "undated"): count for day, count in date_counts} == expected
        )


def test_intermediate_results_are_written_to_checkpoint_dir(spark, awkward_dir):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert Path(get_scratch_dir(spark)) == checkpoint_dir
    for staged_df in [jobs.clean_financials(spark, awkward_dir), stage(spark.range(3))]:
        assert staged_df.inputFiles() and all(
            str(checkpoint_dir) in path for path in staged_df.inputFiles()
        )
