"""Tests that the read cost of a small batch does not grow with the size of the stored tables."""

from __future__ import annotations

import math
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, expr, lit, month

from lendloom.layouts import FEED_SCHEMAS
from lendloom.plans import compaction, jobs
from lendloom.session import ROWS_PER_FILE
from lendloom.sources.bloom_index import BloomIndex
from lendloom.sources.merge_table import MergeTable
from lendloom.sources.scratch import create_small_df
from lendloom.sources.sorted_table import SortedTable, Wanted
from lendloom.sources.tables import read_table
from lendloom.sources.versions import get_current_version_path, get_next_version_path
from lendloom.streaming import jobs as streams
from tests.support import assert_tables_equal, create_session_with_conf, write_tables

DAY = "2024-08-01"


def get_bytes_read(spark):
    fs_class = getattr(spark._jvm, "org.apache.hadoop.fs.FileSystem")
    return sum(stats.getBytesRead() for stats in fs_class.getAllStatistics())


def book(customer_indices, first_file_id, arrival_date, age):
    """Generate synthetic tables with one snapshot per customer, plus matching CSV feed lines."""
    keys = [
        {"customer_id": f"C{n * 7_919 % 100_003:06d}", "snapshot_date": DAY}
        for n in customer_indices
    ]
    tables = {
        "customer_attributes": [key | {"age": age} for key in keys],
        "customer_financials": [
            key | {"annual_income": key["customer_id"][1:]} for key in keys
        ],
        "loan_daily": [
            key | {"loan_id": n, "loan_amt": 1.0 * n} for n, key in enumerate(keys)
        ],
    }
    file_metadata = {
        "received_at": datetime.fromisoformat(arrival_date).replace(tzinfo=timezone.utc)
    }
    files = zip(
        range(first_file_id, first_file_id + 3),
        ["attributes", "financials", "loan_daily"],
        tables,
    )
    lines = [
        file_metadata
        | {"file_id": file_id, "feed": feed, "line_no": line_no}
        | {"line_text": ",".join(str(row.get(name, "")) for name in FEED_SCHEMAS[feed])}
        for file_id, feed, table_name in files
        for line_no, row in enumerate(tables[table_name], 2)
    ]
    return tables | {"feed_lines": lines}


@pytest.mark.parametrize(
    "job",
    [
        jobs.feed_delivery_refresh,
        streams.stream_gold_features,
        streams.stream_snapshot_join,
    ],
    ids=lambda job: job.__name__,
)
def test_batch_bytes_read_do_not_scale_with_table_size(spark, tmp_path, job):
    conf = {
        "parquet.hadoop.vectored.io.enabled": "false",
        "spark.sql.shuffle.partitions": "2",
    }
    session = create_session_with_conf(spark, {ROWS_PER_FILE: "1000", **conf})
    bytes_read = []
    for size in (8_000, 80_000):
        data_dir = tmp_path / f"data{size}"
        lake = str(tmp_path / f"lake{size}")
        job(
            session,
            write_tables(data_dir, book(range(size), 0, "2024-06-01", "30")),
            lake,
        )
        write_tables(data_dir, book(range(0, 8_000, 2_000), 3, "2024-09-01", "31"), 1)
        bytes_before = get_bytes_read(spark)
        result = job(session, str(data_dir), lake)
        bytes_read.append(get_bytes_read(spark) - bytes_before)
        assert result.count() == size + 4
    assert bytes_read[1] < 1.5 * bytes_read[0]


def test_lookup_skips_files_without_dropping_rows(either, tmp_path):
    keys = [None, "", "hot", "Ａ", "\U0001f600", *(f"k{n}" for n in range(300))]
    rows = [(key, n % 2) for n, key in enumerate(keys)] + [("hot", 0)] * 150
    rows = create_small_df(either, rows, "k string, part int")
    table = SortedTable(either, str(tmp_path / "a table"), "k", by=["part"]).write(
        rows, 20
    )
    assert_tables_equal(table.read(), rows)
    for condition, max_files in [
        ("k IS NULL", 1),
        ("k > 'z'", 2),
        ("k = 'hot'", 11),
        ("true", 99),
    ]:
        result_df = table.read(Wanted(rows.filter(condition), "k", ["part"]))
        assert len(result_df.inputFiles()) <= max_files
        assert_tables_equal(result_df.filter(condition), rows.filter(condition))
    assert table.read(Wanted(rows.limit(0), "k", ["part"])).inputFiles() == []


def test_merge_without_keys_appends_and_preserves_sort_order(spark, tmp_path):
    session = create_session_with_conf(spark, {ROWS_PER_FILE: "25"})
    table = MergeTable(session, str(tmp_path), [], max_changes=2, sorted_by="k")
    df = create_small_df(session, [(f"{n:02d}",) for n in range(40)], "k string")
    for version in (0, 1, 1, 2):
        table.merge(df, version)
    result_df = table.read(wanted=Wanted(df.filter("k = '20'"), "k"))
    assert (
        result_df.filter("k = '20'").count() == 3 and len(result_df.inputFiles()) <= 2
    )


def test_bloom_filters_skip_most_files_without_dropping_rows(either, tmp_path):
    table_path = str(tmp_path / "deliveries of loans")
    df = either.range(40_000).selectExpr(
        "nullif(id % 13000, 7) AS k", "int(id % 41) AS day"
    )
    df.filter("day < 40").repartition("day").write.partitionBy("day").parquet(
        table_path
    )
    index = BloomIndex(either, table_path, "k", str(tmp_path / "filters"))
    assert (index.update(), index.update()) == (40, 0)

    df.filter("day = 40").coalesce(1).write.partitionBy("day").parquet(
        table_path, "append"
    )
    keys_df = create_small_df(either, [(5,), (5,), (None,), (-1,)], "k int")
    for num_unindexed in (1, 0):
        result_df = index.lookup(keys_df)
        assert_tables_equal(result_df, df.filter("k = 5"))
        assert 4 + num_unindexed <= len(result_df.inputFiles()) <= 6 + num_unindexed
        assert index.update() == num_unindexed
    assert_tables_equal(index.lookup(df), df.dropna())


def test_compaction_sorts_files_and_recovers_from_failure(
    spark, sample_dir, tmp_path, monkeypatch
):
    path = str(tmp_path)
    loans = read_table(spark, sample_dir, "loan_daily")
    loans_with_month = loans.withColumn("month", month("posted_at"))
    loans_with_month.write.partitionBy("month").parquet(
        initial_path := get_next_version_path(spark, path)
    )
    with monkeypatch.context() as patch:
        failing_expr = expr("if(loan_id % 50 = 0, raise_error('stop'), balance)")
        patch.setattr(
            compaction, "stage", lambda df: df.withColumn("balance", failing_expr)
        )
        with pytest.raises(Exception, match="stop"):
            compaction.compact(spark, path)
    assert get_current_version_path(spark, path).endswith(initial_path)

    for _ in range(2):
        compacted_df = compaction.with_file_numbers(
            compaction.compact(spark, path, 1_000)
        )
        assert_tables_equal(compacted_df.drop("file_no"), loans)
        sort_key = coalesce(concat(lit("="), "customer_id"), lit(""))
        file_stats_df = compacted_df.groupBy("file_no").agg(
            F.min(sort_key), F.max(sort_key), count("*")
        )
        files = sorted(file_stats_df.collect())
        assert [file[0] for file in files] == list(range(1, len(files) + 1))
        assert all(file[2] <= next_file[1] for file, next_file in zip(files, files[1:]))
        assert max(file[3] for file in files) <= 1_000
        assert len(files) <= 2 * math.ceil(loans.count() / 1_000)
    customer_loans = loans.filter(col("customer_id") == files[9][2][1:])
    history = compaction.read_customer_history(customer_loans, path)
    assert_tables_equal(history, customer_loans)
    assert len(history.inputFiles()) == sum(
        low <= files[9][2] <= high for _, low, high, _ in files
    )
