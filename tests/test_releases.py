"""Tests for auditing table versions using metrics collected during the write."""

from __future__ import annotations

from lendloom.quality.releases import AuditedTable
from tests.support import assert_tables_equal

VALID_COLUMN_EXPRS = {name: "double(id + 1)" for name in "abcde"}


def submit(table, feature_exprs, num_rows=100):
    aliased_exprs = [f"{expr} AS {name}" for name, expr in feature_exprs.items()]
    df = table.spark.range(num_rows).selectExpr("id % 3 AS day", *aliased_exprs)
    audit_rows = table.submit(df, "day", list(feature_exprs)).collect()
    findings = {row.column_name: row.finding for row in audit_rows if row.finding}
    assert {row.is_released for row in audit_rows} == {not findings}
    return df, audit_rows[0].version, findings


def test_degraded_version_is_blocked_until_manually_released(either, tmp_path):
    table = AuditedTable(either, str(tmp_path))
    valid_df, first_version, findings = submit(table, VALID_COLUMN_EXPRS)
    assert findings == {}

    # Inject a different data quality issue into each column; e stays within tolerance.
    degraded_exprs = {
        "a": "CASE WHEN id < 3 THEN NULL WHEN id < 6 THEN double('NaN') ELSE id END",
        "b": "double(id div 6)",
        "c": "7D",
        "e": "if(id < 5, NULL, double(id))",
        "added": "double(NULL)",
    }
    expected = {
        "a": "more_missing",
        "b": "more_zeros",
        "c": "turned_constant",
        "d": "column_lost",
    }
    for _ in range(2):
        degraded_df, blocked_version, findings = submit(table, degraded_exprs)
        assert findings == expected
    assert_tables_equal(table.read(), valid_df)

    table.release(blocked_version)
    assert_tables_equal(table.read(), degraded_df)
    table.release(first_version)
    assert_tables_equal(table.read(), valid_df)


def test_row_count_audit_allows_growth_from_empty_and_blocks_large_drops(
    spark, tmp_path
):
    table = AuditedTable(spark, str(tmp_path))
    assert not table.is_released()
    for submitted_count, released_count in [
        (0, 0),
        (100, 100),
        (94, 100),
        (0, 100),
        (95, 95),
    ]:
        *_, findings = submit(table, VALID_COLUMN_EXPRS, submitted_count)
        assert set(findings.values()) == (
            set() if submitted_count == released_count else {"rows_lost"}
        )
        assert table.read().count() == released_count
