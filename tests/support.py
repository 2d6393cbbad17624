"""Test helpers for comparing Spark results with DuckDB and writing small test datasets."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

from lendloom import layouts
from lendloom.definitions import render_definition
from lendloom.session import BROADCAST_BYTES, LABEL_BYTES, ROWS_PER_FILE, ROWS_PER_TASK
from lendloom.sources.scratch import create_small_df

LAYOUTS = {
    "customer_attributes": layouts.ATTRIBUTES_SCHEMA,
    "customer_financials": layouts.FINANCIALS_SCHEMA,
    "clickstream": layouts.CLICKSTREAM_SCHEMA,
    "loan_daily": layouts.LOANS_SCHEMA,
    "financial_corrections": layouts.CORRECTIONS_SCHEMA,
    "default_labels": {
        "customer_id": "string",
        "snapshot_date": "date",
        "defaulted": "int",
    },
    "feed_lines": layouts.FEED_LINES_SCHEMA,
}

# Thresholds low enough for a few hundred rows to exercise every large-table code path.
TINY_LIMITS = {
    ROWS_PER_TASK: "20",
    BROADCAST_BYTES: "0",
    LABEL_BYTES: "60",
    ROWS_PER_FILE: "50",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with the named source table's schema. Missing columns are null."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in LAYOUTS[name].items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_tables(
    data_dir: Path, tables: Mapping[str, Sequence[Mapping]], part: int = 0
) -> str:
    """Write one Parquet part file per source table. Omitted tables get an empty file."""
    for name in LAYOUTS:
        (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        path = data_dir / f"{name}.parquet" / f"part-{part}.parquet"
        pq.write_table(make_arrow_table(name, tables.get(name, [])), path)
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in LAYOUTS:
            # Parquet statistics exclude NaN, so load through Arrow instead of scanning the files.
            conn.from_arrow(pq.read_table(Path(data_dir) / f"{name}.parquet")).create(
                name
            )
        return conn.sql(sql).to_arrow_table()


def compute_expected(data_dir: str, name: str) -> pa.Table:
    """Compute the expected result by running the named SQL definition against ``data_dir``."""
    return run_sql(data_dir, render_definition(name))


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order, with a 1e-9 tolerance for doubles."""
    actual, expected = _normalize_table(actual), _normalize_table(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected)
    ):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def create_session_with_conf(
    spark: SparkSession, conf: Mapping[str, str]
) -> SparkSession:
    """Create a session on the same SparkContext with the given config overrides."""
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


def evaluate_expression(
    spark: SparkSession, expression: Column, values: Sequence, dtype: str
) -> list:
    """Evaluate an expression with ``values`` as column ``x``, returning results in input order."""
    df = create_small_df(spark, list(enumerate(values)), f"n int, x {dtype}")
    return [value for _, value in sorted(df.select("n", expression).collect())]


def get_parquet_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of each Parquet part file under a directory."""
    return {path: path.stat().st_mtime_ns for path in directory.rglob("part-*.parquet")}


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_scanned_tables(df: DataFrame) -> set[str]:
    """Return the names of the source tables that the DataFrame scans."""
    return {
        name
        for name in LAYOUTS
        if any(f"/{name}.parquet" in path for path in df.inputFiles())
    }


def _normalize_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    dtypes = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(list(zip(table.column_names, dtypes))))


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    # Round doubles and put them last in the sort key so floating-point noise cannot reorder rows.
    indices = sorted(
        range(table.num_columns), key=lambda i: table.field(i).type == pa.float64()
    )

    def sort_key(row: tuple) -> list[str]:
        cells = (row[i] for i in indices)
        return [
            f"{cell + 0.0:.6e}" if isinstance(cell, float) else repr(cell)
            for cell in cells
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _is_close(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs
