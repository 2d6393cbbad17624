"""Test schema evolution when ingesting synthetic CSV files."""

from __future__ import annotations

import pytest

from lendloom.plans import evolution
from lendloom.plans.evolution import EvolvingTable
from lendloom.sources.files import write_parquet
from tests.support import get_parquet_mtimes


def test_ingests_each_file_exactly_once_using_its_header(either, tmp_path, monkeypatch):
    (input_dir := tmp_path / "in box").mkdir()
    table = EvolvingTable(
        either, str(tmp_path / "table"), {"ID": "string", "amount": "double"}
    )

    def ingest(**files):
        for name, text in files.items():
            (input_dir / f"{name} [1].csv").write_text(text)
        return table.land(f"{input_dir}/*")

    assert ingest() == 0 and table.read().count() == 0
    assert (
        ingest(a="id,amount\n007,1.5\n007,1.5\n", b='AMOUNT,Id\njunk,"x,y"\n', c="")
        == 3
    )
    initial_mtimes = get_parquet_mtimes(tmp_path / "table")

    def fail_on_rows_write(df, path):
        return pytest.fail() if path.endswith("rows") else write_parquet(df, path)

    with monkeypatch.context() as patch, pytest.raises(pytest.fail.Exception):
        patch.setattr(evolution, "write_parquet", fail_on_rows_write)
        ingest(d="Line.No,id\n2,d\n3\n", e="id,line.no,note\n")
    assert ingest(f="id,LINE.NO\nf,9000000000,surplus\n") == 1 and ingest() == 0

    ingested_df = table.read().drop("source_file")
    assert ingested_df.dtypes[2:] == [("line.no", "bigint"), ("note", "string")]
    assert sorted((row[:3] for row in ingested_df.collect()), key=repr) == [
        ("007", 1.5, None),
        ("007", 1.5, None),
        ("d", None, 2),
        ("f", None, 9_000_000_000),
        ("x,y", None, None),
        (None, None, 3),
    ]
    assert initial_mtimes.items() <= get_parquet_mtimes(tmp_path / "table").items()
    malformed = sorted(
        (file.split("/")[-1][0], line) for file, line in table.misfits().collect()
    )
    assert malformed == [("b", 'junk,"x,y"'), ("d", "3"), ("f", "f,9000000000,surplus")]


def test_type_mismatch_in_added_column_preserves_raw_line(spark, tmp_path):
    table = EvolvingTable(spark, str(tmp_path / "table"), {"id": "string"})
    assert table.misfits().count() == 0
    for name, fee in [("a", "2"), ("b", "2.5")]:
        (tmp_path / f"{name}.csv").write_text(f"id,fee\n{name},{fee}\n")
        table.land(f"{tmp_path}/*.csv")
    assert dict(table.read().select("id", "fee").collect()) == {"a": 2, "b": None}
    assert [row.line_text for row in table.misfits().collect()] == ["b,2.5"]
