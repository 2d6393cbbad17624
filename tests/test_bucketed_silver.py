"""Test incremental updates and reads of the bucketed silver store."""

from __future__ import annotations

import pytest
from lendloom.plans.bucketed_silver import BucketedSilver
from lendloom.sources.tables import Bronze
from tests.support import (
    write_tables,
)


def test_snapshot_is_retained_when_skewed_key_rows_are_removed(strained, tmp_path):
    key = {"customer_id": "K1", "snapshot_date": "2024-01-01"}
    tables = {
        "customer_attributes": [key, {"age": "30"}],
        "customer_financials": [{**key, "num_bank_accounts": n} for n in range(90)],
    }
    bronze = Bronze.read(strained, write_tables(tmp_path / "data", tables))
    silver = BucketedSilver(strained, str(tmp_path / "silver"))
    silver.store(bronze)
    assert silver.layout().split_sides == [1] and silver.read().count() == 91

    silver.store(
        bronze._replace(financials=bronze.financials.limit(0)), changed=["financials"]
    )
    assert silver.layout().split_sides == [] and silver.read().count() == 2


def test_rejects_unknown_feed(spark, empty_dir, tmp_path):
    with pytest.raises(ValueError, match="loans"):
        BucketedSilver(spark, str(tmp_path)).store(
            Bronze.read(spark, empty_dir), ["loans"]
        )
