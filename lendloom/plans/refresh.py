"""The full refresh, from the four CSV feeds to the gold table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lendloom.plans.bronze import ingest_feeds
from lendloom.plans.gold import store_gold
from lendloom.plans.silver import build_silver
from lendloom.sources.files import write_parquet
from lendloom.sources.tables import bronze_paths


@dataclass(frozen=True)
class Lake:
    """Storage paths for each layer. ``bronze`` can be passed to any job as its data directory."""

    bronze: str
    silver: str
    gold: str
    fit: str

    @classmethod
    def under(cls, root: str) -> Lake:
        """Return paths with each layer in its own subdirectory of ``root``."""
        return cls(f"{root}/bronze", f"{root}/silver", f"{root}/gold", f"{root}/fit")


def refresh(
    spark: SparkSession,
    csv_paths: Mapping[str, str],
    lake: Lake,
    infer_types: bool = True,
    exact: bool = False,
    line_end: str | None = None,
) -> DataFrame:
    """Rebuild every layer from the CSV paths, keyed by feed name, and return the gold table.

    Each layer is fully overwritten before the next reads it, so the refresh is idempotent:
    rerunning after a failure at any point produces complete layers without duplicating rows.
    """
    bronze = ingest_feeds(
        spark, csv_paths, bronze_paths(lake.bronze), infer_types, line_end
    )
    write_parquet(build_silver(bronze), lake.silver)
    return store_gold(spark, lake.silver, lake.gold, lake.fit, exact)
