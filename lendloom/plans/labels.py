"""Join credit bureau default labels to snapshots. There is at most one label per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from lendloom.layouts import KEY_COLS
from lendloom.operators.joins import join_entity
from lendloom.plans.silver import build_silver
from lendloom.sources.files import read_parquet
from lendloom.sources.tables import Bronze, read_table

LABEL = "defaulted"


def has_label() -> Column:
    """Return a predicate matching rows with a valid default label (0 or 1)."""
    return col(LABEL).isin(0, 1)


def load_labelled_silver(
    spark: SparkSession, data_dir: str, silver_path: str | None = None
) -> DataFrame:
    """Return the rows of ``load_silver`` joined to their labels, with null where unmatched."""
    labels = read_table(spark, data_dir, "default_labels").select(*KEY_COLS, LABEL)
    if silver_path:
        return join_entity(read_parquet(spark, silver_path), labels, KEY_COLS)
    return build_silver(Bronze.read(spark, data_dir), extras=[labels])
