"""Target encoding of categorical columns of any cardinality, for use in linear models.

A category's encoding (its *effect*) is the difference between its target mean and the global mean,
shrunk toward zero for rare categories. Each category gets its own value, but the model needs only
one weight per column. Training rows use out-of-fold encodings; otherwise a rare category would
leak the row's own target to the model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    coalesce,
    col,
    concat,
    count_if,
    lit,
    pmod,
    when,
    xxhash64,
)

from lendloom.operators.joins import LookupTable
from lendloom.operators.rows import melt
from lendloom.sources.files import write_parquet

NUM_FOLDS = 5

# Smoothing strength: at this row count, the category mean and the global mean have equal weight.
PRIOR_ROWS = 20

_ENCODING_SCHEMA = "column_name string, category string, effects array<array<double>>"


def encoding_column_name(column: str) -> str:
    """Return the name of the array column that holds a column's encoding for each target."""
    return f"{column}_effect"


class TargetEncoder:
    """Holds each column and category's out-of-fold encodings, followed by its full-data encoding."""

    def __init__(self, encodings: DataFrame, columns: Sequence[str], num_targets: int):
        self.columns = list(columns)
        self.targets = num_targets
        self._lookup = LookupTable(encodings, ["column_name", "category"])

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        targets: Sequence[Column],
        fold_key: str,
    ) -> TargetEncoder:
        """Fit the encoder. Targets must not be null. Rows with the same ``fold_key`` share a fold."""
        target_cols = [f"_target_{i}" for i in range(len(targets))]
        training_df = df.withColumns(
            {"_fold": _fold(fold_key), **dict(zip(target_cols, targets))}
        )
        means = [
            mean or 0.0 for mean in training_df.agg(*map(avg, target_cols)).first()
        ]
        residuals = [col(name) - mean for name, mean in zip(target_cols, means)]

        def encode_out_of_fold(fold: int) -> Column:
            is_included = col("_fold") != fold
            smoothed_count = count_if(is_included) + PRIOR_ROWS
            return array(
                *(
                    F.sum(when(is_included, r).otherwise(0)) / smoothed_count
                    for r in residuals
                )
            )

        # No row is assigned to fold NUM_FOLDS, so excluding it yields the full-data encoding.
        encodings = (
            melt(training_df, ["_fold", *target_cols], columns, "string")
            .groupBy("column_name", _category(col("value")).alias("category"))
            .agg(array(*map(encode_out_of_fold, range(NUM_FOLDS + 1))).alias("effects"))
        )
        return cls(encodings, columns, len(targets))

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        path: str,
        columns: Sequence[str],
        num_targets: int = 1,
    ) -> TargetEncoder:
        """Load an encoder written by ``save``."""
        return cls(
            spark.read.schema(_ENCODING_SCHEMA).parquet(path), columns, num_targets
        )

    def save(self, path: str) -> None:
        """Write the encodings to Parquet, with one row per column and category."""
        write_parquet(self._lookup.table, path)

    def add_to(self, df: DataFrame, fold_key: str | None = None) -> DataFrame:
        """Add each column's encodings. Unseen categories encode as zero; null is its own category.

        Pass ``fold_key`` when encoding the training data, to get out-of-fold encodings.
        """
        fold = _fold(fold_key) if fold_key else lit(NUM_FOLDS)
        default_encoding = array_repeat(lit(0.0), self.targets)
        for name in self.columns:
            encodings = self._lookup.table.filter(col("column_name") == name)
            encodings = encodings.select("category", "effects").toDF(
                "_category", "_effects"
            )
            keyed = df.withColumn("_category", _category(col(name).cast("string")))
            joined = self._lookup.part(encodings, ["_category"]).join(keyed)
            encoded = coalesce(col("_effects")[fold], default_encoding)
            df = joined.withColumn(encoding_column_name(name), encoded).drop(
                "_category", "_effects"
            )
        return df


def _fold(fold_key: str) -> Column:
    return pmod(xxhash64(fold_key), lit(NUM_FOLDS)).cast("int")


def _category(value: Column) -> Column:
    """Build a null-safe join key that distinguishes null from every string."""
    return coalesce(concat(lit("="), value), lit(""))
