"""Single-pass means, covariances and correlations of many integer columns."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SUM_FIELDS = ["rows", "total", "squares", "products"]
_INTEGER_TYPES = {"tinyint", "smallint", "int"}


@dataclass(frozen=True)
class PairwiseMoments:
    """Sufficient statistics for each column pair ``a``, ``b``, over rows where both are non-null.

    The fields are the row count and the sums of a, a squared and a times b. All are exact
    integers, so results do not depend on row order and a constant column has exactly zero variance.
    """

    rows: np.ndarray
    total: np.ndarray
    squares: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> PairwiseMoments:
        """Compute the moments. Each partition emits one row of partial sums per column pair."""
        selected_df = df.select(*columns)
        invalid_columns = [
            name for name, dtype in selected_df.dtypes if dtype not in _INTEGER_TYPES
        ]
        if invalid_columns:
            raise TypeError(f"The columns {invalid_columns} are not 32-bit integers.")
        num_cols, fields = len(columns), _SUM_FIELDS

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(fields), num_cols, num_cols), dtype=object)
            for batch in batches:
                not_null = np.column_stack(
                    [c.is_valid() for c in batch.columns]
                ).astype(float)
                values = np.column_stack(
                    [c.fill_null(0) for c in batch.columns]
                ).astype(float)
                # Use doubles for speed, but only if no sum can exceed 2**53 and lose precision.
                is_exact = np.abs(values).max(initial=0) ** 2 * len(values) < 2**53
                if not is_exact:
                    not_null, values = (
                        m.astype(np.int64).astype(object) for m in (not_null, values)
                    )
                masked_sums = [
                    factor.T @ not_null for factor in (not_null, values, values**2)
                ]
                batch_sums = np.stack([*masked_sums, values.T @ values])
                sums += (
                    batch_sums.astype(np.int64).astype(object)
                    if is_exact
                    else batch_sums
                )
            arrays = [
                pa.array(matrix.ravel().tolist(), pa.decimal128(38, 0))
                for matrix in sums
            ]
            yield pa.record_batch(
                [pa.array(range(num_cols * num_cols)), *arrays], ["pair", *fields]
            )

        schema = ", ".join(
            ["pair bigint", *(f"{name} decimal(38, 0)" for name in fields)]
        )
        totals = (
            selected_df.mapInArrow(compute_partial_sums, schema)
            .groupBy("pair")
            .agg(*map(F.sum, fields))
        )
        sums = np.zeros((len(fields), num_cols * num_cols), dtype=object)
        for pair, *pair_sums in totals.collect():
            sums[:, pair] = [int(value) for value in pair_sums]
        return cls(*sums.reshape(-1, num_cols, num_cols))

    def correlation(self, a: int, b: int) -> float | None:
        """Return the Pearson correlation, or None if either column is constant on the shared rows."""
        scaled_var = self.rows * self.squares - self.total**2
        var_product = scaled_var[a, b] * scaled_var[b, a]
        return (
            max(-1.0, min(1.0, self._scatter()[a, b] / math.sqrt(var_product)))
            if var_product
            else None
        )

    def mean(self) -> np.ndarray:
        """Return each column's mean, or 0 for a column with no non-null values."""
        return (self.total / np.maximum(self.rows, 1)).diagonal().astype(float)

    def covariance(self) -> np.ndarray:
        """Return the sample covariance matrix, with 0 where a pair shares fewer than two rows."""
        return (self._scatter() / np.maximum(self.rows * (self.rows - 1), 1)).astype(
            float
        )

    def _scatter(self) -> np.ndarray:
        return self.rows * self.products - self.total * self.total.T
