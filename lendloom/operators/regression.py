"""Logistic regression using Newton's method, in a few passes over materialized data.

Spark ML's solver needs tens to hundreds of passes over a cached copy of the data, and stalls
before reaching the minimum when there are extreme outliers. Here each task reduces its partition
to a loss, a gradient and a Hessian, and only their sums are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_MAX_ITERATIONS = 500
_MIN_STEP_SIZE = 2.0**-20

# Hessian eigenvalues below this fraction of the largest are lost to floating-point rounding.
_NUMERIC_PRECISION = 1e-14


class LogisticFit(NamedTuple):
    """Result of a logistic regression fit. Only counts are set unless both classes are present."""

    rows: int
    positives: int
    intercept: float | None = None
    weights: list[float] | None = None
    means: list[float] | None = None


class _LossAggregates(NamedTuple):
    loss: float
    gradient: np.ndarray
    curvature: np.ndarray


def fit_logistic(
    train_df: DataFrame, ridge: float, prior_rows: float = 0, tolerance: float = 1e-12
) -> LogisticFit:
    """Minimise the mean logistic loss plus ``ridge`` times the sum of the squared weights.

    ``train_df`` must be materialized and contain only finite numbers: a 0/1 label followed by the
    features. ``prior_rows`` adds scale-invariant shrinkage toward zero that weakens as the row
    count grows. The fit converges when the squared Newton decrement falls below ``tolerance``.
    """
    dim = len(train_df.columns)
    weights, basis = np.zeros(dim), np.eye(dim)
    sums = _aggregate_loss(train_df, weights, basis)

    # At zero weights every predicted probability is 0.5, so the sums give the unweighted moments.
    num_rows = round(4 * sums.curvature[0, 0])
    num_positives = round(num_rows / 2 - sums.gradient[0])
    if not 0 < num_positives < num_rows:
        return LogisticFit(num_rows, num_positives)
    means = 4 * sums.curvature[0] / num_rows
    variances = np.maximum(4 * sums.curvature.diagonal() / num_rows - means**2, 0)
    penalty = np.r_[0, ridge + prior_rows * variances[1:] / (2 * num_rows)]

    best_weights = weights
    best_loss = np.inf
    step = np.zeros(dim)
    step_size = 1.0
    for _ in range(_MAX_ITERATIONS):
        loss = sums.loss / num_rows + penalty @ weights**2
        if loss < best_loss:
            gradient = sums.gradient / num_rows + basis.T @ (2 * penalty * weights)
            whitening = _whitening_matrix(
                sums.curvature / num_rows + (basis.T * 2 * penalty) @ basis
            )
            # Run later passes in the whitened basis so low-curvature directions survive rounding.
            basis = basis @ whitening
            whitened_grad = whitening.T @ gradient
            best_weights = weights
            best_loss = loss
            step = basis @ whitened_grad
            step_size = 1.0
            if whitened_grad @ whitened_grad < tolerance:
                best_weights = best_weights - step
                break
        elif step_size > _MIN_STEP_SIZE:
            step_size /= 2
        else:
            break
        weights = best_weights - step_size * step
        sums = _aggregate_loss(train_df, weights, basis)
    else:
        raise ArithmeticError(
            f"The logistic fit has not settled after {_MAX_ITERATIONS} passes."
        )
    return LogisticFit(
        num_rows,
        num_positives,
        float(best_weights[0]),
        best_weights[1:].tolist(),
        means[1:].tolist(),
    )


def _whitening_matrix(hessian: np.ndarray) -> np.ndarray:
    eigenvalues, eigenvectors = np.linalg.eigh(hessian)
    return eigenvectors / np.sqrt(
        np.maximum(eigenvalues, eigenvalues.max() * _NUMERIC_PRECISION)
    )


def _aggregate_loss(
    train_df: DataFrame, weights: np.ndarray, basis: np.ndarray
) -> _LossAggregates:
    dim = len(weights)
    buffer_size = 1 + dim + dim**2

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buffer_size)
        for batch in batches:
            label, *columns = (column.to_numpy() for column in batch.columns)
            features = np.vstack([np.ones(len(label)), *columns])
            logits = weights @ features
            loss_if_0 = np.logaddexp(0, logits)
            loss_if_1 = np.logaddexp(0, -logits)
            projected = basis.T @ features
            weighted = projected * np.exp(-(loss_if_0 + loss_if_1) / 2)
            total[0] += np.where(label == 1, loss_if_1, loss_if_0).sum()
            total[1 : 1 + dim] += projected @ (np.exp(-loss_if_1) - label)
            total[1 + dim :] += (weighted @ weighted.T).ravel()
        yield pa.record_batch({"place": np.arange(buffer_size), "total": total})

    partial_sums_df = train_df.mapInArrow(
        aggregate_partition, "place long, total double"
    )
    indices, totals = partial_sums_df.groupBy("place").sum("total").toArrow().columns
    total = np.zeros(buffer_size)
    total[indices.to_numpy()] = totals.to_numpy()
    return _LossAggregates(
        total[0], total[1 : 1 + dim], total[1 + dim :].reshape(dim, dim)
    )
