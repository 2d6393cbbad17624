"""Shared text classifier utilities: labelled sampling, an Adam optimiser and model persistence."""

from __future__ import annotations

import io
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, xxhash64

from lendloom.llm.tables import documents, settle
from lendloom.sources.files import read_parquet, write_parquet
from lendloom.sources.scratch import create_small_df

NUM_FIT_TASKS = 8


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Sample up to ``max_rows`` documents by hash, returning ``doc_id``, ``label`` and ``text``.

    Labels other than 0 and 1 are ignored, as are labels with no matching document. An id with
    conflicting labels resolves to 1, and an id with several texts uses the lexicographic maximum.
    """
    texts = documents(docs, id_col, text_col)
    valid_labels = labels.select(
        labels[id_col].cast("long").alias("doc_id"),
        labels[label_col].cast("int").alias("label"),
    ).filter("label IN (0, 1)")
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    valid_labels = settle(
        valid_labels.join(texts.select("doc_id"), "doc_id", "left_semi")
    )
    # Pre-filter to the lowest hashes so that only about twice max_rows rows are sorted.
    fraction = (2 * max_rows + 100) / max(valid_labels.count(), 1)
    id_hash = xxhash64("doc_id")
    sampled_labels = (
        valid_labels.filter(id_hash <= (2 * fraction - 1) * 2.0**63)
        .orderBy(id_hash, "doc_id")
        .limit(max_rows)
    )
    grouped = texts.join(broadcast(settle(sampled_labels)), "doc_id").groupBy(
        "doc_id", "label"
    )
    return settle(grouped.agg(F.max("text").alias("text"))).coalesce(NUM_FIT_TASKS)


def save_arrays(spark: SparkSession, arrays: Sequence[np.ndarray], path: str) -> None:
    """Save a model's arrays as a Parquet table, one row per array, serialised in ``.npy`` format."""
    buffers = [io.BytesIO() for _ in arrays]
    for buffer, array in zip(buffers, arrays):
        np.save(buffer, array, allow_pickle=False)
    rows = [(index, buffer.getvalue()) for index, buffer in enumerate(buffers)]
    write_parquet(create_small_df(spark, rows, "number int, array binary"), path)


def load_arrays(spark: SparkSession, path: str) -> list[np.ndarray]:
    """Load the arrays written by ``save_arrays``, in their original order."""
    table = read_parquet(spark, path).toArrow().sort_by("number")
    return [np.load(io.BytesIO(data)) for data in table["array"].to_pylist()]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def minimise_with_adam(
    weights: Sequence[np.ndarray],
    grad_fn: Callable[..., Sequence[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Update the weights in place with Adam, decaying the learning rate linearly toward zero."""
    first_moments = [np.zeros_like(weight) for weight in weights]
    second_moments = [np.zeros_like(weight) for weight in weights]
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - step / (steps + 1)) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for weight, m, v, grad in zip(
            weights, first_moments, second_moments, grad_fn(*weights)
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            weight -= step_size * m / (np.sqrt(v) + 1e-8)
