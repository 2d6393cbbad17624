"""Document quality scoring with random-indexing word vectors and a small neural network.

Every word has a fixed, sparse, random *index vector*. Its *context vector* is the sum of its
neighbours' index vectors across the corpus, so words used in similar contexts get similar vectors.
Documents are embedded by mean pooling their word vectors and scored by a network with one hidden
layer. Temperature scaling, fitted on held-out rows, calibrates the output probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from lendloom.functions import as_column
from lendloom.llm.learning import (
    sample_labelled_docs,
    load_arrays,
    minimise_with_adam,
    save_arrays,
    sigmoid,
)
from lendloom.llm.tables import sum_partition_counts
from lendloom.llm.text import (
    distinct,
    mix64,
    get_segment_ids,
    sum_segments,
    iter_word_chunks,
)

_WORD_BITS = 15
_NUM_DIMENSIONS = 32
_NUM_NONZEROS = 2
_NUM_FEATURES = 2 * _NUM_DIMENSIONS + 3
_CALIBRATION_SHARE = 5


class QualityModel:
    """A quality classifier: context vectors, a two-layer network and a calibration temperature."""

    def __init__(
        self,
        spark: SparkSession,
        vectors: Broadcast,
        layers: list[np.ndarray],
        temperature: float,
    ):
        self.spark, self.vectors = spark, vectors
        self.layers = layers
        self.temperature = temperature

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        max_rows: int = 20_000,
        hidden_size: int = 32,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> QualityModel:
        """Fit word vectors on all texts and the network on at most ``max_rows`` labelled rows.

        ``sample_labelled_docs`` selects the rows, and every fifth is held out to fit the temperature.
        With no labels, every text scores 0.5. Other columns of either table are ignored.
        """
        vectors = docs.sparkSession.sparkContext.broadcast(
            compute_context_vectors(docs, text_col)
        )

        def embed_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [
                    row.tobytes()
                    for row in _compute_pooled_features(batch["text"], vectors.value)
                ]
                yield batch.drop_columns("text").append_column("pooled", pa.array(rows))

        sample = sample_labelled_docs(
            docs, labels, label_col, max_rows, id_col, text_col
        )
        table = sample.mapInArrow(
            embed_batches, "doc_id long, label int, pooled binary"
        ).toArrow()
        table = table.sort_by("doc_id")
        features = np.frombuffer(b"".join(table["pooled"].to_pylist())).reshape(
            -1, _NUM_FEATURES
        )
        targets = table["label"].to_numpy()
        is_holdout = np.arange(1, len(targets) + 1) % _CALIBRATION_SHARE == 0
        layers = _train(features[~is_holdout], targets[~is_holdout], hidden_size)
        temperature = fit_temperature(
            _compute_logits(features[is_holdout], layers), targets[is_holdout]
        )
        return cls(docs.sparkSession, vectors, layers, temperature)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        """Load a model written by ``save``."""
        vectors, *layers, temperature = load_arrays(spark, path)
        return cls(
            spark, spark.sparkContext.broadcast(vectors), layers, float(temperature)
        )

    def save(self, path: str) -> None:
        """Save the model as a Parquet table."""
        arrays = [self.vectors.value, *self.layers, np.array(self.temperature)]
        save_arrays(self.spark, arrays, path)

    def score(self, text: Column | str) -> Column:
        """Return the probability that a whole text is high quality, pooling long texts in chunks.

        A null or blank text pools to a zero vector and is scored normally. No other column is read,
        so duplicate rows get the same score.
        """
        vectors = self.vectors
        layers = self.layers
        temperature = self.temperature

        @arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(
                    _compute_logits(
                        _compute_pooled_features(texts, vectors.value), layers
                    )
                    / temperature
                )
            )

        # Mark the UDF nondeterministic so Spark does not run it for both a filter and the projection.
        return quality.asNondeterministic()(as_column(text).cast("string"))


def compute_context_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Return a fixed-size matrix of L2-normalised context vectors, one per word hash bucket."""
    size = _NUM_DIMENSIONS << _WORD_BITS

    def sum_neighbour_vectors(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros(size, np.int64)
        for chunk in (
            chunk
            for batch in batches
            for chunk in iter_word_chunks(batch["text"], ahead=1)
        ):
            hashes = chunk.words.hashes()
            text_idx = get_segment_ids(chunk.words.first)
            left = np.flatnonzero(text_idx[1:] == text_idx[:-1])
            row_offsets = _rows(hashes) * _NUM_DIMENSIONS
            for dimension, sign in _iter_index_vector_entries(hashes):
                np.add.at(sums, row_offsets[left] + dimension[left + 1], sign[left + 1])
                np.add.at(sums, row_offsets[left + 1] + dimension[left], sign[left])
        return sums

    texts = docs.select(docs[text_col].cast("string").alias("text"))
    sums = (
        sum_partition_counts(texts, sum_neighbour_vectors, size)
        .reshape(-1, _NUM_DIMENSIONS)
        .astype(np.float32)
    )
    return sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss, with a weak prior centred on 1."""
    temperatures = np.geomspace(0.25, 8, 101)
    margins = np.outer(1 / temperatures, logits * (2 * labels - 1))
    losses = np.logaddexp(0, -margins).sum(axis=1) + np.log(temperatures) ** 2
    return float(temperatures[losses.argmin()])


def _rows(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _WORD_BITS)).view(np.int64)


def _iter_index_vector_entries(
    hashes: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the dimension and sign of each nonzero entry, derived from the hash bits."""
    for entry in range(_NUM_NONZEROS):
        bits = (hashes >> (16 * entry) & 0xFFFF).view(np.int64)
        yield (bits >> 1) % _NUM_DIMENSIONS, (bits & 1) * 2 - 1


def _compute_pooled_features(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return each text's mean context vector, mean word-shape index vector and length features.

    A word's shape is its last byte and whether it is capitalised, which also covers words too rare
    to have a context. Length features use the word count, distinct word count and bytes per word.
    """
    context_sums, shape_sums = np.zeros((2, len(texts), _NUM_DIMENSIONS))
    n_words, n_distinct, n_bytes = np.zeros((3, len(texts)))
    seen_words = np.zeros(0, np.int64)
    for rows, words, *_, has_more in iter_word_chunks(texts):
        hashes = words.hashes()
        text_idx = get_segment_ids(words.first)
        context_sums[rows] += sum_segments(vectors[_rows(hashes)], words.first)
        is_capitalised = words.symbols[words.starts] - 65 < 26
        shape_hashes = mix64(
            words.symbols[words.ends - 1].astype(np.uint64) * 2 + is_capitalised + 1
        )
        for dimension, sign in _iter_index_vector_entries(shape_hashes):
            sums = np.bincount(
                text_idx * _NUM_DIMENSIONS + dimension, sign, shape_sums[rows].size
            )
            shape_sums[rows] += sums.reshape(-1, _NUM_DIMENSIONS)
        seen_words = distinct(
            np.append(seen_words, text_idx << 40 | (hashes >> 24).view(np.int64))
        )
        n_distinct[rows] = np.bincount(seen_words >> 40, minlength=len(words.counts))
        n_words[rows] += words.counts
        n_bytes[rows] += np.diff(words.bounds)
        seen_words = seen_words if has_more else seen_words[:0]
    n_words = np.maximum(n_words, 1)
    length_features = [
        np.log(n_words),
        n_distinct / n_words,
        np.log1p(n_bytes / n_words),
    ]
    return np.column_stack(
        [
            context_sums / n_words[:, None],
            shape_sums / n_words[:, None],
            *length_features,
        ]
    )


def _compute_logits(features: np.ndarray, layers: list[np.ndarray]) -> np.ndarray:
    w_hidden, b_hidden, w_out, b_out = layers
    return np.maximum(features @ w_hidden + b_hidden, 0) @ w_out + b_out


def _train(
    features: np.ndarray, labels: np.ndarray, hidden_size: int
) -> list[np.ndarray]:
    """Train on mini-batches of standardised features, then fold the scaling into the first layer."""
    rng = np.random.default_rng(0)
    w_hidden = rng.normal(0, _NUM_FEATURES**-0.5, (_NUM_FEATURES, hidden_size))
    layers = [w_hidden, np.zeros(hidden_size), np.zeros(hidden_size), np.zeros(1)]
    if not len(labels):
        return layers
    mean = features.mean(axis=0)
    std = features.std(axis=0) + 1e-3
    standardised = (features - mean) / std
    weight_decay = 1e-3 + 3 / len(labels)

    def compute_gradients(*weights: np.ndarray) -> list[np.ndarray]:
        w_hidden, b_hidden, w_out, b_out = weights
        batch_idx = rng.integers(0, len(labels), 256)
        activations = np.maximum(standardised[batch_idx] @ w_hidden + b_hidden, 0)
        grad_logits = (sigmoid(activations @ w_out + b_out) - labels[batch_idx]) / len(
            batch_idx
        )
        grad_hidden = np.outer(grad_logits, w_out) * (activations > 0)
        return [
            standardised[batch_idx].T @ grad_hidden + weight_decay * w_hidden,
            grad_hidden.sum(axis=0),
            activations.T @ grad_logits + weight_decay * w_out,
            grad_logits.sum(keepdims=True),
        ]

    minimise_with_adam(layers, compute_gradients, steps=1_500, rate=0.01)
    return [w_hidden / std[:, None], layers[1] - (mean / std) @ w_hidden, *layers[2:]]
