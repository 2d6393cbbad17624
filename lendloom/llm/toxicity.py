"""Toxicity scoring with character n-grams scaled by naive Bayes log-count ratios.

The ratios measure how much more likely an n-gram is in toxic text. A logistic regression on the
scaled features then corrects for correlated n-grams (Wang and Manning, 2012). N-gram weights are
stored in a hash-indexed table (the hashing trick), and every occurrence is counted.

The regression is trained by dual coordinate ascent on shards of the labelled rows in parallel, and
the shard weights are averaged. Only the weight table is collected, never per-document features.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, count_if, greatest, length, lit

from lendloom.functions import as_column
from lendloom.llm.learning import (
    NUM_FIT_TASKS,
    sample_labelled_docs,
    load_arrays,
    save_arrays,
    sigmoid,
)
from lendloom.llm.tables import hash_bucket, get_num_buckets, sum_partition_counts
from lendloom.llm.text import (
    iter_character_chunks,
    get_segment_ids,
    mark_segment_starts,
    sum_segments,
)

NGRAM_ORDERS = (3, 5, 7)
SLOT_BITS = 21
# Rates are normalised to this many characters. Shorter texts are treated as padded to this length.
TYPICAL_CHARS = 500
# The chi-squared statistic at which a log-count ratio is shrunk by half.
SHRINKAGE_STRENGTH = 20

_SHARD_CHARS = 4_000_000
_EPOCHS = 6
# Rates and weights are summed as integer multiples of this unit, so sums are order-independent.
_FIXED_POINT_UNIT = 2.0**-24


class ToxicityModel:
    """Linear toxicity classifier with one weight per hashed n-gram and a bias."""

    def __init__(self, spark: SparkSession, weights: np.ndarray, bias: float):
        self.spark, self.bias = spark, float(bias)
        self.weights = spark.sparkContext.broadcast(
            weights.astype(np.float32, copy=False)
        )

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "toxic",
        max_rows: int = 20_000,
        ridge: float = 1.0,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> ToxicityModel:
        """Train on at most ``max_rows`` labelled documents, selected by ``sample_labelled_docs``.

        Texts are not truncated, and other columns of either table are ignored. With no labels or
        only one class, every text is scored as the toxic label rate, smoothed with a prior of 0.1.
        """
        spark = docs.sparkSession
        sample = sample_labelled_docs(
            docs, labels, label_col, max_rows, id_col, text_col
        )
        agg_exprs = count("*"), count_if(col("label") == 1), F.sum(length("text"))
        num_rows, num_toxic, num_chars = sample.agg(*agg_exprs).first()
        prior = math.log((num_toxic + 0.1) / (num_rows - num_toxic + 0.9))
        if num_toxic in (0, num_rows):
            return cls(spark, np.zeros(1 << SLOT_BITS), prior)
        ratios = spark.sparkContext.broadcast(
            compute_log_count_ratios(sample, num_rows - num_toxic, num_toxic)
        )

        def train_partition(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
            weight_sums = np.zeros(1 << SLOT_BITS, np.int64)
            for examples in _iter_shard_examples(batches, ratios.value):
                weights = _fit_logistic_regression(examples, prior, ridge) * (
                    len(examples) / num_rows
                )
                weight_sums += np.rint(weights / _FIXED_POINT_UNIT).astype(np.int64)
            return weight_sums

        shard = hash_bucket(
            get_num_buckets(num_chars, _SHARD_CHARS), "doc_id", "label"
        ).cast("int")
        sharded_df = sample.withColumn("shard", shard).repartitionById(
            NUM_FIT_TASKS, "shard"
        )
        sharded_df = sharded_df.sortWithinPartitions("shard", "doc_id")
        weights = sum_partition_counts(
            sharded_df,
            train_partition,
            1 << SLOT_BITS,
            lambda sums: sums * _FIXED_POINT_UNIT,
        )
        bias = prior + weights[0]
        weights *= ratios.value
        ratios.destroy()
        return cls(spark, weights, bias)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load a model written by ``save``."""
        return cls(spark, *load_arrays(spark, path))

    def save(self, path: str) -> None:
        """Save the model as a Parquet table."""
        save_arrays(self.spark, [self.weights.value, np.array(self.bias)], path)

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic, processing long texts in 1 MB chunks.

        Case, digits and punctuation are ignored. A null or empty text has no n-grams and is scored
        on the bias alone. No other column is read, so duplicate rows get the same score.
        """
        weights, bias = self.weights, self.bias

        @arrow_udf("double")
        def toxicity(texts: pa.Array, scales: pa.Array) -> pa.Array:
            weight_sums = np.zeros(len(texts))
            for row_slice, slots, bounds in iter_ngram_slots(texts):
                weight_sums[row_slice] += sum_segments(
                    weights.value.take(slots), bounds
                )
            return pa.array(sigmoid(weight_sums * scales.to_numpy() + bias))

        text = as_column(text).cast("string")
        # Mark the UDF nondeterministic, or Spark evaluates it for a filter and again for the result.
        return toxicity.asNondeterministic()(text, _length_scale(text))


def iter_ngram_slots(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield the row slice, n-gram hash slots and text boundaries for each chunk and n-gram order.

    Each character gets the slot of the n-gram ending at it. Slot 0 marks n-grams that would start
    before the beginning of their text, and has zero weight.
    """
    carryover = np.zeros(0, np.uint32)
    for row_slice, code_points, bounds, text_continues in iter_character_chunks(
        texts, str.isalpha
    ):
        code_points = np.append(carryover, code_points)
        hashes = np.zeros(len(code_points) + 1, np.uint32)
        for order in range(1, max(NGRAM_ORDERS) + 1):
            hashes[1:] = (hashes[:-1] + code_points) * np.uint32(0x9E3779B1)
            if order in NGRAM_ORDERS:
                slots = np.maximum(hashes[1:] >> (32 - SLOT_BITS), 1).view(np.int32)
                incomplete_idx = (bounds[:-1, None] + np.arange(order - 1)).ravel()
                slots[incomplete_idx[incomplete_idx < len(slots)]] = 0
                yield row_slice, slots[len(carryover) :], bounds
        carryover = (
            code_points[-max(NGRAM_ORDERS) :] if text_continues else carryover[:0]
        )


def compute_log_count_ratios(sample: DataFrame, clean: int, toxic: int) -> np.ndarray:
    """Return the log ratio of each n-gram's mean rate in toxic texts to that in clean texts.

    ``clean`` and ``toxic`` are the document counts per class. Both rates get the same smoothing,
    and ratios with a low chi-squared statistic are shrunk towards zero.
    """

    def sum_rates(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros(2 << SLOT_BITS, np.int64)
        for batch in batches:
            labels = batch["label"].to_numpy()
            fixed_point_scales = np.rint(
                batch["scale"].to_numpy() / _FIXED_POINT_UNIT
            ).astype(np.int64)
            for row_slice, slots, bounds in iter_ngram_slots(batch["text"]):
                text_idx = get_segment_ids(bounds)
                np.add.at(
                    sums,
                    2 * slots + labels[row_slice][text_idx],
                    fixed_point_scales[row_slice][text_idx],
                )
        return sums.reshape(-1, 2)

    def to_log_ratios(sums: np.ndarray) -> np.ndarray:
        (clean_sums, toxic_sums), smoothing = sums.reshape(
            -1, 2
        ).T * _FIXED_POINT_UNIT, 1 / (clean + toxic)
        chi_squared = (toxic_sums * clean - clean_sums * toxic) ** 2 / (
            clean * toxic * (clean_sums + toxic_sums + 1)
        )
        ratios = np.log(
            (toxic_sums / toxic + smoothing) / (clean_sums / clean + smoothing)
        )
        return ratios * chi_squared / (chi_squared + SHRINKAGE_STRENGTH)

    scaled_df = sample.withColumn("scale", _length_scale(col("text")))
    ratios = sum_partition_counts(scaled_df, sum_rates, 1 << SLOT_BITS, to_log_ratios)
    ratios[0] = 0
    return ratios


def _length_scale(text: Column) -> Column:
    """Return the factor that normalises counts to rates, so length alone does not affect scores."""
    return TYPICAL_CHARS / greatest(length(text), lit(TYPICAL_CHARS))


def _iter_shard_examples(
    batches: Iterable[pa.RecordBatch], ratios: np.ndarray
) -> Iterator[list[tuple]]:
    """Yield the training examples of each shard. Input rows must be sorted by shard."""
    examples, current_shard = [], None
    for batch in batches:
        for i, (shard, label) in enumerate(
            zip(batch["shard"], batch["label"].to_pylist())
        ):
            if examples and shard != current_shard:
                yield examples
                examples = []
            examples.append(
                (2 * label - 1, *_extract_features(batch["text"][i : i + 1], ratios))
            )
            current_shard = shard
    if examples:
        yield examples


def _extract_features(
    text: pa.Array, ratios: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one text's distinct slots and their scaled rates. Slot 0 holds the bias term."""
    slots = np.zeros(1, np.int32)
    counts = np.zeros(1, np.int64)
    num_ngrams = 0
    for _, chunk_slots, _ in iter_ngram_slots(text):
        chunk_slots, num_ngrams = np.sort(chunk_slots), num_ngrams + len(chunk_slots)
        starts = np.flatnonzero(mark_segment_starts(chunk_slots))
        slots = np.append(slots, chunk_slots[starts])
        counts = np.append(counts, np.diff(starts, append=len(chunk_slots)))
        sort_idx = np.argsort(slots, kind="stable")
        starts = np.flatnonzero(mark_segment_starts(slots[sort_idx]))
        slots = slots[sort_idx[starts]]
        counts = np.add.reduceat(counts[sort_idx], starts)
    values = (
        counts
        * ratios[slots]
        * TYPICAL_CHARS
        / max(num_ngrams // len(NGRAM_ORDERS) - 2, TYPICAL_CHARS)
    )
    values[0] = 1
    return slots, values.astype(np.float32)


def _fit_logistic_regression(
    examples: list[tuple], prior: float, ridge: float
) -> np.ndarray:
    """Fit ridge logistic regression by dual coordinate ascent, solving each step by bisection."""
    weights = np.zeros(1 << SLOT_BITS, np.float32)
    duals = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    for i in np.concatenate([rng.permutation(len(examples)) for _ in range(_EPOCHS)]):
        sign, slots, values = examples[i]
        slot_weights = weights.take(slots)
        squared_norm = float(np.square(values).sum())
        base_margin = (
            sign * (float((slot_weights * values).sum()) + prior)
            - duals[i] * squared_norm
        )
        low, high = 0.0, 1 / ridge
        while (high - low) * squared_norm > 1e-3:
            dual = (low + high) / 2
            is_below_root = 2 * dual * ridge < 1 - math.tanh(
                (base_margin + dual * squared_norm) / 2
            )
            low, high = (dual, high) if is_below_root else (low, dual)
        weights[slots] = slot_weights + sign * (low - duals[i]) * values
        duals[i] = low
    return weights
