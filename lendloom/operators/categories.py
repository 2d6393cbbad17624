"""Frequency-ordered category indexing, with separate fit and encode steps.

A vocabulary is a table with one row per column and category: ``column_name``, ``category``,
``row_count`` and ``code``. With n fitted categories, code n is reserved for null and unseen
values. Categories added later have ``is_new`` set and codes above n.
"""

from __future__ import annotations

import json
import warnings
from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    from_json,
    greatest,
    length,
    lit,
    octet_length,
    when,
)

from lendloom.operators.joins import LookupTable
from lendloom.operators.ordering import rank_within
from lendloom.operators.rows import melt, with_all
from lendloom.session import LABEL_BYTES, get_setting
from lendloom.sources.scratch import create_small_df

# The label that Spark ML's StringIndexer uses for null and unseen values.
UNKNOWN_LABEL = "__unknown"

_VOCABULARY_KEY = ["column_name", "category"]
_VOCABULARY_SCHEMA = "column_name string, category string, row_count bigint, code int"

# Metadata key under which a code column records the path of its stored vocabulary.
VOCABULARY_PATH = "vocabulary"

# Per-label overhead in column metadata, in addition to the label text.
_BYTES_PER_LABEL = 16

# These thresholds affect the query plan, never the result. Above them, categories are ranked in
# Spark instead of on the driver, and codes are looked up with a join instead of a literal map.
_BYTES_PER_RANKED_ENTRY = 100
_MAX_DRIVER_LABEL_LENGTH = 4_096
_MAX_LITERAL_MAP_SIZE = 256


def count_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows for each non-null value of the given columns in a single pass."""
    values = with_all(melt(df, [], columns, "string"), ["value"])
    return values.groupBy("column_name", col("value").alias("category")).agg(
        count("*").alias("row_count")
    )


def fit_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rank each column's values by descending frequency, breaking ties lexicographically.

    Low-cardinality categories with short labels are collected and ranked on the driver. Otherwise
    the ranking runs in Spark, which scans ``df`` a second time.
    """
    counts = count_categories(df, columns)
    max_entries = get_setting(df.sparkSession, LABEL_BYTES) // _BYTES_PER_RANKED_ENTRY
    short_label = when(length("category") <= _MAX_DRIVER_LABEL_LENGTH, col("category"))
    entries = (
        counts.withColumn("category", short_label).limit(max_entries + 1).collect()
    )
    if len(entries) > max_entries or any(entry.category is None for entry in entries):
        return _rank_categories(counts)
    entries.sort(
        key=lambda entry: (entry.column_name, -entry.row_count, entry.category)
    )
    ranked = [
        (*entry, code)
        for _, column_entries in groupby(entries, lambda entry: entry.column_name)
        for code, entry in enumerate(column_entries)
    ]
    return create_small_df(df.sparkSession, ranked, _VOCABULARY_SCHEMA)


def find_new_categories(
    vocabulary: DataFrame, df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return vocabulary entries to append for unseen values, leaving existing codes unchanged."""
    unseen = count_categories(df, columns).join(
        vocabulary, _VOCABULARY_KEY, "left_anti"
    )
    next_codes = vocabulary.groupBy("column_name").agg(
        greatest(F.max("code") + 1, count_if(_is_fitted(vocabulary)) + 1).alias(
            "_first_free"
        )
    )
    code = col("code") + coalesce("_first_free", lit(1))
    # Safe to broadcast: next_codes has one row per encoded column.
    return (
        _rank_categories(unseen)
        .join(broadcast(next_codes), "column_name", "left")
        .select(
            *_VOCABULARY_KEY,
            "row_count",
            code.cast("int").alias("code"),
            lit(True).alias("is_new"),
        )
    )


class CategoryEncoder:
    """Loads a vocabulary once and applies it to any number of DataFrames.

    A small vocabulary is inlined as a literal map, ordered with the most frequent category first;
    a larger one is joined. Each code column's metadata records the ``path`` of the stored
    vocabulary, from which ``read_category_labels`` reads all labels. The metadata also lists the
    labels for Spark ML. If they exceed the session's byte limit, they are omitted with a warning.
    """

    def __init__(
        self, vocabulary: DataFrame, columns: Sequence[str], path: str | None = None
    ):
        self.columns, self.path = list(columns), path
        self._codes = _load_encodings(vocabulary, self.columns)
        self._lookups = {
            name: LookupTable(
                vocabulary.filter(col("column_name") == name).select(
                    col("category").alias(f"_text_{name}"),
                    col("code").alias(f"_code_{name}"),
                ),
                [f"_text_{name}"],
            )
            for name, encoding in self._codes.items()
            if encoding.labels is None or encoding.size > _MAX_LITERAL_MAP_SIZE
        }
        self._encoded = [self._code(name) for name in self.columns]

    def encode(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_idx`` for each column, as a double with Spark ML categorical metadata."""
        for name, lookup in self._lookups.items():
            df = lookup.join(df.withColumn(f"_text_{name}", col(name).cast("string")))
        temp_columns = [
            f"{prefix}{name}"
            for name in self._lookups
            for prefix in ("_text_", "_code_")
        ]
        return df.select("*", *self._encoded).drop(*temp_columns)

    def _code(self, name: str) -> Column:
        unknown_code, size, labels = self._codes[name]
        if name in self._lookups:
            code = col(f"_code_{name}")
        else:
            mapping_json = json.dumps(
                {label: i for i, label in enumerate(labels) if label is not None}
            )
            code = from_json(lit(mapping_json), "map<string, int>")[
                col(name).cast("string")
            ]
        if labels is None:
            ml_attrs = {"num_vals": size}
        else:
            ml_attrs = {
                "vals": [UNKNOWN_LABEL if label is None else label for label in labels]
            }
        return with_categorical_metadata(
            coalesce(code, lit(unknown_code)), name, self.path, **ml_attrs
        )


def encode_categories(
    df: DataFrame,
    vocabulary: DataFrame,
    columns: Sequence[str],
    path: str | None = None,
) -> DataFrame:
    """Add ``<column>_idx`` for each column using a fitted vocabulary, optionally stored at ``path``."""
    return CategoryEncoder(vocabulary, columns, path).encode(df)


def with_categorical_metadata(
    code: Column, name: str, path: str | None, **values: object
) -> Column:
    """Alias ``code`` as ``<name>_idx``, with Spark ML nominal metadata and the vocabulary path."""
    metadata = {"ml_attr": {"type": "nominal", "name": f"{name}_idx", **values}}
    path_metadata = {VOCABULARY_PATH: path} if path else {}
    return code.cast("double").alias(f"{name}_idx", metadata=metadata | path_metadata)


def read_category_labels(df: DataFrame, code_column: str) -> DataFrame:
    """Read the stored vocabulary of a code column, with every ``code`` and its ``category``."""
    metadata = df.schema[code_column].metadata
    if VOCABULARY_PATH not in metadata:
        raise ValueError(f"The vocabulary of {code_column} has not been stored.")
    vocabulary = df.sparkSession.read.parquet(metadata[VOCABULARY_PATH])
    return vocabulary.filter(col("column_name") == code_column.removesuffix("_idx"))


class _ColumnEncoding(NamedTuple):
    """A column's code for unknown values, its number of codes, and its labels if collected."""

    unknown: int
    size: int
    labels: list[str | None] | None


def _load_encodings(
    vocabulary: DataFrame, columns: Sequence[str]
) -> dict[str, _ColumnEncoding]:
    """Load each column's encoding, collecting its labels only if they fit the byte limit."""
    max_bytes = get_setting(vocabulary.sparkSession, LABEL_BYTES)
    entries = vocabulary.filter(col("column_name").isin(columns))
    coalesced = entries.coalesce(1) if vocabulary.isLocal() else entries
    stats_df = coalesced.groupBy("column_name").agg(
        count_if(_is_fitted(vocabulary)),
        F.max("code"),
        F.sum(octet_length("category") + _BYTES_PER_LABEL),
    )
    stats = dict.fromkeys(columns, (0, 0, 0)) | {
        row[0]: row[1:] for row in stats_df.collect()
    }
    small_columns = [
        name for name, (_, _, num_bytes) in stats.items() if num_bytes <= max_bytes
    ]
    rows = (
        entries.filter(col("column_name").isin(small_columns))
        .select(*_VOCABULARY_KEY, "code")
        .collect()
    )
    labels = {(name, code): category for name, category, code in rows}

    def build_encoding(name: str) -> _ColumnEncoding:
        unknown_code, max_code, num_bytes = stats[name]
        size = max(unknown_code, max_code) + 1
        if name in small_columns:
            return _ColumnEncoding(
                unknown_code, size, [labels.get((name, code)) for code in range(size)]
            )
        warnings.warn(
            f"The labels of {name} take {num_bytes} bytes, more than {LABEL_BYTES}. Its metadata gives "
            "their number only; read them from the stored vocabulary."
        )
        return _ColumnEncoding(unknown_code, size, None)

    return {name: build_encoding(name) for name in columns}


def _rank_categories(counts: DataFrame) -> DataFrame:
    ranked = rank_within(
        counts, ["column_name"], [desc("row_count"), "category"], "code"
    )
    return ranked.withColumn("code", col("code").cast("int"))


def _is_fitted(vocabulary: DataFrame) -> Column:
    return ~col("is_new") if "is_new" in vocabulary.columns else lit(True)
