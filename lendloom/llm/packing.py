"""Best-fit sequence packing for training documents, with source and cluster constraints."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, substring

from lendloom.llm.tables import (
    documents,
    hash_bucket,
    get_num_buckets,
    settle,
    text_key,
)
from lendloom.llm.text import (
    LOWER_CASE_TABLE,
    mix64,
    offsets,
    get_segment_ids,
    concat_ranges,
    sum_segments,
    iter_word_chunks,
)

_TIE_BREAKERS = ["doc_id", "piece", "text_key", "source", "cluster"]
_PIECE_SCHEMA = (
    "doc_id long, text_key long, source string, cluster string, piece long, n_tokens long, "
    "first_byte long, n_bytes long"
)


def pack_documents(
    docs: DataFrame,
    capacity: int = 1_024,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str | None = "source",
    cluster_col: str | None = None,
    shard_pieces: int = 4_096,
) -> DataFrame:
    """Pack documents into sequences of ``capacity`` words and return one row per piece.

    A document that fits is never split; a longer one is split into full pieces and a remainder. No
    sequence contains two pieces from the same source or duplicate cluster. Without ``cluster_col``,
    texts are clustered by equality, ignoring whitespace and ASCII case. Each row has the ``piece``
    index, its ``n_tokens``, its ``bin_id``, its ``offset`` in that bin, and its byte range in the
    UTF-8 text. Pieces are hash-partitioned into shards of about ``shard_pieces``, regardless of
    source, and each shard is packed longest first, with ties broken by ascending id.

    A null source or cluster never conflicts. Every piece from a source needs a separate sequence,
    so set ``source_col`` to None for a corpus with few sources. A null or blank text yields one
    zero-word piece with a null ``bin_id``. Rows with a null id are dropped, and duplicate rows are
    packed once. Long texts are processed in 1 MB chunks. Other columns are ignored, and empty
    input returns an empty result.
    """
    source = docs[source_col] if source_col else lit(None)
    cluster = docs[cluster_col] if cluster_col else lit(None)
    input_df = docs.select(
        docs[id_col].cast("long").alias("doc_id"),
        text_key(docs[text_col].cast("string")),
        source.cast("string").alias("source"),
        cluster.cast("string").alias("cluster"),
        docs[text_col].cast("string").alias("text"),
    ).where("doc_id IS NOT NULL")

    def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _split_into_pieces(batch, capacity, not cluster_col) for batch in batches
        )

    pieces = settle(input_df.mapInArrow(split_batches, _PIECE_SCHEMA).distinct())
    shard = hash_bucket(
        get_num_buckets(pieces.count(), shard_pieces), "doc_id", "text_key", "piece"
    )

    def pack_shard(key: tuple, table: pa.Table) -> pa.Table:
        tie_breakers = [(name, "ascending") for name in _TIE_BREAKERS]
        table = table.drop_columns("shard").sort_by(
            [("n_tokens", "descending"), *tie_breakers]
        )
        sizes = table["n_tokens"].to_pylist()
        placements = pack_best_fit(
            sizes,
            _build_conflict_masks(table["source"]),
            _build_conflict_masks(table["cluster"]),
            capacity,
        )
        bins, starts = np.array(placements, np.int64).T
        bin_ids = pa.array((key[0].as_py() << 32) + bins, mask=bins < 0)
        offsets_in_bin = pa.array(starts, mask=bins < 0)
        return table.append_column("bin_id", bin_ids).append_column(
            "offset", offsets_in_bin
        )

    shards = pieces.withColumn("shard", shard).groupBy("shard")
    return shards.applyInArrow(pack_shard, f"{_PIECE_SCHEMA}, bin_id long, offset long")


def with_piece_texts(
    placements: DataFrame,
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the placements with each piece's byte range replaced by its ``text``."""
    join_keys = ["doc_id", "text_key"]
    texts = documents(docs, id_col, text_col).withColumn("text_key", text_key())
    piece_bytes = substring(
        col("text").cast("binary"), col("first_byte") + 1, col("n_bytes")
    )
    joined = texts.dropDuplicates(join_keys).join(
        placements.hint("shuffle_hash"), join_keys
    )
    output_cols = placements.drop("text_key", "first_byte", "n_bytes").columns
    return joined.select(*output_cols, piece_bytes.cast("string").alias("text"))


def pack_best_fit(
    sizes: Sequence[int],
    source_masks: Sequence[int],
    cluster_masks: Sequence[int],
    capacity: int,
) -> list[tuple[int, int]]:
    """Return each item's bin and offset, given its conflict bitmasks. Empty items get bin -1.

    Open bins are sorted by remaining capacity. The search starts at the tightest bin that fits the
    item and scans forward until it finds one with no source or cluster conflict.
    """
    open_bins, placements = [], []
    bin_sources, bin_clusters = [], []
    for size, source_mask, cluster_mask in zip(sizes, source_masks, cluster_masks):
        if size == 0:
            placements.append((-1, 0))
            continue
        for i in range(bisect_left(open_bins, (size, 0)), len(open_bins)):
            remaining, bin_id = open_bins[i]
            if not (
                bin_sources[bin_id] & source_mask or bin_clusters[bin_id] & cluster_mask
            ):
                del open_bins[i]
                break
        else:
            remaining, bin_id = capacity, len(bin_sources)
            bin_sources.append(0)
            bin_clusters.append(0)
        bin_sources[bin_id] |= source_mask
        bin_clusters[bin_id] |= cluster_mask
        placements.append((bin_id, capacity - remaining))
        if remaining > size:
            insort(open_bins, (remaining - size, bin_id))
    return placements


def _build_conflict_masks(values: pa.ChunkedArray) -> list[int]:
    """Assign a distinct bit to each duplicated value. Unique values cannot conflict and get 0."""
    column = values.to_pandas()
    codes = pd.factorize(column.where(column.duplicated(keep=False)))[0]
    return [0 if code < 0 else 1 << code for code in codes.tolist()]


def _split_into_pieces(
    batch: pa.RecordBatch, capacity: int, cluster_by_text: bool
) -> pa.RecordBatch:
    n_words, last_word_ends = np.zeros((2, len(batch)), np.int64)
    digests = np.zeros(len(batch), np.uint64)
    piece_starts = []
    full_piece_ends = []
    for chunk in iter_word_chunks(batch["text"], fold=LOWER_CASE_TABLE):
        words, text_idx = chunk.words, get_segment_ids(chunk.words.first)
        word_idx = concat_ranges(
            np.full(len(words.counts), chunk.first_word), words.counts
        )
        byte_shift = chunk.first_byte - words.bounds[text_idx]
        piece_pos = word_idx % capacity
        piece_starts += (words.starts + byte_shift)[piece_pos == 0].tolist()
        full_piece_ends += (words.ends + byte_shift)[piece_pos == capacity - 1].tolist()
        np.maximum.at(last_word_ends[chunk.rows], text_idx, words.ends + byte_shift)
        n_words[chunk.rows] += words.counts
        if cluster_by_text:
            positional_hashes = mix64(words.strong_hashes() + word_idx.view(np.uint64))
            digests[chunk.rows] += sum_segments(positional_hashes, words.first)
    clusters = batch["cluster"]
    if cluster_by_text:
        clusters = pa.array(
            [f"{digest:016x}" for digest in digests.tolist()], pa.string()
        )
    n_pieces = np.maximum(-(-n_words // capacity), 1)
    text_idx, piece_idx = get_segment_ids(offsets(n_pieces)), concat_ranges(
        0 * n_pieces, n_pieces
    )
    sizes = np.minimum(n_words[text_idx] - piece_idx * capacity, capacity)
    starts = np.zeros(len(text_idx), np.int64)
    ends = last_word_ends[text_idx]
    starts[sizes > 0], ends[sizes == capacity] = piece_starts, full_piece_ends
    return pa.record_batch(
        {
            **{
                name: batch[name].take(text_idx)
                for name in ("doc_id", "text_key", "source")
            },
            "cluster": clusters.take(text_idx),
            "piece": piece_idx,
            "n_tokens": sizes,
            "first_byte": starts,
            "n_bytes": ends - starts,
        }
    )
