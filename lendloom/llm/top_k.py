"""Exact top-k inner product search using the no-random-access (NRA) algorithm of Fagin et al.

Each dimension has a list of the candidates sorted by descending magnitude. All lists are scanned to
an increasing depth. The scanned values give each candidate a partial score, and the value at each
list's frontier bounds the remaining contribution. A query stops scanning once no other candidate's
upper bound reaches the lower bounds of its top k, whose exact scores are then computed.

Queries and candidates are joined in tiles of bounded size, so neither is broadcast or collected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    length,
    lit,
    row_number,
    sequence,
    transform,
    when,
)

from lendloom.llm.tables import hash_bucket, get_num_buckets
from lendloom.llm.text import offsets, get_segment_ids, concat_ranges
from lendloom.session import get_shuffle_partitions

# Fraction of each list scanned at each check of the score bounds.
_SCAN_DEPTHS = (0.5, 0.875, 0.97, 1.0)
_QUERY_BATCH_SIZE = 32
# Wide enough to hold any sum of products of doubles.
_WIDE_SCORE_BYTES = 264
_TOP_K_SCHEMA = pa.schema(
    {"query_id": "int64", "vec_id": "int64", "score": "int64", "beyond": "binary"}
)


def quantise(vector: Column, scale: int = 256) -> Column:
    """Map each component ``x`` to ``floor(scale * x)``.

    Returns null if any scaled component is null or not finite. The resulting integers are stored
    as doubles, which represent them exactly at any magnitude.
    """
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    is_finite = forall(scaled, lambda x: F.abs(x) < math.inf)
    floored = transform(
        scaled, lambda x: when(F.abs(x) < 2**53, floor(x) * 1.0).otherwise(x)
    )
    return when(is_finite, floored)


def find_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    query_rows: int = 4_096,
    candidate_rows: int = 16_384,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must contain integer-valued vectors, stored as integers or doubles of any magnitude.
    Self-matches (equal ids) are excluded, ties are broken by the smaller id, and a query with fewer
    than ``k`` candidates returns all of them. Ranks are always exact; a score that overflows 64 bits
    is returned as null. ``query_rows`` and ``candidate_rows`` set the tile size and do not affect
    the result.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors are zero-padded, so an empty vector scores 0. Duplicate candidate rows are ranked
    separately, while queries are deduplicated by id, keeping the lexicographically greatest vector.
    Other columns are ignored, and the result is empty if either input is empty.
    """
    valid_queries = (
        _filter_valid_vectors(queries, id_col, vector_col)
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )
    valid_candidates = _filter_valid_vectors(candidates, id_col, vector_col)
    num_query_blocks = get_num_buckets(queries.count(), query_rows)
    num_candidate_blocks = get_num_buckets(candidates.count(), candidate_rows)

    def assign_tiles(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        other_col: str,
        num_other_blocks: int,
    ) -> DataFrame:
        other_block_ids = explode(
            sequence(lit(0), lit(num_other_blocks - 1).cast("long"))
        )
        df = df.select(
            "*",
            hash_bucket(num_blocks, "id", "vector").alias(block_col),
            other_block_ids.alias(other_col),
        )
        # Tiles are small but CPU-intensive, so set the partition count to prevent AQE coalescing.
        num_partitions = min(
            2 * num_blocks * num_other_blocks,
            4 * get_shuffle_partitions(df.sparkSession),
        )
        return df.repartition(num_partitions, "query_block", "candidate_block")

    left = assign_tiles(
        valid_queries,
        "query_block",
        num_query_blocks,
        "candidate_block",
        num_candidate_blocks,
    )
    right = assign_tiles(
        valid_candidates,
        "candidate_block",
        num_candidate_blocks,
        "query_block",
        num_query_blocks,
    )
    tile_keys = ["query_block", "candidate_block"]
    tile_top_k = left.groupBy(*tile_keys).cogroup(right.groupBy(*tile_keys))
    tile_top_k = tile_top_k.applyInArrow(
        lambda tile_queries, tile_candidates: _search_tile(
            tile_queries, tile_candidates, k
        ),
        "query_id long, vec_id long, score long, beyond binary",
    )
    rank_window = Window.partitionBy("query_id").orderBy(
        desc("score"), desc("beyond"), "vec_id"
    )
    score = when(length("beyond") == 1, col("score")).alias("score")
    ranked = tile_top_k.select(
        "query_id", row_number().over(rank_window).alias("rank"), "vec_id", score
    )
    return ranked.filter(col("rank") <= k)


class SortedLists:
    """One sorted list per dimension over a tile's candidates, which must be ordered by id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, kind: type):
        self.ids, self.kind = ids, kind
        self.rows = np.argsort(-np.abs(vectors), axis=0, kind="stable")
        self.values = np.take_along_axis(vectors, self.rows, axis=0)
        self.readings = {}

    def read_to(self, fraction: float) -> tuple[np.ndarray, np.ndarray]:
        """Return each candidate's scanned values and upper bounds on its unscanned magnitudes.

        Each scan depth is computed on first use and cached for later queries.
        """
        if fraction not in self.readings:
            depth = int(fraction * len(self.ids))
            seen, unseen_bounds = self.readings[fraction] = np.zeros(
                (2, *self.values.shape), self.kind
            )
            np.put_along_axis(seen, self.rows[:depth], self.values[:depth], axis=0)
            frontier = np.abs(self.values[depth : depth + 1])
            np.put_along_axis(unseen_bounds, self.rows[depth:], frontier, axis=0)
        return self.readings[fraction]

    def leaders(
        self, ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return parallel arrays of row indices pairing each query with its top ``k`` candidates."""
        weights, results = queries.astype(self.kind), []
        active_queries = np.arange(len(ids))
        active_candidates = np.arange(len(self.ids))
        min_score = -np.inf if self.kind != np.int64 else -np.iinfo(np.int64).max
        for fraction in _SCAN_DEPTHS:
            seen, unseen_bounds = self.read_to(fraction)
            if len(active_candidates) < len(self.ids):
                seen = seen[active_candidates]
                unseen_bounds = unseen_bounds[active_candidates]
            partial_scores = weights[active_queries] @ seen.T
            slack = np.abs(weights[active_queries]) @ unseen_bounds.T
            is_self_match = ids[active_queries, None] == self.ids[active_candidates]
            lower_bounds = np.where(is_self_match, min_score, partial_scores - slack)
            kth = max(len(active_candidates) - k, 0)
            threshold = np.partition(lower_bounds, kth, axis=1)[:, kth, None]
            qualifies = (partial_scores + slack >= threshold) & ~is_self_match
            if fraction == 1:
                tied = qualifies & (lower_bounds == threshold)
                remaining_slots = k - np.count_nonzero(qualifies & ~tied, axis=1)
                qualifies &= ~tied | (
                    np.cumsum(tied, axis=1) <= remaining_slots[:, None]
                )
            done = np.count_nonzero(qualifies, axis=1) <= k
            query_idx, candidate_idx = np.nonzero(qualifies[done])
            results.append(
                (active_queries[done][query_idx], active_candidates[candidate_idx])
            )
            active_queries = active_queries[~done]
            active_candidates = active_candidates[qualifies[~done].any(axis=0)]
            if not len(active_queries):
                break
        return tuple(map(np.concatenate, zip(*results)))


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    is_fractional = df.select(vector_col).dtypes[0][1] in (
        "array<float>",
        "array<double>",
    )
    vector = df[vector_col].cast("array<double>" if is_fractional else "array<long>")
    selected = df.select(df[id_col].cast("long").alias("id"), vector.alias("vector"))
    is_finite = forall("vector", lambda x: F.abs(x.cast("double")) < math.inf)
    return selected.filter(col("id").isNotNull() & is_finite)


def _to_matrices(*tables: pa.Table) -> Iterator[np.ndarray]:
    """Yield each table's vectors as the rows of a matrix. All matrices have the same width.

    Dimensions missing from either table contribute nothing to any score, so they are dropped.
    This prevents one unusually long vector from widening all the others.
    """
    width = min(
        pc.max(pc.list_value_length(table["vector"])).as_py() or 1 for table in tables
    )
    for table in tables:
        column = pc.list_slice(table["vector"].combine_chunks(), 0, width)
        sizes = column.value_lengths().to_numpy()
        values = column.flatten().to_numpy()
        matrix = np.zeros((len(table), width), values.dtype)
        matrix[get_segment_ids(offsets(sizes)), concat_ranges(0 * sizes, sizes)] = (
            values
        )
        yield matrix


def _split_by_magnitude(
    table: pa.Table, matrix: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Group ids and vectors into those safe for int64 arithmetic and those needing Python ints."""
    ids = table["id"].to_numpy()
    may_overflow = np.abs(matrix.astype(np.float64)).max(axis=1) >= math.sqrt(
        2**62 / matrix.shape[1]
    )
    groups = [
        (ids[~may_overflow], matrix[~may_overflow].astype(np.int64)),
        (ids[may_overflow], np.frompyfunc(int, 1, 1)(matrix[may_overflow])),
    ]
    return [group for group in groups if len(group[0])]


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` candidates in a tile, separately for each magnitude group."""
    tables = (queries, candidates.sort_by("id"))
    results = [_TOP_K_SCHEMA.empty_table()]
    query_groups, candidate_groups = map(
        _split_by_magnitude, tables, _to_matrices(*tables)
    )
    for (query_ids, query_vectors), (candidate_ids, candidate_vectors) in product(
        query_groups, candidate_groups
    ):
        sorted_lists = SortedLists(
            candidate_ids,
            candidate_vectors,
            _choose_exact_dtype(query_vectors, candidate_vectors),
        )
        for start in range(0, len(query_vectors), _QUERY_BATCH_SIZE):
            rows = slice(start, start + _QUERY_BATCH_SIZE)
            query_idx, candidate_idx = sorted_lists.leaders(
                query_ids[rows], query_vectors[rows], k
            )
            scores = (
                (query_vectors[rows][query_idx] * candidate_vectors[candidate_idx])
                .sum(axis=1)
                .tolist()
            )
            clipped_scores = [min(max(score, -(2**63)), 2**63 - 1) for score in scores]
            overflows = [
                _encode_sortable_overflow(score - clipped)
                for score, clipped in zip(scores, clipped_scores)
            ]
            columns = [
                query_ids[rows][query_idx],
                candidate_ids[candidate_idx],
                clipped_scores,
                overflows,
            ]
            results.append(pa.table(columns, schema=_TOP_K_SCHEMA))
    return pa.concat_tables(results).combine_chunks()


def _choose_exact_dtype(
    query_vectors: np.ndarray, candidate_vectors: np.ndarray
) -> type:
    """Choose a dtype that holds the integer score bounds exactly, preferring faster float types."""
    if object in (query_vectors.dtype, candidate_vectors.dtype):
        return object
    max_bound = (np.abs(query_vectors) @ np.abs(candidate_vectors).max(axis=0)).max()
    return (
        np.float32
        if max_bound < 2**24
        else np.float64 if max_bound < 2**52 else np.int64
    )


def _encode_sortable_overflow(overflow: int) -> bytes:
    """Encode a score's int64 overflow as order-preserving bytes. Zero encodes to a single byte."""
    return (
        (overflow + (1 << 8 * _WIDE_SCORE_BYTES - 1))
        .to_bytes(_WIDE_SCORE_BYTES, "big")
        .rstrip(b"\0")
    )
