"""Approximate nearest neighbours in near-linear time, without a cross join.

Points are sorted by a random-hyperplane hash, as in an LSH forest (Bawa, Condie and Ganesan,
2005), so that nearby points tend to sort together. The sorted points are split into equal-sized
blocks, and each block is searched by brute force. Multiple sort orders recover neighbours that a
single order would separate; their number grows logarithmically with the number of points.
Blocks are assigned by rank rather than by hash value, so duplicate points cannot cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_set,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    xxhash64,
)

from lendloom.operators.ordering import running_total
from lendloom.session import get_shuffle_partitions

_NUM_HYPERPLANES = 62
_MIN_SORT_ORDERS = 4


def nearest_neighbours(
    points: DataFrame, id_col: str, vector_col: str, k: int, block_size: int = 1_024
) -> DataFrame:
    """Find ``k`` neighbours per point, with ``neighbour_rank``, ``neighbour_id`` and ``distance``.

    Distances are exact Euclidean distances; only the choice of neighbours is approximate.
    ``points`` is scanned several times, and its IDs must be unique and non-null.
    """
    if block_size <= k:
        raise ValueError(
            "A block must hold more points than there are neighbours to find."
        )
    points = points.select(col(id_col).alias("id"), col(vector_col).alias("vector"))
    num_points = points.count()
    # Adding one sort order per eightfold growth in the data keeps recall roughly constant.
    num_orders = max(
        _MIN_SORT_ORDERS, math.ceil(math.log(1 + num_points / block_size, 8)) + 1
    )
    codes = _compute_lsh_codes(
        points,
        _sample_anchors(points, num_points, 2 * _NUM_HYPERPLANES * num_orders),
        num_orders,
    )
    ranked = running_total(codes, ["order"], ["code", "id"], lit(1))
    # Merge the trailing partial block into the previous one, so no block is too small to search.
    last_block = greatest(floor(col("group_total") / block_size) - 1, lit(0))
    block = least(floor(col("total_before") / block_size), last_block).alias("block")
    candidates = _search_blocks(
        ranked.select("order", block, "id").join(points, "id"), k
    )
    top_k = F.slice(array_sort(collect_set(struct("distance", "neighbour_id"))), 1, k)
    return (
        candidates.groupBy("id")
        .agg(top_k.alias("closest"))
        .select("id", posexplode("closest").alias("place", "found"))
        .select(
            col("id").alias(id_col),
            (col("place") + 1).alias("neighbour_rank"),
            "found.neighbour_id",
            "found.distance",
        )
    )


def _sample_anchors(points: DataFrame, num_points: int, num_anchors: int) -> np.ndarray:
    """Pick random anchor points. Sampling first stops every task from returning a full top-N."""
    oversampled = points.sample(min(1.0, 2 * num_anchors / max(num_points, 1)), seed=0)
    anchor_rows = oversampled.orderBy(xxhash64("id")).limit(num_anchors).collect()
    return np.array([row.vector for row in anchor_rows] or [[0.0]])


def _compute_lsh_codes(
    points: DataFrame, anchors: np.ndarray, num_orders: int
) -> DataFrame:
    """Hash each point once per sort order, with one bit per hyperplane bisecting two anchors."""
    first, second = np.random.default_rng(0).choice(
        anchors, (2, num_orders, _NUM_HYPERPLANES)
    )
    normals = first - second
    offsets = (normals * (first + second) / 2).sum(axis=2)
    bit_values = 1 << np.arange(_NUM_HYPERPLANES)

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch["vector"].flatten().to_numpy().reshape(-1, normals.shape[2])
            for order in range(num_orders):
                codes = (vectors @ normals[order].T > offsets[order]) @ bit_values
                columns = {
                    "id": batch["id"],
                    "order": np.full(len(codes), order),
                    "code": codes,
                }
                yield pa.record_batch(columns)

    id_type = dict(points.dtypes)["id"]
    return points.mapInArrow(hash_batches, f"id {id_type}, order long, code long")


def _search_blocks(blocks: DataFrame, k: int) -> DataFrame:
    def search_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("id")
        num_points = len(block)
        num_neighbours = min(k, len(block) - 1)
        vectors = (
            block["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(num_points, -1)
        )
        centred = vectors - np.median(vectors, axis=0)
        # Squared distance minus a per-row constant, which does not affect the ranking.
        distance_scores = (centred**2).sum(axis=1) - 2 * centred @ centred.T
        np.fill_diagonal(distance_scores, np.inf)
        neighbour_idx = np.argpartition(distance_scores, num_neighbours, axis=1)[
            :, :num_neighbours
        ].ravel()
        query_idx = np.repeat(np.arange(num_points), num_neighbours)
        return pa.table(
            {
                "id": block["id"].take(query_idx),
                "neighbour_id": block["id"].take(neighbour_idx),
                "distance": np.linalg.norm(
                    vectors[query_idx] - vectors[neighbour_idx], axis=1
                ),
            }
        )

    id_type = dict(blocks.dtypes)["id"]
    schema = f"id {id_type}, neighbour_id {id_type}, distance double"
    # The search is compute-heavy relative to its input size, so set the partition count explicitly.
    repartitioned = blocks.repartition(
        get_shuffle_partitions(blocks.sparkSession), "order", "block"
    )
    return repartitioned.groupBy("order", "block").applyInArrow(search_block, schema)
