"""Connected components, computed over a distributed edge table or locally within a task."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from lendloom.llm.tables import settle
from lendloom.llm.text import concat_ranges

LINK_SCHEMA = "node long, parent long"


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its component, returned as ``parent``.

    ``links`` holds undirected edges in the same two columns. Component roots get no output row.
    Large-star and small-star steps (Kiveris et al., 2014) alternate until every component is a
    star. Each step is a min aggregation and a join, so Spark can partially aggregate and split the
    edges of high-degree nodes.
    """
    oriented_edges = links.select(
        greatest("node", "parent").alias("node"),
        least("node", "parent").alias("parent"),
    )
    edges = settle(oriented_edges.filter("node != parent").distinct())
    while True:
        num_edges = edges.count()
        nodes = settle(_aggregate_neighbours(edges), 2 * num_edges)
        if nodes.filter("degree > 1").isEmpty():
            return edges
        grandparents = nodes.select(col("node").alias("parent"), "lowest")
        large_star = edges.join(grandparents, "parent", "left").select(
            "node", coalesce("lowest", "parent").alias("parent")
        )
        min_parents = large_star.groupBy("node").agg(F.min("parent").alias("lowest"))
        child = when(col("parent") == col("lowest"), col("node")).otherwise(
            col("parent")
        )
        small_star = large_star.join(min_parents, "node").select(
            child.alias("node"), col("lowest").alias("parent")
        )
        edges = settle(small_star.distinct(), num_edges)


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    """Return the ``lowest`` neighbour and ``degree`` of each node that has a smaller neighbour."""
    endpoints = edges.union(edges.select("parent", lit(None)))
    nodes = endpoints.groupBy("node").agg(
        F.min("parent").alias("lowest"), count("*").alias("degree")
    )
    return nodes.filter("lowest IS NOT NULL")


def link_within_groups(
    ids: np.ndarray,
    bounds: np.ndarray,
    labels: np.ndarray,
    is_linked: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> pa.Table:
    """Find connected components within contiguous row groups, returning at most one edge per row.

    ``labels`` are row indices, and rows with the same label are already known to be connected. Each
    row is compared with the later rows in its group that it is not yet connected to, so a group of
    duplicates takes a single pass. ``is_linked`` receives the row indices of both sides.
    """
    probe_rows, group_ends = bounds[:-1], bounds[1:]
    while len(probe_rows):
        num_remaining = group_ends - probe_rows - 1
        group_ids = np.repeat(np.arange(len(probe_rows)), num_remaining)
        candidates = concat_ranges(probe_rows + 1, num_remaining)
        is_disconnected = labels[candidates] != labels[probe_rows[group_ids]]
        group_ids = group_ids[is_disconnected]
        candidates = candidates[is_disconnected]
        is_match = (
            is_linked(probe_rows[group_ids], candidates)
            if len(candidates)
            else np.zeros(0, bool)
        )
        if is_match.any():
            label_map = np.arange(len(ids))
            label_map[labels[candidates[is_match]]] = labels[
                probe_rows[group_ids[is_match]]
            ]
            labels = label_map[labels]
        has_unmatched = np.bincount(group_ids[~is_match], minlength=len(probe_rows)) > 0
        probe_rows = probe_rows[has_unmatched] + 1
        group_ends = group_ends[has_unmatched]
    min_ids = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(min_ids, labels, ids)
    has_parent = min_ids[labels] != ids
    return pa.table({"node": ids[has_parent], "parent": min_ids[labels][has_parent]})
