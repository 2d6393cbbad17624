"""A prefix trie over conversation turns, used to measure the savings from prefix sharing.

Each conversation is encoded as a *path*, with one digest per turn. Sorted paths are split into
evenly sized shards regardless of prefix boundaries, so a very common first turn or conversation
spans many shards instead of skewing one. Each shard encodes its part of the trie as balanced
parentheses. A node's subtree then ends at its closing parenthesis, and every metric is a difference
of prefix sums.

Only the nodes on a shard's first and last path, its *spines*, can continue in another shard. These
are merged afterwards. All other nodes are final, except for the id of a parent on a spine.

A very long conversation is split into several paths, one per *layer* (range of depths). Each later
path starts with an *anchor*, the digest of all preceding turns, so the subtrees below the split
points form a second trie. Their totals are propagated up to the end nodes of the preceding paths.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    unhex,
    when,
)

from lendloom.llm.tables import join_narrow_table, get_num_buckets, settle
from lendloom.llm.text import (
    offsets,
    get_segment_ids,
    concat_ranges,
    mark_segment_starts,
    unpack_arrays,
)
from lendloom.operators.ordering import rank_within
from lendloom.session import get_shuffle_partitions

NODE_KEY_COLS = ["conv_id", "depth"]

_METRIC_COLS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_CARRY_COLS = ["more_children", "more_leaves", "more_saved"]
_PATH_KEY_COLS = ["conv_id", "layer"]
_DIGEST_BYTES = 16
_SHARD_NODE_SCHEMA = (
    "shard long, node long, conv_id long, depth long, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, tokens long, spine binary, "
    "spine_parent long, members array<long>, layer long, is_leaf boolean"
)
# Lookup tables per byte of parentheses (LSB first). Ranks count set bits in the first 0 to 8 bits.
_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_BYTE_RANKS = np.pad(_BYTE_BITS.cumsum(axis=1, dtype=np.int8), ((0, 0), (1, 0)))
_BYTE_EXCESS = 2 * _BYTE_RANKS[:, 1:] - np.arange(1, 9, dtype=np.int8)


class PrefixTrie(NamedTuple):
    """Trie tables keyed by each node's smallest member id, ``conv_id``, and its ``depth``.

    ``nodes`` holds each node's ``parent_conv_id``, member count ``n_convs`` and ``n_children``, plus
    its subtree's ``n_leaves`` and ``saved_tokens`` (code points saved by storing shared turns once).
    ``ends`` lists the ``members`` that end at each node, in ascending order and bounded-size rows.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    shard_turns: int = 200_000,
    path_turns: int = 1_024,
) -> PrefixTrie:
    """Build a trie with one node per distinct turn prefix, including the empty prefix at depth 0.

    Turns are compared by 128 bits of the SHA-256 of their role and text. ``conversations`` may
    list additional ids, which have no turns and end at the root. Each turn is encoded in 20 bytes,
    regardless of text length. A path holds up to ``path_turns`` turns, so even a conversation that
    dominates the input is spread over many tasks. Neither size parameter affects the result.

    A null role or text is treated as empty. Null turn numbers sort first, and ties are broken by
    role and text, so a duplicate row counts as a repeated turn. Rows with a null id are dropped and
    other columns are ignored. With no conversations, the trie has no nodes, not even a root.
    """
    input_df = turns.select(
        turns[id_col].cast("long").alias("conv_id"),
        turns[turn_col].alias("turn"),
        coalesce(turns[role_col].cast("string"), lit("")).alias("role"),
        coalesce(turns[text_col].cast("string"), lit("")).alias("text"),
    )
    input_df = input_df.filter("conv_id IS NOT NULL")
    irregular_convs = settle(_find_irregular_conversations(input_df, path_turns))
    steps = _encode_turns(join_narrow_table(input_df, irregular_convs, ["conv_id"]))
    short_df = steps.filter("is_long IS NOT TRUE")
    if conversations is not None:
        conv_ids = conversations.select(
            conversations[id_col].cast("long").alias("conv_id")
        )
        short_df = short_df.unionByName(conv_ids.dropna(), allowMissingColumns=True)
    layered = short_df.select("conv_id", "step", lit(0).cast("long").alias("layer"))
    if irregular_convs.filter("is_long").isEmpty():
        trie = _build_trie_from_paths(settle(_build_paths(layered)), shard_turns)
    else:
        long_df = steps.filter("is_long").withColumn(
            "copy", monotonically_increasing_id()
        )
        long_df = rank_within(long_df, ["conv_id"], ["step", "copy"], "place")
        layered = layered.union(
            long_df.selectExpr("conv_id", "step", f"place div {path_turns}")
        )
        trie = _build_layered_trie(
            settle(_build_paths(layered)), shard_turns, path_turns
        )
    return PrefixTrie(*(table.drop("layer") for table in trie))


def with_end_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, the digest of the comma-joined ids that end at each.

    Hashing is sequential, so all rows for a node are streamed through a single task in order.
    """

    def compute_digests(rows: Iterator[dict]) -> Iterator[dict]:
        for node_key, parts in groupby(
            rows, lambda row: (row["conv_id"], row["depth"])
        ):
            digest = hashlib.sha256(next(parts)["ids"].encode())
            for part in parts:
                digest.update(f",{part['ids']}".encode())
            yield {
                **dict(zip(NODE_KEY_COLS, node_key)),
                "ends_sha256": digest.hexdigest(),
            }

    ends = trie.ends.repartition(*NODE_KEY_COLS).sortWithinPartitions(
        *NODE_KEY_COLS, col("members")[0]
    )
    ends = ends.selectExpr(
        *NODE_KEY_COLS, "array_join(CAST(members AS array<string>), ',') AS ids"
    )
    digests = _map_partition_rows(
        ends, compute_digests, "conv_id long, depth long, ends_sha256 string"
    )
    return trie.nodes.join(digests, NODE_KEY_COLS, "left").fillna(
        hashlib.sha256().hexdigest(), "ends_sha256"
    )


class BalancedParenthesesTree:
    """A balanced-parentheses tree indexed by a range min-max tree (Navarro and Sadakane, 2014).

    The *excess* at a position is the number of unclosed parentheses up to and including it. Minimum
    and maximum excess are stored per one-byte block and per node of a binary tree over the blocks.
    """

    def __init__(self, is_open: np.ndarray):
        self.opens = _RankBitVector(is_open)
        self.leaves = _RankBitVector(is_open & ~np.append(is_open[1:], True))
        self.base = 2 * self.opens.before[:-1] - 8 * np.arange(len(self.opens.bytes))
        self.width = 1 << len(self.base).bit_length()
        self.lowest, self.highest = np.full((2, 2 * self.width), [[len(is_open)], [-1]])
        for tree, reduce_fn in [(self.lowest, np.min), (self.highest, np.max)]:
            block_extrema = reduce_fn(_BYTE_EXCESS, axis=1)[self.opens.bytes]
            tree[self.width : self.width + len(self.base)] = self.base + block_extrema
            level = self.width
            while level := level // 2:
                tree[level : 2 * level] = reduce_fn(
                    tree[2 * level : 4 * level].reshape(-1, 2), 1
                )

    def find_close(self, positions: np.ndarray) -> np.ndarray:
        """Find each matching close: the next position where the excess returns to its prior value."""
        target = 2 * self.opens.rank(positions) - positions
        block = positions >> 3
        matches = self._has_excess(block, target) & (
            np.arange(8) > (positions & 7)[:, None]
        )
        unmatched = ~matches.any(axis=1)
        block[unmatched] = self._next_block(block[unmatched], target[unmatched])
        matches[unmatched] = self._has_excess(block[unmatched], target[unmatched])
        return 8 * block + matches.argmax(axis=1)

    def _has_excess(self, block: np.ndarray, target: np.ndarray) -> np.ndarray:
        return (
            _BYTE_EXCESS[self.opens.bytes[block]]
            == (target - self.base[block])[:, None]
        )

    def _next_block(self, block: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Find the next block containing the target excess by ascending right, then descending."""

        def in_range(nodes: np.ndarray, excess: np.ndarray) -> np.ndarray:
            return (self.lowest[nodes] <= excess) & (excess <= self.highest[nodes])

        node = self.width + block + 1
        pending = np.arange(len(block))
        while len(pending := pending[~in_range(node[pending], target[pending])]):
            node[pending] = (node[pending] + 1) >> (node[pending] & 1)
        while len(pending := np.flatnonzero(node < self.width)):
            node[pending] = 2 * node[pending] + ~in_range(
                2 * node[pending], target[pending]
            )
        return node - self.width


class _RankBitVector:
    """A packed bit vector that stores the number of set bits before each byte for rank queries."""

    def __init__(self, bits: np.ndarray):
        self.bytes = np.packbits(bits, bitorder="little")
        self.before = offsets(_BYTE_RANKS[self.bytes, 8])

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        return (
            self.before[positions >> 3]
            + _BYTE_RANKS[self.bytes[positions >> 3], positions & 7]
        )


def _find_irregular_conversations(turns: DataFrame, path_turns: int) -> DataFrame:
    """Return conversations with duplicate turn numbers or at least ``path_turns`` turns."""
    turn_counts = turns.groupBy("conv_id", "turn").count().groupBy("conv_id")
    is_tied = F.max("count") > 1
    is_long = F.sum("count") >= path_turns
    flagged = turn_counts.agg(is_tied.alias("is_tied"), is_long.alias("is_long"))
    return flagged.filter("is_tied OR is_long")


def _encode_turns(turns: DataFrame) -> DataFrame:
    """Encode each turn as a sortable ``step``, keeping its text only if needed as a tie-breaker."""
    hash_input = concat_ws(":", octet_length("role"), "role", "text")
    step = struct(
        "turn",
        when(col("is_tied"), struct("role", "text")).alias("tie"),
        substring(sha2(hash_input, 256), 1, 2 * _DIGEST_BYTES).alias("digest"),
        length("text").alias("tokens"),
    )
    return turns.select("conv_id", "is_long", step.alias("step"))


def _build_paths(steps: DataFrame) -> DataFrame:
    sorted_steps = steps.groupBy(*_PATH_KEY_COLS).agg(
        sort_array(collect_list("step")).alias("steps")
    )
    path = unhex(array_join("steps.digest", "")).alias("path")
    return sorted_steps.select(*_PATH_KEY_COLS, path, "steps.tokens")


def _build_trie_from_paths(
    paths: DataFrame, shard_turns: int, carry_df: DataFrame | None = None
) -> PrefixTrie:
    """Build a trie from materialised paths, adding later layers' totals from ``carry_df``."""
    total_size = paths.agg(F.sum(size("tokens") + 1)).first()[0]
    num_partitions = max(
        get_num_buckets(total_size, shard_turns),
        get_shuffle_partitions(paths.sparkSession),
    )
    if carry_df is None:
        paths = paths.withColumns(dict.fromkeys(_CARRY_COLS, lit(0)))
    else:
        paths = join_narrow_table(paths, carry_df, _PATH_KEY_COLS).fillna(
            0, _CARRY_COLS
        )
    sorted_paths = paths.repartitionByRange(num_partitions, "path", "conv_id")
    sorted_paths = sorted_paths.sortWithinPartitions("path", "conv_id")

    def encode_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cumulative_size = np.cumsum(batch["tokens"].value_lengths().to_numpy() + 1)
            bounds = [
                *np.flatnonzero(mark_segment_starts(cumulative_size // shard_turns)),
                len(batch),
            ]
            yield from (
                _build_shard_nodes(batch[start:stop])
                for start, stop in zip(bounds, bounds[1:])
            )

    indexed_paths = sorted_paths.withColumn("place", monotonically_increasing_id())
    return _merged(settle(indexed_paths.mapInArrow(encode_shards, _SHARD_NODE_SCHEMA)))


def _build_layered_trie(
    paths: DataFrame, shard_turns: int, path_turns: int
) -> PrefixTrie:
    """Build a trie from paths with any number of layers, in three passes.

    A node at a layer boundary is both a leaf of one layer and an anchor of the next. The first pass
    computes each anchor's metrics within its own layer. Only its smallest member propagates them
    upward, which avoids double counting.
    """
    anchored_paths = settle(_build_anchored_paths(paths, path_turns))
    anchors = _build_trie_from_paths(anchored_paths, shard_turns).nodes.filter(
        "depth = 1"
    )
    bottom_up_window = Window.partitionBy("conv_id").orderBy(desc("layer"))
    anchor_metrics = anchored_paths.select(*_PATH_KEY_COLS).join(
        anchors, _PATH_KEY_COLS, "left"
    )
    running_totals = [
        F.sum(col("n_leaves") - 1).over(bottom_up_window),
        F.sum("saved_tokens").over(bottom_up_window),
    ]
    carry_df = anchor_metrics.select(
        "conv_id", col("layer") - 1, "n_children", *running_totals
    )
    carry_df = settle(carry_df.toDF(*_PATH_KEY_COLS, *_CARRY_COLS))

    top_trie = _build_trie_from_paths(paths.filter("layer = 0"), shard_turns, carry_df)
    anchored_trie = _build_trie_from_paths(anchored_paths, shard_turns, carry_df)
    depth = col("depth")

    def union_layers(upper: DataFrame, lower: DataFrame) -> DataFrame:
        return upper.union(
            lower.withColumn("depth", col("layer") * path_turns + depth - 1)
        )

    nodes = union_layers(top_trie.nodes, anchored_trie.nodes.filter(depth > 1))
    ends = union_layers(
        top_trie.ends.filter(depth < path_turns),
        anchored_trie.ends.filter(depth <= path_turns),
    )
    return PrefixTrie(nodes, ends)


def _build_anchored_paths(paths: DataFrame, path_turns: int) -> DataFrame:
    """Build the successor of each full path: an anchor followed by any further turns."""

    def compute_anchors(rows: Iterator[dict]) -> Iterator[dict]:
        for conv_id, parts in groupby(rows, lambda row: row["conv_id"]):
            prefix_hash = hashlib.sha256()
            for layer, part in enumerate(parts, 1):
                prefix_hash.update(part["digest"].encode())
                anchor = prefix_hash.digest()[:_DIGEST_BYTES]
                yield {"conv_id": conv_id, "layer": layer, "anchor": anchor}

    full_paths = paths.filter(size("tokens") == path_turns)
    full_paths = full_paths.select(*_PATH_KEY_COLS, sha2("path", 256).alias("digest"))
    sorted_paths = full_paths.repartition("conv_id").sortWithinPartitions(
        *_PATH_KEY_COLS
    )
    anchors = _map_partition_rows(
        sorted_paths, compute_anchors, "conv_id long, layer long, anchor binary"
    )
    return anchors.join(paths.filter("layer > 0"), _PATH_KEY_COLS, "left").selectExpr(
        *_PATH_KEY_COLS,
        "coalesce(concat(anchor, path), anchor) AS path",
        "coalesce(array_prepend(tokens, 0), array(0)) AS tokens",
    )


def _map_partition_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Stream each partition's rows through a generator, keeping one batch in memory at a time."""

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = func(row for batch in batches for row in batch.to_pylist())
        while batch_rows := list(islice(rows, 10_000)):
            yield pa.RecordBatch.from_pylist(batch_rows)

    return df.mapInArrow(map_batches, schema)


def _build_shard_nodes(shard: pa.RecordBatch) -> pa.RecordBatch:
    """Build the nodes for one shard of consecutive sorted paths in preorder, ignoring other shards."""
    conv_ids = shard["conv_id"].to_numpy()
    lengths = shard["tokens"].value_lengths().to_numpy()
    is_new = _mark_new_turns(
        unpack_arrays(shard["path"], np.uint64).reshape(-1, 2), lengths
    )
    depth = np.append(0, concat_ranges(np.ones_like(lengths), lengths)[is_new])
    tokens = np.append(0, shard["tokens"].flatten().to_numpy()[is_new])
    node = np.arange(len(depth))
    opens = 2 * node - depth
    is_open = np.zeros(2 * len(node), bool)
    is_open[opens] = True

    tree = BalancedParenthesesTree(is_open)
    closes = tree.find_close(opens)
    subtree_end = tree.opens.rank(closes)
    # A prefix sorts before its extensions, so each path ends at the most recently created node.
    path_offsets = offsets(
        np.bincount(offsets(is_new)[np.cumsum(lengths)], minlength=len(node))
    )
    n_convs = path_offsets[subtree_end] - path_offsets[node]
    saved_cumsum = offsets((n_convs - 1) * tokens)
    member_bounds = np.column_stack(
        [path_offsets[node], path_offsets[subtree_end]]
    ).ravel()
    min_conv_id = np.minimum.reduceat(np.append(conv_ids, 0), member_bounds)[::2]
    level_order = np.sort(depth * len(node) + node)
    parent = level_order[
        np.searchsorted(level_order, (depth - 1) * len(node) + node) - 1
    ] % len(node)
    n_children = np.bincount(parent[1:], minlength=len(node))
    n_leaves = tree.leaves.rank(closes) - tree.leaves.rank(opens)

    def sum_carry(col_name: str, stop_node: np.ndarray) -> np.ndarray:
        """For each node, sum a carry column over the paths ending in ``[node, stop_node)``."""
        prefix_sums = offsets(shard[col_name].to_numpy())
        return prefix_sums[path_offsets[stop_node]] - prefix_sums[path_offsets[node]]

    spine = np.full(len(node), None)
    for on_path, row in [
        (path_offsets[node] == 0, 0),
        (subtree_end == len(node), len(shard) - 1),
    ]:
        spine[on_path] = np.array(
            list(_iter_prefix_digests(shard["path"][row].as_py())), object
        )
    return pa.record_batch(
        {
            "shard": np.full(len(node), shard["place"][0].as_py()),
            "node": node,
            "conv_id": min_conv_id,
            "depth": depth,
            "parent_conv_id": pa.array(min_conv_id[parent], mask=node == 0),
            "n_convs": n_convs,
            "n_children": n_children + sum_carry("more_children", node + 1),
            "n_leaves": n_leaves + sum_carry("more_leaves", subtree_end),
            "saved_tokens": saved_cumsum[subtree_end]
            - saved_cumsum[node]
            + sum_carry("more_saved", subtree_end),
            "tokens": tokens,
            "spine": pa.array(spine, pa.binary()),
            "spine_parent": pa.array(
                parent, mask=(node == 0) | ~spine[parent].astype(bool)
            ),
            "members": pa.ListArray.from_arrays(path_offsets, conv_ids),
            "layer": np.append(
                0, np.repeat(shard["layer"].to_numpy(), lengths)[is_new]
            ),
            "is_leaf": n_children == 0,
        }
    )


def _mark_new_turns(digests: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Flag the turns of each path that follow its longest common prefix with the previous path."""
    bounds = offsets(lengths)
    path_idx = get_segment_ids(bounds)
    turn_idx = np.arange(len(digests))
    prev_path_turn = turn_idx - np.append(0, lengths[:-1])[path_idx]
    mismatch_cumsum = offsets(
        (prev_path_turn >= bounds[path_idx])
        | (digests != digests[prev_path_turn]).any(axis=1)
    )
    return mismatch_cumsum[1:] > mismatch_cumsum[bounds[path_idx]]


def _iter_prefix_digests(path: bytes) -> Iterator[bytes]:
    digest = hashlib.sha256()
    for start in range(0, len(path) + 1, _DIGEST_BYTES):
        yield digest.digest()
        digest.update(path[start : start + _DIGEST_BYTES])


def _merged(parts: DataFrame) -> PrefixTrie:
    """Merge each spine node's partial metrics, correcting for overlap between adjacent shards."""
    node_window = Window.partitionBy("spine")
    bottom_up_window = Window.partitionBy("shard").orderBy(desc("depth"))

    def sum_along_spine(flag_col: str, value: Column) -> Column:
        """Sum ``value`` from each node down the spine segment shared with an adjacent shard."""
        is_shared = col(flag_col).cast("long")
        return is_shared * F.sum(is_shared * value).over(bottom_up_window)

    overlap_flags = {
        "is_inherited": col("shard") > F.min("shard").over(node_window),
        "goes_on": col("shard") < F.max("shard").over(node_window),
    }
    adjusted_metrics = {
        "n_children": col("n_children")
        - (sum_along_spine("is_inherited", lit(1)) > 1).cast("long"),
        "n_leaves": col("n_leaves")
        - sum_along_spine("goes_on", col("is_leaf").cast("long")),
        "saved_tokens": col("saved_tokens")
        + sum_along_spine("is_inherited", col("tokens")),
    }
    totals = {name: F.sum(name).over(node_window) for name in _METRIC_COLS}
    totals["conv_id"] = F.min("conv_id").over(node_window)
    spines = parts.filter("spine IS NOT NULL").drop("members")
    spines = settle(
        spines.withColumns(overlap_flags)
        .withColumns(adjusted_metrics)
        .withColumns(totals)
    )

    def resolve_ids(df: DataFrame, node_col: str, id_col: str) -> DataFrame:
        merged_ids = spines.select(
            "shard", col("node").alias(node_col), col("conv_id").alias("merged")
        )
        return join_narrow_table(df, merged_ids, ["shard", node_col]).withColumn(
            id_col, coalesce("merged", id_col)
        )

    interior_nodes = parts.filter("spine IS NULL")
    spine_nodes = spines.filter("NOT is_inherited")
    nodes = interior_nodes.unionByName(spine_nodes, allowMissingColumns=True)
    nodes = resolve_ids(nodes, "spine_parent", "parent_conv_id")
    nodes = nodes.select(*NODE_KEY_COLS, "parent_conv_id", *_METRIC_COLS, "layer")
    ends = resolve_ids(parts.filter(size("members") > 0), "node", "conv_id")
    return PrefixTrie(nodes, ends.select(*NODE_KEY_COLS, "members", "layer"))
