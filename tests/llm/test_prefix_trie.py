"""Test the conversation prefix trie. All chat turns are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lendloom.llm import prefix_trie as tries
from lendloom.llm.prefix_trie import (
    BalancedParenthesesTree,
    with_end_digests,
    build_prefix_trie,
)
from lendloom.sources.scratch import create_small_df
from tests.llm.corpus import collect_sorted_rows


def make_turns_df(spark, rows):
    df = create_small_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    extra_columns = [
        f"'extra' AS {name}" for name in ["path", "depth", "step", "is_tied", "`a.b`"]
    ]
    return df.selectExpr("*", *extra_columns).repartition(3)


def brute_force_trie(rows, empty_conv_ids=()):
    paths = {conv_id: () for conv_id in empty_conv_ids}
    members = defaultdict(list)
    normalized_rows = [
        (c, turn is not None, turn, role or "", text or "")
        for c, turn, role, text in rows
    ]
    for conv_id, _, _, *message in sorted(
        row for row in normalized_rows if row[0] is not None
    ):
        paths[conv_id] = (*paths.get(conv_id, ()), tuple(message))
    for conv_id, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
    parents = [node[:-1] for node in members if node]
    for node, ids in members.items():
        subtree = [prefix for prefix in members if prefix[: len(node)] == node]
        yield (
            ids[0],
            len(node),
            members[node[:-1]][0] if node else None,
            len(ids),
            parents.count(node),
            len(set(subtree) - set(parents)),
            sum(
                (len(members[prefix]) - 1) * len(prefix[-1][1])
                for prefix in subtree
                if prefix
            ),
            sha256(
                ",".join(str(n) for n in ids if paths[n] == node).encode()
            ).hexdigest(),
        )


def generate_conversations():
    """Build conversations with shared prefixes, deep paths, ties and nulls; a third are identical."""
    rng = random.Random(9)
    messages = [
        ("user", "hi"),
        ("user", "é\U0001f600"),
        ("use", "rhi"),
        (None, ""),
        ("", None),
    ]
    conversations = [
        rng.choices(messages, [9, 3, 1, 1, 1], k=rng.randint(1, 6)) for _ in range(200)
    ]
    conversations += [messages[:3]] * 100 + [
        messages[:2] * 60,
        messages[:2] * 70,
        *[[("user", "x" * 2_000_000)]] * 2,
    ]
    rng.shuffle(conversations)
    rows = [
        (n, 2 * k, *turn)
        for n, turns in enumerate(conversations, -20)
        for k, turn in enumerate(turns)
    ]
    rows += [rows[0], (5, None, "b", "x"), (5, None, "a", "z"), (5, None, "a", "y")]
    return [
        *rows,
        (6, None, "a", "y"),
        (7, 0, "zz", "tie"),
        (None, 0, "user", "nobody"),
    ]


@given(
    st.lists(st.tuples(st.integers(1, 40), st.integers(0, 40)), min_size=1, max_size=40)
)
def test_find_close_and_rank_match_naive_implementation(runs):
    parens = "("
    for n_open, n_close in runs:
        parens += "(" * n_open
        parens += ")" * min(n_close, 2 * parens.count("(") - len(parens) - 1)
    parens += ")" * (2 * parens.count("(") - len(parens))
    stack, open_to_close = [], {}
    for position, char in enumerate(parens):
        if char == "(":
            stack.append(position)
        else:
            open_to_close[stack.pop()] = position
    tree = BalancedParenthesesTree(np.array(list(parens)) == "(")
    open_positions = np.array(list(open_to_close))
    assert tree.find_close(open_positions).tolist() == list(open_to_close.values())
    assert tree.opens.rank(open_positions).tolist() == [
        parens[:n].count("(") for n in open_to_close
    ]
    assert tree.leaves.rank(open_positions).tolist() == [
        parens[:n].count("()") for n in open_to_close
    ]


@pytest.mark.parametrize("session, shard_turns", [("spark", 200_000), ("strained", 40)])
def test_trie_nodes_match_brute_force(request, session, shard_turns):
    spark = request.getfixturevalue(session)
    conv_ids_df = create_small_df(
        spark, [(900,), (900,), (-99,), (5,), (None,)], "conv_id long"
    )
    trie = build_prefix_trie(
        make_turns_df(spark, generate_conversations()),
        conv_ids_df,
        shard_turns=shard_turns,
    )
    expected = brute_force_trie(generate_conversations(), [900, -99])
    assert collect_sorted_rows(with_end_digests(trie)) == sorted(
        expected, key=lambda row: row[:2]
    )
    assert max(len(row.members) for row in trie.ends.collect()) <= shard_turns // 3


@pytest.mark.parametrize(
    "session, path_turns", [("spark", 1), ("spark", 20), ("strained", 3)]
)
def test_splitting_conversations_into_layers_preserves_nodes(
    request, session, path_turns
):
    spark = request.getfixturevalue(session)
    rows = generate_conversations()
    conv_ids_df = spark.range(-20, 290).toDF("conv_id")
    trie = build_prefix_trie(
        make_turns_df(spark, rows), conv_ids_df, shard_turns=90, path_turns=path_turns
    )
    expected = brute_force_trie(rows, range(-20, 290))
    assert collect_sorted_rows(with_end_digests(trie)) == sorted(
        expected, key=lambda row: row[:2]
    )


def test_long_conversations_are_split_across_shards(spark, monkeypatch):
    shard_sizes, original_merge = [], tries._merged

    def merge_spy(parts_df):
        shard_sizes.extend(
            size for _, size in parts_df.groupBy("shard").count().collect()
        )
        return original_merge(parts_df)

    monkeypatch.setattr(tries, "_merged", merge_spy)
    # The second conversation is a 20,000-turn prefix of the first, which has 30,000 turns.
    turns_df = spark.range(50_000).selectExpr(
        "id div 30000 AS conv_id",
        "id AS turn",
        "'user' AS role",
        "string(id % 10) AS text",
    )
    nodes_df = build_prefix_trie(turns_df, shard_turns=2_000).nodes
    assert collect_sorted_rows(nodes_df) == [
        (
            0,
            d,
            0 if d else None,
            1 + (d <= 20_000),
            d < 30_000,
            1,
            max(20_001 - max(d, 1), 0),
        )
        for d in range(30_001)
    ]
    assert max(shard_sizes) <= 2_000 + 1_026


def test_handles_empty_input_and_conversations_without_turns(spark):
    empty_df = make_turns_df(spark, [])
    assert with_end_digests(build_prefix_trie(empty_df)).collect() == []
    trie = build_prefix_trie(
        empty_df, create_small_df(spark, [(10,), (9,)], "conv_id long")
    )
    assert collect_sorted_rows(with_end_digests(trie)) == [
        (9, 0, None, 2, 0, 1, 0, sha256(b"9,10").hexdigest())
    ]
