"""Test the edit-distance join against a brute-force pairwise comparison."""

from __future__ import annotations

import random

import pytest

from lendloom.operators.fuzzy import edit_distance_join
from lendloom.quality import jobs
from lendloom.sources.scratch import create_small_df
from tests.support import physical_plan, write_tables


def distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@pytest.mark.parametrize("max_edits, intact", [(0, 1), (1, 1), (1, 3), (2, 2)])
def test_edit_distance_join_matches_brute_force(spark, max_edits, intact):
    rng = random.Random(1)
    left, right = (
        ["".join(rng.choices("aé", k=n % 13)) for n in range(250)] for _ in "12"
    )
    dfs = [
        create_small_df(spark, [(text,) for text in [*texts, None]], f"{name} string")
        for name, texts in [("asked", left), ("known", right)]
    ]
    actual = edit_distance_join(*dfs, max_edits, intact)
    pairs = ((a, b, distance(a, b)) for a in set(left) for b in set(right))
    assert sorted(map(tuple, actual.collect())) == sorted(
        p for p in pairs if p[2] <= max_edits
    )
    assert not any(
        operator in physical_plan(actual) for operator in ["Cartesian", "NestedLoop"]
    )


def test_unmatched_id_links_to_all_known_ids_within_one_edit(spark, tmp_path):
    ids_by_table = {
        "customer_attributes": ["K24DDA5", "K24DDA6", "K999999", None],
        "loan_daily": ["K24DDA", "K24DDA", "K24DDA5", "K2DDA", None],
        "clickstream": ["k999999 "],
    }
    tables = {
        table: [{"customer_id": customer_id} for customer_id in ids]
        for table, ids in ids_by_table.items()
    }
    links = jobs.customer_id_fuzzy_links(spark, write_tables(tmp_path, tables))
    assert sorted(map(tuple, links.collect())) == [
        ("K24DDA", "K24DDA5", 1, 2),
        ("K24DDA", "K24DDA6", 1, 2),
        ("k999999 ", "K999999", 0, 1),
    ]
