from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from lendloom.llm.top_k import SortedLists, quantise, find_top_k
from lendloom.sources.scratch import create_small_df
from tests.llm.corpus import collect_sorted_rows
from tests.support import evaluate_expression


def make_vectors_df(spark, rows):
    df = create_small_df(spark, rows, "vec_id long, vector array<long>")
    return df.selectExpr("*", "'x' AS id", "'x' AS score", "'x' AS query_block")


def brute_force_top_k(queries, candidates, k):
    result = []
    for query_id, query in queries:
        scored = [
            (-sum(map(math.prod, zip(query, v))), n)
            for n, v in candidates
            if n != query_id
        ]
        ranked = enumerate(sorted(scored)[:k], 1)
        result += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in ranked
        ]
    return result


@pytest.mark.parametrize("spread, width", [(1, 3), (100, 64), (10**6, 8), (10**9, 4)])
def test_top_k_matches_brute_force(spark, spread, width):
    matrix = np.random.default_rng(width).integers(-spread, spread + 1, (400, width))
    matrix[::3] = matrix[0]
    rows = list(enumerate(matrix.tolist()))
    queries_df = make_vectors_df(spark, rows[::4])
    candidates_df = make_vectors_df(spark, rows)
    top_k_df = find_top_k(
        queries_df, candidates_df, 5, query_rows=70, candidate_rows=150
    )
    assert collect_sorted_rows(top_k_df) == brute_force_top_k(rows[::4], rows, 5)


def test_scan_stops_early_when_no_unseen_candidate_can_qualify():
    vectors = np.array([[1, 0]] * 99 + [[100, 100]])
    sorted_lists = SortedLists(np.arange(100), vectors, np.float64)
    query_indices, top_candidates = sorted_lists.leaders(
        np.array([-1]), np.array([[1, 1]]), 1
    )
    assert (query_indices.tolist(), top_candidates.tolist()) == ([0], [99]) and list(
        sorted_lists.readings
    ) == [0.5]


def test_handles_nulls_duplicates_and_ragged_vectors(either):
    valid_rows = [
        (1, [1, 2]),
        (2, [3]),
        (2, [3]),
        (3, []),
        (4, [0, 1, 7] + [1] * 50_000),
    ]
    rows = [*valid_rows, (5, None), (6, [1, None]), (None, [9, 9])]
    top_k_df = find_top_k(
        make_vectors_df(either, rows), make_vectors_df(either, rows), 5
    )
    assert collect_sorted_rows(top_k_df) == brute_force_top_k(
        list(dict(valid_rows).items()), valid_rows, 5
    )


def test_handles_skewed_id_and_oversized_vector(spark):
    matrix = np.random.default_rng(0).integers(-99, 100, (3_000, 4)).tolist()
    rows = [(n if n % 3 else 0, vector) for n, vector in enumerate(matrix)]
    rows.append((-1, [99] * 2_000_000))
    top_k_df = find_top_k(
        make_vectors_df(spark, rows[:3]),
        make_vectors_df(spark, rows),
        5,
        candidate_rows=1_000,
    )
    assert collect_sorted_rows(top_k_df) == brute_force_top_k(rows[:3], rows, 5)


def test_empty_input_or_self_match_only_returns_no_rows(spark):
    single_row_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    for queries_df, candidates_df in [
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (empty_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert find_top_k(queries_df, candidates_df, 5).collect() == []


def test_quantise_scales_values_and_returns_null_for_invalid_vectors(either):
    vectors = [
        [0.5, -0.001, 0.999],
        [],
        None,
        [1.0, None],
        [math.nan],
        [-math.inf],
        [1e30],
    ]
    actual = evaluate_expression(either, quantise(col("x")), vectors, "array<float>")
    assert actual == [
        [128, -1, 255],
        [],
        None,
        None,
        None,
        None,
        [256 * int(np.float32(1e30))],
    ]


def test_ranks_finite_vectors_of_any_magnitude(either):
    values = [1, 2e7, 0.5, -2e7, 3e38, 2.9e38, -3e38]
    rows = list(
        enumerate(
            np.float32([[value, 1 + n] for n, value in enumerate(values * 2)]).tolist()
        )
    )
    rows.append((99, [0.0, 1.0]))
    embeddings_df = create_small_df(either, rows, "vec_id long, embedding array<float>")
    vectors_df = embeddings_df.select(
        "vec_id", quantise(col("embedding")).alias("vector")
    )
    quantised_rows = [(n, [math.floor(256 * x) for x in vector]) for n, vector in rows]
    for k in (3, 20):
        expected = brute_force_top_k(quantised_rows, quantised_rows, k)
        expected = [
            (*row, score if -(2**63) <= score < 2**63 else None)
            for *row, score in expected
        ]
        assert (
            collect_sorted_rows(find_top_k(vectors_df, vectors_df, k, candidate_rows=6))
            == expected
        )
