from __future__ import annotations

import random
from itertools import combinations

import pytest

from lendloom.llm.components import connected_components
from lendloom.llm.near_dedup import MinHash, cluster_near_duplicates
from lendloom.sources.scratch import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_hash_collision_words,
    make_docs_df,
    apply_random_edits,
    ascii_lower,
    generate_words,
    collect_sorted_rows,
    text_of,
    split_words,
)


def brute_force_near_dedup(rows, shingle_size):
    shingles = {}
    for doc_id, text in rows:
        words = split_words(ascii_lower(text))
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    components = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 80 * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted([components[a], components[b]])
            components = {
                doc: low if root == high else root for doc, root in components.items()
            }
    return sorted(
        (doc, len(shingles[doc]), root, doc == root) for doc, root in components.items()
    )


def corpus():
    """Build rows with near-threshold clusters, a transitive chain, duplicates and long texts."""
    rng = random.Random(1)
    base_words = generate_words("base", 120)
    chain_words = generate_words("chain", 400)
    long_doc_words = generate_words("long", 60_000)
    texts = [
        text_of(apply_random_edits(base_words, rng.randint(0, 16), rng))
        for _ in range(150)
    ]
    texts += [text_of(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [
        text_of(base_words[:70], generate_words(n, rng.randint(3, 14)))
        for n in range(40)
    ]
    texts += [
        text_of(generate_words("copy", 30)).upper(),
        *[text_of(generate_words("copy", 30))] * 20,
    ]
    texts += [
        text_of(long_doc_words),
        text_of(long_doc_words[:55_000]),
        text_of(long_doc_words[:20_000], generate_words(1, 40_000)),
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    rng.shuffle(texts)
    return list(enumerate(texts, -5))


@pytest.mark.parametrize(
    "size, limits", [(5, {}), (2, {"list_rows": 8, "tile_rows": 25})]
)
def test_clusters_match_brute_force(spark, size, limits):
    clusters_df = cluster_near_duplicates(
        make_docs_df(spark, corpus()), MinHash(size), **limits
    )
    assert collect_sorted_rows(clusters_df) == brute_force_near_dedup(corpus(), size)


def test_handles_exact_threshold_null_ids_and_duplicate_ids(strained):
    # A Jaccard similarity of 4/5 is exactly at the threshold; 3/4 is below it.
    rows = [
        (1, "a b c d e"),
        (2, "a b c d"),
        (2, "a b c d"),
        (2, "z"),
        (None, "a b c d"),
    ]
    rows += [(3, "p q r s"), (4, "p q r")]
    clusters_df = cluster_near_duplicates(make_docs_df(strained, rows), MinHash(1))
    assert collect_sorted_rows(clusters_df) == [
        (1, 5, 1, True),
        (2, 4, 1, False),
        (3, 4, 3, True),
        (4, 3, 4, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(make_docs_df(spark, [])).collect() == []


def test_min_collisions_depends_on_false_negative_rate():
    assert MinHash(miss_chance=1e-3).min_collisions > MinHash().min_collisions > 0
    with pytest.raises(ValueError, match="more coordinates"):
        MinHash(similarity=0.1)


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(2).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((500, n) for n in range(200, 260)),
        (7, 7),
        (900, 900),
    ]
    components_df = connected_components(
        create_small_df(spark, edges, "node long, parent long")
    )
    expected_star = [(n, 200) for n in [*range(201, 260), 500]]
    assert (
        collect_sorted_rows(components_df)
        == [(n, 0) for n in range(1, 100)] + expected_star
    )


def test_candidate_pairs_are_verified_on_words_including_across_chunks(spark):
    long_doc_words = [word * 30 for word in generate_words("long", 20_000)]
    texts = [f"x {word}" for word in make_hash_collision_words()] + [
        text_of(long_doc_words),
        text_of(long_doc_words[900:]),
    ]
    rows = list(enumerate(texts))
    assert collect_sorted_rows(
        cluster_near_duplicates(make_docs_df(spark, rows), MinHash(2))
    ) == brute_force_near_dedup(rows, 2)


def test_comparisons_scale_linearly_for_templated_pages(spark):
    comparison_counter = spark.sparkContext.accumulator(0)
    template = generate_words("template", 100)

    class CountingMinHash(MinHash):
        def collide(self, left, right):
            comparison_counter.add(len(right))
            return super().collide(left, right)

    comparisons_per_run = []
    for n_pages in (600, 1_200):
        rows = [(n, text_of(template, generate_words(n, 25))) for n in range(n_pages)]
        rows += [(n_pages + n, rows[n][1] + " more") for n in range(5)]
        clusters_df = cluster_near_duplicates(
            make_docs_df(spark, rows), CountingMinHash(), tile_rows=50
        )
        dropped = collect_sorted_rows(
            clusters_df.filter("NOT kept"), "doc_id", "component_id"
        )
        assert dropped == [(n_pages + n, n) for n in range(5)]
        comparisons_per_run.append(comparison_counter.value - sum(comparisons_per_run))
    assert comparisons_per_run[1] < 2.3 * comparisons_per_run[0]
