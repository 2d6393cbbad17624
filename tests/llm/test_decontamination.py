from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lendloom.llm import decontamination
from lendloom.llm.decontamination import (
    substring_edit_distance,
    find_leaks,
    flag_contaminated,
)
from lendloom.sources.scratch import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_hash_collision_words,
    make_docs_df,
    apply_random_edits,
    generate_words,
    collect_sorted_rows,
    text_of,
)

BENCHMARK_ITEMS = [
    generate_words(("item", n), length)
    for n, length in enumerate([5, 9, 15, 24, 40, 63, 64, 65, 300])
]


def benchmark(spark, rows=None):
    rows = list(enumerate(map(text_of, BENCHMARK_ITEMS))) if rows is None else rows
    return create_small_df(spark, rows, "item_id long, text string").selectExpr(
        "*", "1 AS doc_id"
    )


def reference_edit_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, item_word in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (item_word != text_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80), st.lists(st.integers(0, 3))
)
def test_edit_distance_matches_dynamic_programming(item, text):
    assert substring_edit_distance(item, text) == reference_edit_distance(item, text)


def test_meets_recall_target_at_max_edit_distance(spark):
    rng, contaminated_docs = random.Random(4), {}
    for doc_id in range(450):
        item = BENCHMARK_ITEMS[doc_id % len(BENCHMARK_ITEMS)]
        passage = apply_random_edits(item, int(0.15 * len(item)), rng)
        contaminated_docs[doc_id] = [
            *generate_words(doc_id, doc_id % 11),
            *passage,
            *generate_words(-doc_id, doc_id % 7),
        ]
    docs = make_docs_df(
        spark, [(doc_id, text_of(words)) for doc_id, words in contaminated_docs.items()]
    )
    leaks = find_leaks(docs, benchmark(spark)).collect()
    assert len(leaks) >= 0.98 * len(contaminated_docs)
    for doc_id, item_id, n_edits in leaks:
        assert item_id == doc_id % len(BENCHMARK_ITEMS)
        assert n_edits == reference_edit_distance(
            BENCHMARK_ITEMS[item_id], contaminated_docs[doc_id]
        )


def test_flags_all_exact_matches_without_false_positives(strained):
    item = BENCHMARK_ITEMS[4]
    halves = [text_of(BENCHMARK_ITEMS[3][:12]), text_of(BENCHMARK_ITEMS[3][12:])]
    rows = [
        (1, text_of(generate_words("long", 200_000), item)),
        (2, "!!\n".join(item).upper()),
        (2, text_of(item, BENCHMARK_ITEMS[8], item)),
        (3, text_of(apply_random_edits(item, 20, random.Random(5)))),
        (4, halves[0]),
        (5, halves[1]),
        (None, text_of(item)),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    edge_case_items = [
        (4, text_of(item)),
        (None, halves[0]),
        (20, None),
        (21, ""),
        (22, "one"),
    ]
    items = benchmark(
        strained, [*enumerate(map(text_of, BENCHMARK_ITEMS)), *edge_case_items]
    )
    docs = make_docs_df(strained, rows).coalesce(1)
    flags = flag_contaminated(docs, find_leaks(docs, items))
    assert "one" in rows[0][1].split()
    contaminated_rows = [
        (1, True, [4, 22], 0),
        (2, True, [4, 8], 0),
        (13, True, [22], 0),
        (14, True, [22], 0),
    ]
    clean_rows = [
        (doc_id, False, [], None) for doc_id in [3, 4, 5, 10, 11, 12, 15, 16, 17]
    ]
    assert collect_sorted_rows(flags) == sorted(contaminated_rows + clean_rows)


def test_rejects_unreachable_recall_target(spark):
    with pytest.raises(ValueError, match="out of reach"):
        find_leaks(
            make_docs_df(spark, []),
            benchmark(spark, [(1, text_of(BENCHMARK_ITEMS[0]))]),
            recall=1.1,
        )


def test_empty_input_returns_no_leaks(spark):
    assert find_leaks(make_docs_df(spark, []), benchmark(spark)).collect() == []
    assert (
        find_leaks(make_docs_df(spark, [(1, "a b")]), benchmark(spark, [])).collect()
        == []
    )


def brute_force_matches(texts, items):
    """Yield matches over all item-text pairs, vectorizing each edit-distance row across texts."""
    word_hashes = np.array(
        [[*map(hash, text), *[0] * (200 - len(text))] for text in texts]
    )
    offsets = np.arange(201)
    for item_id, item in enumerate(items):
        row = np.zeros((len(texts), 201), int)
        for word in item:
            prev_row, row = row, row + 1
            row[:, 1:] = np.minimum(
                row[:, 1:], prev_row[:, :-1] + (word_hashes != hash(word))
            )
            row = np.minimum.accumulate(row - offsets, axis=1) + offsets
        for doc_id in np.flatnonzero(row.min(axis=1) <= 0.15 * len(item) + 1e-9):
            yield doc_id, item_id, row[doc_id].min()


def test_each_edit_type_meets_recall_target_against_brute_force(spark):
    rng = random.Random(6)
    items = [generate_words(("many", n), 7 + n % 74) for n in range(100)]
    texts = []
    for item in items:
        n_edits = int(0.15 * len(item) + 1e-9)
        pos, new_words = rng.randrange(len(item) - n_edits), generate_words(
            ("new", item), n_edits
        )
        variants = [
            apply_random_edits(item, n_edits, rng),
            item[:pos] + item[pos + n_edits :],
            item[:pos] + new_words + item[pos:],
            item[:pos] + new_words + item[pos + n_edits :],
            [word for n, word in enumerate(item) if n % 7 != 3 or n > 7 * n_edits],
        ]
        texts += [
            generate_words(variant, pos % 9)
            + variant
            + generate_words(new_words, n_edits % 3)
            for variant in variants
        ]
    docs = make_docs_df(spark, list(enumerate(map(text_of, texts))))
    actual = set(
        collect_sorted_rows(
            find_leaks(docs, benchmark(spark, list(enumerate(map(text_of, items)))))
        )
    )
    expected = set(brute_force_matches(texts, items))
    assert actual <= expected and len(expected) == len(texts)
    assert np.bincount([doc_id % 5 for doc_id, *_ in actual]).min() >= 0.98 * len(items)


def test_detects_short_items_and_scripts_without_spaces(spark):
    # These questions are synthetic test data.
    chinese, (word, colliding_word) = (
        "下列哪一项是光合作用过程中产生的主要气体",
        make_hash_collision_words(),
    )
    items = [(1, "Who wrote Paradise Lost?"), (2, chinese), (3, "?!"), (4, f"x {word}")]
    rows = [(1, "Quiz: who wrote PARADISE lost"), (2, "Who wrote Paradise Regained?!")]
    rows += [
        (3, f"问题{chinese}答案"),
        (4, f"请问{chinese[:9]}里{chinese[10:]}"),
        (5, chinese[:12]),
    ]
    rows += [(6, f"x {word}"), (7, f"x {colliding_word}")]
    leaks = find_leaks(make_docs_df(spark, rows), benchmark(spark, items))
    assert collect_sorted_rows(leaks) == [(1, 1, 0), (3, 2, 0), (4, 2, 1), (6, 4, 0)]


def test_detects_items_across_chunk_boundaries(spark):
    def pad_to_chunk_boundary(text, chars_past_boundary):
        return (
            "." * ((1 << 20) - len(text) + chars_past_boundary) + text + " filler" * 9
        )

    rows = [
        (n, pad_to_chunk_boundary(text_of(BENCHMARK_ITEMS[3]), n)) for n in (0, 1, 60)
    ]
    rows.append((99, pad_to_chunk_boundary("catalogue", 6)))
    leaks = find_leaks(
        make_docs_df(spark, rows),
        benchmark(spark, [(1, text_of(BENCHMARK_ITEMS[3])), (2, "cat")]),
    )
    assert collect_sorted_rows(leaks) == [(0, 1, 0), (1, 1, 0), (60, 1, 0)]


def test_scans_documents_once_when_filters_are_saturated(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_LARGEST_FILTER_BITS", 6)
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    items = [(n, text_of(generate_words(("flood", n), 30))) for n in range(1_000)]
    rows = [
        (n, text_of(generate_words(n, 40)) + " " + items[n][1] * (n % 2))
        for n in range(20)
    ]
    docs = make_docs_df(spark, rows).select("doc_id", "text")
    leaks = find_leaks(
        docs.mapInArrow(count_rows, docs.schema), benchmark(spark, items)
    )
    assert collect_sorted_rows(leaks) == [
        (n, n, 0) for n in range(1, 20, 2)
    ] and rows_scanned.value == len(rows)
