from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lendloom.llm import collocations as mining
from lendloom.llm.collocations import rank_collocations, count_prefixes, count_phrases
from lendloom.sources.scratch import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_hash_collision_words,
    make_docs_df,
    ascii_lower,
    generate_words,
    collect_sorted_rows,
    text_of,
)


def count_all_phrases(rows, max_words):
    counts = Counter()
    for _, text, lang in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text)):
            words = re.findall(r"[^\x20\x09]+", segment)
            for start in range(len(words)):
                for end in range(start, min(start + max_words, len(words)) + 1):
                    counts[
                        "und" if lang is None else lang, tuple(words[start:end])
                    ] += 1
    return counts


def brute_force_collocations(rows, min_count, top_k):
    counts = count_all_phrases(rows, 4)
    scored_by_lang = {}
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    for (lang, words), count in candidates.items():
        phrase = " ".join(words)
        if not any(
            other_lang == lang
            and len(other_words) > len(words)
            and f" {phrase} " in f" {' '.join(other_words)} "
            for (other_lang, other_words), other_count in candidates.items()
            if 100 * other_count >= 80 * count
        ):
            split_points = range(1, len(words))
            split_counts = [
                (counts[lang, words[:k]], counts[lang, words[k:]]) for k in split_points
            ]
            left, right = min(
                split_counts, key=lambda pair: 2_000_000 * count // sum(pair)
            )
            row = (
                phrase,
                count,
                left,
                right,
                counts[lang, ()],
                2_000_000 * count // (left + right),
            )
            scored_by_lang.setdefault(lang, []).append(row)
    for lang, lang_rows in sorted(scored_by_lang.items()):
        lang_rows.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        yield from ((lang, rank, *row) for rank, row in enumerate(lang_rows[:top_k], 1))


def corpus():
    """Generate document rows from a small vocabulary.

    The rows cover every separator, fixed phrases, overlapping repeats and invalid language codes.
    """
    choice = random.Random(8).choice
    words = ["of", "OF", "the", "É", "é", "\uffff", "\U0001f600", "a\xa0b"]
    words += ["new york city", "ad hoc"]
    separators = [" "] * 30 + ["\t", "  ", *".,;:!?\n\x0b\x0c\r"]
    texts = [
        "".join(choice(words) + choice(separators) for _ in range(n))
        for n in range(150)
    ]
    rows = [
        (n, text, choice(["en", "x y", "", None, "und"]))
        for n, text in enumerate(texts)
    ]
    rows += [(None, f"x {word}", "en") for word in make_hash_collision_words() * 4]
    return [*rows, rows[-20], *((200, text, "odd") for text in EDGE_CASE_TEXTS)]


@given(
    st.lists(
        st.tuples(st.tuples(*[st.integers(0, 3)] * 3), st.integers(1, 3)), max_size=80
    ),
    st.integers(1, 9),
)
def test_prefix_counts_match_brute_force(weighted_rows, min_count):
    expected = Counter()
    for row, weight in weighted_rows:
        expected.update({row[:n]: weight for n in (1, 2, 3) if all(row[:n])})
    suffixes = np.array([row for row, _ in weighted_rows], int).reshape(-1, 3)
    offsets, counts = count_prefixes(
        suffixes, np.array([w for _, w in weighted_rows], int), min_count
    )
    actual = [
        (tuple(suffixes[offset // 3, : offset % 3 + 1]), n)
        for offset, n in zip(offsets, counts)
    ]
    assert sorted(actual) == sorted(
        item for item in expected.items() if item[1] >= min_count
    )


@pytest.mark.parametrize(
    "min_count, top, route_words", [(5, 2_000, 10**6), (3, 25, 200)]
)
def test_collocations_match_brute_force(either, min_count, top, route_words):
    docs = make_docs_df(either, corpus(), "lang string")
    actual = rank_collocations(
        count_phrases(docs, min_count, route_words=route_words), top
    )
    assert collect_sorted_rows(actual) == list(
        brute_force_collocations(corpus(), min_count, top)
    )


def test_counts_phrases_across_chunk_boundaries(spark):
    rows = [
        (1, text_of([word * 40 for word in generate_words("long", 7)] * 8_000), None)
    ]
    actual = count_phrases(
        make_docs_df(spark, rows, "lang string"), 2, max_words=6, lang_col=None
    )
    expected = count_all_phrases(rows, 6).items()
    assert collect_sorted_rows(actual) == sorted(
        (lang, " ".join(w), len(w), n) for (lang, w), n in expected
    )


def test_frequent_bigram_does_not_cause_skew(spark, monkeypatch):
    original_count_route = mining._count_route

    def count_route_with_size_check(blocks, *limits):
        n_suffixes = sum(len(weights) // 4 for weights in blocks["weights"].to_pylist())
        assert n_suffixes < 9_000
        return original_count_route(blocks, *limits)

    monkeypatch.setattr(mining, "_count_route", count_route_with_size_check)
    rows = [
        (n, text_of(f"of the w{n}x{k}" for k in range(100)), "en") for n in range(300)
    ]
    actual = count_phrases(make_docs_df(spark, rows, "lang string"), route_words=3_000)
    expected = [("", 90_000), ("of", 30_000), ("of the", 30_000), ("the", 30_000)]
    assert collect_sorted_rows(actual, "phrase", "count") == expected


def test_scores_are_exact_beyond_64_bits(either):
    large_count = 2**62 + 1
    rows = [
        ("", 2**63 - 1),
        ("a", large_count),
        ("b", large_count),
        ("c", large_count),
        ("a b", large_count - 1),
    ]
    rows += [("b c", large_count // 5 * 5), ("a b c", large_count // 5 * 4 - 1)]
    rows = [("en", phrase, len(phrase.split()), count) for phrase, count in rows]
    counts = create_small_df(
        either, rows, "lang string, phrase string, n_words int, count long"
    )
    expected = [(1, "b c", 1_000_000), (2, "a b", 999_999), (3, "a b c", 799_999)]
    assert (
        collect_sorted_rows(rank_collocations(counts), "rank", "phrase", "score")
        == expected
    )


def test_empty_input_returns_no_collocations(spark):
    assert (
        rank_collocations(
            count_phrases(make_docs_df(spark, [], "lang string"))
        ).collect()
        == []
    )
