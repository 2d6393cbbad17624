from __future__ import annotations

import random

import pyarrow as pa
import pytest

from lendloom.llm import substring_dedup
from lendloom.llm.substring_dedup import (
    find_duplicate_spans,
    emit_seed_postings,
    remove_duplicate_spans,
)
from lendloom.llm.tables import settle
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    apply_random_edits,
    generate_words,
    collect_sorted_rows,
    text_of,
    split_words,
)
from tests.support import physical_plan, create_session_with_conf


def brute_force_substring_dedup(rows, window):
    first_doc_by_window, result = {}, []
    for doc_id, text in sorted(rows):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (
                first_doc_by_window.setdefault(
                    tuple(words[start : start + window]), doc_id
                )
                < doc_id
            ):
                removed_positions.update(range(start, start + window))
        deduped_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        result.append(
            (doc_id, text and deduped_text, len(words), len(removed_positions))
        )
    return result


def corpus():
    """Build rows with a shared passage, edited copies, and random a/b texts with overlapping factors."""
    rng = random.Random(3)
    passage = generate_words("passage", 70)
    long_doc_words = generate_words("long", 200_000)
    texts = [
        text_of(generate_words(n, n % 20), passage, generate_words(-n, n % 7))
        for n in range(60)
    ]
    texts += ["\n".join(apply_random_edits(passage, 2, rng)) for _ in range(30)]
    texts += [text_of(rng.choices("ab", k=rng.randint(5, 120))) for _ in range(80)]
    texts += [
        text_of(long_doc_words),
        text_of(long_doc_words[-60:]),
        text_of(generate_words("self", 60) * 2),
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, -5))


@pytest.mark.parametrize(
    "window, block_words", [(13, 500_000), (13, 200), (50, 900), (3, 5_000)]
)
def test_span_removal_matches_brute_force(spark, window, block_words):
    docs_df = make_docs_df(spark, corpus())
    deduped_df = remove_duplicate_spans(
        docs_df, window, single_spaces=True, block_words=block_words
    )
    assert collect_sorted_rows(
        deduped_df, "doc_id", "text", "n_words", "n_removed"
    ) == brute_force_substring_dedup(corpus(), window)


def test_each_span_occurs_in_its_source_document(spark):
    words_by_doc = {doc_id: split_words(text) for doc_id, text in corpus()}
    spans = find_duplicate_spans(make_docs_df(spark, corpus()), 13).collect()
    for span in spans:
        passage = " ".join(
            words_by_doc[span.doc_id][span.start : span.start + span.length]
        )
        assert span.length >= 13 and span.source_id < span.doc_id
        assert f" {passage} " in f" {' '.join(words_by_doc[span.source_id])} "
    assert max(span.length for span in spans) > 13


def test_common_passage_emits_two_unresolved_postings_per_task():
    passage = text_of(generate_words("passage", 13))
    text_pairs = [[passage, text_of(generate_words(n, 13))] for n in range(200)]
    batches = [
        pa.record_batch({"doc_id": [n, -1], "text": pair})
        for n, pair in enumerate(text_pairs)
    ]
    postings = pa.Table.from_batches(emit_seed_postings(batches, 13)).to_pylist()
    unresolved_ids = [
        row["doc_id"] for row in postings if not row["settled"] and row["doc_id"] != -1
    ]
    assert unresolved_ids == [0, None]
    assert [row["doc_id"] for row in postings if row["settled"]] == list(range(1, 200))


def test_single_row_arrow_batches_give_same_result(spark):
    session = create_session_with_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}
    )
    rows = [row for row in corpus() if len(row[1] or "") < 1_000]
    deduped_df = remove_duplicate_spans(
        make_docs_df(session, rows), 13, single_spaces=True
    )
    assert collect_sorted_rows(
        deduped_df, "doc_id", "text", "n_words", "n_removed"
    ) == brute_force_substring_dedup(rows, 13)


def test_removes_window_spanning_two_factors(spark):
    # The third text factorizes into "a b c" and "d e"; only the straddling "b c d" covers "d".
    rows = [(1, "a b c"), (2, "b c d"), (3, "a b c d e")]
    assert collect_sorted_rows(
        remove_duplicate_spans(make_docs_df(spark, rows), 3), "text"
    )[-1] == ("e",)


def test_preserves_whitespace_extra_columns_and_null_or_duplicate_ids(strained):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (1, "a b c d"),
        (None, "a b c"),
        (2, " x\n\na\tb c  y\n"),
    ]
    docs_df = make_docs_df(strained, [*rows, (3, None), (4, "A b c")])
    deduped_df = remove_duplicate_spans(docs_df, 3)
    assert deduped_df.columns == [*docs_df.columns, "n_removed"]
    assert collect_sorted_rows(
        deduped_df, "doc_id", "text", "n_removed", "row", "`a.b`"
    ) == [
        (*row, "extra", "extra")
        for row in [
            (None, "a b c", 0),
            (1, "a b c", 0),
            (1, "a b c", 0),
            (1, "a b c d", 0),
            (2, " x\n\ny\n", 3),
            (3, None, 0),
            (4, "A b c", 0),
        ]
    ]


def test_span_detection_avoids_redundant_shuffles(strained, monkeypatch):
    plan_lines = []

    def settle_spy(df, *args):
        plan_lines.extend(physical_plan(df).splitlines())
        return settle(df, *args)

    monkeypatch.setattr(substring_dedup, "settle", settle_spy)
    spans_df = find_duplicate_spans(
        make_docs_df(strained, [(1, "a b c d"), (2, "x a b c d")]), 3
    )
    shuffles = [line for line in plan_lines if "Exchange hashpartitioning" in line]
    assert len([line for line in shuffles if "hash#" in line or "route#" in line]) == 1
    assert not [line for line in shuffles if "text#" in line]
    assert physical_plan(spans_df).count("SortMergeJoin [stretch") == 1
    assert collect_sorted_rows(spans_df, "doc_id", "start", "length", "source_id") == [
        (2, 1, 4, 1)
    ]


def test_common_passage_maps_to_earliest_source_despite_edge_case_rows(strained):
    rows = [(n, f"a b c own{n}") for n in range(100)]
    rows += [(150, "x y z"), (151, "x y z w"), (151, "x y z w"), (152, None), (153, "")]
    spans_df = find_duplicate_spans(make_docs_df(strained, [*rows, (None, "a b c")]), 3)
    expected = [*((n, 0, 3, 0) for n in range(1, 100)), (151, 0, 3, 150)]
    assert (
        collect_sorted_rows(spans_df, "doc_id", "start", "length", "source_id")
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_spans(make_docs_df(spark, [])).collect() == []


def test_copied_passage_yields_single_full_length_span(spark):
    first_passage = generate_words("first", 2_000)
    second_passage = generate_words("second", 300)
    rows = [
        (1, text_of(first_passage[700:760])),
        (2, text_of(["x"], first_passage)),
        (3, text_of(second_passage)),
    ]
    rows += [
        (n, text_of([f"a{n}"], first_passage, [f"b{n}"], second_passage))
        for n in range(4, 40)
    ]
    spans_df = find_duplicate_spans(make_docs_df(spark, rows), 13, block_words=3_000)
    copied_spans = [
        span for n in range(4, 40) for span in [(n, 1, 2_000, 2), (n, 2_002, 300, 3)]
    ]
    assert collect_sorted_rows(spans_df, "doc_id", "start", "length", "source_id") == [
        (2, 701, 60, 1),
        *copied_spans,
    ]


@pytest.mark.parametrize("single_spaces", [True, False])
def test_removes_spans_across_chunk_boundaries(spark, single_spaces):
    long_doc_words = [word * 30 for word in generate_words("long", 24_000)]
    rows = [
        (1, text_of(long_doc_words[:9_000], ["x"], long_doc_words[15_000:16_000])),
        (2, text_of(long_doc_words)),
    ]
    deduped_df = remove_duplicate_spans(
        make_docs_df(spark, rows), 13, single_spaces=single_spaces
    )
    assert collect_sorted_rows(
        deduped_df, "doc_id", "text", "n_words", "n_removed"
    ) == brute_force_substring_dedup(rows, 13)
