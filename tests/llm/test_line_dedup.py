from __future__ import annotations

import random
from collections import defaultdict

import pytest

from lendloom.llm import line_dedup, tables
from lendloom.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    ascii_lower,
    generate_words,
    collect_sorted_rows,
    text_of,
)
from tests.support import physical_plan

COMMON_FOOTER = "A made-up footer that stands under nearly every page"


def brute_force_line_dedup(rows, min_chars, min_docs, keeper):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= min_chars:
                doc_ids_by_line[normalize(line)].add(doc_id)
    keeper_ids = {
        line: keeper(ids)
        for line, ids in doc_ids_by_line.items()
        if len(ids) >= min_docs
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if doc_id in (None, keeper_ids.get(normalize(line), doc_id))
        ]
        yield doc_id, text and "\n".join(kept_lines), len(lines), len(lines) - len(
            kept_lines
        )


def corpus():
    """Build rows with a common footer, lines near both thresholds, and case/whitespace variants."""
    rng = random.Random(7)
    line_pool = [text_of(generate_words(n, 9)) for n in range(150)] + [
        "",
        "é" * 39,
        "é" * 40,
        "É" * 40,
    ]
    line_pool += [
        "\U0001f600" * 39,
        "\xa0" + COMMON_FOOTER,
        f"\t {COMMON_FOOTER.upper()}\r",
    ]
    line_pool += [f"É{COMMON_FOOTER}", f"É{COMMON_FOOTER.upper()}"]
    texts = [
        "\n".join([*rng.choices(line_pool, k=n % 9), COMMON_FOOTER]) for n in range(250)
    ]
    texts += ["\n".join(line_pool[-9:]) + "\n"] * 5 + [
        "\n".join([line_pool[0]] * 9),
        *EDGE_CASE_TEXTS,
    ]
    long_doc_lines = (
        COMMON_FOOTER if n % 1_000 in (63, 64, 500) else str(n) for n in range(200_000)
    )
    texts.append("\n".join(long_doc_lines))
    rng.shuffle(texts)
    rows = list(enumerate(texts, -5))
    rows += [rows[9], (rows[9][0], f"other\n{COMMON_FOOTER}"), (None, COMMON_FOOTER)]
    return rows + [(999, "x" * 50)] * 6


@pytest.mark.parametrize("min_chars, min_docs, keeper", [(40, 5, max), (0, 2, min)])
def test_line_dedup_matches_brute_force(either, min_chars, min_docs, keeper):
    docs_df = make_docs_df(either, corpus())
    bitmaps_df = build_keep_bitmaps(docs_df, min_chars, min_docs, keeper is max)
    actual = apply_bitmaps(docs_df, bitmaps_df)
    assert actual.columns == [*docs_df.columns, "n_lines", "n_dropped"]
    expected = [
        (*row, "extra")
        for row in brute_force_line_dedup(corpus(), min_chars, min_docs, keeper)
    ]
    actual = collect_sorted_rows(
        actual, "doc_id", "text", "n_lines", "n_dropped", "row"
    )
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_bitmap_stores_only_words_with_dropped_lines(spark):
    lines = ["repeat" if n in (1, 63, 640) else str(n) for n in range(9_000)]
    docs_df = make_docs_df(spark, [(1, "repeat"), (2, "\n".join(lines))])
    expected_runs = [(0, 2**63 - 1 - 2), (9, -2)]
    assert collect_sorted_rows(build_keep_bitmaps(docs_df, 1, 2), "doc_id", "keep") == [
        (2, expected_runs)
    ]


def test_common_line_dedup_avoids_partition_skew_and_python_udfs(spark, monkeypatch):
    intermediate_dfs = []

    def settle_spy(df):
        intermediate_dfs.append(df)
        return tables.settle(df)

    monkeypatch.setattr(line_dedup, "settle", settle_spy)
    docs_df = make_docs_df(
        spark, [(n, f"{COMMON_FOOTER}\n{n:050d}") for n in range(8_000)]
    )
    deduped_df = apply_bitmaps(docs_df, build_keep_bitmaps(docs_df))
    assert deduped_df.where("n_dropped = 1").count() == 7_999
    first_pass_df = intermediate_dfs[-1]
    assert "rangepartitioning(digest" in physical_plan(first_pass_df)
    partition_counts_df = (
        first_pass_df.selectExpr("spark_partition_id() AS range")
        .groupBy("range")
        .count()
    )
    assert max(count for _, count in partition_counts_df.collect()) < 8_000 / 2
    for plan in map(physical_plan, [*intermediate_dfs, deduped_df]):
        assert not any(node in plan for node in ["Python", "Pandas", "Arrow"])


def test_empty_input_returns_no_rows(spark):
    docs_df = make_docs_df(spark, [])
    assert apply_bitmaps(docs_df, build_keep_bitmaps(docs_df)).collect() == []
