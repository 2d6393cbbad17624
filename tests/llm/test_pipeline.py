"""Test the five pipeline stages on a synthetic corpus with a targeted case for each stage."""

from __future__ import annotations

import pyarrow as pa
import pytest

import corpus_pipeline
from lendloom.llm.tables import settle
from tests.llm.corpus import (
    TOXIC_WORDS,
    make_docs_df,
    generate_words,
    collect_sorted_rows,
    text_of,
    split_words,
    write_corpus_tables,
)
from tests.support import physical_plan

PASSAGE = generate_words("passage", 60)
ITEM = generate_words("item", 30)
ORIGINAL = generate_words("original", 300)
CLEAN_TEXTS = {n: text_of(generate_words(n, 30 + n)) for n in range(100)}
TOXIC_TEXTS = {
    n: text_of(generate_words(n, 40), TOXIC_WORDS, generate_words(-n, n % 50))
    for n in range(100, 130)
}
PLANTED_TEXTS = {
    200: text_of(ORIGINAL),
    201: text_of(ORIGINAL[:-3]),
    202: text_of(generate_words("before", 100), PASSAGE),
    203: text_of(PASSAGE) + "\n" + text_of(generate_words("after", 100)),
    204: text_of(PASSAGE),
    205: text_of(generate_words("quoting", 50), ITEM[:9], ITEM[10:]),
    206: text_of(generate_words("long", 200_000)),
    207: None,
    208: "",
}
TEXTS = CLEAN_TEXTS | TOXIC_TEXTS | PLANTED_TEXTS
ROWS = [
    (n, text, f"s{n % 7}" if n else None, len(text or "")) for n, text in TEXTS.items()
]
ROWS += [ROWS[1], (None, text_of(generate_words("nameless", 50)), "s0", None)]
EXTRA_COLUMNS_SCHEMA = "source string, n_chars long"


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    labelled_ids = [*CLEAN_TEXTS, *TOXIC_TEXTS][::2]
    return write_corpus_tables(
        tmp_path_factory.mktemp("corpus"),
        documents=pa.table(
            dict(zip(["doc_id", "text", "source", "n_chars"], zip(*ROWS)))
        ),
        labels=pa.table(
            {
                "doc_id": labelled_ids,
                "toxic": [int(n in TOXIC_TEXTS) for n in labelled_ids],
            }
        ),
        benchmark=pa.table({"item_id": [1], "text": [text_of(ITEM)]}),
    )


def test_each_stage_removes_only_targeted_content(spark, data_dir):
    docs_df = make_docs_df(spark, ROWS, EXTRA_COLUMNS_SCHEMA)
    expected_dtypes, expected = docs_df.dtypes, collect_sorted_rows(docs_df)
    for (_, apply_stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [TOXIC_TEXTS, [None, 201], [204], [205]]
    ):
        docs_df = settle(apply_stage(spark, docs_df, data_dir))
        expected = [row for row in expected if row[0] not in dropped_ids]
        if apply_stage is corpus_pipeline.drop_near_duplicates:
            expected = list(dict.fromkeys(expected))
        if apply_stage is corpus_pipeline.cut_repeated_passages:
            remaining_text = text_of(generate_words("after", 100))
            expected = [
                (
                    (203, remaining_text, "s0", len(remaining_text), *r[4:])
                    if r[0] == 203
                    else r
                )
                for r in expected
            ]
        assert (
            docs_df.dtypes == expected_dtypes
            and collect_sorted_rows(docs_df) == expected
        )
    pieces = corpus_pipeline.pack_sequences(spark, docs_df, data_dir).collect()
    assert {piece.doc_id for piece in pieces} == {row[0] for row in expected}


def test_pipeline_packs_all_remaining_words(spark, data_dir):
    packed_words = {}
    for doc_id, _, text in collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir), "doc_id", "piece", "text"
    ):
        packed_words.setdefault(doc_id, []).extend(split_words(text))
    unchanged_words = {
        n: split_words(TEXTS[n]) for n in [*CLEAN_TEXTS, 200, 202, 206, 207, 208]
    }
    assert packed_words == unchanged_words | {203: generate_words("after", 100)}


@pytest.mark.parametrize("name, apply_stage", corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, data_dir, name, apply_stage):
    assert (
        apply_stage(
            spark, make_docs_df(spark, [], EXTRA_COLUMNS_SCHEMA), data_dir
        ).collect()
        == []
    )


def test_keeps_longest_text_for_duplicate_ids(strained, data_dir):
    rows = [(1, "b b", "s", 3), (1, "a a", "s", 3), (1, "c", "s", 1), (2, "d", "s", 1)]
    docs_df = make_docs_df(strained, rows, EXTRA_COLUMNS_SCHEMA)
    deduped_df = corpus_pipeline.drop_near_duplicates(strained, docs_df, data_dir)
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [(1, "a a"), (2, "d")]


def test_small_drop_list_uses_broadcast_join_without_shuffle(spark, data_dir):
    docs_df = settle(make_docs_df(spark, ROWS, EXTRA_COLUMNS_SCHEMA))
    plan = physical_plan(corpus_pipeline.drop_contaminated(spark, docs_df, data_dir))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_rerun_resumes_after_completed_stages(spark, data_dir, tmp_path, monkeypatch):
    calls = []

    def make_stage(number):
        def drop_doc(spark, docs_df, sf_dir):
            calls.append(number)
            if calls == [0, 1, 2]:
                raise RuntimeError("stopped")
            return docs_df.filter(docs_df.doc_id != number)

        return f"drop_{number}", drop_doc

    monkeypatch.setattr(corpus_pipeline, "STAGES", list(map(make_stage, range(4))))
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, data_dir, str(tmp_path))
    for _ in range(2):
        result_df = corpus_pipeline.run(spark, data_dir, str(tmp_path))
        assert collect_sorted_rows(result_df, "doc_id")[0] == (4,) and calls == [
            0,
            1,
            2,
            2,
            3,
        ]
