"""Tests for corpus jobs on the sample tables: exact jobs against SQL, others on held-out rows."""

from __future__ import annotations

from zlib import crc32

import pyarrow as pa
import pytest

from lendloom.llm import jobs, sql
from tests.llm.corpus import run_corpus_sql, collect_sorted_rows, write_corpus_tables
from tests.support import assert_tables_equal, physical_plan

SQL_BY_JOB = {
    jobs.near_duplicates: sql.NEAR_DUPLICATES,
    jobs.repeated_passages: sql.REPEATED_PASSAGES,
    jobs.url_verdicts: sql.URL_VERDICTS,
    jobs.archived_pages: sql.ARCHIVED_PAGES,
    jobs.nearest_embeddings: sql.NEAREST_EMBEDDINGS,
    jobs.language_collocations: sql.LANGUAGE_COLLOCATIONS,
    jobs.repeated_lines: sql.REPEATED_LINES,
}


def held_out(scores, sample_dir):
    ground_truth = run_corpus_sql(
        sample_dir, "FROM documents LEFT JOIN labels USING (doc_id)"
    ).to_pandas()
    predictions = scores.toPandas()
    assert (
        sorted(predictions.doc_id) == sorted(ground_truth.doc_id)
        and predictions.score.between(0, 1).all()
    )
    return predictions[predictions.held_out].merge(ground_truth)


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, sample_dir, job):
    result = job(spark, sample_dir)
    assert_tables_equal(result, run_corpus_sql(sample_dir, SQL_BY_JOB[job]))
    for expensive_operator in [
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ]:
        assert expensive_operator not in physical_plan(result)


def test_url_rules_do_not_use_python_workers(spark, sample_dir):
    plan = physical_plan(jobs.url_verdicts(spark, sample_dir))
    assert not any(node in plan for node in ["Python", "Pandas", "Arrow"])


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    rows = held_out(jobs.document_languages(spark, sample_dir), sample_dir)
    assert (rows.lang_pred == rows.lang).mean() >= 0.98


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, sample_dir
):
    rows = held_out(jobs.toxicity_scores(spark, sample_dir), sample_dir)
    assert rows.predicted[rows.toxic == 1].mean() >= 0.6
    assert rows.predicted[rows.toxic == 0].mean() <= 0.02


def test_quality_accuracy_and_brier_score_on_held_out_documents(spark, sample_dir):
    rows = held_out(jobs.quality_scores(spark, sample_dir), sample_dir).dropna(
        subset="quality"
    )
    assert (rows.predicted == rows.quality).mean() >= 0.97
    assert ((rows.score - rows.quality) ** 2).mean() < 0.02


@pytest.mark.parametrize(
    "job, folds, fold",
    [
        (jobs.document_languages, 4, 2),
        (jobs.toxicity_scores, 4, 2),
        (jobs.quality_scores, 3, 1),
    ],
)
def test_held_out_labels_do_not_affect_predictions(
    spark, sample_dir, tmp_path, job, folds, fold
):
    docs, labels = (
        run_corpus_sql(sample_dir, f"FROM {t}").to_pandas()
        for t in ("documents", "labels")
    )
    held_out_ids = [
        doc_id for doc_id in docs.doc_id if crc32(str(doc_id).encode()) % folds == fold
    ]
    docs.loc[docs.doc_id.isin(held_out_ids), ["lang", "source"]] = "other"
    labels.loc[labels.doc_id.isin(held_out_ids), ["toxic", "quality"]] ^= 1
    relabelled_dir = write_corpus_tables(
        tmp_path, documents=pa.table(docs), labels=pa.table(labels)
    )
    assert_tables_equal(job(spark, relabelled_dir), job(spark, sample_dir))


def test_flags_documents_containing_benchmark_items(spark, sample_dir):
    from_clause = (
        "FROM documents d JOIN benchmark b ON contains(lower(d.text), lower(b.text))"
    )
    expected = run_corpus_sql(
        sample_dir, f"SELECT DISTINCT doc_id, item_id {from_clause}"
    )
    leaks = jobs.benchmark_leaks(spark, sample_dir).where("contaminated")
    assert len(expected) > 0
    assert_tables_equal(
        leaks.selectExpr("doc_id", "explode(item_ids) AS item_id"), expected
    )


def test_sequence_packing_preserves_token_counts_and_fills_bins(spark, sample_dir):
    segments = jobs.packed_sequences(spark, sample_dir).toPandas()
    word_counts = run_corpus_sql(
        sample_dir, f"SELECT doc_id, n_words FROM ({sql.REPEATED_PASSAGES})"
    ).to_pandas()
    assert segments.groupby("doc_id").n_tokens.sum().to_dict() == dict(
        word_counts.values
    )
    tokens_per_bin = segments.groupby("bin_id").n_tokens.sum()
    assert tokens_per_bin.max() <= 1_024 and tokens_per_bin.mean() > 0.95 * 1_024
    assert not segments.duplicated(["bin_id", "source"]).any()


def test_jobs_handle_nulls_in_all_non_id_columns(spark, tmp_path):
    def make_null_table(id_col, **dtypes):
        return pa.table(
            {
                id_col: [0, 1],
                **{name: pa.nulls(2, dtype) for name, dtype in dtypes.items()},
            }
        )

    string_type, int_type = pa.string(), pa.int32()
    data_dir = write_corpus_tables(
        tmp_path,
        documents=make_null_table(
            "doc_id",
            text=string_type,
            lang=string_type,
            source=string_type,
            n_chars=int_type,
        ),
        labels=make_null_table("doc_id", toxic=int_type, quality=int_type),
        benchmark=make_null_table("item_id", text=string_type),
        pages=make_null_table("page_id", url=string_type, html=string_type),
        embeddings=make_null_table("vec_id", embedding=pa.list_(pa.float32())),
    )
    for job, reference_sql in SQL_BY_JOB.items():
        assert_tables_equal(
            job(spark, data_dir), run_corpus_sql(data_dir, reference_sql)
        )
    expected_by_job = {
        jobs.document_languages: ("lang_pred", "und"),
        jobs.toxicity_scores: ("predicted", 0),
        jobs.quality_scores: ("score", 0.5),
        jobs.benchmark_leaks: ("contaminated", False),
        jobs.packed_sequences: ("n_tokens", 0),
    }
    for job, (column, expected) in expected_by_job.items():
        assert collect_sorted_rows(job(spark, data_dir), "doc_id", column) == [
            (0, expected),
            (1, expected),
        ]
