"""Test the ML jobs against brute-force results, on holdout data, and with degenerate inputs."""

from __future__ import annotations

import math
from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from lendloom.layouts import KEY_COLS, LOAN_FEED_SCHEMA, to_ddl
from lendloom.models import jobs
from lendloom.models.evaluation import (
    PROBABILITY_COL,
    build_approval_table,
    compute_auc_and_brier,
    compute_monthly_model_metrics,
)
from lendloom.models.losses import balance_at_risk
from lendloom.plans.gold import FREEZE_DATE
from lendloom.plans.labels import LABEL
from lendloom.plans.silver import load_silver
from lendloom.session import map_in_parallel
from lendloom.sources.scratch import create_small_df
from tests.awkward import generate_edge_case_tables
from tests.support import LAYOUTS, assert_tables_equal, run_sql, write_tables


def auc(scores: pd.DataFrame) -> float:
    positives, negatives = (
        scores[PROBABILITY_COL][scores.defaulted == label].to_numpy()
        for label in (1, 0)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def copy_with_post_freeze_values(
    data_dir: str, output_dir: Path, table: str, column: str, value_expr: str
) -> str:
    """Copy a dataset, replacing one column's values on and after the freeze date."""
    replace_expr = (
        f"if(snapshot_date < '{FREEZE_DATE}', {column}, {value_expr}) AS {column}"
    )
    for name in LAYOUTS:
        columns = f"* REPLACE ({replace_expr})" if name == table else "*"
        rows = run_sql(data_dir, f"SELECT {columns} FROM {name}")
        pq.write_table(rows, output_dir / f"{name}.parquet")
    return str(output_dir)


def load_known_outcomes(data_dir: str) -> pd.DataFrame:
    return run_sql(
        data_dir, "FROM default_labels WHERE defaulted IN (0, 1)"
    ).to_pandas()


@pytest.fixture(scope="module")
def risk_scores(spark, sample_dir):
    return jobs.default_risk_model(spark, sample_dir).toPandas()


def test_post_freeze_labels_do_not_affect_scores(
    spark, sample_dir, risk_scores, tmp_path
):
    flipped_dir = copy_with_post_freeze_values(
        sample_dir, tmp_path, "default_labels", LABEL, f"1 - {LABEL}"
    )
    scores = jobs.default_risk_model(spark, flipped_dir).drop("defaulted")
    assert_tables_equal(
        scores, pa.Table.from_pandas(risk_scores.drop(columns="defaulted"))
    )


def test_rare_category_raises_score_and_is_top_reason(spark, tmp_path):
    # 30 synthetic payment behaviours. The rarest always defaults; the rest have a 10% default rate.
    behaviours = [f"h{rank:02}" for rank in range(30) for _ in range(100 - 2 * rank)]
    keys = [
        {"customer_id": f"c{n}", "snapshot_date": "2024-01-01"}
        for n in range(len(behaviours))
    ]
    labels = [
        key
        | {
            "snapshot_date": date(2024, 1, 1),
            LABEL: int(behaviour == "h29" or n % 10 == 0),
        }
        for n, (key, behaviour) in enumerate(zip(keys, behaviours))
    ]
    behaviours += ["h28", "h29"]
    keys += [
        {"customer_id": behaviour, "snapshot_date": "2024-08-01"}
        for behaviour in behaviours[-2:]
    ]
    financials = [
        key | {"payment_behaviour": behaviour}
        for key, behaviour in zip(keys, behaviours)
    ]
    tables = {"customer_attributes": keys, "customer_financials": financials}
    data_dir = write_tables(tmp_path, tables | {"default_labels": labels})
    reasons = jobs.default_score_reasons(spark, data_dir).where(
        "coalesce(reason_rank, 1) = 1"
    )
    control, rare = reasons.orderBy("customer_id").collect()
    assert (rare.feature_name, rare.category) == ("payment_behaviour_idx", "h29")
    assert (
        rare.feature_value == 29
        and rare[PROBABILITY_COL] > 0.5 > 0.2 > control[PROBABILITY_COL]
    )


def test_saved_models_score_without_labels_or_writes(
    spark, sample_dir, risk_scores, tmp_path
):
    models_dir = tmp_path / "models"
    first_run = jobs.default_batch_scoring(spark, sample_dir, str(models_dir)).toArrow()
    for _, scores in first_run.to_pandas().groupby("model_name"):
        assert len(scores) == len(risk_scores)
        assert auc(scores.merge(load_known_outcomes(sample_dir))) >= 0.75
    expected = pa.Table.from_pandas(risk_scores.drop(columns=LABEL))
    assert_tables_equal(
        first_run.filter(pc.field("model_name") == "risk").drop_columns("model_name"),
        expected,
    )

    mtimes_before = {path: path.stat().st_mtime_ns for path in models_dir.rglob("*")}
    unlabelled_dir = tmp_path / "unlabelled"
    unlabelled_dir.mkdir()
    for name in LAYOUTS.keys() - {"default_labels"}:
        (unlabelled_dir / f"{name}.parquet").symlink_to(
            Path(sample_dir) / f"{name}.parquet"
        )
    assert_tables_equal(
        jobs.default_batch_scoring(spark, str(unlabelled_dir), str(models_dir)),
        first_run,
    )
    rescored_df = jobs.default_risk_model(
        spark, sample_dir, model_path=str(models_dir / "risk_model")
    )
    assert_tables_equal(rescored_df.drop(LABEL), expected)
    monthly_metrics = jobs.default_model_monitoring(
        spark, sample_dir, str(models_dir)
    ).collect()
    assert sum(row.scored for row in monthly_metrics) == len(risk_scores)
    assert {
        path: path.stat().st_mtime_ns for path in models_dir.rglob("*")
    } == mtimes_before


def test_monthly_model_metrics(either):
    july, august = date(2024, 7, 1), date(2024, 8, 1)
    rows = [
        (july, 0, 0.05),
        (july, 1, 0.95),
        (july, None, 1.0),
        (date(2024, 8, 15), None, 0.5),
    ]
    scored_df = create_small_df(
        either, rows, f"snapshot_date date, {LABEL} int, {PROBABILITY_COL} double"
    )
    baseline_dist = np.array([1.5, *[0.5] * 8, 2.5]) / 8
    current_dist = np.array([*[0.5] * 5, 1.5, *[0.5] * 4]) / 6
    psi = pytest.approx(
        ((current_dist - baseline_dist) * np.log(current_dist / baseline_dist)).sum()
    )
    assert sorted(map(tuple, compute_monthly_model_metrics(scored_df).collect())) == [
        (july, 3, 2, 1, 0.5, 0.5, 1.0, 0.0),
        (august, 1, 0, 0, None, None, None, psi),
    ]


def test_loans_use_features_from_before_origination_month(spark, tmp_path):
    # Synthetic loans: overdue on the outcome window's last day, a day later, and too new to label.
    states = [
        (1, None, "2024-02-10", 0.0),
        (1, "A", "2024-02-10", 0.0),
        (1, None, "2024-08-31", 5.0),
        (2, None, "2024-02-01", 0.0),
        (2, "A", "2024-09-01", 5.0),
        (3, "A", "2024-04-01", 5.0),
        (4, "A", "2023-12-31", 0.0),
    ]
    loans = [
        dict(zip(["loan_id", *KEY_COLS, "overdue_amt"], state)) for state in states
    ]
    snapshots = [
        dict(zip(KEY_COLS, ("A", day)))
        for day in ["2024-01-15", "2024-02-01", "2024-04-01"]
    ]
    data_dir = write_tables(
        tmp_path, {"loan_daily": loans, "customer_attributes": snapshots}
    )
    assert sorted(
        map(tuple, jobs.loan_application_model(spark, data_dir).collect())
    ) == [
        (1, "A", date(2024, 2, 10), date(2024, 1, 15), 1, 0.5),
        (2, None, date(2024, 2, 1), None, 0, 0.5),
        (3, "A", date(2024, 4, 1), date(2024, 2, 1), None, 0.5),
    ]


def test_application_model_ranks_better_than_random(spark, sample_dir):
    loans = jobs.loan_application_model(spark, sample_dir).toPandas()
    assert loans.overdue_probability.between(0, 1).all() and loans.loan_id.is_unique
    column_mapping = {"fell_overdue": LABEL, "overdue_probability": PROBABILITY_COL}
    assert auc(loans.dropna().rename(columns=column_mapping)) >= 0.55


def test_approval_limits_match_brute_force(spark, sample_dir, risk_scores):
    labelled = risk_scores.dropna()
    limits = jobs.default_approval_limits(spark, sample_dir).collect()
    assert sum(row.cases for row in limits) == len(labelled)
    for row in limits:
        approved = labelled[labelled[PROBABILITY_COL] < row.score_limit]
        assert row.approved_share == pytest.approx(len(approved) / len(labelled))
        assert row.approved_default_rate == pytest.approx(approved.defaulted.mean())


def test_balance_at_risk_counts_each_outstanding_loan_once(either):
    # Synthetic loans: a duplicate, a second version, negative, NaN and null balances,
    # and rows with no loan ID or no score.
    day, balances = "2024-08-01", [100.0, 100.0, 80.0]
    loans = [("A", day, 1, balance) for balance in balances] + [
        ("A", day, 2, 50.0),
        ("A", day, 3, -20.0),
        ("A", day, 4, math.nan),
        ("A", day, None, 999.0),
        ("A", "2024-08-02", 1, 999.0),
        ("B", day, 5, 50.0),
        ("C", day, 6, None),
        ("unscored", day, 7, 999.0),
    ]
    loans_df = create_small_df(
        either,
        [(*row[:3], None, None, row[3]) for row in loans],
        to_ddl(LOAN_FEED_SCHEMA),
    )
    scores = [
        (customer_id, date(2024, 8, 1), p)
        for customer_id, p in [("A", 0.1), ("B", 0.5), ("C", 0.9)]
    ]
    schema = f"customer_id string, snapshot_date date, {PROBABILITY_COL} double"
    (actual,) = balance_at_risk(
        create_small_df(either, scores, schema), loans_df
    ).collect()
    assert tuple(actual)[1:] == pytest.approx((2, 200, 40, 0.2))


def test_metrics_handle_ties_boundary_scores_and_null_labels(either):
    rows = [("a", 0, 0.0), ("a", 0, 0.5), ("a", 1, 0.5), ("a", 1, 1.0), ("b", 1, 0.3)]
    schema = f"g string, defaulted int, {PROBABILITY_COL} double"
    metrics = compute_auc_and_brier(
        create_small_df(either, rows, schema), ["g"]
    ).collect()
    assert sorted(map(tuple, metrics)) == [("a", 0.875, 0.125), ("b", None, None)]

    bands = build_approval_table(
        create_small_df(either, [*rows, ("b", None, 0.1)], schema), bands=2
    )
    assert sorted(map(tuple, bands.collect())) == [
        pytest.approx((0.5, 2, 1, 0.15, 1 / 2, 2 / 5, 1 / 2)),
        pytest.approx((1.0, 3, 2, 2 / 3, 2 / 3, 1.0, 3 / 5)),
    ]


def test_income_model_is_accurate_without_target_leakage(spark, sample_dir, tmp_path):
    predictions = jobs.income_model(spark, sample_dir)
    actual = predictions.toPandas()
    assert (actual.predicted_income / actual.known_income - 1).abs().median() <= 0.12
    masked_dir = copy_with_post_freeze_values(
        sample_dir, tmp_path, "customer_financials", "annual_income", "'1'"
    )
    masked_predictions = jobs.income_model(spark, masked_dir)
    assert_tables_equal(
        masked_predictions.drop("known_income"), predictions.drop("known_income")
    )


def test_credit_mix_model_is_accurate_without_target_leakage(
    spark, sample_dir, tmp_path
):
    predictions = jobs.credit_mix_model(spark, sample_dir)
    labelled = predictions.toPandas().dropna()
    majority_baseline = labelled.known_mix.value_counts(normalize=True).max()
    assert (
        labelled.known_mix == labelled.predicted_mix
    ).mean() >= majority_baseline + 0.1
    masked_dir = copy_with_post_freeze_values(
        sample_dir, tmp_path, "customer_financials", "credit_mix", "'_'"
    )
    masked_predictions = jobs.credit_mix_model(spark, masked_dir)
    assert_tables_equal(
        masked_predictions.drop("known_mix"), predictions.drop("known_mix")
    )


def test_dirty_input_produces_no_null_predictions(strained, awkward_dir):
    model_jobs = [jobs.income_model, jobs.credit_mix_model, jobs.default_risk_model]
    incomes, ratings, scores = map_in_parallel(
        strained, lambda job: job(strained, awkward_dir).toPandas(), model_jobs
    )
    estimates = incomes.predicted_income
    assert len(estimates) and np.isfinite(estimates).all() and (estimates > 0).all()
    assert set(ratings.predicted_mix) <= {"Fair", "fair", "Weak", "__"}
    assert ratings.confidence.between(0, 1).all()
    assert scores[PROBABILITY_COL].between(0, 1).all()


def test_models_handle_degenerate_training_data(spark, tmp_path):
    tables = generate_edge_case_tables()
    tables["default_labels"] = [
        row | {"defaulted": 0} for row in tables["default_labels"]
    ]
    tables["customer_financials"] = [
        row
        for row in tables["customer_financials"]
        if (row["snapshot_date"] or "") > "2024-07"
    ]
    data_dir = write_tables(tmp_path, tables)

    def collect_values(job, *columns):
        return {
            value
            for row in job(spark, data_dir).select(*columns).collect()
            for value in row
        }

    assert collect_values(jobs.default_scorecard, "weight") == {None}
    assert collect_values(jobs.default_backtest, "auc", "brier") == {None}
    assert all(
        0 <= value <= 0.1
        for value in collect_values(jobs.default_risk_model, PROBABILITY_COL)
    )
    assert collect_values(jobs.income_model, "predicted_income") == {None}
    assert collect_values(
        jobs.credit_mix_model, "known_mix", "predicted_mix", "confidence"
    ) == {None}
