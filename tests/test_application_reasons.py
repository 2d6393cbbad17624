"""Test loan risk reasons by rescoring perturbed gold rows with the saved model."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import col, lit, trunc

from lendloom.models import applications, jobs
from lendloom.plans.gold import CATEGORIES, CODE_COLUMNS
from lendloom.plans.point_in_time import monthly_gold
from lendloom.sources.scratch import stage
from lendloom.sources.tables import Bronze


def test_effects_match_rescoring_with_one_feature_at_baseline(
    spark, sample_dir, tmp_path
):
    reasons = jobs.loan_application_reasons(spark, sample_dir, str(tmp_path)).toPandas()
    model = applications.ApplicationModel.load(spark, f"{tmp_path}/application_model")
    bronze = Bronze.read(spark, sample_dir)
    gold = stage(monthly_gold(bronze, f"{tmp_path}/again", keep=CATEGORIES))
    vocabulary = spark.read.parquet(f"{tmp_path}/again/vocabulary").where("code = 0")

    def predict_probabilities(features_df):
        loans = applications.with_point_in_time_features(
            applications.build_loan_applications(bronze.loan_daily), features_df
        )
        scored = model.score(loans, date(2024, 1, 1)).toPandas()
        return scored.set_index("loan_id").overdue_probability.sort_index()

    original_scores = predict_probabilities(gold)
    by_rank = reasons.pivot(index="loan_id", columns="reason_rank")
    assert by_rank.overdue_probability[3].tolist() == pytest.approx(
        original_scores.tolist()
    )
    assert (by_rank.effect.fillna(0).diff(axis=1).fillna(0) <= 0).all().all()
    assert reasons[reasons.feature_date.isna()].feature_name.isna().all()

    features = reasons.feature_name.dropna()
    for name in (
        features[~features.isin(CODE_COLUMNS)].mode()[0],
        features[features.isin(CODE_COLUMNS)].mode()[0],
    ):
        actual = reasons[reasons.feature_name == name].set_index("loan_id")
        if name in CODE_COLUMNS:
            column = name.removesuffix("_idx")
            baseline_df = vocabulary.where(col("column_name") == column)
            perturbed_df = gold.join(
                baseline_df,
                trunc("snapshot_date", "month") == baseline_df.snapshot_month,
            )
            perturbed_df = perturbed_df.withColumn(column, col("category"))
            baseline_value = 0
        else:
            history = sorted(
                gold.where("snapshot_date < '2023-07-01'").toPandas()[name].dropna()
            )
            baseline_value = float(history[(len(history) - 1) // 2])
            perturbed_df = gold.withColumn(name, lit(baseline_value))
        effects = original_scores - predict_probabilities(
            perturbed_df.select(gold.columns)
        )
        assert set(actual.typical_value) == {baseline_value}
        assert actual.effect.tolist() == pytest.approx(effects[actual.index].tolist())
        assert (
            effects.drop(actual.index)
            <= by_rank.effect[3].drop(actual.index).fillna(1e-6)
        ).all()


def test_empty_input_returns_no_reasons(spark, empty_dir):
    assert jobs.loan_application_reasons(spark, empty_dir).count() == 0
