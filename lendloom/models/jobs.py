"""Model jobs. Each takes a Spark session and a data directory.

Models are saved under ``output_dir``, or by default in a new directory under
``spark.checkpoint.dir``, and are trained on snapshots before ``cutoff``. Jobs that read silver
build it from the data directory unless ``silver_path`` points to an existing table. Jobs that use
the risk model train it first unless ``model_path`` points to a saved one, which is never modified.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lendloom.layouts import CUSTOMER_COL, DATE_COL
from lendloom.models import applications, clicks, defaults, losses, selection, stand_ins
from lendloom.models.evaluation import (
    build_approval_table,
    compute_monthly_model_metrics,
)
from lendloom.models.logistic import fit_scorecard
from lendloom.operators.neighbours import nearest_neighbours
from lendloom.operators.quantiles import Quantiles, fit_quantiles
from lendloom.operators.rows import union_by_name
from lendloom.plans import point_in_time
from lendloom.plans.cleaning import clean_clickstream, cleaned_financials
from lendloom.plans.gold import CATEGORIES, FREEZE_DATE, GoldFit, stage_inputs
from lendloom.plans.labels import LABEL, has_label, load_labelled_silver
from lendloom.plans.silver import load_silver
from lendloom.session import run_in_parallel
from lendloom.sources.files import read_parquet, write_parquet
from lendloom.sources.paths import is_complete
from lendloom.sources.scratch import resolve_output_dir, stage
from lendloom.sources.tables import Bronze, read_table

_NUM_VALIDATION_FOLDS = 3


def default_scorecard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = FREEZE_DATE,
    silver_path: str | None = None,
) -> DataFrame:
    """Fit and save an interpretable logistic scorecard for default on the gold features."""
    train_df = load_labelled_silver(spark, data_dir, silver_path).filter(
        col(DATE_COL) < cutoff
    )
    staged_df = stage_inputs(train_df, [LABEL])
    gold_df = GoldFit.fit(staged_df, exact=True).transform(
        staged_df.filter(has_label()), [LABEL]
    )
    return write_parquet(
        fit_scorecard(gold_df), f"{resolve_output_dir(spark, output_dir)}/scorecard"
    )


def default_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = FREEZE_DATE,
    silver_path: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Train and save a default model, then use it to score every snapshot from ``cutoff`` on."""
    scoring_df, path = _prepare_scoring_inputs(
        spark, data_dir, output_dir, cutoff, silver_path, model_path
    )
    return defaults.score(scoring_df, path, [LABEL])


def default_score_reasons(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = FREEZE_DATE,
    silver_path: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Return the features that most increase each scored snapshot's probability of default."""
    scoring_df, path = _prepare_scoring_inputs(
        spark, data_dir, output_dir, cutoff, silver_path, model_path
    )
    return defaults.explain(scoring_df, path)


def default_approval_limits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = FREEZE_DATE,
    silver_path: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Report the approval rate and default rate of scored snapshots at each score threshold."""
    scores_df = default_risk_model(
        spark, data_dir, output_dir, cutoff, silver_path, model_path
    )
    return build_approval_table(scores_df)


def default_balance_at_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = FREEZE_DATE,
    silver_path: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Weight each scored snapshot's balances by its probability of default and sum them by date."""
    scores_df = default_risk_model(
        spark, data_dir, output_dir, cutoff, silver_path, model_path
    )
    return losses.balance_at_risk(scores_df, read_table(spark, data_dir, "loan_daily"))


def default_model_monitoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = FREEZE_DATE,
    silver_path: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Report a saved model's AUC, calibration and score drift by month."""
    path = f"{resolve_output_dir(spark, output_dir)}/risk_model"
    saved_model_path = model_path or (
        path if defaults.is_trained(spark, path) else None
    )
    scores_df = default_risk_model(
        spark, data_dir, output_dir, cutoff, silver_path, saved_model_path
    )
    return compute_monthly_model_metrics(scores_df)


def default_batch_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = FREEZE_DATE,
    silver_path: str | None = None,
) -> DataFrame:
    """Score snapshots from ``cutoff`` on with the risk model and the best model from selection.

    Both are loaded from ``output_dir``, where their training jobs save them. A missing model is
    first trained on snapshots before ``cutoff``; once both exist, no labels are read.
    """
    output_root = resolve_output_dir(spark, output_dir)
    model_paths = {
        "risk": f"{output_root}/risk_model",
        "selected": f"{output_root}/selected_model",
    }
    has_risk_model = defaults.is_trained(spark, model_paths["risk"])
    has_selected_model = is_complete(spark, f"{model_paths['selected']}/report")
    if has_risk_model and has_selected_model:
        scoring_df = stage_inputs(
            load_silver(spark, data_dir, silver_path).filter(col(DATE_COL) >= cutoff)
        )
    else:
        labelled_df = _stage_training_data(spark, data_dir, silver_path)
        scoring_df, folds = labelled_df.filter(
            col(DATE_COL) >= cutoff
        ), defaults.get_quarters_before(cutoff, _NUM_VALIDATION_FOLDS)
        run_in_parallel(
            spark,
            lambda: has_risk_model
            or defaults.train(labelled_df, cutoff, model_paths["risk"]),
            lambda: has_selected_model
            or selection.select_model(labelled_df, folds, model_paths["selected"]),
        )
    return union_by_name(
        selection.score_stored(scoring_df, path).select(
            lit(name).alias("model_name"), "*"
        )
        for name, path in model_paths.items()
    )


def loan_application_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_scored: date = date(2024, 1, 1),
) -> DataFrame:
    """Predict whether each new loan will become overdue, using features known before it started."""
    bronze = Bronze.read(spark, data_dir)
    fit_path = f"{resolve_output_dir(spark, output_dir)}/monthly_fit"
    gold_df = point_in_time.monthly_gold(bronze, fit_path, keep=CATEGORIES)
    loans_df = applications.with_point_in_time_features(
        applications.build_loan_applications(bronze.loan_daily), gold_df
    )
    return applications.ApplicationModel.fit(loans_df, first_scored).score(
        loans_df, first_scored
    )


def loan_application_reasons(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_scored: date = date(2024, 1, 1),
) -> DataFrame:
    """Return the three features that most increase each new loan's probability of becoming overdue.

    The first run saves the model and the feature medians. Later runs explain that same model.
    """
    bronze = Bronze.read(spark, data_dir)
    output_root = resolve_output_dir(spark, output_dir)
    gold_df = stage(
        point_in_time.monthly_gold(
            bronze, f"{output_root}/monthly_fit", keep=CATEGORIES
        )
    )
    loans_df = applications.with_point_in_time_features(
        applications.build_loan_applications(bronze.loan_daily), gold_df
    )
    path = f"{output_root}/application_model"
    if not is_complete(spark, f"{path}/medians"):
        train_df = gold_df.filter(
            col(DATE_COL) < applications.get_training_cutoff(first_scored)
        )
        medians, _ = run_in_parallel(
            spark,
            lambda: fit_quantiles(
                train_df, dict.fromkeys(applications.FEATURE_COLS, [50]), exact=True
            ),
            lambda: applications.ApplicationModel.fit(loans_df, first_scored).save(
                spark, path
            ),
        )
        write_parquet(medians.to_table(spark), f"{path}/medians")
    model = applications.ApplicationModel.load(spark, path)
    medians = Quantiles.from_table(read_parquet(spark, f"{path}/medians"))
    vocabulary_df = read_parquet(spark, f"{output_root}/monthly_fit/vocabulary")
    return model.explain(
        stage(model.score(loans_df, first_scored)), gold_df, vocabulary_df, medians
    )


def default_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = 2024,
    silver_path: str | None = None,
) -> DataFrame:
    """Backtest the default model on each quarter of ``year``, training only on earlier data."""
    path = f"{resolve_output_dir(spark, output_dir)}/backtest_scores"
    periods = defaults.get_quarters_from(date(year, 1, 1), 4)
    return defaults.backtest(
        _stage_training_data(spark, data_dir, silver_path), periods, path
    )


def default_model_selection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_trial: date = date(2023, 10, 1),
    trials: int = _NUM_VALIDATION_FOLDS,
    silver_path: str | None = None,
    max_rows: int = selection.MAX_TRAINING_ROWS,
) -> DataFrame:
    """Compare model families and hyperparameters over consecutive quarters, and save the best."""
    path = f"{resolve_output_dir(spark, output_dir)}/selected_model"
    folds = defaults.get_quarters_from(first_trial, trials)
    labelled_df = _stage_training_data(spark, data_dir, silver_path)
    return selection.select_model(labelled_df, folds, path, max_rows=max_rows)


def income_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = FREEZE_DATE,
    silver_path: str | None = None,
) -> DataFrame:
    """Predict annual income from a snapshot's other columns, for imputing missing values."""
    return stand_ins.estimate_incomes(load_silver(spark, data_dir, silver_path), cutoff)


def credit_mix_model(
    spark: SparkSession, data_dir: str, cutoff: date = FREEZE_DATE
) -> DataFrame:
    """Predict the credit rating from the other financial columns, for imputing unknown ratings."""
    financials_df = cleaned_financials(
        read_table(spark, data_dir, "customer_financials")
    )
    return stand_ins.estimate_ratings(financials_df, cutoff)


def click_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the twenty clickstream measures to find redundant ones."""
    return clicks.compute_correlations(_load_cleaned_clickstream(spark, data_dir))


def click_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the twenty clickstream measures to their first three principal components."""
    return clicks.compute_principal_components(
        _load_cleaned_clickstream(spark, data_dir)
    )


def click_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag multivariate outliers in the clickstream, such as bursts of bot traffic."""
    return clicks.detect_anomalies(_load_cleaned_clickstream(spark, data_dir))


def click_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster customers into five segments by site behaviour, and save the centroids."""
    assignments_df, centroids_df = clicks.segment_customers(
        clicks.build_customer_profiles(_load_cleaned_clickstream(spark, data_dir))
    )
    write_parquet(
        centroids_df, f"{resolve_output_dir(spark, output_dir)}/segment_centres"
    )
    return assignments_df


def similar_customers(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Find each customer's ``count`` nearest neighbours by site behaviour."""
    return nearest_neighbours(
        clicks.build_customer_profiles(_load_cleaned_clickstream(spark, data_dir)),
        CUSTOMER_COL,
        "profile",
        count,
    )


def _load_cleaned_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_clickstream(read_table(spark, data_dir, "clickstream"))


def _stage_training_data(
    spark: SparkSession, data_dir: str, silver_path: str | None
) -> DataFrame:
    return stage_inputs(load_labelled_silver(spark, data_dir, silver_path), [LABEL])


def _prepare_scoring_inputs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    cutoff: date,
    silver_path: str | None,
    model_path: str | None,
) -> tuple[DataFrame, str]:
    """Return the labelled rows from ``cutoff`` on and the model path, training first if needed."""
    if model_path:
        labelled_df = load_labelled_silver(spark, data_dir, silver_path).filter(
            col(DATE_COL) >= cutoff
        )
        return stage_inputs(labelled_df, [LABEL]), model_path
    path = f"{resolve_output_dir(spark, output_dir)}/risk_model"
    labelled_df = _stage_training_data(spark, data_dir, silver_path)
    defaults.train(labelled_df, cutoff, path)
    return labelled_df.filter(col(DATE_COL) >= cutoff), path
